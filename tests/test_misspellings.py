"""Misspelt names against a comparison of all pairs. All names are made up."""

import random

import pytest

from cropwise.operators.misspellings import misspelt_area_names, near_names
from tests.fixtures import records


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_near_names_equal_comparison_of_all_pairs(spark, max_distance):
    rng = random.Random(max_distance)
    make = lambda: "".join(rng.choice("abé 😀") for _ in range(rng.randint(0, 9)))
    known, names = {make() for _ in range(150)}, {make() for _ in range(150)} | {"x" * 400 + "y"}
    known |= {"x" * 401}
    found = near_names(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in known], "known_name string"), max_distance)
    expected = {(a, b, d) for a in names for b in known if (d := edits(a, b) if abs(len(a) - len(b)) <= 3 else 9) <= max_distance}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_nearest_known_names(spark):
    areas = ["Eastvale", "Eastvale ", "Eastvael", "Eastvael\t", " Eastvale", "Norhby", "World", "Wrld", "Faraway", None, "Cat"]
    crops = records(spark, [(a, 51, "Production Quantity", 2001, "tonnes", 1, "F", "figs") for a in areas])
    regions = spark.createDataFrame([("World", "Eastvale"), ("World", "Northby"), ("World", "Bat"), ("World", "Car")], "region string, area string")
    labels = spark.createDataFrame([("World", "global"), ("Hat", "x")], "label string, label_group string")
    assert sorted(map(tuple, misspelt_area_names(crops, regions, labels).collect())) == [
        ("Cat", "Bat", 1, 1), ("Cat", "Car", 1, 1), ("Cat", "Hat", 1, 1),
        ("Eastvael", "Eastvale", 2, 2), ("Norhby", "Northby", 1, 1), ("Wrld", "World", 1, 1), (" Eastvale", "Eastvale", 1, 1),
    ]
    assert misspelt_area_names(crops.limit(0), regions, labels).collect() == []
