"""Periods of level production against all possible divisions. All figures are made up."""

import itertools
import random
import statistics

import numpy as np

from cropwise.operators.periods import _divide, level_periods, production_periods
from tests.fixtures import records


def deviation(values):
    middle = statistics.median_low(values)
    return sum(abs(v - middle) for v in values)


def cheapest_division(values, shortest):
    """Every division is priced; costs are multiplied by 5 to stay whole."""
    n, found = len(values), []
    for k in range(n // shortest or 1):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            starts = [0, *cuts]
            parts = [values[a:b] for a, b in zip(starts, [*cuts, n], strict=True)]
            if k == 0 or min(map(len, parts)) >= shortest:
                found.append((5 * sum(map(deviation, parts)) + k * deviation(values), k, starts))
    return min(found)[2]


def test_cheapest_of_all_divisions():
    rng = random.Random(5)
    for _ in range(400):
        size, top = rng.randrange(1, 19), rng.choice([1, 2, 5, 1000, 2**62])
        values = [rng.randint(-top, top) for _ in range(size)]
        shortest = rng.choice([2, 3, 5])
        assert level_periods(values, shortest) == cheapest_division(values, shortest), values


def test_series_divided_together():
    rng = random.Random(6)
    series = [[rng.choice([10, 100, 1000]) for _ in range(14)] for _ in range(50)]
    starts, ends, level = _divide(np.array(series), 3)
    for values, own, until, middle in zip(series, starts, ends, level, strict=True):
        found = np.flatnonzero(own).tolist()
        assert found == cheapest_division(values, 3)
        assert until[found].tolist() == [*found[1:], 14]
        assert middle[found].tolist() == [statistics.median_low(values[a:b]) for a, b in zip(found, until[found], strict=True)]


def row(area, year, value, footnote=None, element="Production Quantity"):
    return (area, 51, element, year, "tonnes", value, footnote, "figs")


def test_periods_of_each_series(spark):
    shift = [row("Ava", 1990 + i, 10 if i < 6 else 100) for i in range(12)]
    odd = [row(" Ava", 1990, 7), row("Ava", 1989, 0, "NR"), row("Ava", None, 5), row("Ava", 1988, None), row("Ava", 1991, 999, element="Yield")]
    other = [row("Bel", 1990, 4), row("Bel", 1995, 0), row("World", 1990, 1), row(None, 1990, 1)]
    found = production_periods(records(spark, shift + odd + other + shift[:2]), ["World"]).collect()
    assert sorted(map(tuple, found)) == [("figs", "Ava", 1990, 1995, 6, 10), ("figs", "Ava", 1996, 2001, 6, 100), ("figs", "Bel", 1990, 1995, 2, 0)]
    assert production_periods(records(spark, []), []).count() == 0
