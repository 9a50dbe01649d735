"""Rows with repeated keys are found without moving the others. All rows are made up."""

from cropwise.operators.profiling import duplicate_keys, repeated_rows
from tests.fixtures import records


def row(area, value):
    return (area, 51, "Production Quantity", 2001, None, value, None, "figs")


def test_copies_and_restated_keys(spark):
    table = records(spark, [row("Ava", 1), row("Ava", 1), row("Ava", 3), row(None, 2), row(None, 2), row("Bel", 4)])
    assert {(r["country_or_area"], r["value"], r["copies"]) for r in repeated_rows(table).collect()} == {("Ava", 1, 2), (None, 2, 2)}
    keys = {(r["country_or_area"], r["row_count"], r["value_count"], r["min_value"], r["max_value"]) for r in duplicate_keys(table).collect()}
    assert keys == {("Ava", 3, 2, 1, 3), (None, 2, 1, 2, 2)}
