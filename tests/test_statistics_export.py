"""The statistics export: exact text, one folder, and filters that reach the scan."""

import pytest

from cropwise import jobs
from cropwise.operators.cleaning import clean_typed, stored_in_year
from cropwise.operators.statistics import total_production

from tests.fixtures import records

# Made-up names with everything that a tab-separated file could mangle.
ODD_TEXTS = [" maize", "maize ", "a\tb", 'say "x"', "two\nlines\r", "\\t", "\\", "\\\\n", "\\N", "", "\0", '""', "é,;"]


def test_year_reaches_the_scan(spark, data_dir):
    plan = jobs.total_production(spark, data_dir, year="2001")._jdf.queryExecution().toString()
    assert "EqualTo(year,2001)" in plan


def test_missing_years_count_as_year_zero(spark):
    # Made-up rows: one without a year, which the filter on the stored column must not lose.
    crops = records(spark, [("Eastvale", 51, "Production Quantity", year, "tonnes", 5, "F", "figs") for year in (None, 0, 2001)])
    for year, total in ((0, 10), (2001, 5)):
        cleaned = clean_typed(stored_in_year(crops, year), [])
        assert total_production(cleaned, "figs", year).first()[0] == total
