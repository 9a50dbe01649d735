"""Single-crop statistics on the original unit-test rows and on edge cases."""

import pytest

from cropwise.operators import statistics as st
from cropwise.operators.cleaning import clean_typed, clean_untyped
from tests.fixtures import UNIT_ROWS, records


@pytest.fixture(scope="module")
def unit(spark):
    return records(spark, UNIT_ROWS)


@pytest.mark.parametrize("rows", [UNIT_ROWS, UNIT_ROWS[::-1]])
def test_unit_rows(spark, rows):
    df = records(spark, rows)
    assert st.total_production(df, "figs", 2001).head()[0] == 1300
    assert [r["year"] for r in st.rank_years(df, "figs", "Eastvale").orderBy("position").collect()] == [2001, 1999]
    top = st.top_producers(df, "figs", 2001).orderBy("position").collect()
    assert [(r["position"], r["country_or_area"]) for r in top] == [(1, "Eastvale"), (2, "Northby"), (3, "Southmark")]


def test_stats_and_empty_results(unit):
    assert tuple(st.production_stats(unit, "figs", "Eastvale").head()) == (120, 500, 310.0)
    assert tuple(st.production_stats(unit, "figs", "Nowhere").head()) == (None, None, None)
    assert st.top_year(unit, "figs", "Nowhere").count() == 0
    assert st.total_production(unit, "figs", 2007).head()[0] is None


def test_untyped_on_unit_rows(spark, unit):
    untyped = clean_untyped(unit, [])
    assert tuple(st.stats_all_elements(untyped, "figs", "Eastvale").head()) == (120, 900, 506)
    assert st.total_all_elements(untyped, "figs", "2001").head()[0] == 2200


def test_year_argument_refused(unit):
    with pytest.raises(ValueError):
        st.total_all_elements(clean_untyped(unit, []), "apples", "20x1")
    with pytest.raises(ValueError):
        st.production_of_year(unit, "apples", "2001.0")


def test_plans_stay_in_the_jvm(unit):
    """Top-k uses TakeOrderedAndProject and no Python evaluation."""
    plan = unit._jdf.queryExecution().executedPlan().toString()
    top = st.top_producers(unit, "apples", 2001)
    text = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
    assert "Python" not in text and "Python" not in plan
