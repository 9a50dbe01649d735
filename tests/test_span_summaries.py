"""Spans of years answered from stored summaries. All rows are made up."""

import pytest

from cropwise.operators.cleaning import clean_typed
from cropwise.operators.span_summaries import estimates_by_span, summarise_years
from tests.fixtures import records


def row(area, year, value, category="figs", element="Production Quantity"):
    return (area, 51, element, year, "tonnes", value, None, category)


def test_small_spans_are_exact(spark):
    rows = [row("Ava", 2001, 5), row("Ava", 2001, 5), row("Ava", 2002, 1), row("Bel", 2003, None), row("Bel", None, 9)]
    rows += [row("Ava", 2001, 3, None), row("Ava", 2001, 3, element="Yield"), row("World", 2001, 3), row("Cor", 2003, 2, "dates")]
    summaries = summarise_years(clean_typed(records(spark, rows), ["World"]))
    found = estimates_by_span(summaries, [(2001, 2002), (2001, 2003), (0, 0), (1900, 1950), (2001, 2003)])
    assert sorted(map(tuple, found.collect())) == [
        ("dates", 2001, 2003, 1, 1, 2), ("figs", 0, 0, 1, 1, 9), ("figs", 2001, 2002, 3, 1, 5), ("figs", 2001, 2003, 4, 2, 1),
    ]
    assert estimates_by_span(summaries.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no span"):
        estimates_by_span(summaries, [])


def test_large_spans_are_close_and_summaries_stay_small(spark):
    rows = spark.range(200_000).selectExpr(
        "'a' || id % 3000 AS country_or_area", "51 AS element_code", "'Production Quantity' AS element", "cast(2000 + id % 4 AS int) AS year",
        "'tonnes' AS unit", "id * 7919 % 200000 AS value", "'' AS value_footnotes", "'figs' AS category",
    )
    summaries = summarise_years(rows).cache()
    assert max(len(r["values"]) + len(r["areas"]) for r in summaries.collect()) < 100_000
    (found,) = estimates_by_span(summaries, [(2000, 2003)]).collect()
    assert found["rows"] == 200_000
    assert abs(found["areas_estimate"] - 3000) <= 300
    assert abs(found["median_estimate"] - 100_000) <= 2000
