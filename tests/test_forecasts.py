"""Forecasts of production, on made-up series and, for their quality, on the stored tables."""

import pytest

from cropwise.operators.forecasts import forecast_quality, production_forecast
from cropwise.sources.tables import read_crop_records, read_exclusion_labels
from tests.fixtures import records


def row(area, year, value, footnote=None):
    return (area, 51, "Production Quantity", year, "tonnes", value, footnote, "figs")


def forecasts(df):
    return {(r["country_or_area"], r["year"]): r["forecast"] for r in df.collect()}


def test_forecasts_follow_growth_and_ignore_later_figures(spark):
    rows = [row("Growing", 1971 + i, round(1000 * 1.05**i)) for i in range(41)] + [row("Level", 1971 + i, 500) for i in range(41)]
    rows += [row("Once", 1965, 7), row("Huge", 2010, 1), row("Huge", 2011, 2**62), row("Zero", 2000, 0), row("Late", 2012, 5), row("World", 2000, 5), row(None, 2000, 5)]
    found = forecasts(production_forecast(records(spark, rows), ["World"]))
    assert set(found) == {(area, year) for area in ("Growing", "Level", "Once", "Huge") for year in range(2012, 2017)}
    assert found["Growing", 2016] == pytest.approx(1000 * 1.05**45, rel=0.05)
    assert found["Level", 2014] == pytest.approx(500)
    assert found["Once", 2016] == pytest.approx(7)
    assert all(0 < value <= 3.01 * 2**62 for value in found.values())
    more = rows + rows[:30] + [row("Growing", 2012, 1), row("Level", 2015, 10**9)]
    assert forecasts(production_forecast(records(spark, more), ["World"])) == pytest.approx(found)
    assert production_forecast(records(spark, []), []).count() == 0


def test_forecasts_miss_less_than_the_latest_figures(spark, data_dir):
    found = forecast_quality(read_crop_records(spark, data_dir), read_exclusion_labels(spark, data_dir)).first()
    assert found["figures"] > 100
    assert found["miss"] < 0.85 * found["miss_of_latest"]
