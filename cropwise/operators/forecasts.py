"""Forecasts of production for each crop and area, from the growth rate of its past figures.

Production grows or shrinks by a rate, so a line is fitted to the logarithms of
the figures. Its slope is drawn towards 0, the more so the shorter the series.
How many years back the fit looks is learned: each choice forecasts the last
known years from those before them, and the one that misses least is taken.
All of it is one aggregation per series, whose partial sums are small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwise.operators.cleaning import Labels
from cropwise.operators.figures import reported_production

SERIES = ["category", "country_or_area"]
LAST_YEAR, YEARS_AHEAD = 2011, 5
#: Years that a fit looks back; None stands for all.
LOOK_BACK = (10, 20, 40, None)
#: Added to the spread of years (their sum of squares) when the slope is computed.
SLOPE_PRIOR = 50.0
#: A forecast is at most this many times the greatest figure, and at least that part of the smallest.
REACH = 3


def _trends(figures: DataFrame, until: int, look_back: tuple[int | None, ...]) -> DataFrame:
    """For each series, its bounds and one fitted line per choice in ``look_back``, from figures up to ``until``.

    A series without figures in the years looked at is fitted to all its years.
    """
    points = figures.where((F.col("value") > 0) & (F.col("year") <= until))
    points = points.select(*SERIES, (F.col("year") - until).cast("double").alias("x"), F.ln("value").alias("y"))

    def line(years: int | None) -> Column:
        x = F.col("x") if years is None else F.when(F.col("x") > -years, F.col("x"))
        y = F.when(x.isNotNull(), F.col("y"))
        slope = F.covar_pop(x, y) * F.count(x) / (F.var_pop(x) * F.count(x) + SLOPE_PRIOR)
        return F.when(F.count(x) > 0, F.struct(F.avg(x).alias("x"), F.avg(y).alias("y"), slope.alias("slope")))

    lines = F.array(*[F.coalesce(line(years), line(None)) for years in look_back])
    return points.groupBy(*SERIES).agg(F.min("y").alias("low"), F.max("y").alias("high"), lines.alias("lines"))


def _expected(line: Column, ahead: Column) -> Column:
    logarithm = line["y"] + line["slope"] * (ahead - line["x"])
    return F.exp(F.greatest(F.least(logarithm, F.col("high") + math.log(REACH)), F.col("low") - math.log(REACH)))


def _miss(forecast: Column, figure: Column) -> Column:
    return F.abs(forecast - figure) / (forecast + figure)


def best_look_back(figures: DataFrame, last_year: int) -> int | None:
    """The choice in ``LOOK_BACK`` that best forecasts the years up to ``last_year`` from those before them."""
    until = last_year - YEARS_AHEAD
    held_back = figures.where((F.col("value") > 0) & F.col("year").between(until + 1, last_year))
    tried = held_back.join(_trends(figures, until, LOOK_BACK), SERIES)
    misses = [F.avg(_miss(_expected(F.col("lines")[i], F.col("year") - until), F.col("value"))) for i in range(len(LOOK_BACK))]
    found = tried.agg(*misses).first()
    return LOOK_BACK[-1] if found[0] is None else LOOK_BACK[found.index(min(found))]


def production_forecast(records: DataFrame, labels: Labels = None, last_year: int = LAST_YEAR) -> DataFrame:
    """Expected production, in tonnes, of each crop and area for the five years after ``last_year``.

    Later figures are not looked at. Series without a figure above 0 have no forecast.
    """
    figures = reported_production(records.where(F.col("year") <= last_year), labels)
    trends = _trends(figures, last_year, (best_look_back(figures, last_year),))
    ahead = trends.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(YEARS_AHEAD))))
    return ahead.select(*SERIES, (F.col("ahead") + last_year).alias("year"), _expected(F.col("lines")[0], F.col("ahead")).alias("forecast"))


def forecast_quality(records: DataFrame, labels: Labels = None, last_year: int = LAST_YEAR) -> DataFrame:
    """Mean miss of the forecasts where a figure is known by now, beside that of repeating each series' latest figure.

    A miss is the difference between forecast and figure, divided by their sum.
    """
    figures = reported_production(records, labels).where("value > 0")
    latest = figures.where(F.col("year") <= last_year).groupBy(*SERIES).agg(F.max_by("value", "year").alias("latest"))
    known = production_forecast(records, labels, last_year).join(figures, [*SERIES, "year"]).join(latest, SERIES)
    return known.agg(
        F.count("*").alias("figures"),
        F.avg(_miss(F.col("forecast"), F.col("value"))).alias("miss"),
        F.avg(_miss(F.col("latest"), F.col("value"))).alias("miss_of_latest"),
    )
