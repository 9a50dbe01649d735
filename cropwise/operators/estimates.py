"""Approximate and fitted statistics: distinct areas, medians and trend lines.

All three are single aggregations with mergeable partial states (HyperLogLog
sketches, quantile summaries, running sums of squares), so they run map-side
first and shuffle only one small state per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.operators.cleaning import TYPED_CLEAN_SQL, is_production

# Size of the distinct-count sketch as a power of two; the usual error is about 1.04 / sqrt(2 ** bits).
SKETCH_BITS = 12
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
MEDIAN_ACCURACY = 10_000
TREND_YEAR = 2016


def approx_reporting_countries(cleaned: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated number of distinct areas with production rows per crop and year."""
    return (
        cleaned.where(is_production())
        .groupBy("category", "year")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("country_or_area", bits)).cast("bigint").alias("areas_estimate"))
    )


def approx_median_production(cleaned: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Row count and an approximate median value per crop and year."""
    return (
        cleaned.where(is_production())
        .groupBy("category", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("value", 0.5, accuracy).cast("bigint").alias("median_estimate"),
        )
    )


def production_trend_fit(cleaned: DataFrame, at_year: int = TREND_YEAR) -> DataFrame:
    """Least-squares line of value over year per crop and area, with its value at ``at_year``.

    Groups need at least two distinct years, tested as min(year) < max(year).
    """
    rows = cleaned.where(is_production() & (F.col("year") > 0)).select(
        "category", "country_or_area", F.col("year").cast("double").alias("x"), F.col("value").cast("double").alias("y")
    )
    fit = rows.groupBy("category", "country_or_area").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.min("x").alias("_first"),
        F.max("x").alias("_last"),
    )
    return fit.where(F.col("_first") < F.col("_last")).select(
        "category",
        "country_or_area",
        "points",
        F.col("slope").cast("double").alias("slope"),
        (F.col("intercept") + F.col("slope") * F.lit(float(at_year))).alias(f"level_{at_year}"),
    )


# Reference SQL (DuckDB dialect) for the exact fit.

PRODUCTION_TREND_FIT_SQL = f"""WITH typed AS ({TYPED_CLEAN_SQL}),
p AS (SELECT category, country_or_area, CAST(year AS DOUBLE) AS x, CAST(value AS DOUBLE) AS y
      FROM typed WHERE element = 'Production Quantity' AND category IS NOT NULL AND year > 0)
SELECT category, country_or_area, count(*) AS points, regr_slope(y, x) AS slope,
       regr_intercept(y, x) + regr_slope(y, x) * {float(TREND_YEAR)} AS level_{TREND_YEAR}
FROM p GROUP BY category, country_or_area HAVING min(x) < max(x)"""
