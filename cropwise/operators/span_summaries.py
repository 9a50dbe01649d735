"""Small stored summaries per crop and year that answer any span of years.

A summary holds the exact number of rows, a HyperLogLog sketch of the reporting
areas and a KLL sketch of the values. All three can be merged, so a span needs
only the summaries of its years, whatever the size of the crop table. An area
that reports in many years counts once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.operators.cleaning import production_rows
from cropwise.operators.estimates import SKETCH_BITS

#: Accuracy of the value sketch: ranks are off by about 0.15 % of the rows, and exact up to this many rows.
VALUE_SKETCH = 2000
SPANS = ((1961, 2016), (1991, 2000), (2001, 2016))


def summarise_years(cleaned: DataFrame) -> DataFrame:
    """One summary per crop and year over typed production rows; its size is bounded however many rows it covers."""
    return production_rows(cleaned).groupBy("category", "year").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("country_or_area", SKETCH_BITS).alias("areas"),
        F.kll_sketch_agg_bigint("value", VALUE_SKETCH).alias("values"),
    )


def estimates_by_span(summaries: DataFrame, spans: Iterable[tuple[int, int]] = SPANS) -> DataFrame:
    """Rows, reporting areas and median production per crop and span of years, first and last year included."""
    asked = [F.struct(F.lit(first).alias("first_year"), F.lit(last).alias("last_year")) for first, last in sorted(set(spans))]
    if not asked:
        raise ValueError("no span of years is given")
    within = F.filter(F.array(*asked), lambda span: F.col("year").between(span["first_year"], span["last_year"]))
    merged = summaries.withColumn("span", F.explode(within)).groupBy("category", "span").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("areas_estimate"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("values", VALUE_SKETCH), F.lit(0.5)).alias("median_estimate"),
    )
    return merged.select("category", "span.*", "rows", "areas_estimate", "median_estimate")
