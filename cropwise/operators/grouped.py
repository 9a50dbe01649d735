"""The same statistics for every crop and year, or every crop and area, at once.

Sums, extremes and means use partial (map-side) aggregation, so a crop with a
large share of the rows costs no more than its size. Top-k and first-row
queries use a row_number filter, which Spark turns into a partial group limit
before the shuffle: each task sends at most k rows per group. Full rankings
use ``positions_within_groups``, which splits large groups across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropwise.operators.cleaning import TYPED_CLEAN_SQL, UNTYPED_CLEAN_SQL
from cropwise.operators.statistics import truncated_mean
from cropwise.functions.ordering import asc_last, desc_last, typed_rank_order
from cropwise.operators.cleaning import is_production
from cropwise.operators.ranking import positions_within_groups

TOP_K = 10


def _production(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(is_production())


def _first_k(df: DataFrame, group_cols, order, k: int, position_type: str = "int") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).withColumn("position", F.col("position").cast(position_type))


# Typed profile ---------------------------------------------------------------


def production_totals_by_category_year(cleaned: DataFrame) -> DataFrame:
    return (
        _production(cleaned)
        .groupBy("category", "year")
        .agg(F.sum("value").cast("bigint").alias("Total_Production"))
    )


def production_stats_by_country(cleaned: DataFrame) -> DataFrame:
    return (
        _production(cleaned)
        .groupBy("category", "country_or_area")
        .agg(
            F.min("value").cast("bigint").alias("Min_Production"),
            F.max("value").cast("bigint").alias("Max_Production"),
            F.avg("value").cast("double").alias("Average_Production"),
        )
    )


def top_producers_by_category_year(cleaned: DataFrame, k: int = TOP_K) -> DataFrame:
    order = typed_rank_order("year")
    top = _first_k(_production(cleaned), ["category", "year"], order, k)
    return top.select(
        "category", "year", "position", "country_or_area", "element_code", "element", "unit", "value", "value_footnotes"
    )


def best_year_by_country(cleaned: DataFrame) -> DataFrame:
    order = typed_rank_order("country_or_area")
    best = _first_k(_production(cleaned), ["category", "country_or_area"], order, 1)
    return best.select(
        "category", "country_or_area", "year", "value", "element_code", "element", "unit", "value_footnotes"
    )


def producer_ranks_by_category_year(cleaned: DataFrame) -> DataFrame:
    cols = ["category", "year", "country_or_area", "element_code", "element", "unit", "value", "value_footnotes"]
    rows = _production(cleaned).select(*cols)
    ranked = positions_within_groups(rows, ["category", "year"], typed_rank_order("year"), position_type="bigint")
    return ranked.select(
        "category", "year", "position", "country_or_area", "element_code", "element", "unit", "value", "value_footnotes"
    )


def year_ranks_by_country(cleaned: DataFrame) -> DataFrame:
    cols = ["category", "country_or_area", "year", "value", "element_code", "element", "unit", "value_footnotes"]
    rows = _production(cleaned).select(*cols)
    ranked = positions_within_groups(
        rows, ["category", "country_or_area"], typed_rank_order("country_or_area"), position_type="bigint"
    )
    return ranked.select(
        "category", "country_or_area", "position", "year", "value", "element_code", "element", "unit", "value_footnotes"
    )


def element_totals_by_category_year(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.where(F.col("category").isNotNull() & F.col("element").isNotNull())
        .groupBy("category", "year", "element")
        .agg(F.sum("value").cast("bigint").alias("total_value"), F.count(F.lit(1)).alias("row_count"))
    )


def production_share_of_top10(cleaned: DataFrame, k: int = TOP_K) -> DataFrame:
    """Share of each crop-year total held by its k largest production rows.

    Totals and the top-k sum are computed from the same production rows; the
    two aggregated tables have one row per crop and year, so their join is small.
    """
    production = _production(cleaned).select("category", "year", "country_or_area", "element_code", "element", "unit", "value", "value_footnotes")
    totals = production.groupBy("category", "year").agg(F.sum("value").cast("bigint").alias("total"))
    top = _first_k(production, ["category", "year"], typed_rank_order("year"), k)
    top_sums = top.groupBy("category", "year").agg(F.sum("value").cast("bigint").alias("top10_total"))
    joined = totals.join(top_sums, ["category", "year"], "inner")
    share = F.when(F.col("total") != 0, F.col("top10_total").cast("double") / F.col("total").cast("double"))
    return joined.select("category", "year", "top10_total", "total", share.alias("share"))


# Untyped profile -------------------------------------------------------------


def all_elements_totals_by_category_year(untyped: DataFrame) -> DataFrame:
    return (
        untyped.where(F.col("Category").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Category", "Year")
        .agg(F.sum("Value").cast("bigint").alias("Total_Production"))
    )


def all_elements_stats_by_country(untyped: DataFrame) -> DataFrame:
    return (
        untyped.where(F.col("Category").isNotNull() & F.col("Country").isNotNull())
        .groupBy("Category", "Country")
        .agg(
            F.min("Value").cast("bigint").alias("Min_Production"),
            F.max("Value").cast("bigint").alias("Max_Production"),
            truncated_mean("Value").alias("Average_Production"),
        )
    )


def all_elements_top_producers_by_category_year(untyped: DataFrame, k: int = TOP_K) -> DataFrame:
    rows = untyped.where(F.col("Category").isNotNull() & F.col("Year").isNotNull())
    top = _first_k(rows, ["Category", "Year"], [desc_last("Value"), asc_last("Country")], k)
    return top.select("Category", "Year", "position", "Country", "Value")


def all_elements_best_year_by_country(untyped: DataFrame) -> DataFrame:
    rows = untyped.where(F.col("Category").isNotNull() & F.col("Country").isNotNull())
    best = _first_k(rows, ["Category", "Country"], [desc_last("Value"), asc_last("Year")], 1)
    return best.select("Category", "Country", "Year", "Value")


def profile_gap_by_category_year(records: DataFrame, labels) -> DataFrame:
    """Typed and all-elements totals per crop and year side by side, from one scan.

    Both profiles read the same raw rows; each row is tested against both
    cleaning rules, and one aggregate keyed by crop and filled year produces
    both totals. A side with no rows in a group is null.
    """
    from cropwise.functions.text import trim_control, trim_spaces
    from cropwise.operators.cleaning import labels_frame
    from cropwise.schema import PRODUCTION_ELEMENT

    listed = labels_frame(labels, records.sparkSession)
    area = F.col("country_or_area")
    for name, trimmed in (("_typed_label", trim_control(F.coalesce(area, F.lit("blank")))), ("_untyped_label", trim_spaces(area))):
        records = records.join(listed.withColumnRenamed("_label", name), trimmed == F.col(name), "left")
    is_typed = F.col("_typed_label").isNull() & (F.col("element") == F.lit(PRODUCTION_ELEMENT))
    is_untyped = F.col("_untyped_label").isNull() & F.col("year").isNotNull()
    joined = (
        records.where(F.col("category").isNotNull())
        .groupBy(F.col("category"), F.coalesce(F.col("year"), F.lit(0)).alias("year"))
        .agg(
            F.sum(F.when(is_typed, F.coalesce(F.col("value"), F.lit(0)))).cast("bigint").alias("typed_total"),
            F.sum(F.when(is_untyped, F.col("value"))).cast("bigint").alias("all_elements_total"),
            F.count(F.when(is_typed, 1)).alias("_typed_rows"),
            F.count(F.when(is_untyped, 1)).alias("_untyped_rows"),
        )
        .where((F.col("_typed_rows") > 0) | (F.col("_untyped_rows") > 0))
    )
    gap = F.col("all_elements_total") - F.col("typed_total")
    return joined.select("category", "year", "typed_total", "all_elements_total", gap.cast("bigint").alias("gap"))


# Reference SQL (DuckDB dialect).


_TYPED = f"WITH typed AS ({TYPED_CLEAN_SQL}), prod AS (SELECT * FROM typed WHERE element = 'Production Quantity' AND category IS NOT NULL)"
_UNTYPED = f"WITH untyped AS ({UNTYPED_CLEAN_SQL})"
_TIES = "country_or_area ASC NULLS LAST, element_code ASC NULLS LAST, element ASC NULLS LAST, unit ASC NULLS LAST, value_footnotes ASC NULLS LAST"
_YEAR_TIES = "year ASC NULLS LAST, element_code ASC NULLS LAST, element ASC NULLS LAST, unit ASC NULLS LAST, value_footnotes ASC NULLS LAST"

PRODUCTION_TOTALS_BY_CATEGORY_YEAR_SQL = f"""{_TYPED}
SELECT category, year, CAST(sum(value) AS BIGINT) AS Total_Production FROM prod GROUP BY category, year"""

PRODUCTION_STATS_BY_COUNTRY_SQL = f"""{_TYPED}
SELECT category, country_or_area, CAST(min(value) AS BIGINT) AS Min_Production, CAST(max(value) AS BIGINT) AS Max_Production,
       CAST(avg(value) AS DOUBLE) AS Average_Production
FROM prod GROUP BY category, country_or_area"""

PRODUCER_RANKS_BY_CATEGORY_YEAR_SQL = f"""{_TYPED}
SELECT category, year,
       row_number() OVER (PARTITION BY category, year ORDER BY value DESC NULLS LAST, {_TIES}) AS position,
       country_or_area, element_code, element, unit, value, value_footnotes
FROM prod"""

TOP_PRODUCERS_BY_CATEGORY_YEAR_SQL = f"""
SELECT category, year, CAST(position AS INTEGER) AS position, country_or_area, element_code, element, unit, value, value_footnotes
FROM ({PRODUCER_RANKS_BY_CATEGORY_YEAR_SQL}) r WHERE position <= 10"""

YEAR_RANKS_BY_COUNTRY_SQL = f"""{_TYPED}
SELECT category, country_or_area,
       row_number() OVER (PARTITION BY category, country_or_area ORDER BY value DESC NULLS LAST, {_YEAR_TIES}) AS position,
       year, value, element_code, element, unit, value_footnotes
FROM prod"""

BEST_YEAR_BY_COUNTRY_SQL = f"""
SELECT category, country_or_area, year, value, element_code, element, unit, value_footnotes
FROM ({YEAR_RANKS_BY_COUNTRY_SQL}) r WHERE position = 1"""

ELEMENT_TOTALS_BY_CATEGORY_YEAR_SQL = f"""WITH typed AS ({TYPED_CLEAN_SQL})
SELECT category, year, element, CAST(sum(value) AS BIGINT) AS total_value, count(*) AS row_count
FROM typed WHERE category IS NOT NULL AND element IS NOT NULL GROUP BY category, year, element"""

PRODUCTION_SHARE_OF_TOP10_SQL = f"""
WITH ranks AS ({PRODUCER_RANKS_BY_CATEGORY_YEAR_SQL})
SELECT category, year,
       CAST(sum(CASE WHEN position <= 10 THEN value END) AS BIGINT) AS top10_total,
       CAST(sum(value) AS BIGINT) AS total,
       CASE WHEN sum(value) <> 0 THEN CAST(sum(CASE WHEN position <= 10 THEN value END) AS DOUBLE) / CAST(sum(value) AS DOUBLE) END AS share
FROM ranks GROUP BY category, year"""

ALL_ELEMENTS_TOTALS_BY_CATEGORY_YEAR_SQL = f"""{_UNTYPED}
SELECT Category, Year, CAST(sum(Value) AS BIGINT) AS Total_Production
FROM untyped WHERE Category IS NOT NULL AND Year IS NOT NULL GROUP BY Category, Year"""

ALL_ELEMENTS_STATS_BY_COUNTRY_SQL = f"""{_UNTYPED}
SELECT Category, Country, CAST(min(Value) AS BIGINT) AS Min_Production, CAST(max(Value) AS BIGINT) AS Max_Production,
       CAST(trunc(avg(Value)) AS BIGINT) AS Average_Production
FROM untyped WHERE Category IS NOT NULL AND Country IS NOT NULL GROUP BY Category, Country"""

ALL_ELEMENTS_TOP_PRODUCERS_BY_CATEGORY_YEAR_SQL = f"""{_UNTYPED}
SELECT Category, Year, CAST(position AS INTEGER) AS position, Country, Value FROM (
  SELECT *, row_number() OVER (PARTITION BY Category, Year ORDER BY Value DESC NULLS LAST, Country ASC NULLS LAST) AS position
  FROM untyped WHERE Category IS NOT NULL AND Year IS NOT NULL
) r WHERE position <= 10"""

ALL_ELEMENTS_BEST_YEAR_BY_COUNTRY_SQL = f"""{_UNTYPED}
SELECT Category, Country, Year, Value FROM (
  SELECT *, row_number() OVER (PARTITION BY Category, Country ORDER BY Value DESC NULLS LAST, Year ASC NULLS LAST) AS rn
  FROM untyped WHERE Category IS NOT NULL AND Country IS NOT NULL
) r WHERE rn = 1"""

PROFILE_GAP_BY_CATEGORY_YEAR_SQL = f"""
WITH t AS ({PRODUCTION_TOTALS_BY_CATEGORY_YEAR_SQL}), u AS ({ALL_ELEMENTS_TOTALS_BY_CATEGORY_YEAR_SQL})
SELECT coalesce(t.category, u.Category) AS category, coalesce(t.year, u.Year) AS year,
       t.Total_Production AS typed_total, u.Total_Production AS all_elements_total,
       CAST(u.Total_Production - t.Total_Production AS BIGINT) AS gap
FROM t FULL OUTER JOIN u ON t.category = u.Category AND t.year = u.Year"""


def production_growth_by_decade(cleaned: DataFrame) -> DataFrame:
    """Total production per crop and decade, with the change from the decade before.

    Both are null if the crop has no rows in the decade before.

    Rows with a missing year (0) are left out. The decade totals are
    aggregated first; the comparison window then runs over one row per crop
    and decade, a table that does not grow with the number of areas.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    totals = (
        _production(cleaned)
        .where(F.col("year") > 0)
        .groupBy("category", decade.alias("decade"))
        .agg(F.sum("value").cast("bigint").alias("total_production"))
    )
    earlier = Window.partitionBy("category").orderBy("decade")
    follows = F.lag("decade").over(earlier) == F.col("decade") - 10
    previous = F.when(follows, F.lag("total_production").over(earlier))
    with_previous = totals.withColumn("previous_total", previous)
    return with_previous.withColumn("change", (F.col("total_production") - F.col("previous_total")).cast("bigint"))


PRODUCTION_GROWTH_BY_DECADE_SQL = f"""{_TYPED},
d AS (SELECT category, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, CAST(sum(value) AS BIGINT) AS total_production
      FROM prod WHERE year > 0 GROUP BY 1, 2)
SELECT d.category, d.decade, d.total_production,
       b.total_production AS previous_total, CAST(d.total_production - b.total_production AS BIGINT) AS change
FROM d LEFT JOIN d b ON b.category = d.category AND b.decade = d.decade - 10"""
