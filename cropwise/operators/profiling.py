"""Data-quality profiles of the crop table: what the loaders fill, drop, repeat or miss.

Every profile first aggregates the big table down to one row per distinct
key (area, crop, combination ...) with partial aggregation, and only then
joins or compares, so the joins see small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropwise.functions.text import trim_control, trim_spaces, trim_whitespace
from cropwise.operators.cleaning import TYPED_CLEAN_SQL, is_production, labels_frame
from cropwise.operators.repeats import rows_with_repeated_keys
from cropwise.schema import PRODUCTION_ELEMENT, RECORD_COLUMNS

_WHITESPACE_SQL = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def exclusion_audit(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows each label removes under the typed and the untyped trim rule."""
    per_area = records.groupBy("country_or_area").agg(F.count(F.lit(1)).alias("_n"))
    typed = per_area.groupBy(trim_control("country_or_area").alias("label")).agg(F.sum("_n").alias("typed_rows_dropped"))
    untyped = per_area.groupBy(trim_spaces("country_or_area").alias("label")).agg(F.sum("_n").alias("untyped_rows_dropped"))
    names = labels.select("label", "label_group")
    out = names.join(typed, "label", "left").join(untyped, "label", "left")
    return out.select(
        "label",
        "label_group",
        F.coalesce("typed_rows_dropped", F.lit(0)).cast("bigint").alias("typed_rows_dropped"),
        F.coalesce("untyped_rows_dropped", F.lit(0)).cast("bigint").alias("untyped_rows_dropped"),
    )


def duplicate_keys(cleaned: DataFrame) -> DataFrame:
    """Area, crop, element and year combinations held by two or more cleaned rows."""
    keys = ["country_or_area", "category", "element", "year"]
    counted = rows_with_repeated_keys(cleaned.select(*keys, "value"), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return counted.where(F.col("row_count") >= 2)


def repeated_rows(records: DataFrame) -> DataFrame:
    """Raw rows that occur more than once, with the number of copies."""
    rows = rows_with_repeated_keys(records.select(*RECORD_COLUMNS), RECORD_COLUMNS)
    return rows.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def column_null_profile(records: DataFrame) -> DataFrame:
    """Nulls per column of the raw table, one row per column, from a single scan."""
    counts = records.agg(
        F.count(F.lit(1)).alias("_rows"),
        *(F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in RECORD_COLUMNS),
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in RECORD_COLUMNS)
    return counts.selectExpr(f"stack({len(RECORD_COLUMNS)}, {pairs}) AS (column_name, null_count)", "_rows AS row_count").select(
        "column_name", F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint")
    )


def _positive_year(name: str = "year"):
    return F.when(F.col(name) > 0, F.col(name))


def category_catalog(cleaned: DataFrame) -> DataFrame:
    """Crops with production rows: row count, area count and year span."""
    return (
        cleaned.where(is_production())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("production_rows"),
            F.countDistinct("country_or_area").alias("areas"),
            F.min(_positive_year()).alias("first_year"),
            F.max(_positive_year()).alias("last_year"),
        )
    )


def area_catalog(cleaned: DataFrame) -> DataFrame:
    """Areas left after cleaning: rows, crops, production rows and year span."""
    return cleaned.groupBy("country_or_area").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("category").alias("crops"),
        F.count(F.when(F.col("element") == F.lit(PRODUCTION_ELEMENT), 1)).alias("production_rows"),
        F.min(_positive_year()).alias("first_year"),
        F.max(_positive_year()).alias("last_year"),
    )


def reporting_countries_by_category_year(cleaned: DataFrame) -> DataFrame:
    """Distinct areas with production rows per crop and year."""
    return cleaned.where(is_production()).groupBy("category", "year").agg(F.countDistinct("country_or_area").alias("areas"))


def element_unit_combinations(records: DataFrame) -> DataFrame:
    """Row counts of every stored (element code, element, unit) combination."""
    return records.groupBy("element_code", "element", "unit").agg(F.count(F.lit(1)).alias("rows"))


def _shared_forms(counts: DataFrame, value_col: str) -> DataFrame:
    """Keep values whose form is shared with another distinct value (small table)."""
    w = Window.partitionBy("form")
    return counts.withColumn("_values", F.count(F.lit(1)).over(w)).where(F.col("_values") >= 2).select(value_col, "form", "rows")


def category_spelling_variants(records: DataFrame) -> DataFrame:
    """Stored crop names that differ only in case or surrounding spaces."""
    counts = (
        records.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("form", F.lower(trim_spaces("category")))
    )
    return _shared_forms(counts, "category")


def area_spelling_variants(cleaned: DataFrame) -> DataFrame:
    """Cleaned area names that differ only in case or in white space the typed trim keeps."""
    counts = (
        cleaned.groupBy("country_or_area")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("form", F.lower(trim_whitespace("country_or_area")))
    )
    return _shared_forms(counts, "country_or_area")


# Words that name regions, continents or country groups in subtotal labels.
SUBTOTAL_WORDS = (
    "World", "Africa", "Americas", "America", "Asia", "Europe", "Oceania", "Caribbean",
    "Melanesia", "Micronesia", "Polynesia", "European Union", "Countries", "States",
    "Developing", "Developed", "Income", "Land Locked",
)


def unlisted_subtotal_detection(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Areas left after typed cleaning that look like subtotals.

    Two signals: rows flagged as aggregates (footnote ``A``) and names made of
    region or group words. An area is reported when most of its rows carry
    the aggregate flag or its name matches the vocabulary and some rows carry
    the flag. ``hidden_label`` marks listed labels that escape the list only
    through white space the typed trim keeps, such as a leading no-break
    space. The result gives the evidence so a reviewer can extend the list.
    """
    from cropwise.operators.cleaning import clean_typed

    cleaned = clean_typed(records, labels)
    words = "|".join(SUBTOTAL_WORDS)
    pattern = rf"(?i)\b({words})\b"
    per_area = cleaned.groupBy("country_or_area").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value_footnotes") == "A", 1)).alias("aggregate_rows"),
        F.countDistinct("category").alias("crops"),
    )
    hidden = labels_frame(labels, records.sparkSession).withColumn("_hidden", F.lit(True))
    per_area = per_area.join(hidden, trim_whitespace("country_or_area") == F.col("_label"), "left")
    flagged = (
        per_area.withColumn("aggregate_share", F.col("aggregate_rows") / F.col("rows"))
        .withColumn("name_match", F.col("country_or_area").rlike(pattern))
        .withColumn("hidden_label", F.coalesce("_hidden", F.lit(False)))
    )
    return flagged.where(
        (F.col("aggregate_share") >= 0.5) | (F.col("name_match") & (F.col("aggregate_rows") > 0))
    ).select("country_or_area", "rows", "aggregate_rows", "aggregate_share", "name_match", "hidden_label", "crops")


# Reference SQL (DuckDB dialect).

_TYPED = f"WITH typed AS ({TYPED_CLEAN_SQL})"
_CTRL = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

EXCLUSION_AUDIT_SQL = rf"""
SELECT l.label, l.label_group,
       (SELECT count(*) FROM crop_records r WHERE regexp_replace(r.country_or_area, {_CTRL}, '', 'g') = l.label) AS typed_rows_dropped,
       (SELECT count(*) FROM crop_records r WHERE trim(r.country_or_area, ' ') = l.label) AS untyped_rows_dropped
FROM exclusion_labels l"""

DUPLICATE_KEYS_SQL = f"""{_TYPED}
SELECT country_or_area, category, element, year, count(*) AS row_count, count(DISTINCT value) AS value_count,
       min(value) AS min_value, max(value) AS max_value
FROM typed GROUP BY country_or_area, category, element, year HAVING count(*) >= 2"""

REPEATED_ROWS_SQL = """
SELECT country_or_area, element_code, element, year, unit, value, value_footnotes, category, count(*) AS copies
FROM crop_records GROUP BY ALL HAVING count(*) >= 2"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM crop_records"
    for c in RECORD_COLUMNS
)

CATEGORY_CATALOG_SQL = f"""{_TYPED}
SELECT category, count(*) AS production_rows, count(DISTINCT country_or_area) AS areas,
       min(year) FILTER (WHERE year > 0) AS first_year, max(year) FILTER (WHERE year > 0) AS last_year
FROM typed WHERE element = 'Production Quantity' AND category IS NOT NULL GROUP BY category"""

AREA_CATALOG_SQL = f"""{_TYPED}
SELECT country_or_area, count(*) AS rows, count(DISTINCT category) AS crops,
       count(*) FILTER (WHERE element = 'Production Quantity') AS production_rows,
       min(year) FILTER (WHERE year > 0) AS first_year, max(year) FILTER (WHERE year > 0) AS last_year
FROM typed GROUP BY country_or_area"""

REPORTING_COUNTRIES_BY_CATEGORY_YEAR_SQL = f"""{_TYPED}
SELECT category, year, count(DISTINCT country_or_area) AS areas
FROM typed WHERE element = 'Production Quantity' AND category IS NOT NULL GROUP BY category, year"""

ELEMENT_UNIT_COMBINATIONS_SQL = """
SELECT element_code, element, unit, count(*) AS rows FROM crop_records GROUP BY element_code, element, unit"""

CATEGORY_SPELLING_VARIANTS_SQL = """
WITH c AS (SELECT category, lower(trim(category, ' ')) AS form, count(*) AS rows
           FROM crop_records WHERE category IS NOT NULL GROUP BY category)
SELECT category, form, rows FROM c WHERE form IN (SELECT form FROM c GROUP BY form HAVING count(*) >= 2)"""

AREA_SPELLING_VARIANTS_SQL = f"""{_TYPED},
c AS (SELECT country_or_area, lower(regexp_replace(country_or_area, '^{_WHITESPACE_SQL}+|{_WHITESPACE_SQL}+$', '', 'g')) AS form,
             count(*) AS rows
      FROM typed GROUP BY country_or_area)
SELECT country_or_area, form, rows FROM c WHERE form IN (SELECT form FROM c GROUP BY form HAVING count(*) >= 2)"""


# Hectograms per tonne: yield in Hg/Ha is production in tonnes * 10,000 / area in Ha.
HG_PER_TONNE = 10_000
# A stated yield within this share (or within 1 Hg/Ha) of the computed one is consistent.
YIELD_TOLERANCE = 0.01


def yield_consistency_check(cleaned: DataFrame, tolerance: float = YIELD_TOLERANCE) -> DataFrame:
    """Area, crop and year where the stated yield disagrees with production / area harvested.

    One conditional aggregation per (area, crop, year) collects the three
    elements. Keys where an element is restated with several values are left
    to ``duplicate_keys``; keys lacking an element or with no harvested area
    are skipped. Leave rows without year or value out before cleaning, which
    would fill them with 0. The gap is stated minus computed yield in Hg/Ha.
    """
    elements = {"production": PRODUCTION_ELEMENT, "area_harvested": "Area Harvested", "stated_yield": "Yield"}
    aggs = []
    for name, element in elements.items():
        v = F.when(F.col("element") == F.lit(element), F.col("value"))
        aggs += [F.min(v).alias(name), F.max(v).alias(f"_{name}_max")]
    per_key = cleaned.where(F.col("category").isNotNull()).groupBy("country_or_area", "category", "year").agg(*aggs)
    single = F.lit(True)
    for name in elements:
        single = single & F.col(name).isNotNull() & (F.col(name) == F.col(f"_{name}_max"))
    computed = F.try_divide(F.col("production").cast("double") * F.lit(float(HG_PER_TONNE)), F.col("area_harvested").cast("double"))
    checked = per_key.where(single & (F.col("area_harvested") > 0)).withColumn("computed_yield", computed)
    gap = F.col("stated_yield").cast("double") - F.col("computed_yield")
    limit = F.greatest(F.lit(1.0), F.abs(F.col("stated_yield").cast("double")) * F.lit(tolerance))
    return checked.withColumn("gap", gap).where(F.abs(F.col("gap")) > limit).select(
        "country_or_area", "category", "year", "production", "area_harvested", "stated_yield", "computed_yield", "gap"
    )


_KNOWN = "FROM (SELECT * FROM crop_records WHERE year IS NOT NULL AND value IS NOT NULL)"

YIELD_CONSISTENCY_CHECK_SQL = f"""{_TYPED.replace('FROM crop_records', _KNOWN)},
k AS (
  SELECT country_or_area, category, year,
         min(value) FILTER (WHERE element = 'Production Quantity') AS production,
         max(value) FILTER (WHERE element = 'Production Quantity') AS production_max,
         min(value) FILTER (WHERE element = 'Area Harvested') AS area_harvested,
         max(value) FILTER (WHERE element = 'Area Harvested') AS area_max,
         min(value) FILTER (WHERE element = 'Yield') AS stated_yield,
         max(value) FILTER (WHERE element = 'Yield') AS yield_max
  FROM typed WHERE category IS NOT NULL GROUP BY country_or_area, category, year),
c AS (
  SELECT *, CAST(production AS DOUBLE) * {float(HG_PER_TONNE)} / CAST(area_harvested AS DOUBLE) AS computed_yield
  FROM k
  WHERE production = production_max AND area_harvested = area_max AND stated_yield = yield_max AND area_harvested > 0)
SELECT country_or_area, category, year, production, area_harvested, stated_yield, computed_yield,
       CAST(stated_yield AS DOUBLE) - computed_yield AS gap
FROM c
WHERE abs(CAST(stated_yield AS DOUBLE) - computed_yield) > greatest(1.0, abs(CAST(stated_yield AS DOUBLE)) * {YIELD_TOLERANCE})"""


def subtotal_reconciliation(records: DataFrame, area_regions: DataFrame) -> DataFrame:
    """Each subtotal's stated production per crop and year, against the sum of the areas under it.

    Every area has one figure per crop and year, the greatest if its rows
    disagree. ``area_regions`` (region, area) says which areas a subtotal covers.
    """
    known = "country_or_area IS NOT NULL AND category IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL"
    rows = records.where((F.col("element") == PRODUCTION_ELEMENT) & F.expr(known))
    figures = rows.groupBy(trim_control("country_or_area").alias("area"), "category", "year").agg(F.max("value").alias("figure"))
    members = area_regions.select("region", "area").distinct()
    sums = figures.join(members, "area").groupBy("region", "category", "year").agg(F.count("*").alias("areas"), F.sum("figure").alias("areas_total"))
    stated = figures.withColumnRenamed("area", "region").join(members.select("region").distinct(), "region", "left_semi")
    both = stated.join(sums, ["region", "category", "year"], "left")
    return both.select(
        "region", "category", "year", F.col("figure").alias("subtotal_value"), F.coalesce("areas", F.lit(0)).cast("bigint").alias("areas"),
        "areas_total", (F.col("figure") - F.col("areas_total")).alias("gap"),
    )


SUBTOTAL_RECONCILIATION_SQL = r"""
WITH f AS (
  SELECT regexp_replace(country_or_area, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS area, category, year, max(value) AS figure
  FROM crop_records
  WHERE element = 'Production Quantity' AND country_or_area IS NOT NULL AND category IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
  GROUP BY 1, 2, 3),
s AS (SELECT region, category, year, count(*) AS areas, sum(figure) AS total
      FROM f JOIN (SELECT DISTINCT region, area FROM area_regions) USING (area) GROUP BY 1, 2, 3)
SELECT f.area AS region, f.category, f.year, f.figure AS subtotal_value, coalesce(s.areas, 0) AS areas,
       CAST(s.total AS BIGINT) AS areas_total, CAST(f.figure - s.total AS BIGINT) AS gap
FROM f LEFT JOIN s ON s.region = f.area AND s.category = f.category AND s.year = f.year
WHERE f.area IN (SELECT region FROM area_regions)"""
