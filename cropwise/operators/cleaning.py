"""Loading rules of the two profiles and the subtotal exclusion.

Typed profile: fill nulls, trim control characters from area names, drop
subtotal labels. Untyped profile: keep area, year, value and crop, trim
spaces only, drop subtotal labels, fill nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwise.functions.text import trim_control, trim_spaces
from cropwise.schema import DEFAULT_EXCLUSION_LABELS, FILL_DEFAULTS, PRODUCTION_ELEMENT

Labels = DataFrame | Iterable[str] | None


def labels_frame(labels: Labels, spark: SparkSession) -> DataFrame:
    """The distinct labels as one column ``_label``; None stands for the built-in list."""
    if isinstance(labels, DataFrame):
        return labels.select(F.col("label").alias("_label")).where(F.col("_label").isNotNull()).distinct()
    values = DEFAULT_EXCLUSION_LABELS if labels is None else labels
    return spark.createDataFrame([(v,) for v in sorted(set(values))], "_label string")


def exclude_labels(df: DataFrame, column: str, labels: Labels = None) -> DataFrame:
    """Drop rows whose ``column`` equals a label exactly; rows with a null value are kept.

    The anti join works on streams too. Spark broadcasts the labels if they are small.
    """
    return df.join(labels_frame(labels, df.sparkSession), F.col(column) == F.col("_label"), "left_anti")


def exclude_regions(records: DataFrame, labels: Labels = None) -> DataFrame:
    """Drop rows whose stored area (no trimming) is a label; null areas stay."""
    return exclude_labels(records, "country_or_area", labels)


def fill_defaults(records: DataFrame) -> DataFrame:
    """Replace nulls in area, element code, year, value and footnote."""
    return records.fillna(FILL_DEFAULTS)


def stored_in_year(records: DataFrame, year: int) -> DataFrame:
    """Rows that have ``year`` after cleaning. The stored column is compared, so the scan can skip the others."""
    return records.where(F.col("year") == year) if year != FILL_DEFAULTS["year"] else records


def clean_typed(records: DataFrame, labels: Labels = None) -> DataFrame:
    """The typed loader: fill nulls, trim control characters from areas, drop subtotals."""
    filled = fill_defaults(records)
    trimmed = filled.withColumn("country_or_area", trim_control("country_or_area"))
    return exclude_labels(trimmed, "country_or_area", labels)


def project_untyped(records: DataFrame) -> DataFrame:
    """Keep area, year, value and crop as Country, Year, Value, Category."""
    return records.select(
        F.col("country_or_area").alias("Country"),
        F.col("year").alias("Year"),
        F.col("value").alias("Value"),
        F.col("category").alias("Category"),
    )


def clean_untyped(records: DataFrame, labels: Labels = None) -> DataFrame:
    """The untyped loader: four columns, spaces trimmed from Country, subtotals dropped."""
    projected = project_untyped(records)
    trimmed = projected.withColumn("Country", trim_spaces("Country"))
    return exclude_labels(trimmed, "Country", labels)


def is_production(category: str | None = None) -> Column:
    """Typed production rows, optionally of one category (a null category matches nothing)."""
    cond = F.col("element") == F.lit(PRODUCTION_ELEMENT)
    if category is None:
        return cond & F.col("category").isNotNull()
    return cond & (F.col("category") == F.lit(category))


def production_rows(cleaned: DataFrame, category: str | None = None) -> DataFrame:
    return cleaned.where(is_production(category))


# Reference SQL (DuckDB dialect) over tables registered under their own names.

# The typed loader: nulls filled, characters up to U+0020 trimmed, labels dropped.
TYPED_CLEAN_SQL = r"""
SELECT * FROM (
  SELECT regexp_replace(coalesce(country_or_area, 'blank'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country_or_area,
         coalesce(element_code, 0) AS element_code, element, coalesce(year, 0) AS year, unit,
         coalesce(value, 0) AS value, coalesce(value_footnotes, 'blank') AS value_footnotes, category
  FROM crop_records
) t
WHERE country_or_area NOT IN (SELECT label FROM exclusion_labels)
"""

# The untyped loader: four columns, spaces trimmed from Country, labels dropped, nulls kept.
UNTYPED_CLEAN_SQL = r"""
SELECT * FROM (
  SELECT trim(country_or_area, ' ') AS Country, year AS Year, value AS Value, category AS Category
  FROM crop_records
) t
WHERE Country IS NULL OR Country NOT IN (SELECT label FROM exclusion_labels)
"""

# Rows whose stored area is not a label; null areas stay.
EXCLUDE_REGIONS_SQL = r"""
SELECT * FROM crop_records
WHERE country_or_area IS NULL OR country_or_area NOT IN (SELECT label FROM exclusion_labels)
"""
