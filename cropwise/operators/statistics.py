"""Statistics for one crop and one year or one country.

The typed functions take rows cleaned by ``clean_typed`` and only look at
production rows; the untyped (``*_all_elements``) functions take rows cleaned
by ``clean_untyped`` and mix every element. Aggregates always return exactly
one row (null when nothing matches); rankings rank rows as they are, without
summing per area or year first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwise.operators.cleaning import TYPED_CLEAN_SQL, UNTYPED_CLEAN_SQL
from cropwise.schema import DEFAULT_CATEGORY, DEFAULT_COUNTRY, DEFAULT_YEAR
from cropwise.functions.ordering import asc_last, desc_last, typed_rank_order
from cropwise.operators.cleaning import is_production
from cropwise.operators.ranking import positions_within_groups
from cropwise.schema import RECORD_COLUMNS

TOP_K = 10

_INTEGER_TEXT = re.compile(r"-?[0-9]+")


def year_argument(year: int | str) -> int:
    """An integer year, or integer text; other text is refused before any work."""
    if isinstance(year, bool):
        raise ValueError(f"year must be an integer, got {year!r}")
    if isinstance(year, int):
        return year
    if isinstance(year, str) and _INTEGER_TEXT.fullmatch(year):
        return int(year)
    raise ValueError(f"year must be an integer, got {year!r}")


def truncated_mean(column: str) -> Column:
    """Mean of integers, truncated toward zero; exact beyond the range in which doubles hold every integer."""
    return F.expr(f"sum(cast({column} AS decimal(28, 0))) div nullif(count({column}), 0)")


def _with_position(top: DataFrame, order, columns) -> DataFrame:
    """Number an already limited result 1..k (a single small partition)."""
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *columns)


# Typed profile ---------------------------------------------------------------


def production_of_year(cleaned: DataFrame, category: str, year: int) -> DataFrame:
    return cleaned.where(is_production(category) & (F.col("year") == F.lit(year_argument(year))))


def production_of_country(cleaned: DataFrame, category: str, country: str) -> DataFrame:
    return cleaned.where(is_production(category) & (F.col("country_or_area") == F.lit(country)))


def total_production(cleaned: DataFrame, category: str, year: int) -> DataFrame:
    """Sum of production of one crop in one year; one row, null when nothing matches."""
    return production_of_year(cleaned, category, year).agg(F.sum("value").cast("bigint").alias("Total_Production"))


def production_stats(cleaned: DataFrame, category: str, country: str) -> DataFrame:
    """Least, greatest and mean production of one crop in one area; one row."""
    return production_of_country(cleaned, category, country).agg(
        F.min("value").cast("bigint").alias("Min_Production"),
        F.max("value").cast("bigint").alias("Max_Production"),
        F.avg("value").cast("double").alias("Average_Production"),
    )


def rank_producers(cleaned: DataFrame, category: str, year: int) -> DataFrame:
    """Every production row of the crop and year with its position, largest value first."""
    rows = production_of_year(cleaned, category, year).select(*RECORD_COLUMNS)
    ranked = positions_within_groups(rows, [], typed_rank_order(), position_type="int")
    return ranked.select("position", *RECORD_COLUMNS)


def rank_years(cleaned: DataFrame, category: str, country: str) -> DataFrame:
    """Every production row of the crop in one area with its position, largest value first."""
    rows = production_of_country(cleaned, category, country).select(*RECORD_COLUMNS)
    ranked = positions_within_groups(rows, [], typed_rank_order(), position_type="int")
    return ranked.select("position", *RECORD_COLUMNS)


def top_producers(cleaned: DataFrame, category: str, year: int, k: int = TOP_K) -> DataFrame:
    """The k largest production rows of the crop and year, numbered 1..k."""
    order = typed_rank_order()
    top = production_of_year(cleaned, category, year).orderBy(*order).limit(k)
    return _with_position(top, order, RECORD_COLUMNS)


def top_year(cleaned: DataFrame, category: str, country: str) -> DataFrame:
    """The production row with the largest value for the crop and area; no row if none."""
    return production_of_country(cleaned, category, country).orderBy(*typed_rank_order()).limit(1).select(*RECORD_COLUMNS)


# Untyped profile -------------------------------------------------------------

def untyped_rank_order():
    """Value descending, then Country, Year and Category ascending, nulls last."""
    return [desc_last("Value"), asc_last("Country"), asc_last("Year"), asc_last("Category")]


def rows_of_year(untyped: DataFrame, category: str, year: int | str) -> DataFrame:
    return untyped.where((F.col("Category") == F.lit(category)) & (F.col("Year") == F.lit(year_argument(year))))


def rows_of_country(untyped: DataFrame, category: str, country: str) -> DataFrame:
    return untyped.where((F.col("Category") == F.lit(category)) & (F.col("Country") == F.lit(country)))


def total_all_elements(untyped: DataFrame, category: str, year: int | str) -> DataFrame:
    """Sum of every value of the crop in the year, all elements added together."""
    return rows_of_year(untyped, category, year).agg(F.sum("Value").cast("bigint").alias("Total_Production"))


def stats_all_elements(untyped: DataFrame, category: str, country: str) -> DataFrame:
    """Least, greatest and truncated mean of every value of the crop in one area."""
    return rows_of_country(untyped, category, country).agg(
        F.min("Value").cast("bigint").alias("Min_Production"),
        F.max("Value").cast("bigint").alias("Max_Production"),
        truncated_mean("Value").alias("Average_Production"),
    )


def top_producers_all_elements(untyped: DataFrame, category: str, year: int | str, k: int = TOP_K) -> DataFrame:
    """The k largest values of the crop in the year over every element, numbered 1..k."""
    order = untyped_rank_order()
    top = rows_of_year(untyped, category, year).orderBy(*order).limit(k)
    return _with_position(top, order, ("Country", "Year", "Value", "Category"))


def top_year_all_elements(untyped: DataFrame, category: str, country: str) -> DataFrame:
    """The row with the largest value of the crop in one area over every element."""
    order = (desc_last("Value"), asc_last("Year"))
    return rows_of_country(untyped, category, country).orderBy(*order).limit(1).select("Country", "Year", "Value", "Category")


# Reference SQL (DuckDB dialect) for the example arguments.


_TYPED = f"WITH typed AS ({TYPED_CLEAN_SQL}), prod AS (SELECT * FROM typed WHERE element = 'Production Quantity' AND category = '{DEFAULT_CATEGORY}')"
_UNTYPED = f"WITH untyped AS ({UNTYPED_CLEAN_SQL}), crop AS (SELECT * FROM untyped WHERE Category = '{DEFAULT_CATEGORY}')"
_TYPED_ORDER = "value DESC NULLS LAST, country_or_area ASC NULLS LAST, year ASC NULLS LAST, element_code ASC NULLS LAST, element ASC NULLS LAST, unit ASC NULLS LAST, value_footnotes ASC NULLS LAST"
_UNTYPED_ORDER = "Value DESC NULLS LAST, Country ASC NULLS LAST, Year ASC NULLS LAST, Category ASC NULLS LAST"
_EIGHT = "country_or_area, element_code, element, year, unit, value, value_footnotes, category"

TOTAL_PRODUCTION_SQL = f"""{_TYPED}
SELECT CAST(sum(value) AS BIGINT) AS Total_Production FROM prod WHERE year = {DEFAULT_YEAR}"""

PRODUCTION_STATS_SQL = f"""{_TYPED}
SELECT CAST(min(value) AS BIGINT) AS Min_Production, CAST(max(value) AS BIGINT) AS Max_Production,
       CAST(avg(value) AS DOUBLE) AS Average_Production
FROM prod WHERE country_or_area = '{DEFAULT_COUNTRY}'"""

RANK_PRODUCERS_SQL = f"""{_TYPED}
SELECT CAST(row_number() OVER (ORDER BY {_TYPED_ORDER}) AS INTEGER) AS position, {_EIGHT}
FROM prod WHERE year = {DEFAULT_YEAR}"""

RANK_YEARS_SQL = f"""{_TYPED}
SELECT CAST(row_number() OVER (ORDER BY {_TYPED_ORDER}) AS INTEGER) AS position, {_EIGHT}
FROM prod WHERE country_or_area = '{DEFAULT_COUNTRY}'"""

TOP_PRODUCERS_SQL = f"""SELECT * FROM ({RANK_PRODUCERS_SQL}) r WHERE position <= 10"""

TOP_YEAR_SQL = f"""SELECT {_EIGHT} FROM ({RANK_YEARS_SQL}) r WHERE position = 1"""

TOTAL_ALL_ELEMENTS_SQL = f"""{_UNTYPED}
SELECT CAST(sum(Value) AS BIGINT) AS Total_Production FROM crop WHERE Year = {DEFAULT_YEAR}"""

STATS_ALL_ELEMENTS_SQL = f"""{_UNTYPED}
SELECT CAST(min(Value) AS BIGINT) AS Min_Production, CAST(max(Value) AS BIGINT) AS Max_Production,
       CAST(trunc(avg(Value)) AS BIGINT) AS Average_Production
FROM crop WHERE Country = '{DEFAULT_COUNTRY}'"""

TOP_PRODUCERS_ALL_ELEMENTS_SQL = f"""{_UNTYPED}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_UNTYPED_ORDER}) AS INTEGER) AS position, Country, Year, Value, Category
  FROM crop WHERE Year = {DEFAULT_YEAR}
) r WHERE position <= 10"""

TOP_YEAR_ALL_ELEMENTS_SQL = f"""{_UNTYPED}
SELECT Country, Year, Value, Category FROM (
  SELECT *, row_number() OVER (ORDER BY Value DESC NULLS LAST, Year ASC NULLS LAST) AS rn
  FROM crop WHERE Country = '{DEFAULT_COUNTRY}'
) r WHERE rn = 1"""
