"""Building blocks for operators that use built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_REGEX = r"[ \t\n\x0B\f\r]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_REGEX), "")


def with_values(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Catalyst may copy a plain ``withColumn`` expression into every lambda that
    uses it, and so compute it once per array element. A generator keeps it in
    a step of its own.
    """
    made = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline_outer(F.array(made)))
