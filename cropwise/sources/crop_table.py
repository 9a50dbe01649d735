"""The cleaned crop table divided by crop, so that a query on one crop reads only its files.

Folders are named after a hash of the crop's name, since names may be missing,
very long or full of characters that paths cannot hold. The name itself stays a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cropwise.schema import RECORD_COLUMNS, RECORD_SCHEMA
from cropwise.sources.sinks import write_table_once

CROP_KEY = "crop_key"


def _key(category: Column) -> Column:
    return F.xxhash64(category)


def store_by_crop(cleaned: DataFrame, path: str) -> bool:
    """Write typed cleaned rows to ``path``, unless a complete table is there; returns whether it wrote them.

    Small crops get one file each. Spark splits the rows of large ones over several tasks and files.
    """
    rows = cleaned.select(*RECORD_COLUMNS, _key(F.col("category")).alias(CROP_KEY))
    return write_table_once(rows.hint("rebalance", F.col(CROP_KEY)), path, partition_by=[CROP_KEY])


def read_by_crop(spark: SparkSession, path: str, category: str | None = None) -> DataFrame:
    """The rows of one crop, or of all crops without ``category``."""
    rows = spark.read.schema(StructType([*RECORD_SCHEMA.fields, StructField(CROP_KEY, LongType())])).parquet(path)
    if category is not None:
        rows = rows.where((F.col(CROP_KEY) == _key(F.lit(category))) & (F.col("category") == category))
    return rows.select(*RECORD_COLUMNS)
