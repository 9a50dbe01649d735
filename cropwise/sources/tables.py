"""Reading the stored tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwise.schema import RECORD_COLUMNS, RECORD_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform_records(df: DataFrame) -> DataFrame:
    """Bind the first eight columns by position to the record names and types."""
    renamed = df.select(df.columns[: len(RECORD_COLUMNS)]).toDF(*RECORD_COLUMNS)
    return renamed.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


def read_crop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crop table under the fixed eight-column schema."""
    return conform_records(read_table(spark, tables_dir, "crop_records"))


def read_exclusion_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exclusion_labels")


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests")


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crop_csv_lines")
