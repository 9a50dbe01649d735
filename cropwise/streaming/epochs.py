"""Epoch folders: one complete, write-once result folder per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cropwise.sources.sinks import hadoop_fs, path_exists, write_table_once

PREFIX = "epoch="


def limited_stream(spark: SparkSession, schema, files_per_batch: int | None = None) -> DataStreamReader:
    """A file stream reader; batches take all new files unless a limit is given."""
    reader = spark.readStream.schema(schema)
    return reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)


def epoch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{PREFIX}{batch_id:012d}"


def completed_epochs(spark: SparkSession, base: str) -> list[int]:
    """Batch ids with a complete folder under ``base``, ascending."""
    if not path_exists(spark, base):
        return []
    fs, p = hadoop_fs(spark, base)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            out.append(int(name[len(PREFIX):]))
    return sorted(out)


def read_epoch(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(epoch_path(base, batch_id))


def latest_before(spark: SparkSession, base: str, batch_id: int, schema: StructType) -> DataFrame:
    """The newest complete epoch older than ``batch_id``, or an empty table."""
    older = [e for e in completed_epochs(spark, base) if e < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return read_epoch(spark, base, older[-1])


def read_latest(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    done = completed_epochs(spark, base)
    if not done:
        return spark.createDataFrame([], schema)
    return read_epoch(spark, base, done[-1])


def write_epoch(df: DataFrame, base: str, batch_id: int) -> bool:
    return write_table_once(df, epoch_path(base, batch_id))
