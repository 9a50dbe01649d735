"""Intermediate tables kept in the shared checkpoint folder.

A step that several later steps read is written once as Parquet. The files
outlive lost executors, and later steps read only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropwise.session import scratch_path

#: Rows of several megabytes that are written, and read, at once. Parquet by itself looks at their size only after 100 of them.
LARGE_ROWS_AT_ONCE = 4


class Scratch:
    """Tables of one run. ``drop`` removes a table that nothing reads any more."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = scratch_path(spark, purpose)

    def save(self, df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
        """Write ``df`` and read it from there. With ``large_rows``, a task holds only a few of its rows in memory."""
        path = f"{self.root}/{name}"
        options = {"parquet.block.row.count.limit": LARGE_ROWS_AT_ONCE} if large_rows else {}
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def one_per_task(files: DataFrame) -> DataFrame:
    """Deal out a table of files so that each is read by a task of its own.

    The rows are small, and adaptive execution would merge them into one
    partition unless their number is given.
    """
    return files.repartition(max(1, files.count()))
