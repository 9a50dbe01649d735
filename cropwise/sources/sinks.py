"""Sinks: TSV tables, write-once tables and single-file reports.

Paths may be on any Hadoop file system (local, HDFS, object stores). A result
is first written to a fresh staging folder beside its destination and then
renamed into place, so a destination either holds a complete result or
nothing, and a job stopped half way can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ReportExistsError(FileExistsError):
    """The destination already holds a result; it is never overwritten."""


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _staging(path: str) -> str:
    """A fresh sibling of ``path``; the leading underscore hides it from Spark's file listing."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/_staging-{name}-{uuid.uuid4().hex}"


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created."""
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def tsv_write(df: DataFrame, path: str, mode: str = "errorifexists", quoting: bool = True) -> None:
    """Write a table as tab-separated text with a header; an existing path is an error.

    Without ``quoting`` fields are written as they are, and must hold no tabs or line breaks.
    """
    writer = df.write.mode(mode).option("sep", "\t").option("header", "true")
    if not quoting:
        writer = writer.options(quote="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.csv(path)


def tsv_append(df: DataFrame, path: str, quoting: bool = True) -> None:
    """Add a table, possibly of another schema, to a TSV folder."""
    tsv_write(df, path, "append", quoting)


def write_table_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless a complete result is already there.

    Returns True when this call wrote the table. The data goes to a staging
    folder first and is then renamed. A table counts as complete once it holds
    the marker file _SUCCESS. A folder without one, as a rename that was stopped
    half way may leave on an object store, is an error and left for the user.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return False
    if path_exists(spark, path):
        raise ReportExistsError(f"{path} exists but is not a complete table")
    staging = _staging(path)
    df.write.format(fmt).mode("errorifexists").partitionBy(partition_by or []).save(staging)
    fs, dst = hadoop_fs(spark, path)
    _, src = hadoop_fs(spark, staging)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        _remove_own(spark, staging)
        if path_exists(spark, path):
            return False
        raise OSError(f"could not move {staging} to {path}")
    return True


def write_text_file(lines: DataFrame, path: str, line_col: str = "line", order: tuple[str, ...] = ()) -> None:
    """Write a small table of text lines as one file at ``path``.

    Refuses an existing ``path``. The lines are gathered into one task, so
    this is meant for reports and other outputs of bounded size.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise ReportExistsError(path)
    staging = _staging(path)
    one = lines.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(staging)
    fs, dst = hadoop_fs(spark, path)
    _, src = hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        _remove_own(spark, staging)
        raise OSError(f"expected one part file in {staging}, found {len(parts)}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    moved = fs.rename(parts[0], dst)
    _remove_own(spark, staging)
    if not moved:
        raise ReportExistsError(path)
