"""Writing many reports, each to its own path, from the tasks that hold them.

Spark joins the lines of each request to one text, and each task writes the
reports of its partition through a pyarrow file system (local, HDFS or S3). Nothing
passes through the driver. A report whose path already exists is skipped, so
a rerun after a stop writes only what is missing. A new report goes to a
temporary sibling first and is then moved into place. Reports that are known
to be out of date can be replaced in the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwise.session import ship_code

STATUS_SCHEMA = "request_id bigint, report_path string, status string"


def filesystem(path: str):
    """The pyarrow file system that holds ``path``, and the path inside it."""
    from pyarrow import fs as pafs

    uri = "s3://" + path[len("s3a://"):] if path.startswith("s3a://") else path
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def _write_one(path: str, report: str, replace: bool, folders: set[str]) -> str:
    """Write one report. ``folders`` holds the folders that are known to be there."""
    from pyarrow import fs as pafs

    fs, inner = filesystem(path)
    exists = lambda: fs.get_file_info(inner).type != pafs.FileType.NotFound
    if exists() and not replace:
        return "exists"
    parent = inner.rsplit("/", 1)[0]
    if parent and parent not in folders:
        fs.create_dir(parent, recursive=True)
        folders.add(parent)
    text = report.encode("utf-8")
    tmp = f"{inner}.tmp-{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp) as out:
        out.write(text)
    there = exists()
    if there and not replace:
        fs.delete_file(tmp)
        return "exists"
    try:
        fs.move(tmp, inner)
    except OSError:
        # Some stores do not move a file over another one; there the report is written in place.
        if not there:
            raise
        with fs.open_output_stream(inner) as out:
            out.write(text)
        fs.delete_file(tmp)
    return "replaced" if there else "written"


def _report_text() -> Column:
    """The lines of one report in order as one text, with an empty line after each section."""
    lines = F.array_sort(F.collect_list(F.struct("section_no", "line_no", "line")))
    # The last line of a section carries the line break of the empty line.
    ends = F.concat(F.slice(lines["section_no"], 2, F.size(lines)), F.array(F.lit(None).cast("int")))
    apart = F.zip_with(lines, ends, lambda x, following: F.when(x["section_no"] == following, x["line"]).otherwise(F.concat(x["line"], F.lit("\n"))))
    return F.concat(F.array_join(apart, "\n"), F.lit("\n"))


def _writer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folders: set[str] = set()
    for batch in batches:
        reports = zip(*(batch.column(name).to_pylist() for name in ("report_path", "text", "replace")), strict=True)
        statuses = [_write_one(path, text, replace, folders) for path, text, replace in reports]
        yield pa.record_batch([batch.column("request_id"), batch.column("report_path"), pa.array(statuses, pa.string())], ["request_id", "report_path", "status"])


def write_report_files(lines: DataFrame, paths: DataFrame, replace: bool | Column = False) -> DataFrame:
    """Write each request's report lines to its report_path; returns one status row per request.

    ``lines`` has request_id, section_no, line_no, line; ``paths`` has
    request_id and report_path. Files that exist already stay, unless ``replace``
    is set, for all reports or as a condition on the rows of ``paths``. The result is lazy: run an action on it.
    """
    ship_code(lines.sparkSession)
    texts = lines.groupBy("request_id").agg(_report_text().alias("text"))
    where = paths.select("request_id", "report_path", (replace if isinstance(replace, Column) else F.lit(replace)).alias("replace"))
    # The paths go to the texts: broadcast, all texts would pass through the driver, and few tasks would write the files.
    reports = texts.join(where.hint("shuffle_hash"), "request_id")
    return reports.select("request_id", "report_path", "text", "replace").mapInArrow(_writer, STATUS_SCHEMA)


def map_paths(paths: DataFrame, source_prefix: str, target_prefix: str) -> DataFrame:
    """Replace a path prefix, e.g. to write a queue's object-store paths to another store."""
    p = F.col("report_path")
    mapped = F.when(p.startswith(source_prefix), F.concat(F.lit(target_prefix), F.substring(p, len(source_prefix) + 1, 1 << 20))).otherwise(p)
    return paths.withColumn("report_path", mapped)
