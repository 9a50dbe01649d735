"""Answering report requests as they arrive on a queue.

Requests stream in; crop rows are a fixed table cleaned once per profile. Each
micro-batch appends its new requests to a log. Of the requests that name the
same report path only the earliest by requested_at is served, so a late one can
take the path of a request that is answered already. A batch therefore decides
its own requests and the logged ones with the same paths, before and after its
arrival. It answers those newly accepted, and retracts those no longer so. All
other requests stay as they were decided.

The answer is every served line whose request was not retracted, which equals
the batch job on the same requests. The report of a request that takes over a
path replaces the file there. No other existing file is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropwise.plans.batch import accepted_requests, lines_of_accepted, report_request_rejections
from cropwise.sources.report_files import write_report_files
from cropwise.sources.sinks import path_exists
from cropwise.streaming.epochs import completed_epochs, epoch_path, limited_stream, read_epoch, write_epoch

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, received_at timestamp, profile string, category string, "
    "year_text string, country string, report_path string"
)


def requests_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    return limited_stream(spark, REQUEST_SCHEMA, files_per_batch).parquet(landing_path)


def _union_epochs(spark: SparkSession, base: str, below: int, schema: str) -> DataFrame:
    done = [e for e in completed_epochs(spark, base) if e < below]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*(epoch_path(base, e) for e in done)).select(*[f.split()[0] for f in schema.split(", ")])


def start_report_requests(
    requests: DataFrame,
    records: DataFrame,
    labels,
    output: str,
    checkpoint_location: str,
    write_files: bool = True,
    path_map=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the request server. ``output`` gets log/, accepted/, lines/, retracted/, rejections/ and files/ epochs."""
    log_dir, accepted_dir, lines_dir, retracted_dir = f"{output}/log", f"{output}/accepted", f"{output}/lines", f"{output}/retracted"
    rejections_dir, files_dir = f"{output}/rejections", f"{output}/files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, epoch_path(files_dir if write_files else rejections_dir, batch_id)):
            return
        seen = _union_epochs(spark, log_dir, batch_id, REQUEST_SCHEMA)
        fresh = batch.dropDuplicates(["request_id"]).join(seen.select("request_id"), "request_id", "left_anti")
        write_epoch(fresh, log_dir, batch_id)
        fresh = read_epoch(spark, log_dir, batch_id)
        rivals = seen.join(fresh.select("report_path").distinct(), "report_path", "left_semi")
        together = rivals.unionByName(fresh)
        before, after = accepted_requests(rivals), accepted_requests(together)
        write_epoch(before.join(after, "request_id", "left_anti").select("request_id", "report_path"), retracted_dir, batch_id)
        displaced = read_epoch(spark, retracted_dir, batch_id)
        write_epoch(after.join(before, "request_id", "left_anti"), accepted_dir, batch_id)
        new = read_epoch(spark, accepted_dir, batch_id)
        write_epoch(lines_of_accepted(new, records, labels), lines_dir, batch_id)
        decided = fresh.select("request_id").union(displaced.select("request_id"))
        write_epoch(report_request_rejections(together).join(decided, "request_id", "left_semi"), rejections_dir, batch_id)
        if write_files:
            lines = read_epoch(spark, lines_dir, batch_id)
            taken = displaced.select("report_path", F.lit(True).alias("taken")).distinct()
            paths = new.join(taken, "report_path", "left").select("request_id", "report_path", F.coalesce("taken", F.lit(False)).alias("taken"))
            write_epoch(write_report_files(lines, path_map(paths) if path_map else paths, F.col("taken")), files_dir, batch_id)

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Current report lines: every served line whose request was not retracted."""
    lines = _union_epochs(spark, f"{output}/lines", 1 << 62, "request_id bigint, section_no int, line_no int, line string")
    retracted = _union_epochs(spark, f"{output}/retracted", 1 << 62, "request_id bigint")
    return lines.join(retracted, "request_id", "left_anti")


def read_rejections(spark: SparkSession, output: str) -> DataFrame:
    """(request_id, reason) of all refused requests. Once refused, a request stays so."""
    return _union_epochs(spark, f"{output}/rejections", 1 << 62, "request_id bigint, reason string")
