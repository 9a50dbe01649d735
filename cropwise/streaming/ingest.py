"""Streaming ingestion of export CSV files as they land.

Each landed file holds the lines of one export file (file_name, line_no,
line). Every micro-batch is parsed and checked like a batch load: bad lines
go to the quarantine table, parsed rows are cleaned by the typed rules and
appended to the records table. Both tables are folders of write-once epochs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cropwise.operators.cleaning import clean_typed
from cropwise.schema import LINES_SCHEMA
from cropwise.sources.export_csv import parse_export_lines, quarantine_export_lines
from cropwise.streaming.epochs import limited_stream, write_epoch

INGEST_COLUMNS = (
    "file_name", "line_no", "country_or_area", "element_code", "element", "year", "unit", "value", "value_footnotes", "category",
)


def export_lines_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed export-line files as a stream, oldest first, a few files per batch."""
    return limited_stream(spark, LINES_SCHEMA, files_per_batch).parquet(landing_path)


def start_csv_ingest(
    lines: DataFrame, labels, records_out: str, quarantine_out: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once the landed files are done."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(quarantine_export_lines(batch), quarantine_out, batch_id)
            cleaned = clean_typed(parse_export_lines(batch), labels).select(*INGEST_COLUMNS)
            write_epoch(cleaned, records_out, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, records_out: str) -> DataFrame:
    return spark.read.parquet(records_out).select(*INGEST_COLUMNS)
