"""Running production totals per crop and year over a stream of crop rows.

A stateful streaming aggregation (partial sums per task, then the state
store) keeps one running sum per crop and year. There is no watermark, so a
late row for an old year still updates that year. Each micro-batch writes
the complete table of totals as a new epoch; the newest epoch is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropwise.operators.cleaning import clean_typed, is_production
from cropwise.schema import RECORD_SCHEMA
from cropwise.streaming.epochs import limited_stream, read_latest, write_epoch

TOTALS_SCHEMA = "category string, year int, Total_Production bigint"


def records_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed crop-record files as a stream under the fixed eight-column schema."""
    return limited_stream(spark, RECORD_SCHEMA, files_per_batch).parquet(landing_path)


def production_totals_stream(records: DataFrame, labels) -> DataFrame:
    cleaned = clean_typed(records, labels)
    return (
        cleaned.where(is_production())
        .groupBy("category", "year")
        .agg(F.sum("value").cast("bigint").alias("Total_Production"))
    )


def start_production_totals(
    records: DataFrame, labels, output: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    totals = production_totals_stream(records, labels)
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_epoch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    return read_latest(spark, output, _parse_datatype_string(TOTALS_SCHEMA))
