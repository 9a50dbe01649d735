"""Running top ten production rows per crop and year over a stream of crop rows.

Streaming queries cannot rank rows with window functions, so the state is
kept as a table: after each micro-batch the previous top ten of every group
and the batch's rows are ranked together (a partial group limit runs before
the shuffle), and the new top ten is written as the next epoch. The state is
at most ten rows per group, and late rows can displace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from cropwise.operators.cleaning import clean_typed, is_production
from cropwise.operators.grouped import top_producers_by_category_year
from cropwise.streaming.epochs import completed_epochs, latest_before, read_latest, write_epoch

TOP_COLUMNS = ("category", "year", "country_or_area", "element_code", "element", "unit", "value", "value_footnotes")
TOP_SCHEMA = (
    "category string, year int, position int, country_or_area string, element_code int, element string, "
    "unit string, value bigint, value_footnotes string"
)


def production_rows_stream(records: DataFrame, labels) -> DataFrame:
    return clean_typed(records, labels).where(is_production()).select(*TOP_COLUMNS)


def start_top_producers(
    records: DataFrame, labels, state: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    rows = production_rows_stream(records, labels)
    schema = _parse_datatype_string(TOP_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in completed_epochs(spark, state):
            return
        previous = latest_before(spark, state, batch_id, schema).select(*TOP_COLUMNS)
        combined = previous.unionByName(batch.select(*TOP_COLUMNS))
        write_epoch(top_producers_by_category_year(combined), state, batch_id)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_top_producers(spark: SparkSession, state: str) -> DataFrame:
    return read_latest(spark, state, _parse_datatype_string(TOP_SCHEMA))
