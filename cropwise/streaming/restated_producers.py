"""The ten largest producers per crop and year, kept right while releases restate figures.

A restated figure gives up the places its rows held, and the next row in rank
order moves up, however far down it stood. The ten rows alone cannot tell which
one that is. So the production rows of the crop table are stored once, divided
by crop, and each arrival adds what it states to a log. An arrival touches only
the crops and years it states:

- Where none of the ten rows is restated, the new rows are ranked with the ten.
- Where one is, the rows of that crop and year are read again, as restated so far.
  The new rows and what is left of the ten give a value that the tenth place has
  at least, so only rows that reach it are compared with the log and ranked.

``state`` gets the folders table (the crop table's production rows), start (its
top ten), and one epoch per arrival below log and top. A batch replayed after a
stop finds what it has written and goes on from there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropwise.functions.text import trim_control
from cropwise.operators.cleaning import clean_typed, exclude_labels, production_rows
from cropwise.operators.grouped import TOP_K, top_producers_by_category_year
from cropwise.schema import FILL_DEFAULTS, PRODUCTION_ELEMENT, RECORD_COLUMNS
from cropwise.sources.crop_table import read_by_crop, store_by_crop
from cropwise.sources.export_csv import clean_export_records
from cropwise.sources.sinks import write_table_once
from cropwise.streaming.epochs import completed_epochs, epoch_path, read_epoch, write_epoch

GROUP = ["category", "year"]
FIGURE = ["area", "category", "year"]
# Parts of a crop and year whose highest values give a floor for its tenth place.
PARTS = 32


def _stated_figures(lines: DataFrame) -> DataFrame:
    """The last line for each production figure that the export lines state. Lines without area, crop or year are left out."""
    # A production row names its element in the line, so other lines need no parsing.
    likely = lines.where(F.col("line").contains(PRODUCTION_ELEMENT))
    rows = production_rows(clean_export_records(likely)).withColumn("area", trim_control("country_or_area"))
    return _last(rows.dropna(subset=FIGURE).select("area", "file_name", "line_no", *RECORD_COLUMNS))


def _last(stated: DataFrame) -> DataFrame:
    last = stated.groupBy(*FIGURE).agg(F.max(F.struct("file_name", "line_no", *RECORD_COLUMNS)).alias("row"))
    return last.select("area", "row.*")


def _floors(cleaned: DataFrame) -> DataFrame:
    """A value per crop and year that ten of its rows reach, or null if too few are found.

    The rows of a crop and year are dealt out to parts. The highest values of ten
    parts belong to ten rows, so the tenth place has at least the lowest of them.
    """
    dealt = cleaned.select(*GROUP, "value", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).alias("part"))
    highest = dealt.groupBy(*GROUP, "part").agg(F.max("value").alias("value"))
    return highest.groupBy(*GROUP).agg(F.get(F.sort_array(F.collect_list("value"), False), F.lit(TOP_K - 1)).alias("floor"))


def _reaching(rows: DataFrame, floors: DataFrame) -> DataFrame:
    """The rows, not cleaned yet, of the crops and years in ``floors`` that reach the floor there."""
    # One small row per crop and year: broadcast, it leaves the rows in the partitions of the scan.
    floors = F.broadcast(floors.select(F.col("category").alias("_category"), F.col("year").alias("_year"), "floor"))
    year, value = (F.coalesce(F.col(c), F.lit(FILL_DEFAULTS[c])) for c in ("year", "value"))
    reached = F.col("floor").isNull() | (value >= F.col("floor"))
    return rows.join(floors, (F.col("category") == F.col("_category")) & (year == F.col("_year")) & reached, "left_semi")


def _candidates(table: DataFrame, log: DataFrame, floors: DataFrame) -> DataFrame:
    """Rows of the stored table and of the log that reach the floors, whether or not they were restated later."""
    stored = table.select(*RECORD_COLUMNS, F.lit(False).alias("stated"))
    rows = stored.unionByName(log.select(*RECORD_COLUMNS, F.lit(True).alias("stated")))
    return _reaching(rows, floors).withColumn("area", trim_control("country_or_area"))


def _present(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """The candidates as they stand now: stored rows that were never restated, and the last stated ones."""
    last = _last(log.join(candidates, FIGURE, "left_semi"))
    stored = candidates.where(~F.col("stated")).join(last, FIGURE, "left_anti")
    return stored.select(*RECORD_COLUMNS).unionByName(last.select(*RECORD_COLUMNS))


def start_restated_producers(
    lines: DataFrame, records: DataFrame, labels, state: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query over export lines. Whole files arrive in the order of their names; ``records`` is the table before them."""
    spark = records.sparkSession
    store_by_crop(production_rows(records), f"{state}/table")
    table = read_by_crop(spark, f"{state}/table")
    leading = _reaching(table, _floors(clean_typed(table, labels)))
    write_table_once(top_producers_by_category_year(clean_typed(leading, labels)), f"{state}/start")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log, top = f"{state}/log", f"{state}/top"
        if batch_id in completed_epochs(spark, top):
            return
        write_epoch(_stated_figures(batch), log, batch_id)
        stated = read_epoch(spark, log, batch_id)
        before = _newest(spark, state, batch_id)
        touched = stated.select(*GROUP).distinct()
        # Missing years are year 0 in the top ten, and missing areas are "blank": both are read again if a figure states either.
        places = before.withColumnRenamed("country_or_area", "area")
        restated = stated.select(*FIGURE).join(places, FIGURE, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        reread = restated.select(*GROUP).distinct()
        kept = places.join(touched, GROUP, "left_semi").join(restated, FIGURE, "left_anti").withColumnRenamed("area", "country_or_area")

        def known(how: str) -> DataFrame:
            """What is left of the ten, and the new rows, of the crops and years to be read again (left_semi) or the others (left_anti)."""
            added = stated.join(reread, GROUP, how).select(*RECORD_COLUMNS)
            return kept.join(reread, GROUP, how).drop("position").unionByName(clean_typed(added, labels))

        # The ten were ranked under the labels of their time; a row that is a subtotal by now gives no floor.
        countries = exclude_labels(known("left_semi"), "country_or_area", labels)
        tenth = top_producers_by_category_year(countries).where(F.col("position") == TOP_K)
        floors = reread.join(tenth.select(*GROUP, F.col("value").alias("floor")), GROUP, "left").persist(StorageLevel.MEMORY_AND_DISK)
        so_far = spark.read.parquet(*[epoch_path(log, e) for e in completed_epochs(spark, log) if e <= batch_id])
        candidates = _candidates(read_by_crop(spark, f"{state}/table"), so_far, floors).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            candidates.count()  # Spark then knows how few they are, and joins the log with them where it is read.
            again = clean_typed(_present(candidates, so_far), labels)
            renewed = top_producers_by_category_year(known("left_anti").unionByName(again))
            write_epoch(before.join(touched, GROUP, "left_anti").unionByName(renewed), top, batch_id)
        finally:
            for rows in (candidates, floors, restated):
                rows.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _newest(spark: SparkSession, state: str, below: int) -> DataFrame:
    older = [e for e in completed_epochs(spark, f"{state}/top") if e < below]
    return read_epoch(spark, f"{state}/top", older[-1]) if older else spark.read.parquet(f"{state}/start")


def read_restated_producers(spark: SparkSession, state: str) -> DataFrame:
    """The top ten after the newest arrival."""
    return _newest(spark, state, 1 << 62)
