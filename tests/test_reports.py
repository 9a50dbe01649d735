"""Report lines, report files and the refusal to overwrite."""

import os

import pytest
from pyspark.sql import functions as F
from cropwise.sources.report_files import write_report_files
from tests.fixtures import records


def _lines(df):
    return [(r["section_no"], r["line_no"], r["line"]) for r in df.orderBy("section_no", "line_no").collect()]


# Made-up queue rows: retries, a bad profile, a bad year and a reused path.
REQUESTS = [
    (1, "2025-01-01 10:00:00", "2025-01-01 10:00:01", "typed", "figs", "2001", "Eastvale", "r/1.tsv"),
    (1, "2025-01-01 10:00:00", "2025-01-01 10:00:01", "typed", "figs", "2001", "Eastvale", "r/1.tsv"),
    (2, "2025-01-02 10:00:00", "2025-01-02 10:00:01", "TYPED", "figs", "2001", "Eastvale", "r/2.tsv"),
    (3, "2025-01-03 10:00:00", "2025-01-03 10:00:01", "all_elements", "figs", "20x1", "Eastvale", "r/3.tsv"),
    (4, "2025-01-04 10:00:00", "2025-01-04 10:00:01", "all_elements", "figs", "1999", "Southmark", "r/1.tsv"),
    (5, "2024-12-31 10:00:00", "2025-01-05 10:00:01", "year", None, "2001", None, "r/5.tsv"),
    (6, "2025-01-06 10:00:00", "2025-01-06 10:00:01", "all_elements", "figs", "1999", "Southmark", "r/6.tsv"),
    (7, "2025-01-07 10:00:00", "2025-01-07 10:00:01", "typed", None, "2001", None, "r/7.tsv"),
]


@pytest.fixture()
def requests(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        REQUESTS,
        "request_id bigint, requested_at string, received_at string, profile string, category string, "
        "year_text string, country string, report_path string",
    )
    return df.withColumn("requested_at", F.to_timestamp("requested_at")).withColumn("received_at", F.to_timestamp("received_at"))


def test_report_texts_are_not_broadcast(spark, tmp_path):
    ids = spark.range(1, 3).withColumnRenamed("id", "request_id")
    lines = ids.select("request_id", F.lit(1).alias("section_no"), F.lit(0).alias("line_no"), F.lit("b").alias("line"))
    paths = ids.select("request_id", F.concat(F.lit(f"{tmp_path}/"), "request_id").alias("report_path"))
    for path in ("1", "2"):
        (tmp_path / path).write_text("old")
    written = write_report_files(lines, paths, F.col("request_id") == 2)
    assert "BroadcastHashJoin" not in written._jdf.queryExecution().executedPlan().toString()
    assert {r["request_id"]: r["status"] for r in written.collect()} == {1: "exists", 2: "replaced"}
    assert [(tmp_path / path).read_text() for path in ("1", "2")] == ["old", "b\n\n"]
