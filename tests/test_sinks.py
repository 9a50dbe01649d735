"""TSV tables and write-once tables."""

import pytest
from pyspark.errors import AnalysisException

from cropwise.sources.sinks import tsv_append, tsv_write, write_table_once


def test_tsv_write_refuses_existing_and_append_adds(spark, tmp_path):
    a = spark.createDataFrame([(1, "x")], "n int, s string").coalesce(1)
    b = spark.createDataFrame([(2.5,)], "avg double").coalesce(1)
    target = str(tmp_path / "report")
    tsv_write(a, target)
    with pytest.raises(AnalysisException):
        tsv_write(a, target)
    tsv_append(b, target)
    texts = sorted(p.read_text() for p in (tmp_path / "report").glob("part-*"))
    assert texts == sorted(["n\ts\n1\tx\n", "avg\n2.5\n"])


def test_write_table_once(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    target = str(tmp_path / "t")
    assert write_table_once(df, target) is True
    assert write_table_once(spark.createDataFrame([(9,)], "n int"), target) is False
    assert sorted(r.n for r in spark.read.parquet(target).collect()) == [1, 2]
    assert [p.name for p in tmp_path.iterdir()] == ["t"]
