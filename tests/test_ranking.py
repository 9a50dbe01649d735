"""Distributed positions: equal to a window ranking, whatever the layout."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cropwise.operators import ranking
from cropwise.operators.ranking import positions_within_groups


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot group holds most rows; a few groups have nulls in the key.
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        out.append((g, rnd.randint(1, 3), rnd.randint(-50, 50), f"r{i}"))
    return out


def _expected(df, group_cols, order):
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return sorted(map(tuple, df.withColumn("position", F.row_number().over(w)).collect()), key=repr)


@pytest.mark.parametrize("fallback", [False, True])
@pytest.mark.parametrize("parts", [1, 7])
def test_positions_match_window(spark, monkeypatch, fallback, parts):
    if fallback:
        monkeypatch.setattr(ranking, "MAX_BROADCAST_STARTS", 0)
    df = spark.createDataFrame(_rows(), "g string, h int, v int, id string").repartition(parts)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_last()]
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = positions_within_groups(df, ["g", "h"], order)
        assert sorted(map(tuple, got.collect()), key=repr) == _expected(df, ["g", "h"], order)
        single = positions_within_groups(df, [], order, position_type="int")
        assert sorted(map(tuple, single.collect()), key=repr) == _expected(df, [], order)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_hot_group_spans_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(5000)], "g string, v int")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = positions_within_groups(df, ["g"], [F.col("v").asc()])
        parts = got.select(F.spark_partition_id().alias("p")).distinct().count()
        assert parts > 1
        assert {r["v"] + 1 == r["position"] for r in got.collect()} == {True}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert positions_within_groups(df, ["g"], [F.col("v").asc()]).count() == 0
