"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is the smallest node reachable.

    Each step re-hangs neighbours onto the smallest node seen so far, so long
    chains shrink in a logarithmic number of steps. Links are aggregated
    before they are shuffled, and no node's links are gathered in one row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step, before = 0, None
    while True:
        links = scratch.save(_small_star(_large_star(links)), f"links{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if step:
            scratch.drop(f"links{step - 1}")
        if now == before or not now[0]:
            break
        step, before = step + 1, now
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.union(links.select("b", "b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
