"""Area names that are not known, and the known names that were probably meant.

Names are not compared pair by pair. A known name is cut into one piece more
than edits are allowed, so at least one piece stands unchanged in any misspelling,
at most that many places away. Names that share such a piece are joined, and
only they are compared by edit distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.functions.text import trim_control

MAX_DISTANCE = 2


def known_names(area_regions: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct names of areas, subtotals and labels as ``known_name``."""
    names = area_regions.select(F.col("region").alias("known_name")).union(area_regions.select("area")).union(labels.select("label"))
    return names.where("known_name IS NOT NULL").distinct()


def near_names(names: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(name, known_name, distance) for every pair with at most ``max_distance`` edits.

    An edit inserts, deletes or replaces one Unicode code point. Both tables
    hold distinct names, in the columns ``name`` and ``known_name``.
    """
    pieces, k = max_distance + 1, max_distance
    start, end = f"piece * size div {pieces}", f"(piece + 1) * size div {pieces}"
    parts = known.select("known_name", F.char_length("known_name").alias("size"), F.explode(F.expr(f"sequence(0, {k})")).alias("piece"))
    parts = parts.select("known_name", "size", "piece", F.expr(f"substr(known_name, int({start}) + 1, int({end} - {start}))").alias("part"))
    own = names.select("name", F.char_length("name").alias("n"))
    own = own.select("name", "n", F.explode(F.expr(f"sequence(greatest(n - {k}, 0), n + {k})")).alias("size"))
    own = own.select("name", "n", "size", F.explode(F.expr(f"sequence(0, {k})")).alias("piece"))
    own = own.withColumns({"start": F.expr(f"int({start})"), "length": F.expr(f"int({end} - {start})")})
    own = own.select("name", "n", "size", "piece", "length", F.explode(F.expr(f"sequence(start - {k}, start + {k})")).alias("at"))
    own = own.where("at >= 0 AND at + length <= n").select("name", "size", "piece", F.expr("substr(name, at + 1, length)").alias("part")).distinct()
    pairs = own.join(parts, ["size", "piece", "part"]).select("name", "known_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known_name", max_distance)).where("distance >= 0")


def misspelt_area_names(records: DataFrame, area_regions: DataFrame, labels: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Trimmed area names that equal no known name, each with the nearest known names and its number of rows.

    Of equally near names each gives a row. Names without one that near, and
    missing areas, give none.
    """
    known = known_names(area_regions, labels)
    names = records.where("country_or_area IS NOT NULL").groupBy(trim_control("country_or_area").alias("name")).agg(F.count("*").alias("rows"))
    unknown = names.join(known, F.col("name") == F.col("known_name"), "left_anti")
    near = near_names(unknown.select("name"), known, max_distance)
    nearest = near.groupBy("name").agg(F.min("distance").alias("distance"))
    found = near.join(nearest, ["name", "distance"]).join(unknown, "name")
    return found.select(F.col("name").alias("country_or_area"), "known_name", "distance", "rows")
