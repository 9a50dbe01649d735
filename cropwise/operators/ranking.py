"""Positions of rows within groups, spread over many tasks.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends a whole group
to one task, so a crop holding a third of all rows would be ranked by a single
task. Here the rows are range-partitioned on (group, order) instead. Range
bounds are sampled, so a large group is split across as many partitions as its
size needs. The sorted layout is checkpointed to the shared checkpoint folder,
which fixes partition contents and row order, cuts the lineage and lets every
later pass read the same rows.

Each row then gets its partition id and its index inside the partition. A small
aggregate gives, per (partition, group), the first index and the row count. A
running sum over partitions gives the rows of the group in earlier partitions
(the carry). That table has at most one row per group plus one per partition.
Position = index - first index + 1 + carry.

If the table is small enough it is broadcast to the numbered rows, so nothing
big moves. If it is too large, the driver keeps only the carry of each
partition's first group (one number per partition), and a narrow
``mapInPandas`` pass numbers the rows of every partition in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cropwise.session import checkpoint_dir, ship_code

PART = "_cw_part"
INDEX = "_cw_index"
START = "_cw_start"
COUNT = "_cw_count"
CARRY = "_cw_carry"

# Largest (partition, group) table that is broadcast to the numbered rows.
MAX_BROADCAST_STARTS = 2_000_000


def _group_change(pdf: pd.DataFrame, group_cols: Sequence[str], previous: tuple | None) -> np.ndarray:
    """True where a row starts a new group; the first row is compared with ``previous``."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    for c in group_cols:
        s = pdf[c]
        prev = s.shift(1)
        same = (s == prev) | (s.isna() & prev.isna())
        change |= ~same.to_numpy(dtype=bool)
    if n:
        first = _row_key(pdf, 0, group_cols)
        change[0] = previous is not None and first != previous
    return change


def _row_key(pdf: pd.DataFrame, i: int, group_cols: Sequence[str]) -> tuple:
    out = []
    for c in group_cols:
        v = pdf[c].iloc[i]
        out.append(None if pd.isna(v) else v)
    return tuple(out)


def _numbering(group_cols: Sequence[str], carries: dict[int, int], position_col: str, out_cols: Sequence[str]):
    """Number the sorted rows of one partition, batch by batch, continuing across batches."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous: tuple | None = None
        running = 0
        started = False
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if not started:
                running = carries.get(int(pdf[PART].iloc[0]), 0)
                started = True
                change = _group_change(pdf, group_cols, None)
            else:
                change = _group_change(pdf, group_cols, previous)
            idx = np.arange(n, dtype=np.int64)
            seg_start = np.maximum.accumulate(np.where(change, idx, -1))
            pos = np.where(seg_start < 0, running + idx + 1, idx - seg_start + 1)
            out = pdf[list(out_cols)].copy()
            out[position_col] = pos
            previous = _row_key(pdf, n - 1, group_cols)
            running = int(pos[-1])
            yield out

    return number


def positions_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    position_col: str = "position",
    position_type: str = "bigint",
) -> DataFrame:
    """Every row of ``df`` with its 1-based position inside its group in ``order``.

    With no group columns the whole input is one group. Rows equal in the
    group and order columns get consecutive positions in an arbitrary order,
    which is only exact when such rows are identical (as the rank orders of
    this package guarantee).
    """
    checkpoint_dir(df.sparkSession)
    keys = [*(F.col(c).asc_nulls_last() for c in group_cols), *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    fixed = ranged.checkpoint(eager=True)
    tagged = fixed.withColumn(PART, F.spark_partition_id().cast("bigint")).withColumn(
        INDEX, F.monotonically_increasing_id()
    )

    starts = tagged.groupBy(PART, *group_cols).agg(F.min(INDEX).alias(START), F.count(F.lit(1)).alias(COUNT))
    earlier = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn(CARRY, F.coalesce(F.sum(COUNT).over(earlier), F.lit(0))).drop(COUNT)
    starts = starts.checkpoint(eager=True)

    if starts.limit(MAX_BROADCAST_STARTS + 1).count() <= MAX_BROADCAST_STARTS:
        renamed = {c: f"_cw_g{i}" for i, c in enumerate(group_cols)}
        small = starts.select(
            F.col(PART).alias("_cw_spart"), *(F.col(c).alias(a) for c, a in renamed.items()), START, CARRY
        )
        cond = [F.col(PART) == F.col("_cw_spart"), *(F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items())]
        joined = tagged.join(F.broadcast(small), cond, "inner")
        position = (F.col(INDEX) - F.col(START) + 1 + F.col(CARRY)).cast(position_type)
        return joined.select(*df.columns, position.alias(position_col))

    ship_code(df.sparkSession)
    firsts = starts.groupBy(PART).agg(F.min_by(CARRY, START).alias(CARRY)).collect()
    carries = {int(r[PART]): int(r[CARRY]) for r in firsts}
    out_cols = list(df.columns)
    out_schema = StructType([*df.schema.fields, StructField(position_col, LongType(), False)])
    numbered = tagged.mapInPandas(_numbering(group_cols, carries, position_col, out_cols), out_schema)
    return numbered.withColumn(position_col, F.col(position_col).cast(position_type))
