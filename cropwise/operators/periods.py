"""Periods of level production in each area's history of a crop.

A series is divided into runs of consecutive figures so that the figures lie
close to the median of their run. Every further run has its price, a share of
the spread of the whole series. Dynamic programming finds the cheapest of all
divisions, for many series of the same length at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.operators.cleaning import Labels
from cropwise.operators.figures import reported_production
from cropwise.session import ship_code

SHORTEST = 5
#: A further period costs the deviation of the whole series divided by this.
PRICE_SHARE = 5
#: Series are divided together as long as their tables of all stretches have about this many cells.
TABLE_CELLS = 1_000_000


def _divide(values: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest division of several series of the same length, one in each row of ``values``.

    Returns where periods start, and for each figure the end and the level of a period that starts there.
    """
    m, n = values.shape
    series = np.arange(m)
    # Costs are multiplied by PRICE_SHARE, which makes them whole numbers. Very large ones need Python's integers.
    largest = max(abs(int(values.max())), abs(int(values.min())))
    values = values.astype(np.int64 if 2 * n * largest * (PRICE_SHARE + n) < 2**63 else object)
    deviation, middle = np.zeros((2, n, n + 1, m), values.dtype)
    for length in range(shortest if n >= 2 * shortest else n, n + 1):
        stretches = np.sort(np.lib.stride_tricks.sliding_window_view(values, length, axis=1), axis=2)
        half, first = length // 2, np.arange(n - length + 1)
        deviation[first, first + length] = (stretches[:, :, length - half :].sum(axis=2) - stretches[:, :, :half].sum(axis=2)).T
        middle[first, first + length] = stretches[:, :, (length - 1) // 2].T

    price = deviation[0, n]
    cost, periods, ends = np.zeros((n, m), values.dtype), np.ones((n, m), np.int64), np.full((n, m), n)
    for i in range(n - shortest if n >= 2 * shortest else 0, -1, -1):
        # The next period starts at one of these places, or there is none.
        after = np.arange(i + shortest, n - shortest + 1)
        costs = np.concatenate((PRICE_SHARE * deviation[i, after] + price + cost[after], PRICE_SHARE * deviation[i, n:]))
        counts = np.concatenate((periods[after] + 1, np.ones((1, m), np.int64)))
        cost[i] = costs.min(axis=0)
        counts = np.where(costs == cost[i], counts, n + 1)
        choice = counts.argmin(axis=0)
        periods[i], ends[i] = counts[choice, series], np.append(after, n)[choice]

    starts, at = np.zeros((m, n + 1), bool), np.zeros(m, np.int64)
    while (at < n).any():
        starts[series, at] = True
        at = np.append(ends, np.full((1, m), n), axis=0)[at, series]
    level = middle[np.arange(n)[:, None], ends, series]
    return starts[:, :n], ends.T, level.T


def level_periods(values: Iterable[int], shortest: int = SHORTEST) -> list[int]:
    """Where the periods of the cheapest division start.

    Of equally cheap divisions that with the fewest periods counts, then that
    whose second period starts first, then the third, and so on.
    """
    return np.flatnonzero(_divide(np.array([list(values)]), shortest)[0][0]).tolist()


def _periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The periods of all series. Those of the same length are divided together."""
    for batch in batches:
        years, values = batch.column("years"), batch.column("values")
        sizes, first = values.value_lengths().to_numpy(), values.offsets.to_numpy()[:-1]
        years, values = years.values.to_numpy(), values.values.to_numpy()
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            for part in np.array_split(alike, -(-len(alike) * int(size) ** 2 // TABLE_CELLS)):
                if not len(part):
                    continue
                places = first[part][:, None] + np.arange(size)
                starts, ends, level = _divide(values[places], SHORTEST)
                row, start = np.nonzero(starts)
                end, of_series = ends[row, start], pa.array(part[row])
                yield pa.record_batch(
                    [
                        batch.column("category").take(of_series),
                        batch.column("country_or_area").take(of_series),
                        pa.array(years[places[row, start]]),
                        pa.array(years[places[row, end - 1]]),
                        pa.array(end - start),
                        pa.array(level[row, start].astype(np.int64)),
                    ],
                    ["category", "country_or_area", "first_year", "last_year", "figures", "level"],
                )


def production_periods(records: DataFrame, labels: Labels = None) -> DataFrame:
    """One row per period: its first and last year, number of figures, and level, their lower median.

    Figures are those of ``reported_production``, without zeros that are marked as not reported.
    """
    ship_code(records.sparkSession)
    known = records.where(~((F.col("value") == 0) & F.col("value_footnotes").eqNullSafe("NR")))
    series = reported_production(known, labels).groupBy("category", "country_or_area")
    series = series.agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("series"))
    series = series.select("category", "country_or_area", F.col("series.year").alias("years"), F.col("series.value").alias("values"))
    return series.mapInArrow(
        _periods, "category string, country_or_area string, first_year int, last_year int, figures bigint, level bigint"
    )
