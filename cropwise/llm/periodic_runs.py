"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which every word equals the one a
period before it, of at least ``MIN_WORDS`` words and two periods, and as long
as it can be. Each word of a run occurs at least twice in it. Words that are
rarer than that within their segment, at first the whole text, therefore split
it. This is repeated until nothing changes, which leaves little of ordinary
prose. In the segments left over, words are compared with those a lag further on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.words import Words, mix, text_chunks
from cropwise.session import ship_code

MIN_WORDS = 12
#: Lags up to this one are compared at every word, longer ones first at four words in each period.
SHORT_LAGS = 8
#: Comparisons that are held in memory at a time.
PROBES = 2_000_000

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long, length:long, period:long>>, kept_text string"


def split_by_frequency(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that may lie in runs, and the segment of each.

    ``words`` are hashes of all words, ``text`` says which text each belongs to.
    """
    at, segment = np.arange(len(words)), text
    while True:
        code, distinct = pd.factorize(mix(words[at] + mix(segment.astype(np.uint64), 31)))
        left = np.bincount(code, minlength=len(distinct))[code] > 1
        at, segment = at[left], segment[left]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(new) - 1
        long = np.bincount(segment, minlength=1)[segment] >= MIN_WORDS
        at, segment = at[long], segment[long]
        if left.all() and long.all():
            return at, segment


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of (start, end, period) of all runs, by start and period; places count through all texts."""
    at, segment = split_by_frequency(words, text)
    if not len(at):
        return np.empty((0, 3), np.int64)
    starts = np.flatnonzero(np.concatenate(([True], np.diff(segment) > 0)))
    sizes = np.diff(np.append(starts, len(at)))
    words, segment = words[at], np.repeat(np.arange(len(starts)), sizes)
    found = _short_lags(words, segment)
    for number, lag, place, last in _candidates(words, starts, sizes):
        own, low, high = found[number], starts[number], starts[number] + sizes[number]
        while place <= last:
            # Inside a run whose period divides the lag, the same stretch would be found again.
            same = max((e - lag for s, e, p in own if s <= place < e - lag and lag % p == 0), default=0)
            if not same:
                back = _agreeing(words[low:place][::-1], words[low + lag : place + lag][::-1])
                same = place + _agreeing(words[place : high - lag], words[place + lag : high])
                if same - place + back >= lag:
                    own.append((place - back, same + lag, lag))
            place += ((same - place) // (lag // 4) + 1) * (lag // 4)
    runs = np.array(sorted(run for own in found.values() for run in own), np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 1] += at[runs[:, 0]] - runs[:, 0]
    runs[:, 0] = at[runs[:, 0]]
    return runs


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common from their start on."""
    done, step = 0, 64
    while done < len(a):
        same = a[done : done + step] == b[done : done + step]
        if not same.all():
            return done + int(np.argmin(same))
        done, step = done + step, step * 2
    return len(a)


def _short_lags(words: np.ndarray, segment: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs with periods up to ``SHORT_LAGS``, by segment."""
    found, seen = defaultdict(list), set()
    for lag in range(1, SHORT_LAGS + 1):
        same = np.zeros(len(words) + 1, np.int8)
        if len(words) > lag:
            same[1 : len(words) + 1 - lag] = (words[lag:] == words[:-lag]) & (segment[lag:] == segment[:-lag])
        edges = np.flatnonzero(np.diff(same, append=0))
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= max(lag, MIN_WORDS - lag)].tolist():
            run = (start, end + lag)
            if run not in seen:
                seen.add(run)
                found[int(segment[start])].append((*run, lag))
    return found


def _candidates(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(segment, lag, first place, last place) of stretches that may repeat after longer lags, with the lags of a segment in ascending order.

    A run agrees with itself for at least a period, and so at four places in a
    row that are a quarter of it apart. Only those places are compared, which
    keeps the work for a text nearly proportional to its length.
    """
    lags = np.maximum(sizes // 2 - SHORT_LAGS, 0)
    own = np.repeat(np.arange(len(sizes)), lags)
    lag = np.arange(len(own)) - np.repeat(np.cumsum(lags) - lags, lags) + SHORT_LAGS + 1
    step = lag // 4
    probes = -(-(sizes[own] - lag) // step)
    slices = np.cumsum(probes) // PROBES
    edges = np.flatnonzero(np.diff(slices, prepend=-1, append=-1)) if len(own) else np.empty(0, int)
    for i, j in zip(edges[:-1], edges[1:], strict=True):
        row = np.repeat(np.arange(i, j), probes[i:j])
        turn = np.arange(len(row)) - np.repeat(np.cumsum(probes[i:j]) - probes[i:j], probes[i:j])
        place = starts[own[row]] + turn * step[row]
        same = words[place] == words[place + lag[row]]
        four = np.zeros(len(row) + 1, bool)
        n = max(len(row) - 3, 0)
        four[:n] = same[:n] & same[1 : n + 1] & same[2 : n + 2] & same[3 : n + 3] & (row[:n] == row[3 : n + 3])
        # The places of a row that follow each other make one stretch.
        changes = np.diff(four, prepend=False)
        changes[1:-1] |= four[1:-1] & four[:-2] & (turn[1:] == 0)
        begin = np.flatnonzero(changes & four)
        end = np.flatnonzero(changes)
        end = end[np.searchsorted(end, begin, side="right")] - 1
        yield from zip(own[row[begin]].tolist(), lag[row[begin]].tolist(), place[begin].tolist(), place[end].tolist(), strict=True)


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        words = Words(batch.column("text"))
        text = np.repeat(np.arange(batch.num_rows), words.counts())
        runs = find_runs(words.hashes(), text)
        change = np.zeros(len(words) + 1, np.int32)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        owner = text[runs[:, 0]]
        values = [runs[:, 0] - words.first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
        listed = pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"])
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(words.counts()),
                "runs": pa.ListArray.from_arrays(pa.array(ends), listed),
                "kept_text": words.joined(np.cumsum(change)[:-1] == 0),
            }
        )


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, kept_text) for each row of ``docs`` (doc_id, text).

    ``runs`` lists start (word number from 0), length and period in words, by
    start and period. ``kept_text`` holds the words left when each run is cut
    down to its first period, joined by single spaces.

    A null or empty text has no words, no runs and an empty kept_text. Runs may
    overlap; a word goes if any of them drops it. Repeated rows each give a
    row. Other columns of ``docs`` are left out.
    """
    ship_code(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_collapse, RUN_SCHEMA)
