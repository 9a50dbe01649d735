"""Words and word windows of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8, so words are
found and hashed on the raw bytes, without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4_000_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes, 1)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``CHUNK_BYTES`` of text, so that the arrays built per slice stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """Where the words of several texts lie: ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]:first[t + 1]``."""

    def __init__(self, column: pa.Array) -> None:
        self.data, self.offsets = text_bytes(column)
        inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        cuts = self.offsets[:-1][self.offsets[:-1] < len(inside)]
        before[cuts] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        after[-1:] = False
        after[cuts[cuts > 0] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """The words of each text for which ``keep`` is true, joined by single spaces."""
        own = np.flatnonzero(keep)
        text = np.searchsorted(self.first, own, side="right") - 1
        change = np.zeros(len(self.data) + 1, np.int8)
        change[self.starts[own]] += 1
        change[self.ends[own]] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
        # The first byte after a word becomes its space, unless no kept word of the text follows.
        spaces = self.ends[own[:-1][text[1:] == text[:-1]]]
        inside[spaces] = True
        data = self.data.copy()
        data[spaces] = 32
        ends = np.concatenate(([0], np.cumsum(inside)))[self.offsets]
        return pa.LargeStringArray.from_buffers(len(self.offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data[inside])).cast(pa.string())

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
        values, out, i = _byte_values(lower), np.empty(len(self), np.uint64), 0
        while i < len(self):
            at = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, at + CHUNK_BYTES, side="right")))
            size = int(self.ends[j - 1] - at)
            room = max(CHUNK_BYTES, 1 << size.bit_length()) if size > CHUNK_BYTES else CHUNK_BYTES
            terms = values[self.data[at : at + size]]
            terms *= _powers(int(_BASE), room)[:size]
            edges = np.column_stack((self.starts[i:j], self.ends[i:j])).ravel() - at
            sums = np.add.reduceat(terms, edges[:-1])[::2]
            out[i:j] = sums * _powers(int(_INVERSE), room)[self.starts[i:j] - at]
            i = j
        return mix(out, 2)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words; windows may cross texts, which callers leave out."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, block, span = np.zeros(n, np.uint64), 0, words, 1
    factor = 1
    while done < size:
        if size & span:
            total += block[done : done + n] * np.uint64(factor)
            factor = factor * pow(int(_STEP), span, 2**64) % 2**64
            done += span
        if done < size:
            block = block[:-span] + block[span:] * np.uint64(pow(int(_STEP), span, 2**64))
            span *= 2
    return mix(total, 3)
