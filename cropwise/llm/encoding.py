"""Token ids of many texts at once, with each distinct piece of text encoded only once."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cropwise.llm.words import text_bytes

#: Memory for distinct pieces and their ids, per task.
REMEMBERED_BYTES = 40_000_000
#: What a remembered piece takes besides its characters.
PIECE_BYTES = 200
#: Pieces that go to the tokenizer as one text.
JOINED = 500


class Pieces:
    """Remembers the ids of distinct pieces of text, for one or more tokenizers.

    Texts are cut where a new token starts in any case, so the ids of the
    pieces, one after the other, are those of the whole text.
    """

    def __init__(self, *encoders: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encoders = encoders
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.bytes = 0
        self.ids = [np.empty(1 << 16, np.uint32) for _ in self.encoders]
        self.ends = [np.zeros(1, np.int64) for _ in self.encoders]

    def encode(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer: all ids in a row, and where those of each text start."""
        data, offsets = text_bytes(column)
        if not len(data):
            return [(np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)) for _ in self.encoders]
        edge = np.zeros(len(data) + 1, bool)
        edge[token_cuts(data)] = True
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        buffers = [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        pieces = pc.dictionary_encode(pa.LargeStringArray.from_buffers(len(cuts) - 1, buffers[1], buffers[2]))
        piece = self._places(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        first, out = np.searchsorted(cuts, offsets), []
        for ids, ends in zip(self.ids, self.ends, strict=True):
            begin, size = ends[piece], ends[piece + 1] - ends[piece]
            total = np.concatenate(([0], np.cumsum(size)))
            out.append((ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)], total[first]))
        return out

    def _places(self, pieces: list[str]) -> np.ndarray:
        if self.bytes > REMEMBERED_BYTES:
            self.clear()
        known = self.known
        new = [p for p in pieces if p not in known]
        if new:
            for i, encode in enumerate(self.encoders):
                found, sizes = encode(new)
                last = int(self.ends[i][-1])
                if last + len(found) > len(self.ids[i]):
                    self.ids[i] = np.concatenate((self.ids[i][:last], found, np.empty(last + len(found), np.uint32)))
                self.ids[i][last : last + len(found)] = found
                self.ends[i] = np.concatenate((self.ends[i], last + np.cumsum(sizes)))
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            self.bytes += sum(map(len, new)) + PIECE_BYTES * len(new)
        return np.fromiter((known[p] for p in pieces), np.int64, len(pieces))


class ByteLevel:
    """A byte-level BPE file of the ``tokenizers`` library. Strings of special tokens count as text."""

    def __init__(self, path: str) -> None:
        # A Spark task has one core; threads of its own would only take more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Each character of a token stands for one byte.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each piece has.

        Most pieces are words after a space. They are joined to longer texts,
        which encode faster, and told apart by the bytes their tokens cover.
        """
        order = np.argsort([p[0] != " " for p in pieces], kind="stable")
        data, starts = text_bytes(pa.array([pieces[i] for i in order]))
        apart = np.ones(len(pieces) + 1, bool)
        apart[np.isin(starts, token_cuts(data))] = False
        apart[::JOINED] = True
        apart[-1] = True
        edges, raw = starts[apart], data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter((i for own in found for i in own), np.uint32, sum(map(len, found)))
        first = np.searchsorted(np.concatenate(([0], np.cumsum(self.sizes[ids]))), starts)
        return in_order(ids, first, np.argsort(order))


def in_order(ids: np.ndarray, first: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups ``ids[first[i]:first[i + 1]]`` in another order, and their sizes."""
    size = np.diff(first)[order]
    total = np.cumsum(size)
    return ids[np.arange(total[-1]) + np.repeat(first[order] - total + size, size)], size


class Encoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        source = ByteLevel(path)
        self.tokenizer = source.tokenizer
        self.pieces = Pieces(source.encode)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each text start."""
        return self.pieces.encode(column)[0]


def token_cuts(data: np.ndarray) -> np.ndarray:
    """Places where the split pattern always starts a new token.

    These are the end of a run of letters, a single space between visible
    characters, and the end of a single line break before a letter. Other
    characters than Latin letters and ASCII are left together.
    """
    if len(data) < 3:
        return np.empty(0, np.int64)
    ascii_letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    letter = ascii_letter.copy()
    # Two-byte letters from À to ÿ; × and ÷ are none.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    plain = data < 128
    visible = letter | (plain & (data > 32) & (data < 127))
    lead = visible | (data == 0xC3)
    cut = np.zeros(len(data), bool)
    cut[1:] = letter[:-1] & plain[1:] & ~ascii_letter[1:]
    cut[1:-1] |= visible[:-2] & (data[1:-1] == 32) & lead[2:]
    cut[2:] |= visible[:-2] & (data[1:-1] == 10) & ascii_letter[2:]
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; the returned name goes to ``shipped_encoder``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@contextmanager
def shipped_encoder(name: str) -> Iterator[Encoder]:
    """The encoder of a shipped file for the length of a task, whose remembered pieces are given back at its end."""
    own = encoder(SparkFiles.get(name))
    try:
        yield own
    finally:
        release(own.pieces)


def release(pieces: Pieces) -> None:
    """Forget all pieces, and return free memory, since idle Python workers live on beside later stages."""
    pieces.clear()
    pa.default_memory_pool().release_unused()
    # The C library keeps freed memory unless told otherwise; not every platform has this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
