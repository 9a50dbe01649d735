"""How the tokens of two tokenizers overlap in the same texts, and how often each pair of ids does so.

Both tokenizers see a text with one space before it. Their tokens cover the
same bytes, so a token of one side lies over one or more tokens of the other.
Two as-of joins per batch, keyed by document, give for each token start the
token of the other side that covers it; both directions together are all
overlaps. Byte offsets at which tokens of both sides end cut them into groups.

How often a pair of ids is linked is known only after all texts. Texts are
therefore handled in blocks of a few megabytes: a block keeps its distinct
pairs, asks for their counts in one join, and adds them up per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.encoding import ByteLevel, Pieces, release, ship_tokenizer
from cropwise.llm.scratch import Scratch
from cropwise.llm.words import text_bytes, text_chunks
from cropwise.session import ship_code

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK_SCHEMA = (
    f"block long, documents array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ', ')}>>, "
    "pairs array<struct<no:int, a_id:int, b_id:int, links:long>>, ends array<int>, pair_no array<int>, times array<int>"
)
RESULT_SCHEMA = f"{DOCUMENT}, n_best long, count_sum long"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from U+0100 on, in ascending order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceModel:
    """A ``sentencepiece`` model with byte fallback and without pieces that join a letter to what follows a word."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def vocabulary(self) -> list[bytes]:
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each piece has.

        The model puts a space before each text. A line break after it, which
        is a token of its own, keeps that space apart from the piece.
        """
        found = [ids[2:] for ids in self.model.encode(["\n" + p for p in pieces], num_threads=1)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for own in found for i in own), np.uint32, int(sizes.sum())), sizes


class Side:
    """What the ids of one tokenizer stand for: their bytes, and their decimal text before each kind of separator."""

    def __init__(self, vocabulary: list[bytes], last: str) -> None:
        self.bytes = pa.array(vocabulary, pa.large_binary())
        self.sizes = np.array([len(v) for v in vocabulary], np.int64)
        self.labels = [f"{i}{end}" for end in (",", last) for i in range(len(vocabulary))]


class Tokens:
    """One side's tokens of several texts: ids, the text of each, and where they start and end in the bytes of all texts."""

    def __init__(self, side: Side, ids: np.ndarray, edges: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> None:
        counts = np.diff(edges)
        text = np.repeat(np.arange(len(counts)), counts)
        self.ids, self.text = ids[whole[text]].astype(np.int64), text[whole[text]]
        self.first = np.concatenate(([0], np.cumsum(np.where(whole, counts, 0))))
        size = side.sizes[self.ids]
        run = np.concatenate(([0], np.cumsum(size)))
        self.starts = run[:-1] + (offsets[:-1] - run[self.first[:-1]])[self.text]
        self.ends = self.starts + size


class TokenPair:
    """Two tokenizers: a byte-level one (A) and one of pieces (B)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        a, b, alphabet = ByteLevel(byte_level), PieceModel(pieces), byte_level_alphabet()
        tokens = [a.tokenizer.id_to_token(i) or "" for i in range(a.tokenizer.get_vocab_size())]
        self.a = Side([bytes(alphabet[c] for c in t) for t in tokens], "|")
        self.b = Side(b.vocabulary(), ";")
        self.labels = pa.array(self.a.labels + self.b.labels, pa.large_string())
        self.pieces = Pieces(a.encode, b.encode)

    def tokens(self, column: pa.Array) -> tuple[Tokens, Tokens]:
        """Both sides' tokens; texts whose bytes either side does not give back have none."""
        data, offsets = text_bytes(column)
        found = list(zip((self.a, self.b), self.pieces.encode(column), strict=True))
        whole = np.logical_and(*[_gives_back(side, *tokens, data, offsets) for side, tokens in found])
        a, b = [Tokens(side, *tokens, offsets, whole) for side, tokens in found]
        return a, b

    def groups(self, a: Tokens, b: Tokens) -> tuple[np.ndarray, list[bytes]]:
        """How many groups each text has, and its groups as ``a1,a2|b1;a3|b2,b3``."""
        size = int(max(a.ends.max(initial=0), b.ends.max(initial=0))) + 1
        ends_a, ends_b = np.zeros(size, bool), np.zeros(size, bool)
        ends_a[a.ends], ends_b[b.ends] = True, True
        last_a, last_b = ends_b[a.ends], ends_a[b.ends]
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        label = np.empty(len(a.ids) + len(b.ids), np.int64)
        # Each group lists its tokens of A, then those of B.
        label[np.arange(len(a.ids)) + np.concatenate(([0], upto_b))[np.cumsum(last_a) - last_a]] = a.ids + len(self.a.sizes) * last_a
        label[np.arange(len(b.ids)) + upto_a[np.cumsum(last_b) - last_b]] = b.ids + len(self.b.sizes) * last_b + len(self.a.labels)
        data, at = text_bytes(self.labels.take(pa.array(label)))
        edges, raw = at[a.first + b.first].tolist(), data.tobytes()
        counts = np.diff(np.concatenate(([0], np.cumsum(last_a)))[a.first])
        return counts, [raw[i : max(i, j - 1)] for i, j in zip(edges[:-1], edges[1:], strict=True)]


def _gives_back(side: Side, ids: np.ndarray, edges: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text join to its bytes."""
    taken = side.bytes.take(pa.array(ids))
    at = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1]
    joined = np.frombuffer(taken.buffers()[2], np.uint8)[: at[-1]] if len(ids) else np.empty(0, np.uint8)
    ends = at[edges]
    if np.array_equal(ends, offsets) and np.array_equal(joined, data):
        return np.ones(len(offsets) - 1, bool)
    return np.array([np.array_equal(joined[ends[t] : ends[t + 1]], data[offsets[t] : offsets[t + 1]]) for t in range(len(offsets) - 1)], bool)


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every pair of tokens of the two sides that share bytes.

    The join key is keyed by document: places count on from one text to the
    next, and both sides have a token where a text starts, so none is found in another text.
    """
    left = pd.DataFrame({"start": a.starts, "a": np.arange(len(a.ids))})
    right = pd.DataFrame({"start": b.starts, "b": np.arange(len(b.ids))})
    under_a = pd.merge_asof(left, right, on="start")
    under_b = pd.merge_asof(right, left, on="start")
    # Tokens that start together are found in both directions.
    late = a.starts[under_b["a"].to_numpy()] != b.starts
    return np.concatenate((under_a["a"], under_b["a"][late])), np.concatenate((under_a["b"], under_b["b"][late]))


@lru_cache(maxsize=1)
def token_pair(byte_level: str, pieces: str) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    code, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    return distinct[order], np.bincount(code, minlength=len(distinct))[order]


def _block(pair: TokenPair, number: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for all texts of a batch, with its distinct pairs of ids and how often each text links them."""
    a, b = pair.tokens(batch.column("text"))
    in_a, in_b = overlaps(a, b)
    no, ids = pd.factorize(a.ids[in_a] << 32 | b.ids[in_b])
    own, times = _counts(a.text[in_a] * len(ids) + no)
    n_groups, groups = pair.groups(a, b)
    texts = np.arange(batch.num_rows + 1)
    documents = pa.StructArray.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(np.diff(a.first)),
            pa.array(np.diff(b.first)),
            pa.array(n_groups),
            pa.array(np.bincount(a.text[in_a], minlength=batch.num_rows)),
            pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups]),
        ],
        [field.split()[0] for field in DOCUMENT.split(", ")],
    )
    pairs = pa.StructArray.from_arrays(
        [
            pa.array(np.arange(len(ids), dtype=np.int32)),
            pa.array((ids >> 32).astype(np.int32)),
            pa.array((ids & 0xFFFFFFFF).astype(np.int32)),
            pa.array(np.bincount(no, minlength=len(ids))),
        ],
        ["no", "a_id", "b_id", "links"],
    )
    row = {
        "block": pa.array([number]),
        "documents": documents,
        "pairs": pairs,
        "ends": pa.array(np.searchsorted(own, texts * len(ids)).astype(np.int32)),
        "pair_no": pa.array((own % max(len(ids), 1)).astype(np.int32)),
        "times": pa.array(times.astype(np.int32)),
    }
    return pa.record_batch({k: v if k == "block" else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in row.items()})


def _counted(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of a block, with the corpus-wide counts of their links added up."""
    row = block.combine_chunks().to_batches()[0]
    documents = pa.RecordBatch.from_struct_array(row.column("documents").flatten())
    ends, no, times = [row.column(c).flatten().to_numpy() for c in ("ends", "pair_no", "times")]
    total, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, bool)
    at = counts.column("no").to_numpy()
    total[at], best[at] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
    sums = [np.diff(np.concatenate(([0], np.cumsum(v[no] * times)))[ends]) for v in (best, total)]
    return pa.table([*documents.columns, *map(pa.array, sums)], [field.split()[0] for field in RESULT_SCHEMA.split(", ")])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut the texts of ``docs`` (doc_id, text), per document and per pair of ids.

    ``byte_level`` is a file of the ``tokenizers`` library (A), ``pieces`` a
    ``sentencepiece`` model (B).

    The first table has a row per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups,
    n_links (pairs of tokens that overlap), groups_sha256 (of ``a1,a2|b1;a3|b2,b3``),
    count_sum (the corpus-wide counts of its links, added up) and n_best (its
    links whose count is the highest of their B id, ties included).

    The second has a row per linked pair: a_id, b_id, total (links in all texts) and best.

    A text that is null or empty, or that either tokenizer does not give back
    byte by byte, has no tokens: zeros and an empty groups_sha256. Repeated
    rows count as often as they occur. Other columns of ``docs`` are left out.
    """
    spark = docs.sparkSession
    ship_code(spark)
    scratch = Scratch(spark, "token-alignment")
    names = [ship_tokenizer(spark, path) for path in (byte_level, pieces)]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, first = token_pair(*map(SparkFiles.get, names)), TaskContext.get().partitionId() << 32
        try:
            for number, batch in enumerate(text_chunks(batches)):
                yield _block(pair, first + number, batch)
        finally:
            release(pair.pieces)

    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))
    blocks = scratch.save(texts.mapInArrow(measure, BLOCK_SCHEMA), "blocks", large_rows=True)
    asked = blocks.select("block", F.inline("pairs"))
    totals = asked.groupBy("a_id", "b_id").agg(F.sum("links").alias("total"))
    highest = totals.groupBy("b_id").agg(F.max("total").alias("highest"))
    id_pairs = scratch.save(totals.join(highest, "b_id").select("a_id", "b_id", "total", (F.col("total") == F.col("highest")).alias("best")), "id_pairs")
    counts = asked.join(id_pairs, ["a_id", "b_id"]).select(F.col("block").alias("of_block"), "no", "total", "best")
    documents = blocks.drop("pairs").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(_counted, RESULT_SCHEMA)
    return documents, id_pairs
