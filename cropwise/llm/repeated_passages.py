"""Removal of passages that occur more than once, by parsing documents against a reference of blocks.

The reference is the collection itself, cut into overlapping blocks. Every
35-word window belongs to the block of its *anchor*, the 8-word sequence in it
with the smallest hash, so equal windows always fall into blocks with equal
anchors. The index of reference blocks is keyed by anchor.

Each document is then factored against the index. Consecutive blocks that the
index holds a second time as a whole form one long factor, which is a repeated
span. At the ends of a factor, where a block shares only its anchor with
others, the windows of one copy of each such block are compared one by one.
The result is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cropwise.llm.scratch import Scratch
from cropwise.llm.words import Words, mix, text_chunks, window_hashes
from cropwise.session import ship_code

WINDOW_WORDS = 35
ANCHOR_WORDS = 8

BLOCK_SCHEMA = "doc_id long, text_key long, start int, windows int, anchor long, block long"


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window, the index of its anchor: the smallest anchor hash in it, the last one of equals."""
    value = window_hashes(hashes, ANCHOR_WORDS)
    at = np.arange(len(value))
    reach, width = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while reach < width:
        step = min(reach, width - reach)
        right = value[step:] <= value[:-step]
        at = np.where(right, at[step:], at[:-step])
        value = np.where(right, value[step:], value[:-step])
        reach += step
    return at


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        words = Words(batch.column("text"))
        hashes, counts = words.hashes(), words.counts()
        windows = window_hashes(hashes, WINDOW_WORDS)
        if not len(windows):
            continue
        text = np.repeat(np.arange(len(counts)), counts)[: len(windows)]
        whole = np.arange(len(windows)) + WINDOW_WORDS <= words.first[text + 1]
        anchor = _anchors(hashes)
        new = np.ones(len(windows), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
        start = np.flatnonzero(new & whole)
        if not len(start):
            continue
        # A block ends before the next one or before the first window that leaves the text.
        edges = np.flatnonzero(new | ~whole)
        end = np.append(edges, len(windows))[np.searchsorted(edges, start, side="right")]
        size = (end - start).astype(np.uint64)
        block = mix(mix(windows[start], 21) + mix(windows[end - 1], 22) + mix(size, 23))
        owner = pa.array(text[start])
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(owner),
                "text_key": batch.column("text_key").take(owner),
                "start": pa.array((start - words.first[text[start]]).astype(np.int32)),
                "windows": pa.array(size.astype(np.int32)),
                "anchor": pa.array(window_hashes(hashes, ANCHOR_WORDS)[anchor[start]].view(np.int64)),
                "block": pa.array(block.view(np.int64)),
            }
        )


def _block_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The window hashes of the blocks listed for each text."""
    for batch in text_chunks(batches):
        words = Words(batch.column("text"))
        windows = window_hashes(words.hashes(), WINDOW_WORDS)
        listed = batch.column("blocks")
        rows = listed.flatten()
        text = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
        start, size = rows.field("start").to_numpy(), rows.field("windows").to_numpy()
        block = np.repeat(rows.field("block").to_numpy(), size)
        offset = np.arange(len(block)) - np.repeat(np.cumsum(size) - size, size)
        at = np.repeat(words.first[text] + start, size) + offset
        yield pa.record_batch({"block": pa.array(block), "at": pa.array(offset.astype(np.int32)), "window": pa.array(windows[at].view(np.int64))})


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with its repeated spans cut out; texts without spans keep their words."""
    for batch in text_chunks(batches):
        words = Words(batch.column("text"))
        counts, first = words.counts(), words.first
        change = np.zeros(len(words) + 1, np.int32)
        listed = batch.column("spans")
        rows = listed.flatten()
        text = np.repeat(np.arange(batch.num_rows), listed.value_lengths().fill_null(0).to_numpy())
        np.add.at(change, first[text] + rows.field("start").to_numpy(), 1)
        np.add.at(change, first[text] + rows.field("end").to_numpy(), -1)
        keep = np.cumsum(change)[:-1] == 0
        raw, kept = words.data.tobytes(), []
        for t in range(batch.num_rows):
            own = np.flatnonzero(keep[first[t] : first[t + 1]]) + first[t]
            kept.append(b" ".join([raw[a:b] for a, b in zip(words.starts[own].tolist(), words.ends[own].tolist(), strict=True)]))
        removed = counts - np.diff(np.concatenate(([0], np.cumsum(keep)))[first])
        yield pa.record_batch(
            {
                "row": batch.column("row"),
                "n_words": pa.array(counts.astype(np.int64)),
                "n_removed": pa.array(removed.astype(np.int64)),
                "kept_text": pa.array([k.decode() for k in kept], pa.string()),
            }
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with n_words, n_removed and kept_text added.

    A word is removed if it lies in a run of 35 words that also starts at
    another place, in the same document or in another. All copies go, the
    first one too. ``kept_text`` holds the kept words joined by single spaces.

    A null or empty text has no words and an empty kept_text. Repeated rows are
    copies of each other, so texts of 35 words or more in them are removed.
    Columns of ``docs`` that have the names of the added ones are replaced.
    """
    ship_code(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    docs = docs.drop("n_words", "n_removed", "kept_text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    spans = _spans(texts, scratch)
    key = [F.col("doc_id").eqNullSafe(F.col("span_doc")), F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("span_key")]
    spans = spans.select(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_key"), "spans")
    joined = docs.join(spans.hint("merge"), key[0] & key[1], "left").select(F.struct(*docs.columns).alias("row"), "text", "spans")
    added = StructType.fromDDL("n_words long, n_removed long, kept_text string")
    joined = joined.select("row", F.col("text").cast("string"), "spans")
    cut = joined.mapInArrow(_without_spans, StructType([joined.schema["row"], *added.fields]))
    return cut.select("row.*", "n_words", "n_removed", "kept_text")


def _spans(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, text_key, spans): the word ranges of each text that repeated windows cover."""
    blocks = scratch.save(texts.mapInArrow(_blocks, BLOCK_SCHEMA), "blocks")
    index = blocks.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("mixed"))
    # Written first, so that both sides of the join are dealt out for it alone and Spark can split a hot anchor.
    index = scratch.save(index.where("n > 1").select("anchor", "mixed"), "index")
    shared = scratch.save(blocks.join(index.hint("merge"), "anchor"), "shared")
    scratch.drop("blocks")
    copy = F.struct("doc_id", "text_key", "start", "windows")
    distinct = scratch.save(
        shared.groupBy("block").agg(F.count("*").alias("n"), F.max("mixed").alias("mixed"), F.min(copy).alias("copy")), "distinct"
    )
    # One copy of each block whose anchor also occurs in other surroundings.
    listed = distinct.where("mixed").groupBy("copy.doc_id", "copy.text_key").agg(
        F.collect_list(F.struct(F.col("copy.start").alias("start"), F.col("copy.windows").alias("windows"), "block")).alias("blocks")
    )
    listed = listed.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "blocks")
    found = texts.join(listed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    windows = scratch.save(found.select("text", "blocks").mapInArrow(_block_windows, "block long, at int, window long"), "windows")
    repeated = windows.groupBy("window").agg((F.min("block") != F.max("block")).alias("twice")).where("twice").select("window")
    partly = windows.join(repeated, "window").groupBy("block").agg(F.collect_set("at").alias("at"))
    ranges = distinct.select("block", "n").join(partly, "block", "left").where("n > 1 or at is not null")
    spans = shared.select("doc_id", "text_key", "start", "windows", "block").join(ranges, "block")
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("windows") + (WINDOW_WORDS - 1)).alias("end")))
    parts = F.expr(f"transform(at, i -> struct(start + i as start, start + i + {WINDOW_WORDS} as end))")
    spans = spans.select("doc_id", "text_key", F.explode(F.when(F.col("n") > 1, whole).otherwise(parts)).alias("span")).distinct()
    return scratch.save(spans.groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("spans")), "spans")
