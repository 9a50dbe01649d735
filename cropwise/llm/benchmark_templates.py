"""Benchmark questions in a corpus, found even if their numbers, names or units were changed.

Words are brought to a canonical form: numbers, units after a number and names
inside a sentence become typed placeholders, and other words are lower-cased
and stripped of punctuation. Windows of eight canonical words are joined by
hash between documents and benchmark items. For hits on one alignment, the
words behind the placeholders (the slots) are compared: a re-parameterised
question replaces each value by the same new value throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.words import Words, text_chunks, window_hashes
from cropwise.session import ship_code

WINDOW_WORDS = 8
#: Words of a window that must not be placeholders; windows with fewer are only found as written.
MIN_LITERALS = 4
#: Words that may be inserted or dropped in one place without ending an alignment.
MAX_STEP = 8
#: Share of an item's words that must be found in one alignment.
MIN_COVERAGE = 0.5
#: Size of the table that spares most windows of documents the join.
FILTER_BITS = 1 << 24

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hrs ms w kw v a k c f pa bar hz mb gb tb usd eur gbp "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches yard yards "
    "gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degree degrees"
).split()

NUMBER, UNIT, NAME = (np.uint64(x) for x in (1, 2, 3))

HIT_SCHEMA = "doc_id long, at int, window long, slots array<long>"


class Canonical:
    """Canonical words of several texts: ``hashes`` with placeholders, ``values`` of the words as written, ``first`` as in Words."""

    def __init__(self, column: pa.Array) -> None:
        words = Words(column)
        data = words.data
        lower = data | 32
        digit = (data >= 48) & (data <= 57)
        visible = digit | ((lower >= 97) & (lower <= 122)) | (data > 127)
        index = np.flatnonzero(visible)
        seen = np.concatenate(([0], np.cumsum(visible, dtype=np.int32)))
        some = seen[words.ends] > seen[words.starts]
        last = data[words.ends - 1] if len(words) else data[:0]
        stops = np.isin(last, np.frombuffer(b".!?:;", np.uint8))
        text = np.repeat(np.arange(len(words.first) - 1), words.counts())
        # A word starts a sentence if it is the first of its text, or follows a stop or a line break.
        breaks = np.concatenate(([0], np.cumsum(data == 10, dtype=np.int32)))
        begins = np.ones(len(words), bool)
        begins[1:] = stops[:-1] | (text[1:] != text[:-1]) | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
        words.starts, words.ends = index[seen[words.starts[some]]], index[seen[words.ends[some]] - 1] + 1
        text, begins = text[some], begins[some]
        self.first = np.searchsorted(text, np.arange(len(words.first)))
        self.values = words.hashes(lower=True)
        self.hashes = self.values.copy()
        if not len(text):
            self.slots = np.empty(0, bool)
            return
        head, next_byte = data[words.starts], data[np.minimum(words.starts + 1, len(data) - 1)]
        upper = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (next_byte < 0x9F))
        digits = np.concatenate(([0], np.cumsum(digit, dtype=np.int32)))
        number = digits[words.ends] > digits[words.starts]
        unit = np.zeros(len(text), bool)
        unit[1:] = number[:-1] & (text[1:] == text[:-1]) & np.isin(self.values[1:], _unit_hashes())
        self.hashes[upper & ~begins] = NAME
        self.hashes[unit] = UNIT
        self.hashes[number] = NUMBER
        self.slots = number | unit | (upper & ~begins)


def _unit_hashes() -> np.ndarray:
    return Words(pa.array(UNITS)).hashes(lower=True)


def _hits(batches: Iterable[pa.RecordBatch], bits: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Template windows with the values of their slots; only those in the filter table, if one is given."""
    for batch in text_chunks(batches):
        words = Canonical(batch.column("text"))
        windows = window_hashes(words.hashes, WINDOW_WORDS)
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[: len(windows)]
        literals = np.concatenate(([0], np.cumsum(~words.slots)))
        n = np.arange(len(windows))
        few = literals[n + WINDOW_WORDS] - literals[n] < MIN_LITERALS
        windows = np.where(few, window_hashes(words.values, WINDOW_WORDS), windows)
        use = n + WINDOW_WORDS <= words.first[text + 1]
        if bits is not None:
            bit = windows % np.uint64(FILTER_BITS)
            use &= (bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        at = np.flatnonzero(use)
        slots = [words.values[i : i + WINDOW_WORDS][words.slots[i : i + WINDOW_WORDS]].view(np.int64) for i in at.tolist()]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(pa.array(text[at])),
                "at": pa.array((at - words.first[text[at]]).astype(np.int32)),
                "window": pa.array(windows[at].view(np.int64)),
                "slots": pa.array(slots, pa.list_(pa.int64())),
            }
        )


def _filter_table(items: DataFrame) -> np.ndarray:
    """A bit for each residue of the items' window hashes: 2 MB, however many items there are."""
    residue = F.expr(f"pmod(window, {FILTER_BITS})")  # FILTER_BITS divides 2^64, so signed and unsigned residues agree
    parts = items.groupBy((residue / 32768).cast("int").alias("part")).agg(F.expr(f"bitmap_construct_agg(pmod(window, {FILTER_BITS}) % 32768)").alias("bits"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        table[part * 4096 : part * 4096 + 4096] = np.frombuffer(bits, np.uint8)
    return table


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, item_id, matched_words, item_words, coverage and
    changed_slots (values of the item that the document replaced; 0 for a
    verbatim copy). An alignment in which one value of the item stands for
    several in the document is another text, and is left out unless the
    windows without placeholders alone cover enough of the item.

    Items of fewer than eight words, and texts or items that are null or
    empty, match nothing. Rows without doc_id or item_id are left out.
    Repeated rows give one match.
    """
    ship_code(docs.sparkSession)
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sizes = items.mapInArrow(_sizes, "item_id long, item_words long").groupBy("item_id").agg(F.max("item_words").alias("item_words"))
    patterns = items.mapInArrow(_hits, HIT_SCHEMA).distinct()
    bits = docs.sparkSession.sparkContext.broadcast(_filter_table(patterns))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(lambda batches: _hits(batches, bits.value), HIT_SCHEMA)
    patterns = patterns.select(F.col("doc_id").alias("item_id"), F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"))
    hits = found.join(patterns, "window").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", F.arrays_zip("item_slots", "slots").alias("slots"))
    aligned = hits.groupBy("doc_id", "item_id", "shift").agg(
        F.array_sort(F.collect_set("item_at")).alias("at"),
        F.array_sort(F.collect_set(F.when(F.size("slots") == 0, F.col("item_at")))).alias("plain_at"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("pairs"),
    )
    # Inserted and dropped words move the rest of an item, so neighbouring shifts are also judged together.
    shifts = "PARTITION BY doc_id, item_id ORDER BY shift"
    aligned = aligned.withColumn("step", F.expr(f"if(shift - lag(shift) OVER ({shifts}) > {MAX_STEP}, 1, 0)")).withColumn("run", F.expr(f"sum(step) OVER ({shifts})"))
    aligned = aligned.groupBy("doc_id", "item_id", "run").agg(F.collect_list(F.struct("at", "plain_at", "pairs")).alias("each"))
    joined = ", ".join(f"array_sort(array_distinct(flatten(each.{x}))) AS {x}" for x in ("at", "plain_at", "pairs"))
    aligned = aligned.select("doc_id", "item_id", F.explode(F.expr(f"concat(each, array(struct({joined})))")).alias("found")).select("doc_id", "item_id", "found.*")
    covered = "aggregate({}, named_struct('n', 0L, 'next', 0), (a, i) -> named_struct('n', a.n + i + %d - greatest(i, a.next), 'next', i + %d)).n" % (WINDOW_WORDS, WINDOW_WORDS)
    consistent = F.expr("size(array_distinct(transform(pairs, p -> p.item_slots))) = size(pairs)")
    words = F.when(consistent, F.expr(covered.format("at"))).otherwise(F.expr(covered.format("plain_at")))
    changed = F.expr("size(filter(pairs, p -> p.item_slots <> p.slots))")
    judged = aligned.select("doc_id", "item_id", words.alias("matched_words"), changed.alias("changed_slots")).join(sizes, "item_id")
    judged = judged.withColumn("coverage", F.col("matched_words") / F.col("item_words")).where(F.col("coverage") >= min_coverage)
    best = F.max(F.struct("coverage", "matched_words", (-F.col("changed_slots")).alias("unchanged"), "item_words")).alias("best")
    best = judged.groupBy("doc_id", "item_id").agg(best)
    return best.select("doc_id", "item_id", "best.matched_words", "best.item_words", "best.coverage", (-F.col("best.unchanged")).alias("changed_slots"))


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        yield pa.record_batch({"item_id": batch.column("doc_id"), "item_words": pa.array(np.diff(Canonical(batch.column("text")).first))})
