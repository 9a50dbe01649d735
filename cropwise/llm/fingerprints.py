"""MinHash fingerprints of texts: alike texts have alike fingerprints, equal texts equal ones.

A text's shingles are its runs of eight UTF-8 bytes. Each of ``VALUES`` universal
hash permutations reorders all shingles, and the fingerprint keeps 16 bits of the
one that comes first. The share of equal values in two fingerprints
estimates the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cropwise.llm.scratch import Scratch
from cropwise.llm.words import mix, text_bytes, text_chunks
from cropwise.session import ship_code

SHINGLE_BYTES = 8
VALUES = 128
#: Values that documents must share to be compared, and how many such bands there are.
BAND_VALUES, BANDS = 4, 16
SIMILARITY = 0.75
#: Shingles hashed at a time, few enough to stay in the processor's cache.
CACHED = 100_000

_FACTORS = (mix(np.arange(VALUES, dtype=np.uint64), 41) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mix(np.arange(VALUES, dtype=np.uint64), 42) >> np.uint64(32)).astype(np.uint32)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash for each byte of all texts, and where those of each text start.

    Shingles start at every byte; zeros follow the end of a text. So a text
    shorter than a shingle has some as well, and only an empty one has none.
    """
    data, offsets = text_bytes(column)
    gap = SHINGLE_BYTES - 1
    padded = np.zeros(len(data) + gap * len(column) + SHINGLE_BYTES, np.uint8)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        padded[a + gap * i : b + gap * i] = data[a:b]
    keys = np.empty(len(padded) - gap, np.uint64)
    for shift in range(SHINGLE_BYTES):
        own = padded[shift : shift + (len(padded) - shift) // SHINGLE_BYTES * SHINGLE_BYTES]
        keys[shift::SHINGLE_BYTES] = own.view("<u8")
    inside = np.ones(len(keys), bool)
    for i in range(gap):
        inside[offsets[1:] + gap * np.arange(len(column)) + i] = False
    inside[offsets[-1] + gap * len(column) :] = False
    return (mix(keys[inside]) >> np.uint64(32)).astype(np.uint32), offsets


def signatures(column: pa.Array) -> np.ndarray:
    """A row of ``VALUES`` 16-bit values for each text. Empty texts have the highest value throughout."""
    hashes, offsets = shingles(column)
    out = np.full((len(column), VALUES), 0xFFFFFFFF, np.uint32)
    texts = np.flatnonzero(np.diff(offsets))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets[texts + 1], offsets[texts[i]] + CACHED, side="right")))
        own = hashes[offsets[texts[i]] : offsets[texts[j - 1] + 1]]
        starts, moved = offsets[texts[i:j]] - offsets[texts[i]], np.empty_like(own)
        for value in range(VALUES):
            np.multiply(own, _FACTORS[value], out=moved)
            np.add(moved, _OFFSETS[value], out=moved)
            out[texts[i:j], value] = np.minimum.reduceat(moved, starts)
        i = j
    return (mix(out.astype(np.uint64), 43) >> np.uint64(48)).astype(">u2")


def with_fingerprints(df: DataFrame, columns: dict[str, str], keep_texts: bool = True) -> DataFrame:
    """``df`` with fingerprints of its text columns, given as ``{text column: name of its fingerprint}``.

    A fingerprint is written in hexadecimal digits, four for each value. Null
    counts as an empty text. Columns that have those names already are
    replaced. Without ``keep_texts`` the text columns are left out.
    """
    ship_code(df.sparkSession)
    df = df.drop(*columns.values())
    kept = [c for c in df.columns if keep_texts or c not in columns]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, next(iter(columns))):
            digits = [pa.array([row.tobytes().hex() for row in signatures(batch.column(text))], pa.string()) for text in columns]
            yield pa.record_batch([*[batch.column(c) for c in kept], *digits], [*kept, *columns.values()])

    added = [StructField(name, StringType()) for name in columns.values()]
    return df.mapInArrow(add, StructType([*[df.schema[c] for c in kept], *added]))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal values in two fingerprints, from 0 to 1."""
    equal = F.transform(F.sequence(F.lit(1), F.lit(4 * VALUES), F.lit(4)), lambda i: (F.substr(a, i, F.lit(4)) == F.substr(b, i, F.lit(4))).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, one: total + one) / VALUES


def alike_documents(docs: DataFrame, probes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, probe_id, jaccard) for documents that resemble one of ``probes`` (both doc_id, text).

    Documents and probes that share a band of their fingerprints are compared
    on their full shingle sets. In each band only the smallest probe_id is a
    candidate, so a document has at most ``BANDS`` of them, however many copies
    there are; every document like a probe is found with one such probe.
    Documents at similarity 0.75 are found with a probability of 0.997.

    Empty texts and null ids are like nothing. Repeated rows count once.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    sides = []
    for side, name in ((docs, "documents"), (probes, "probes")):
        texts = side.where("doc_id is not null and text <> ''").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        sides.append(scratch.save(with_fingerprints(texts, {"text": "fingerprint"}), name))
    band = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substr(fingerprint, 1 + i * {4 * BAND_VALUES}, {4 * BAND_VALUES})))")
    of_docs, of_probes = [side.select("doc_id", F.explode(band).alias("band")) for side in sides]
    first = scratch.save(of_probes.groupBy("band").agg(F.min("doc_id").alias("probe_id")), "first")
    pairs = of_docs.join(first.hint("merge"), "band").where("doc_id <> probe_id").select("doc_id", "probe_id").distinct()
    known = sides[1].select(F.col("doc_id").alias("probe_id"), F.col("text").alias("probe_text"))
    texts = pairs.join(sides[0].select("doc_id", "text"), "doc_id").join(known, "probe_id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            (a, at_a), (b, at_b) = shingles(batch.column("text")), shingles(batch.column("probe_text"))
            values = []
            for i in range(batch.num_rows):
                own, other = np.unique(a[at_a[i] : at_a[i + 1]]), np.unique(b[at_b[i] : at_b[i + 1]])
                both = len(np.intersect1d(own, other, assume_unique=True))
                values.append(both / (len(own) + len(other) - both))
            yield pa.record_batch([batch.column("doc_id"), batch.column("probe_id"), pa.array(values, pa.float64())], ["doc_id", "probe_id", "jaccard"])

    verified = texts.select("doc_id", "probe_id", "text", "probe_text").mapInArrow(compare, "doc_id long, probe_id long, jaccard double")
    return verified.where(F.col("jaccard") >= similarity).distinct()
