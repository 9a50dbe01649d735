"""Batches for training, with padding kept low by optimal length buckets.

Texts become token sequences of at most ``max_length`` ids; longer ones are cut
into several parts, so that nothing is lost. The histogram of all sequence
lengths has at most ``max_length`` rows. A dynamic program over it picks the
bucket lengths that need the least padding. Within each bucket, batches are
filled up to a budget of tokens, padding included.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.encoding import ship_tokenizer, shipped_encoder
from cropwise.llm.scratch import Scratch
from cropwise.llm.token_records import END_ID
from cropwise.llm.words import text_chunks
from cropwise.session import ship_code

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_TOKENS = 65_536
#: Sequences that are batched together. Larger buckets are dealt over several such groups.
GROUP_ROWS = 4096
SEQUENCE_SCHEMA = "doc_id long, part int, first_token long, n_tokens int, ids array<int>"


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` bucket lengths with the least total padding, in ascending order.

    ``lengths`` are the distinct sequence lengths in ascending order. Of equally
    good solutions, the one with the shortest upper buckets is returned.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    rows = np.concatenate(([0], np.cumsum(counts))).astype(float)
    # cost[j] is the padded size of the first j lengths; their true size is the same for any choice.
    cost = np.concatenate(([0.0], lengths * rows[1:]))
    cuts = []
    for _ in range(buckets - 1):
        best, cut = np.empty(n + 1), np.zeros(n + 1, int)
        best[0] = 0
        for j in range(1, n + 1):
            options = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            cut[j] = len(options) - 1 - int(np.argmin(options[::-1]))
            best[j] = options[cut[j]]
        cost = best
        cuts.append(cut)
    chosen, j = [int(lengths[-1])], n
    for cut in reversed(cuts):
        j = cut[j]
        if j:
            chosen.append(int(lengths[j - 1]))
    return sorted(set(chosen))


def _sequences(doc_ids: pa.Array, ids: np.ndarray, edges: np.ndarray, max_length: int) -> pa.RecordBatch:
    """The tokens of each text and an end id, cut into parts of at most ``max_length``."""
    ids, sizes = np.insert(ids, edges[1:], END_ID).astype(np.int32), np.diff(edges) + 1
    parts = -(-sizes // max_length)
    row = np.repeat(np.arange(len(sizes)), parts)
    part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    count = np.minimum(sizes[row] - part * max_length, max_length)
    ids = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(count))).astype(np.int32)), pa.array(ids))
    columns = [doc_ids.take(pa.array(row)), pa.array(part.astype(np.int32)), pa.array(part * max_length), pa.array(count.astype(np.int32)), ids]
    return pa.record_batch(columns, ["doc_id", "part", "first_token", "n_tokens", "ids"])


def token_sequences(docs: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """(doc_id, part, first_token, n_tokens, ids) of each text's sequences; every text ends with an end id, so it has one at least."""
    ship_code(docs.sparkSession)
    name = ship_tokenizer(docs.sparkSession, tokenizer)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shipped_encoder(name) as encoder:
            for batch in text_chunks(batches):
                ids, edges = encoder.encode(batch.column("text"))
                yield _sequences(batch.column("doc_id"), ids, edges, max_length)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(measure, SEQUENCE_SCHEMA)


def pack_batches(
    docs: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """One row per sequence with its place in a batch.

    Columns: doc_id, part, first_token, n_tokens, ids (the tokens, without
    padding), bucket_length (what the sequence is padded to), batch_id and slot (its row in the batch). A batch
    holds at most ``batch_tokens`` tokens with padding, or one sequence if that
    alone is longer. A null or empty text gives one sequence with the end id
    only. Repeated rows are packed as often as they occur.
    """
    scratch = Scratch(docs.sparkSession, "length-buckets")
    sequences = scratch.save(token_sequences(docs, tokenizer, max_length), "sequences")
    histogram = sorted(tuple(r) for r in sequences.groupBy("n_tokens").count().collect())
    if not histogram:
        empty = "bucket_length int, batch_id string, slot int"
        return docs.sparkSession.createDataFrame([], f"{SEQUENCE_SCHEMA}, {empty}")
    lengths, counts = np.array(histogram).T
    bounds = bucket_lengths(lengths, counts, buckets)
    groups = [int(-(-counts[(lengths <= b) & (lengths > a)].sum() // GROUP_ROWS)) for a, b in zip([0, *bounds], bounds, strict=False)]
    listed = lambda values: f"array({', '.join(map(str, values))})"
    spread = "xxhash64(doc_id, part)"
    placed = sequences.withColumn("bucket", F.expr(f"size(filter({listed(bounds)}, b -> b < n_tokens))"))
    placed = placed.withColumn("bucket_length", F.expr(f"{listed(bounds)}[bucket]"))
    placed = placed.withColumn("group_no", F.expr(f"pmod({spread}, {listed(groups)}[bucket])"))
    place = F.expr(f"row_number() OVER (PARTITION BY bucket, group_no ORDER BY {spread}, doc_id, part, n_tokens) - 1")
    placed = placed.withColumn("place", place).withColumn("rows", F.expr(f"greatest(1, {batch_tokens} div bucket_length)"))
    return placed.select(
        "doc_id",
        "part",
        "first_token",
        "n_tokens",
        "ids",
        "bucket_length",
        F.expr("concat_ws('-', bucket_length, group_no, place div rows)").alias("batch_id"),
        F.expr("cast(place % rows as int)").alias("slot"),
    )
