"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents with equal shingle sets are one *class*. Each class gets a MinHash
signature. A number of independent trees then branch the classes by signature
values: the path of a node decides which of the values its members branch on,
so similar classes meet in some node of almost every tree. Small nodes are
compared exhaustively. In a large node, all members are compared with one of
them, the head. Those that resemble it leave the node; the others branch on.
Whatever left a node is compared in blocks with all members that can resemble
it, unless both are linked to the head. Nodes that are still large at the last
depth are compared in blocks as a whole. Blocks hold the full shingle sets, and
all other links are confirmed on them.

Joins that move texts or signatures are always sort-merge joins, so that the
plan is the same at every size and Spark can split hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.components import connected_components
from cropwise.llm.scratch import Scratch
from cropwise.llm.words import Words, mix, text_chunks, window_hashes
from cropwise.session import ship_code

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
SIGNATURE = 64
TREES = 10
SMALL_NODE = 24
MAX_DEPTH = 12
#: Members of a block, and bytes of their shingle sets.
BLOCK, BLOCK_BYTES = 1024, 8_000_000
MEMBER = ["path", "node_id", "size", "signature"]
# Signature values that must agree before a pair is confirmed on full sets: 4 standard deviations
# below what a pair at the threshold is expected to share.
AGREE = 34
#: Two signatures that each share AGREE values with a third have at least this many in common.
FAR = 2 * AGREE - SIGNATURE

_RANDOM = np.random.default_rng(20240229).integers(0, 2**32, size=(SIGNATURE, 2), dtype=np.uint32)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, all in one array, and where each text's part begins.

    A-Z are lower-cased. A text of fewer words than a shingle has one shingle
    of all its words; one without words has none.
    """
    words = Words(column)
    hashes, counts, first = words.hashes(lower=True), words.counts(), words.first
    values = np.zeros(len(hashes), np.uint64)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    values[: len(windows)] = windows
    keep = np.arange(len(hashes)) + SHINGLE_WORDS <= np.repeat(first[1:], counts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        at, total = first[short], np.zeros(len(short), np.uint64)
        for j in range(SHINGLE_WORDS - 1):
            inside = j < counts[short]
            total[inside] = mix(total[inside] + hashes[at[inside] + j], 7)
        values[at], keep[at] = total, True
    values = values[keep]
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    for start, end in zip(ends - sizes, ends, strict=True):
        values[start:end].sort()
    distinct = np.ones(len(values), bool)
    distinct[1:] = values[1:] != values[:-1]
    distinct[(ends - sizes)[sizes > 0]] = True
    return values[distinct], np.concatenate(([0], np.cumsum(distinct)))[np.concatenate(([0], ends))]


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        values, edges = shingle_sets(batch.column("text"))
        sizes = np.diff(edges)
        some = np.flatnonzero(sizes)
        at, none = edges[some], sizes == 0
        digest = np.zeros((2, len(sizes)), np.uint64)
        signature = np.zeros((len(some), SIGNATURE), np.uint32)
        if len(some):
            digest[0, some] = np.add.reduceat(mix(values, 11), at)
            digest[1, some] = np.add.reduceat(mix(values, 12), at)
            high = (values >> np.uint64(32)).astype(np.uint32)
            for j, (a, b) in enumerate(_RANDOM):
                signature[:, j] = np.minimum.reduceat(high * (a | np.uint32(1)) + b, at)
        offsets = np.concatenate(([0], np.cumsum(~none))) * SIGNATURE
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_a": pa.array(digest[0].view(np.int64), mask=none),
                "set_b": pa.array(digest[1].view(np.int64), mask=none),
                "signature": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signature.view(np.int32).ravel())),
            }
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        values, edges = shingle_sets(batch.column("text"))
        raw = pa.py_buffer(values.tobytes())
        members = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(edges.astype(np.int64) * 8), raw])
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "members": members.cast(pa.binary())})


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("members_a"), batch.column("members_b"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            if 100 * min(len(x), len(y)) < THRESHOLD_PERCENT * max(len(x), len(y)):
                keep.append(False)
                continue
            both = np.concatenate((x, y))
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= THRESHOLD_PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each group's members whose signatures agree enough."""
    for batch in batches:
        out = []
        for group in batch.column("members"):
            ids, signatures = _members(group)
            for i, row in enumerate(signatures):
                near = ids[i + 1 :][np.count_nonzero(signatures[i + 1 :] == row, axis=1) >= AGREE]
                out.append(np.column_stack((np.full(len(near), ids[i]), near)))
        yield _pairs(out)


def _connecting_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect whatever similar sets of each group connect, apart from members that are ``linked`` already.

    All sets of different parts are compared, so no link between parts is
    missed, but there are fewer links than members.
    """
    for batch in batches:
        out = []
        for group in batch.column("members"):
            rows = group.values
            ids, linked = rows.field("node_id").to_numpy(), rows.field("linked").to_numpy(zero_copy_only=False)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.field("members")]
            sizes = np.array([len(x) for x in sets])
            starts = np.cumsum(sizes) - sizes
            names, codes = np.unique(np.concatenate(sets), return_inverse=True)
            part = np.where(linked, -1, np.unique(ids, return_inverse=True)[1])
            held = np.zeros(len(names), bool)
            # Linked members are one part, so comparing each of the others with all is enough.
            for i in np.flatnonzero(~linked):
                own = codes[starts[i] : starts[i] + sizes[i]]
                held[own] = True
                shared = np.add.reduceat(held[codes], starts, dtype=np.int64)
                held[own] = False
                for j in np.flatnonzero((100 * shared >= THRESHOLD_PERCENT * (sizes + sizes[i] - shared)) & (part != part[i])):
                    if part[j] != part[i]:
                        part[part == part[j]] = part[i]
                        out.append([[ids[i], ids[j]]])
        yield _pairs(out)


def _pairs(found: list) -> pa.RecordBatch:
    pairs = np.concatenate(found).astype(np.int64) if found else np.empty((0, 2), np.int64)
    pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
    return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _members(group: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    rows = group.values
    signatures = rows.field("signature").flatten().to_numpy().reshape(len(rows), SIGNATURE)
    return rows.field("node_id").to_numpy(), signatures


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of five-word shingles overlap by at
    least 75 % of their union. ``component_id`` is the smallest doc_id that is
    reachable over links; ``kept`` marks the document that carries it.

    Documents without words are linked with nothing. A row without doc_id
    cannot stand for others: if no linked row has an id, its component_id is
    null, and it is kept. Repeated rows each get a row of their own, and a
    doc_id with several texts counts as one document that holds them all.
    """
    spark = docs.sparkSession
    ship_code(spark)
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = scratch.save(
        docs.mapInArrow(_profiles, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"), "profiles"
    )
    classes = (
        profiles.where("set_a is not null")
        .groupBy("set_a", "set_b", "signature")
        .agg(F.min("doc_id").alias("node_id"))
        .where("node_id is not null")
    )
    classes = scratch.save(classes, "classes")
    links = _links(docs, classes, scratch)
    components = connected_components(links, scratch)
    named = (
        classes.select("set_a", "set_b", "node_id")
        .join(components.withColumnRenamed("node", "node_id"), "node_id", "left")
        .select("set_a", "set_b", F.coalesce("component", "node_id").alias("component_id"))
    )
    return profiles.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"),
    )


def _links(docs: DataFrame, classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Confirmed links between classes, enough to connect all that are similar."""
    members = scratch.save(_roots(classes), "depth1")
    small, stars = [], []
    for depth in range(2, MAX_DEPTH + 2):
        small.append(members.where(F.col("size") <= SMALL_NODE))
        large = members.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        # The smallest id is the head, so that a group has the same head in most nodes.
        heads = large.groupBy("path").agg(F.min(F.struct("node_id", "signature")).alias("head"))
        heads = heads.select("path", F.col("head.node_id").alias("head"), F.col("head.signature").alias("head_signature"))
        agree = F.expr("aggregate(zip_with(signature, head_signature, (x, y) -> if(x = y, 1, 0)), 0, (n, x) -> n + x)")
        judged = scratch.save(large.join(heads.hint("merge"), "path").select(*MEMBER, "head", agree.alias("agree")), f"judged{depth}")
        if depth > MAX_DEPTH:
            stars.append(judged.select("path", "head", "node_id", "signature", "agree", F.lit(True).alias("leaves")))
        else:
            near = judged.where(F.col("agree") >= FAR)
            stars.append(near.select(F.xxhash64("head").alias("path"), "head", "node_id", "signature", "agree", (F.col("agree") >= AGREE).alias("leaves")))
            members = scratch.save(_branch(judged.where(F.col("agree") < AGREE)), f"depth{depth}")
    found, star = _within_small_nodes(reduce(DataFrame.union, small)), reduce(DataFrame.union, stars) if stars else None
    if star is None:
        return _confirm(docs, found, scratch, "links")
    spokes = star.where((F.col("agree") >= AGREE) & (F.col("node_id") != F.col("head")))
    links = _confirm(docs, found.union(spokes.select(F.least("head", "node_id").alias("a"), F.greatest("head", "node_id").alias("b"))), scratch, "links")
    apart = scratch.save(_apart(star, links), "apart")
    return links if apart.isEmpty() else links.union(scratch.save(_compared_in_blocks(docs, apart, scratch), "rest"))


def _roots(classes: DataFrame) -> DataFrame:
    """Members of the first nodes of all trees."""
    step = SIGNATURE // TREES
    first = classes.select("node_id", F.posexplode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> signature[t * {step}])")).alias("tree", "value"))
    members = _shared(first.select("node_id", F.xxhash64("tree", "value").alias("path")))
    return members.join(classes.select("node_id", "signature"), "node_id").select(*MEMBER)


def _shared(rows: DataFrame) -> DataFrame:
    """Rows of nodes with two members or more, with the node's size."""
    sizes = rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes.hint("merge"), "path")


def _branch(rows: DataFrame) -> DataFrame:
    """Members of each node, dealt out by the values that its path selects.

    Half of the nodes select two values. A pair at the threshold then meets in
    1.5 * 0.75 nodes for each one it shares, so its chance to meet does not fade with depth.
    """
    chosen = F.expr(
        f"if(pmod(xxhash64(path, 1), 2) = 0, array(pmod(xxhash64(path, 2), {SIGNATURE}), pmod(xxhash64(path, 3), {SIGNATURE})),"
        f" array(pmod(xxhash64(path, 2), {SIGNATURE})))"
    )
    dealt = rows.select("node_id", "signature", "path", F.explode(F.array_distinct(chosen)).alias("at"))
    return _shared(dealt.select("node_id", "signature", F.expr("xxhash64(path, at, signature[cast(at as int)])").alias("path"))).select(*MEMBER)


def _within_small_nodes(members: DataFrame) -> DataFrame:
    groups = members.groupBy("path").agg(F.collect_list(F.struct("node_id", "signature")).alias("members"))
    return groups.select("members").mapInArrow(_similar_pairs, "a long, b long")


def _apart(star: DataFrame, links: DataFrame) -> DataFrame:
    """Members around the heads of large nodes that only a comparison in blocks can connect: path, node_id and linked.

    Members with a confirmed link to the head are one group already. All
    others are compared with each other and with that group, wherever one of
    them left its node and so does not meet the rest further down.
    """
    linked = links.select(F.col("a").alias("head"), F.col("b").alias("node_id")).union(links.select("b", "a")).withColumn("linked", F.lit(True))
    star = star.where("node_id <> head").distinct().join(linked.hint("merge"), ["head", "node_id"], "left")
    groups = star.groupBy("path").agg(F.count("linked").alias("n"), F.count("*").alias("all"), F.max("leaves").alias("left_any"))
    star = star.join(groups.where("left_any and n < all and all > 1").hint("merge"), "path")
    return star.select("path", "node_id", F.col("linked").isNotNull().alias("linked"))


def _compared_in_blocks(docs: DataFrame, apart: DataFrame, scratch: Scratch) -> DataFrame:
    """Links within each path's members; every two blocks of them meet in one group."""
    sets = _full_sets(docs, apart.select(F.col("node_id").alias("doc_id")).distinct(), scratch, "apart").where("length(members) > 0")
    rows = apart.join(sets.withColumnRenamed("doc_id", "node_id").hint("merge"), "node_id")
    sizes = apart.join(sets.select(F.col("doc_id").alias("node_id"), F.length("members").alias("bytes")).hint("merge"), "node_id").groupBy("path")
    sizes = sizes.agg(F.expr(f"cast(ceil(greatest(count(*) / {BLOCK}, sum(bytes) / {BLOCK_BYTES})) as int)").alias("blocks"))
    rows = rows.join(sizes.hint("merge"), "path").withColumn("block", F.expr("cast(pmod(xxhash64(node_id), blocks) as int)"))
    others = "filter(sequence(0, blocks - 1), x -> x <> block)"
    meets = F.expr(f"if(blocks = 1, array(struct(0 AS i, 0 AS j)), transform({others}, x -> struct(least(x, block) AS i, greatest(x, block) AS j)))")
    groups = rows.select("path", F.explode(meets).alias("pair"), F.struct("node_id", "linked", "members").alias("member"))
    groups = groups.groupBy("path", "pair").agg(F.collect_list("member").alias("members"))
    return groups.select("members").mapInArrow(_connecting_links, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    return scratch.save(docs.join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, members binary"), f"{name}-sets")


def _confirm(docs: DataFrame, pairs: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Those of ``pairs`` (a < b) whose full shingle sets overlap enough."""
    pairs = scratch.save(pairs.distinct(), f"{name}-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _full_sets(docs, wanted, scratch, name)
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("members").alias(f"members_{x}"))
    links = pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").mapInArrow(_confirmed, "a long, b long")
    links = scratch.save(links, name)
    scratch.drop(f"{name}-sets")
    return links
