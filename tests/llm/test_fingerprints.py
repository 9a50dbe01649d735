"""Fingerprints against Jaccard similarities of whole shingle sets. All texts are made up."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from cropwise.llm.fingerprints import alike_documents, likeness, signatures, with_fingerprints


def byte_shingles(text):
    raw = text.encode() + bytes(7)
    return {raw[i : i + 8] for i in range(len(raw) - 7)}


def jaccard(a, b):
    return len(byte_shingles(a) & byte_shingles(b)) / len(byte_shingles(a) | byte_shingles(b))


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(n))


def test_likeness_estimates_jaccard(spark):
    rng, rows = random.Random(5), []
    for i in range(200):
        text = prose(rng, rng.randint(2, 300))
        at = rng.randint(0, len(text))
        rows.append((i, text, text[:at] + prose(rng, rng.randint(1, 100))))
    df = with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string"), {"text": "fingerprint", "other": "b"})
    errors = [r["l"] - jaccard(r["text"], r["other"]) for r in df.withColumn("l", likeness(F.col("fingerprint"), F.col("b"))).collect()]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sum(e * e for e in errors) / len(errors) < 0.05**2


def test_equal_texts_have_equal_fingerprints_in_any_batch():
    texts = ["", None, "a", "漢字", "same text", "x" * 300_000, "same text", "a"]
    together = signatures(pa.array(texts))
    for text, row in zip(texts, together, strict=True):
        assert (signatures(pa.array([text], pa.string()))[0] == row).all()
    assert len({row.tobytes() for row in together}) == 5


def test_odd_rows_keep_their_columns(spark):
    rows = [(None, None, "old"), (1, "", None), (1, "", None)]
    df = with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), {"text": "fingerprint"})
    assert {r["fingerprint"] for r in df.collect()} == {signatures(pa.array([""]))[0].tobytes().hex()} and df.count() == 3
    assert with_fingerprints(df.limit(0), {"text": "fingerprint"}, keep_texts=False).columns == ["doc_id", "fingerprint"]


def test_documents_like_probes_are_found(spark):
    rng, texts = random.Random(6), []
    for _ in range(60):
        words = prose(rng, 80).split()
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (900, None), (901, ""), (902, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["probe_id"]): r["jaccard"] for r in alike_documents(docs, docs.where("doc_id % 5 = 0")).collect()}
    true = {(i, j): s for i in range(300) for j in range(0, 300, 5) if i != j and (s := jaccard(texts[i], texts[j])) >= 0.75}
    assert all(abs(true[pair] - s) < 1e-4 for pair, s in found.items())
    assert len({i for i, _ in found}) >= 0.95 * len({i for i, _ in true})
    assert alike_documents(docs, docs.limit(0)).collect() == []
