"""Periodic runs against a plain version that tries every start and period. All texts are made up."""

import random
import re

import numpy as np
import pytest

from cropwise.llm.periodic_runs import collapse_periodic_runs, find_runs


def plain_runs(words):
    """(start, length, period) of every stretch that repeats itself and cannot be extended."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_words(rng):
    letters = "abcdefgh"[: rng.randint(1, 8)]
    out = []
    for _ in range(rng.randint(0, 6)):
        if rng.random() < 0.6:
            root = [rng.choice(letters) for _ in range(rng.randint(1, 25))]
            out += (root * rng.randint(1, 6))[: rng.randint(1, 120)]
        else:
            out += [rng.choice(letters) if rng.random() < 0.8 else f"w{rng.random()}" for _ in range(rng.randint(0, 30))]
    return out


def test_runs_equal_plain_search():
    rng = random.Random(4)
    texts = [made_up_words(rng) for _ in range(1500)]
    codes = {w: i for i, w in enumerate({w for t in texts for w in t})}
    words = np.array([codes[w] for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    found = [[] for _ in texts]
    for start, end, period in find_runs(words, text).tolist():
        found[text[start]].append((start - first[text[start]], end - start, period))
    for own, words_of in zip(found, texts, strict=True):
        assert own == plain_runs(words_of), words_of


@pytest.mark.parametrize("period", [1, 7, 9, 40_000])
def test_very_long_texts(period):
    root = np.random.default_rng(1).integers(0, 2**60, period).astype(np.uint64)
    words = np.concatenate(([np.uint64(1)], np.tile(root, 120_000 // period), [np.uint64(2)]))
    size = period * (120_000 // period)
    assert find_runs(words, np.zeros(len(words), int)).tolist() == [[1, size + 1, period]]


def test_documents_keep_one_period(spark):
    texts = ["one two " * 6, " x\t" + "\n".join(["é b c"] * 4) + " end ", None, "", "  ", "a b", "a " * 50_000, "one two " * 6]
    docs = spark.createDataFrame([(i or None, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    rows = {r["doc_id"] or 0: r for r in collapse_periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if i == 6 else plain_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["n_words"] == len(words)
        assert rows[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapse_periodic_runs(docs.limit(0)).collect() == []
