"""Overlaps of the tokens of two tokenizers, against a plain version that looks at every pair. All texts are made up."""

import hashlib
import os
import random
from collections import Counter
from functools import cache

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cropwise.llm.token_alignment import align_tokens, byte_level_alphabet

RANDOM = random.Random(11)
PIECES = ["a", " ", "  ", "é", "\n", " \n", "'s", " the", "12", ".", "漢字", '"', "\t", "don't", "÷a", "l'été", "\nWord", "\r", ",", "<|endoftext|>", "</s>", " übermäßig", "😀"]


@pytest.fixture(scope="module")
def models():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def loaded(byte_level, pieces):
    return Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)


def plain_tokens(models, text):
    """(ids, byte ranges) of both sides by encoding the whole text; nothing if either does not give it back."""
    if not text:
        return None
    (a, b), alphabet = loaded(*models), byte_level_alphabet()
    a.encode_special_tokens = True
    found = a.encode(" " + text, add_special_tokens=False)
    of_b = b.encode(text)
    parts_a = [bytes(alphabet[c] for c in t) for t in found.tokens]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in of_b]
    if b"".join(parts_a) != (" " + text).encode() or b"".join(parts_b) != (" " + text).encode():
        return None
    out = []
    for ids, parts in ((found.ids, parts_a), (of_b, parts_b)):
        ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        out.append([(i, e - len(p), e) for i, e, p in zip(ids, ends, parts, strict=True)])
    return out


def plain_alignment(models, texts):
    links, groups, sizes = [], [], []
    for text in texts:
        a, b = plain_tokens(models, text) or ([], [])
        links.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
        cuts = [0, *sorted({x[2] for x in a} & {y[2] for y in b})]
        inside = lambda side, i, j: ",".join(str(t[0]) for t in side if i < t[2] <= j)
        groups.append([f"{inside(a, i, j)}|{inside(b, i, j)}" for i, j in zip(cuts, cuts[1:], strict=False)])
        sizes.append((len(a), len(b)))
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for own, parts, (n_a, n_b) in zip(links, groups, sizes, strict=True):
        digest = hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else ""
        rows.append((n_a, n_b, len(parts), len(own), digest, sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own)))
    return rows, counts


def test_alignment_equals_comparison_of_all_tokens(spark, models):
    texts = ["".join(RANDOM.choice(PIECES) for _ in range(RANDOM.randint(0, 25))) for _ in range(300)]
    texts += [None, "", " ", "\n", "odd ▁ mark", "a ▁", "one two three", "one two three", "long words " * 3000]
    rows, counts = plain_alignment(models, texts[:-1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts[:-1])], "doc_id long, text string, n_links string").repartition(3)
    documents, id_pairs = align_tokens(docs, *models)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in documents.collect()}
    assert [found[i] for i in range(len(rows))] == rows
    assert {(r["a_id"], r["b_id"]): r["total"] for r in id_pairs.collect()} == counts


def test_long_text_null_ids_and_empty_table(spark, models):
    docs = spark.createDataFrame([(None, "long words " * 30_000), (None, None), (3, "x"), (3, "x")], "doc_id long, text string")
    rows = align_tokens(docs, *models)[0].collect()
    assert sorted((r["doc_id"] is None, r["n_links"]) for r in rows) == [(False, 1), (False, 1), (True, 0), (True, 60_001)]
    documents, id_pairs = align_tokens(docs.limit(0), *models)
    assert documents.collect() == [] and id_pairs.collect() == []
