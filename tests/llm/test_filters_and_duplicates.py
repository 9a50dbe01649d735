"""Quality rules, near-duplicates, repeated passages and benchmark items against plain Python. All texts are made up."""

import random
import re

import pyarrow as pa
import pytest

from cropwise.llm import near_duplicates
from cropwise.llm.benchmark_templates import benchmark_matches
from cropwise.llm.near_duplicates import near_duplicate_classes
from cropwise.llm.quality_ratio import quality_verdicts
from cropwise.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdefgh") for _ in range(RANDOM.randint(1, 6))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def changed(text, n):
    words = text.split(" ")
    for i in RANDOM.sample(range(len(words)), n):
        words[i] = "Changed"
    return " ".join(words)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(120), prose(60)
    texts = [None, "", " \n ", "one two", "One  TWO", "é x", base, base, base.upper(), prose(3000)]
    texts += [changed(base, k % 6) for k in range(40)]
    texts += [prose(30) + "\n" + passage + " " + prose(RANDOM.randint(0, 40)) for _ in range(8)]
    texts += [prose(n) for n in range(1, 45)] + ["again " * 90, "a b c\na b c\n\n\na b c"]
    found = [(i, t, "x") for i, t in enumerate(texts)]
    return found + [found[6], found[20], (None, base, "x"), (None, None, None)]


def test_base_counts_and_verdicts(spark, rows):
    trusted = spark.createDataFrame([(i,) for i in (6, 9, 50, None)], "doc_id long")
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA), trusted).select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
    assert sorted(map(repr, [r[:2] for r in got.collect()])) == sorted(map(repr, [r[:2] for r in rows]))
    for _, text, *counts, failed, kept, score in got.collect():
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        expected = [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]
        assert counts == expected
        assert failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        assert kept == (not failed and score >= -0.1)


def test_text_unlike_the_target_is_rejected(spark):
    good = [(i, prose(80)) for i in range(40)]
    junk = [(100 + i, " ".join(f"{w}|{w}" for w in words(prose(80)))) for i in range(10)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    kept = {r.doc_id for r in quality_verdicts(docs, spark.range(20).withColumnRenamed("id", "doc_id")).where("kept").collect()}
    assert kept == {i for i, _ in good}


def expected_classes(rows):
    sets = {}
    for i, text, *_ in rows:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    parent = {i: i for i in sets if i is not None}
    ids = sorted(parent)
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    return sets, parent


@pytest.mark.parametrize("small_node", [24, 3])
def test_near_duplicate_classes(spark, rows, small_node, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sets, parent = expected_classes(rows)
    for r in got:
        assert r.n_shingles == len(sets[r.doc_id]) or r.doc_id is None
        if r.doc_id is not None:
            assert (r.component_id, r.kept) == (parent[r.doc_id], parent[r.doc_id] == r.doc_id)
    unnamed = sorted((r.component_id is None, r.kept) for r in got if r.doc_id is None)
    assert unnamed == [(False, False), (True, True)]


def family(size, copies, family_changes, copy_changes):
    """Texts from one template, each with words of its own, followed by near copies of the last ``copies`` of them."""

    def vary(text, n):
        found = text.split(" ")
        for i in RANDOM.sample(range(len(found)), n):
            found[i] = f"w{RANDOM.randrange(10**9)}"
        return " ".join(found)

    template = prose(200)
    texts = [vary(template, family_changes) for _ in range(size)]
    texts += [vary(text, copy_changes) for text in texts[-copies:]]
    return [(i, text) for i, text in enumerate(texts)]


def similar(a, b):
    a, b = ({tuple(found[i : i + 5]) for i in range(len(found) - 4)} for found in (words(a), words(b)))
    return 100 * len(a & b) >= 75 * len(a | b)


def test_near_copies_among_texts_of_one_template(spark):
    rows = family(200, 60, 6, 2)
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = [(i, i + 60) for i in range(140, 200) if similar(rows[i][1], rows[i + 60][1])]
    assert len(pairs) > 50 and [(i, j) for i, j in pairs if got[i] != got[j]] == []


def test_blocks_connect_all_similar_texts():
    # Near copies are hardly more alike than the other texts of their template.
    rows = family(400, 200, 3, 5)
    sets = near_duplicates._sets([pa.record_batch({"doc_id": [i for i, _ in rows], "text": [text for _, text in rows]})])
    members = [{"node_id": r["doc_id"], "linked": False, "members": r["members"]} for batch in sets for r in batch.to_pylist()]
    part = {i: i for i, _ in rows}
    for batch in near_duplicates._connecting_links([pa.record_batch({"members": [members]})]):
        for a, b in batch.to_pandas().itertuples(index=False):
            old, new = part[a], part[b]
            part = {i: new if p == old else p for i, p in part.items()}
    pairs = [(i, i + 200) for i in range(200, 400) if similar(rows[i][1], rows[i + 200][1])]
    assert len(pairs) > 50 and [(i, j) for i, j in pairs if part[i] != part[j]] == []


def test_repeated_passages(spark, rows):
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    windows = [tuple(found[i : i + 35]) for _, t, _ in rows for found in [words(t)] for i in range(len(found) - 34)]
    repeated = {w for w in windows if windows.count(w) > 1}
    for r in got:
        found = words(r.text)
        gone = {j for i in range(len(found) - 34) if tuple(found[i : i + 35]) in repeated for j in range(i, i + 35)}
        assert (r.n_words, r.n_removed) == (len(found), len(gone))
        assert r.kept_text == " ".join(w for i, w in enumerate(found) if i not in gone)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert quality_verdicts(docs, docs).count() == 0
    assert benchmark_matches(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_reparameterised_questions_are_found_and_inconsistent_ones_are_not(spark):
    question = "If {0} buys {1} apples for {2} dollars and sells {1} pears at noon, how much does {0} earn today?"
    other = "If Tom buys 15 apples for 40 dollars and sells 99 pears at noon, how much does Tom earn today?"
    texts = [question.format("Ann", 3, 5), "Well now. " + question.format("Tom", 12, 30) + " Bye.", other, "", None, prose(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(1, texts[1], 1), (None, texts[0], 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, texts[0]), (7, texts[0]), (8, None), (9, "too short"), (None, texts[0])], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.coverage, r.changed_slots) for r in benchmark_matches(docs, items).collect())
    assert got == [(0, 7, 1.0, 0), (1, 7, 1.0, 3)]


def test_items_with_inserted_words_and_items_of_numbers_are_found(spark):
    item, numbers = words(prose(48)), " ".join(str(n * n) for n in range(20, 40))
    texts = [" ".join([*item[:16], "well", *item[16:32], "then", *item[32:]]), "Add up " + numbers, "Add up " + " ".join(map(str, range(20)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, numbers)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in benchmark_matches(docs, items).collect()) == [(0, 7, 1.0), (1, 8, 1.0)]
