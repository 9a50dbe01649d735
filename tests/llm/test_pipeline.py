"""The stages of the corpus pipeline on made-up documents whose columns are named like those that stages add."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

NAMES = ["words", "lines", "weights", "spans", "two words", "score", "n_words", "kept_text", "kept", "others"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))
    passage, item, first = prose(50), prose(20), prose(120)
    texts = [first, first + " end", f"{prose(60)} {passage}", f"{prose(60)} {passage}", f"{prose(40)} {item} {prose(40)}", "few words", "", None, prose(80)]
    rows = [(i, t, *[f"{name} {i}" for name in NAMES]) for i, t in enumerate(texts)] + [(None, prose(70), *[None] * len(NAMES))]
    schema = "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in NAMES)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_the_columns_of_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given = {r["doc_id"]: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        kept[name] = {r["doc_id"]: r for r in out.collect()}
        for doc_id, row in kept[name].items():
            assert row[2:] == given[doc_id][2:]
    assert not {5, 6, 7} & set(kept["quality rules"])
    assert set(given) - set(kept["near-duplicates"]) == {1}
    assert set(given) - set(kept["benchmark items"]) == {4}
    assert {i for i, r in kept["repeated passages"].items() if r["text"] != given[i]["text"]} == {0, 1, 2, 3}
    assert len(kept["repeated passages"][2]["text"].split()) == 60


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).collect() == []
