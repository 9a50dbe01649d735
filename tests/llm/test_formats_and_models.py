"""Token files, web archives, batches, page texts, toxicity and licences. All texts and pages are made up."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cropwise.llm.encoding import encoder
from cropwise.llm.length_buckets import bucket_lengths, pack_batches
from cropwise.llm.license_notices import NOTICES, find_license_notices
from cropwise.llm.page_text import extract_main_text, main_text
from cropwise.llm.token_records import frame, read_frame, read_token_records, write_token_records
from cropwise.llm.toxicity_kernel import score_toxicity, train_toxicity
from cropwise.llm.warc_bundles import read_bundles, read_record, write_bundles

RANDOM = random.Random(3)
PIECES = ["a", " ", "  ", "é", "\n", " \n", "'s", " the", "12", ".", "漢", '"', "\t", "don't", "×", "÷a", "l'été", "\nWord", " ", " ", ",", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(tokenizer, text):
    return encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_encoding_equals_plain_encoding(tokenizer):
    texts = ["".join(RANDOM.choice(PIECES) for _ in range(RANDOM.randint(0, 30))) for _ in range(5000)] + [None, "", " ", "x"]
    ids, edges = encoder(tokenizer).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[edges[i] : edges[i + 1]].tolist() == plain_ids(tokenizer, text), repr(text)


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    texts = [(5, "five words are in here"), (2, None), (2, None), (9, ""), (None, "no id"), (3, "long " * 5000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, start int")
    index = write_token_records(docs, str(tmp_path / "t"), tokenizer, file_bytes=50)
    expected, start = [], 0
    for i, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain_ids(tokenizer, text), 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_records(spark, str(tmp_path / "t")).collect()), key=lambda r: r[1]) == expected
    entry = index.where("doc_id = 5").first()
    with open(tmp_path / "t" / "records" / entry.file, "rb") as stream:
        stream.seek(entry.offset)
        assert read_frame(stream)[1].tolist() == [*plain_ids(tokenizer, "five words are in here"), 2]
    assert write_token_records(docs.limit(0), str(tmp_path / "e"), tokenizer).count() == 0


def test_damaged_records_are_noticed():
    import io

    record = bytearray(frame(1, np.array([70_000, 5], np.uint32)))
    assert read_frame(io.BytesIO(record))[1].tolist() == [70_000, 5]
    record[20] ^= 1
    with pytest.raises(ValueError):
        read_frame(io.BytesIO(record))


def test_bucket_lengths_have_least_padding():
    rng = np.random.default_rng(0)
    for _ in range(40):
        lengths, counts = np.sort(rng.choice(30, 8, replace=False) + 1), rng.integers(1, 9, 8)
        padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))
        best = min(padding((*chosen, lengths[-1])) for chosen in itertools.combinations(lengths[:-1], 2))
        assert padding(bucket_lengths(lengths, counts, 3)) == best


def test_batches_hold_every_token_within_the_budget(spark, tokenizer):
    texts = [None, "", *("word " * RANDOM.randint(1, 90) for _ in range(60)), "long " * 700]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")], "doc_id long, text string, slot string")
    rows = pack_batches(docs, tokenizer, max_length=256, buckets=4, batch_tokens=1024).collect()
    sizes = {i: len(plain_ids(tokenizer, t)) + 1 for i, t in enumerate(texts)}
    assert sum(r.n_tokens for r in rows) == sum(sizes.values()) + sizes[3]
    assert len({(r.batch_id, r.slot) for r in rows}) == len(rows)
    for r in rows:
        assert r.ids == [*plain_ids(tokenizer, texts[r.doc_id]), 2][r.first_token : r.first_token + r.n_tokens]
    for _, batch in itertools.groupby(sorted(rows, key=lambda r: r.batch_id), key=lambda r: r.batch_id):
        batch = list(batch)
        assert len({r.bucket_length for r in batch}) == 1 and sum(r.bucket_length for r in batch) <= 1024
        assert all(r.n_tokens <= r.bucket_length for r in batch)
    assert pack_batches(docs.limit(0), tokenizer).count() == 0


def test_archived_pages_round_trip(spark, tmp_path):
    same = "<p>é" + "x" * 200
    pages = [(4, "http://a.example/\r\n x", same), (2, None, same), (7, "u", same), (1, "u", "short"), (3, "u", "short"), (5, "u", None), (None, "u", same), (2, None, same)]
    docs = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    index = write_bundles(docs, str(tmp_path / "w"), frame_bytes=300)
    expected = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        again = len(body) >= 100 and page_id != 2
        expected.append((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", 2 if again else None))
    assert sorted(map(repr, map(tuple, read_bundles(spark, str(tmp_path / "w")).collect()))) == sorted(map(repr, expected))
    fields, _, body = read_record(str(tmp_path / "w"), index.where("page_id = 3").first().asDict())
    assert fields["WARC-Type"] == "response" and body == b"short"


def test_main_text_leaves_boilerplate_out():
    html = """<html><head><title>t</title><script>"</p>"</script></head><body><header>site</header><div class="ad">buy</div>
    <article><header><h1>A &amp; B</h1></header><p>one <b>t</b>wo<br>three<p class="notice">n<p>four &am<form>f</form></article>
    <section id="comments"><article>c</article></section><aside>s</aside><footer>&copy;</footer>"""
    assert main_text(html) == "A & B one two three four &am"
    assert main_text("<body><nav>n</nav><div>only text</div>") == "only text"
    assert main_text("") == main_text("<!-- open") == main_text("<script>x") == ""


def test_branches_that_never_vary_are_cut(spark):
    page = "<body><div class='top'>Welcome to this site</div><div class='story'>{}</div></body>"
    pages = [(i, "http://a.example/x", page.format(f"story {i}")) for i in range(20)]
    pages += [(100 + i, "http://copies.example/", page.format("one story")) for i in range(20)] + [(None, None, None)]
    rows = extract_main_text(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, text int")).collect()
    got = {r.page_id: r.text for r in rows}
    assert all(got[i] == f"story {i}" for i in range(20))
    assert got[100] == "Welcome to this site one story" and got[None] == ""
    assert all(r.n_chars == len(r.text) for r in rows)


def test_toxicity_on_held_out_texts(spark):
    # Invented insults, so that the machine can know them from the labels only.
    insults, syllables = ["grobnik", "flunzpat", "wurmsock"], ["ta", "le", "mi", "so", "ren", "da", "ki", "vo"]
    plain = lambda: ["".join(RANDOM.choice(syllables) for _ in range(3)) for _ in range(30)]
    rows = [(i, " ".join(plain() + [RANDOM.choice(insults)] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:])
    assert right >= 95
    odd = ["ta le g r o b n i k", "flun-zpat!", "wurmmsock", None, "", "tale miso"]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model)
    assert [r.score >= 0.5 for r in sorted(scored.collect())] == [True, True, True, False, False, False]
    nothing = train_toxicity(docs.limit(0), docs.limit(0))
    assert 0 <= score_toxicity(docs.limit(1), nothing).first().score <= 1


def test_license_notices(spark):
    filler = "some other words stand here and there in between".split()
    texts = [(i, " ".join(filler[: i % 7]) + " " + text + ". " + " ".join(filler), license_id) for i, (license_id, text) in enumerate(NOTICES)]
    texts += [(90, "released under the", None), (91, None, None), (92, "the terms of the MIT building license", None), (93, "word " * 3000, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, license_id string")
    notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    found = {(r.doc_id, r.license_id) for r in find_license_notices(docs, notices).collect()}
    assert {(i, license_id) for i, _, license_id in texts if license_id} <= found
    assert not {i for i, _ in found} & {90, 91, 92, 93}
    assert find_license_notices(docs, notices.limit(0)).count() == 0


def test_usual_wordings_of_licenses(spark):
    texts = [
        ("MIT", "This project is licensed under the MIT License"),
        ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
        ("GPL-2.0", "You may use it under the GNU General Public License v2"),
        ("Apache-2.0", "Licensed under the Apache License 2.0"),
        ("LGPL-3.0", "covered by the GNU Lesser General Public License version 3"),
        ("LGPL-2.1", "covered by the GNU Lesser General Public License v2.1"),
        ("AGPL-3.0", "covered by the GNU Affero General Public License, version 3"),
        ("ISC", "The code is available under the ISC license"),
        ("BSD-2-Clause", "Distributed under the BSD 2-Clause License"),
        ("BSD-3-Clause", "Distributed under the BSD 3-Clause License"),
    ]
    docs = spark.createDataFrame([(i, f"Some words before. {text}. And some after it.") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = find_license_notices(docs, spark.createDataFrame(NOTICES, "license_id string, text string")).collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(i, license_id) for i, (license_id, _) in enumerate(texts)]


def test_files_are_read_by_several_tasks(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(200)], "doc_id long, text string")
    write_token_records(docs, str(tmp_path / "t"), tokenizer, file_bytes=100)
    records = read_token_records(spark, str(tmp_path / "t"))
    assert records.select(F.spark_partition_id()).distinct().count() > 4
    pages = spark.createDataFrame([(i, None, f"<p>page {i}</p>") for i in range(200)], "page_id long, url string, html string")
    write_bundles(pages, str(tmp_path / "w"), frame_bytes=200, file_bytes=300)
    assert read_bundles(spark, str(tmp_path / "w")).select(F.spark_partition_id()).distinct().count() > 4
