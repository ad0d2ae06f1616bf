"""Language, toxicity, digests, URL rules and archives on small made-up rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identified_language, not_toxic
from lakehold.llm import digests, language, toxicity, urls, warc
from lakehold.llm.queries import id_fold, table
from lakehold.llm.storage import fresh_folder


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


def test_languages_of_held_out_documents(spark, folder):
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.filter(id_fold(4) != 2))
    found = docs.filter(id_fold(4) == 2).select("lang", language.language_column(F.col("text"), model)["lang_pred"].alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([(1, "the cat and the dog " * 3, "en"), (2, None, "de"), (3, "x", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(known)
    rows = spark.createDataFrame([(None,), ("",), ("12 $$",), ("é",), ("the cat " * 90000,)], "text string")
    found = [r[0] for r in rows.select(language.language_column(F.col("text"), model)["lang_pred"]).collect()]
    assert found == ["und", "und", "und", "en", "en"]


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "the cat and the dog", None), (2, "12 $$", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in identified_language(spark, docs, "").collect()) == [1, 4]


def test_toxicity_of_held_out_documents(spark, folder):
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(id_fold(5) != 0))
    scored = docs.join(labels, "doc_id").filter(id_fold(5) == 0).select("toxic", toxicity.toxicity_column(F.col("text"), model).alias("s"))
    rows = scored.collect()
    assert np.mean([r.s >= 0.5 for r in rows if r.toxic]) > 0.8
    assert np.mean([r.s >= 0.5 for r in rows if not r.toxic]) < 0.01


def test_toxicity_of_a_sample_keeps_the_real_share(spark):
    """Made-up texts that tell nothing about their label; a tenth are toxic."""
    docs = spark.range(2000).selectExpr("id AS doc_id", "'some words' AS text", "int(id % 10 = 0) AS toxic")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), per_label=100)
    assert abs(model.score(toxicity.terms(b"some words")) - 0.1) < 0.03


@pytest.mark.parametrize("labels", [[], [(1, 0, 1)], [(i, 0, 1) for i in range(9)], [(1, 1, 0), (2, 0, 1)]])
def test_documents_stay_when_toxicity_cannot_be_learned(spark, tmp_path, labels):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(["some words", None, "", "other words"])], "doc_id long, text string, _score int")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = not_toxic(spark, docs, str(tmp_path))
    assert sorted(kept.collect()) == sorted(docs.collect()) and kept.schema == docs.schema


def test_pairs_of_terms_count_together():
    """Made-up words: either alone is harmless, both together are toxic."""
    rng, rows, labels = np.random.default_rng(8), [], []
    for i in range(2000):
        pair = [b"insult", b"group"][: 1 + (i % 3 == 0)] if i % 2 else [b"group"]
        rows.append(toxicity.terms(b" ".join([*pair, *(b"w%d" % k for k in rng.integers(0, 50, 5))])).astype(np.int64))
        labels.append(int(len(pair) == 2))
    model = toxicity.fit(rows, np.array(labels), steps=3000)
    score = lambda t: model.score(toxicity.terms(t))
    assert score(b"insult group") > 0.5 > max(score(b"insult"), score(b"group"), score(None))


def test_digests_tell_edits_from_other_texts(spark, folder):
    texts = [r.text or "" for r in table(spark, folder, "documents").orderBy("doc_id").limit(200).collect()]
    own = [digests.digest(t.encode()) for t in texts]
    edited = [digests.digest((a[: len(a) - len(a) // 4] + b[: len(a) // 4]).encode()) for a, b in zip(texts, texts[1:], strict=False)]
    near, far = digests.likeness(own[:-1], edited), digests.likeness(own[:-1], own[1:])
    assert np.mean(np.array(near) > np.array(far)) > 0.98
    assert digests.likeness([own[0], None], [own[0], own[0]]) == [1.0, None]
    assert digests.digest(b"") == digests.digest(b"")


def test_longest_url_rule_wins(spark):
    pages = spark.createDataFrame(
        [(1, "http://WWW.Example.net/en/x?q"), (2, "https://example.net/de/"), (3, "ftp://notexample.com/a"), (4, None), (5, "example.com/bad"), (6, "http://example.com/badly#f"), (6, "http://example.com/badly#f"), (7, "http://net")],
        "page_id long, url string",
    )
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/bad", "block"), (None, "/", "block")]
    found = sorted(urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect())
    assert [tuple(r) for r in found] == [
        (1, "www.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "example.net", "/de/", "net/", "block"),
        (3, "notexample.com", "/a", None, "allow"),
        (4, "", "", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "example.com", "/badly", "example.com/bad", "block"),
        (6, "example.com", "/badly", "example.com/bad", "block"),
        (7, "net", "", None, "allow"),
    ]


@pytest.mark.parametrize("split_bytes", [1500, 128 << 20])
def test_archives_survive_records_inside_payloads(spark, split_bytes):
    """The payloads are made to look like records, with lengths that lead astray."""
    fake = "x" * 50 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" + "y" * 300
    html = [None, "", "short", "short", "ü" * 80, "ü" * 80, fake % 5, fake % 99999, fake % 7 + "WARC/1.1\r\n" * 3]
    html += [fake % 5 + str(i) for i in range(20)] + [f"page {i} " * 50 for i in range(30)]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        path = fresh_folder(spark, "archives")
        warc.write_archives(pages.repartition(2), path)
        found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(warc.read_archives(spark, path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    wanted = {}
    for i, h in enumerate(html):
        data, first = (h or "").encode(), html.index(h)
        again = len(data) >= 100 and first < i
        wanted[i] = (len(data), sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
    assert found == wanted


def test_pages_with_odd_line_ends_in_their_url(spark):
    """Made-up URLs that hold marks which end a line elsewhere, before what looks like a header."""
    rows = [(i, f"http://x.example/{mark}Content-Length: 1{mark}WARC-Type: revisit", f"<p>{i}</p>") for i, mark in enumerate("\u2028\u2029\x85\x0b\n\r")]
    path = fresh_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.archived_pages(warc.read_archives(spark, path)).collect()}
    assert {i: (r.record_type, r.payload_digest) for i, r in found.items()} == {i: ("response", sha256(html.encode()).hexdigest()) for i, _, html in rows}
