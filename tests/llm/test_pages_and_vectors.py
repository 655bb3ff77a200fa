"""Web archives, page languages and vector search on small made-up rows."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm import language, vector_search, warc


def test_archives_give_back_every_page(spark, scratch):
    rng = random.Random(2)
    long = "".join(rng.choices("abc \r\n<>é", k=5000))
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n"), (5, "u", "WARC/1.1\r\n\r\n")]
    pages += [(6, "u", long + "!"), (6, "u", long + "!"), (None, "u", "x")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", segment_bytes=700)
    records = warc.read_records(spark, f"{scratch}/w")
    assert records.where("type = 'continuation'").count() > 10
    found = warc.archived_payloads(warc.reassemble(records)).collect()
    assert len(found) == len(pages)
    payload = {r.record_id.split(":")[2]: r for r in found}
    assert payload["2"].payload.decode() == long and payload["6"].payload.decode() == long + "!"
    assert payload["1"].record_type == "revisit" and payload["1"].refers_to == payload["2"].record_id
    assert payload["1"].payload_bytes == len(long.encode()) and payload["3"].record_type == "revisit"
    assert payload["None"].payload == b"x"

    broken = records.where("number is null or number != 3")
    lost = {r.record_id.split(":")[2] for r in warc.archived_payloads(warc.reassemble(broken)).where("payload_bytes is null").collect()}
    assert lost == {"2", "6"}


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vector_search, "PASS_QUERIES", 3)
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(150)] + [(i, [0.5] * 6) for i in range(150, 200)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [9.0] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = frame.select("vec_id", vector_search.scaled("embedding").alias("vector"))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    whole = {i: np.floor(1024 * np.float32(v).astype(float)) for i, v in rows}
    for query in range(0, 200, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert [(r.rank, -r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [
            (k, *pair) for k, pair in enumerate(scores, 1)
        ]


def test_scores_of_large_components_are_exact(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-300_000_000, 300_000_000) for _ in range(64)]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_k(vectors, vectors.where("vec_id < 3"), k=4).collect()
    for query in range(3):
        scores = sorted((-sum(a * b for a, b in zip(rows[query][1], v, strict=True)), i) for i, v in rows if i != query)[:4]
        assert sorted((r.rank, -r.score, r.vec_id) for r in found if r.query_id == query) == [(k, *pair) for k, pair in enumerate(scores, 1)]


def test_blocks_under_the_bounds_are_skipped():
    """Clustered vectors: most blocks cannot hold a query's best."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (20, 8))
    vectors = np.repeat(centres, vector_search.BLOCK_ROWS, axis=0) + rng.integers(-5, 5, (20 * vector_search.BLOCK_ROWS, 8))
    ids = np.arange(len(vectors))
    asked = vectors[:: 2 * vector_search.BLOCK_ROWS]
    (query, own, scores), scored = vector_search.search_blocks(asked, np.full(len(asked), -1), vectors, ids, 10)
    assert scored < 0.5 * len(asked) * len(vectors)
    whole = asked @ vectors.T
    for q in range(len(asked)):
        assert sorted(scores[query == q]) == sorted(whole[q])[-10:]


def test_archives_of_others_are_read(spark, scratch):
    """Made-up records: no digest, framing removed but announced, a wrong digest, no length, and an archive that breaks off."""
    record = lambda head, body: f"WARC/1.0\r\n{head}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    name = lambda i: f"WARC-Type: response\r\nWARC-Record-ID: <urn:{i}>\r\n"
    chunked = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    whole = record(name(1), chunked + "4;x=y\r\nwiki\r\n0\r\n\r\n") + record(name(2), chunked + "<html>plain") + record(name(3), "HTTP/1.1 200 OK\r\nContent-Length: x\r\n\r\nbody")
    whole += record(name(4) + "WARC-Payload-Digest: sha1:WRONG\r\n", "HTTP/1.1 200 OK\r\n\r\nbody") + b"WARC/1.0\r\nWARC-Type: response\r\n\r\n"
    os.makedirs(f"{scratch}/w")
    for file, content in (("a.warc", whole), ("b.warc.gz", gzip.compress(whole)[:-40]), ("c.warc", b"")):
        with open(f"{scratch}/w/{file}", "wb") as out:
            out.write(content)
    records = warc.read_records(spark, f"{scratch}/w")
    assert records.where("type = 'broken'").count() == 2
    found = {r.record_id: r.payload and r.payload.decode() for r in warc.archived_payloads(warc.reassemble(records)).collect()}
    assert found == {"urn:1": "wiki", "urn:2": "<html>plain", "urn:3": "body", "urn:4": None}


def test_host_and_markup_settle_short_pages(spark):
    rng = random.Random(4)
    parts = {"aa": ["kra", "tok", "zik"], "bb": ["lou", "mie", "nao"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 40), lang.upper() if i % 2 else lang) for i in range(20) for lang in parts] + [(None, "aa"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://{lang}.example.{lang}/", f"<html lang='{lang}'><style>kra tok</style><p>{text(lang, 30)}") for i, lang in enumerate(["aa", "bb"] * 20)]
    pages += [(100, "https://bb.example.bb/x", "<p>"), (101, "http://aa.example.aa", None), (102, None, None)]
    found = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled).collect()}
    assert [found[i].language for i in range(40)] == ["aa", "bb"] * 20
    assert (found[100].language, found[100].text_language, found[101].language) == ("bb", None, "aa")
    assert len(found) == 43 and all(0 < r.probability <= 1 for r in found.values())
    nothing = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled.where(F.lit(False)))
    assert nothing.where("language is null").count() == 43


def test_every_letter_of_a_text_without_spaces_counts(spark):
    """Made-up scripts without spaces: pages open alike and differ only far behind."""
    rng = random.Random(7)
    run = lambda letters, n: "".join(rng.choices(letters, k=n))
    labelled = [(run(letters, 300), lang) for _ in range(20) for lang, letters in (("xa", "กขคงจ"), ("xb", "ฉชซญฎ"))]
    pages = [(i, "http://h/", "ฑฒณดต" * 10 + run("กขคงจ" if i % 2 else "ฉชซญฎ", 100)) for i in range(20)]
    found = language.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(labelled, "text string, lang string")
    )
    assert {r.page_id: r.text_language for r in found.collect()} == {i: "xa" if i % 2 else "xb" for i in range(20)}
