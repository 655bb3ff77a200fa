"""Whole corpus jobs against plain-Python restatements, on small tables with nulls and repeated rows among them."""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from hashlib import sha1, sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(base):
    rows = pq.read_table(os.path.join(base, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def test_packed_sequences_hold_every_id(spark, base, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {doc: [*own.ids, 2] for doc, own in zip(docs, tokenizer.encode_batch(list(docs.values()), add_special_tokens=False), strict=True)}
    rows = sorted(jobs.packed_sequences(spark, base).collect(), key=lambda r: (r.doc_id, r.piece))
    at, rooms = defaultdict(int), defaultdict(list)
    for r in rows:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.start, crc32(own.tobytes())) == (at[r.doc_id], r.ids_crc32) and (r.piece == 0 or r.length == 1024)
        at[r.doc_id] += r.length
        rooms[r.sequence_id].append((r.offset, r.length))
    assert at == {doc: len(own) for doc, own in ids.items()}
    for held in rooms.values():
        held.sort()
        assert [a for a, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 1024


def test_document_secrets_by_fixed_patterns(spark, base, docs):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, lambda m: len(m[2]) >= 8), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    found = {r.doc_id: r for r in jobs.document_secrets(spark, base).collect()}
    assert set(found) == set(docs)
    for doc, text in docs.items():
        spans = sorted((m.start(), i, m.end()) for i, (_, pattern, good) in enumerate(kinds) for m in pattern.finditer(text) if good(m))
        r, listed = found[doc], [f"{kinds[i][0]}:{a}:{b}" for a, i, b in spans]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(i == k for _, i, _ in spans) for k in range(3)]
        assert r.base_sha256 == sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(r.spans.split(",")) | {""}


def test_archived_pages(spark, base):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in pq.read_table(os.path.join(base, "pages.parquet")).to_pylist()}
    last = {html: page for page, html in sorted(pages.items())}
    found = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, base).collect()}
    assert found == {
        page: (len(html), base64.b32encode(sha1(html).digest()).decode(), "response" if last[html] == page else "revisit", None if last[html] == page else last[html])
        for page, html in pages.items()
    }


def test_repeated_passages_and_exact_copies(spark, base, docs):
    words, first = {doc: WORD.findall(text) for doc, text in docs.items()}, {}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][k : k + 13]), doc)
    want = {}
    for doc, own in words.items():
        gone = {i for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < doc for i in range(k, k + 13)}
        want[doc] = len(own), len(gone), sha256(" ".join(w for i, w in enumerate(own) if i not in gone).encode()).hexdigest()
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, base).collect()} == want
    keep = {text: doc for doc, text in sorted(docs.items())}
    assert {r.doc_id: (r.keep_id, r.kept) for r in jobs.exact_copies(spark, base).collect()} == {doc: (keep[t], keep[t] == doc) for doc, t in docs.items()}


def test_toxicity_is_learned_and_held_out(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = {r["doc_id"]: r["toxic"] for r in pq.read_table(os.path.join(base, "labels.parquet")).to_pylist()}
    rows = jobs.toxicity_scores(spark, base).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in rows)
    tried = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(tried) > 50 and sum(a == b for a, b in tried) / len(tried) > 0.9


def test_pipeline_leads_to_training_sequences(spark, data_root, scratch):
    """Stages only drop or mask documents, and the ids of every sequence follow from the stored stages."""
    places = corpus_pipeline.run(spark, os.path.join(data_root, "odd"), f"{scratch}/out").collect()
    stages = [name for name, _ in corpus_pipeline.STAGES]
    sizes = [spark.read.parquet(f"{scratch}/out/{name}").count() for name in stages[:-1]]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == len({r.doc_id for r in places}) > 100
    sequences = {r.sequence_id: r.ids for r in corpus_pipeline.sequences(spark, f"{scratch}/out").collect()}
    for r in places:
        assert crc32(np.array(sequences[r.sequence_id][r.offset : r.offset + r.length], "<u4").tobytes()) == r.ids_crc32
