"""Ranked search against scoring every document in plain Python, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, k):
    held = [(doc_id, Counter(terms), len(terms)) for doc_id, text in docs if (terms := _terms(text))]
    total, holding = sum(n for *_, n in held), Counter(term for _, counts, _ in held for term in counts)
    rows = []
    for item_id, text in dict.fromkeys(queries):
        scored = []
        for doc_id, counts, n in held:
            m = 25 + 75 * n * len(held) // total
            weight = lambda term: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[term] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in _terms(text))
            scored += [(-score, math.inf if doc_id is None else doc_id)] if score else []
        rows += [(item_id, i + 1, None if doc_id == math.inf else doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(map(str, rows))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdké7ЖA" for b in ("a", "ei", "O")]
    texts = [rng.choice(" \n-_\x00'").join(rng.choices(words, range(1, 22), k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "...", texts[3], texts[3], "ba " * 5000, "ba"]
    return [*enumerate(texts), (None, texts[3]), (7, texts[7]), (7, texts[7])]


def test_ranks_equal_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", 40)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 3000)
    queries = [(i, text) for i, text in docs[:40]] + [(900, None), (901, "unheard"), (902, "ba ba BA dO"), (902, "ba ba BA dO"), (None, "kei")]
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as n").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "3 as rank", "4 as query"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(str(tuple(row)) for row in found.collect()) == _expected(docs, queries, 10)


def test_empty_tables_give_no_rows(spark):
    empty = lambda name: spark.createDataFrame([], f"{name} long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(empty("doc_id"), some).count() == 0
    assert ranked_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), empty("item_id")).count() == 0


def test_reading_stops_before_the_lists_end():
    """A few documents stand out in both lists; ties at the last place are all returned."""
    rng = np.random.default_rng(1)
    gains = [rng.integers(1, 50, 5000) for _ in range(2)]
    for own in gains:
        own[[5, 7, 9, 11]] = [900, 800, 700, 700]
    order = [np.argsort(-own, kind="stable") for own in gains]
    docs, scores, read = ranked_search.best_of_lists([(o, own[o]) for o, own in zip(order, gains, strict=True)], 5000, 3, first_read=4)
    assert dict(zip(docs.tolist(), scores.tolist(), strict=True)) == {5: 1800, 7: 1600, 9: 1400, 11: 1400} and read < 100
