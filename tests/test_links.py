"""Links from news items to wiki pages, against a plain search."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
import regex

import brute_feeds as B
from feedlens.functions.text import SENTENCE_PATTERN, TOKEN_PATTERN
from feedlens.operators.links import page_links

# the JVM's white space is ASCII only; both patterns name it inside brackets
_SENTENCE, _TOKEN = (regex.compile(p.replace("\\s", "\\x20\\t\\n\\x0b\\f\\r").replace("\\z", "\\Z")) for p in (SENTENCE_PATTERN, TOKEN_PATTERN))


def _split(text):
    return [[t.lower() for t in _TOKEN.findall(s)] for s in _SENTENCE.findall(text)]


def _links(texts, pages):
    """``texts``: (key, text) pairs; ``pages``: views by title."""
    by_tokens = {}
    for title, views in sorted(pages.items(), key=lambda p: (-p[1], p[0].encode())):
        phrase = tuple(t for s in _split(title.replace("_", " ")) for t in s)
        if sum(bool(regex.search(r"[\p{L}\p{N}]", t)) for t in phrase) >= 2:
            by_tokens.setdefault(phrase, (title, views))
    sizes = sorted({len(p) for p in by_tokens}, reverse=True)
    out = set()
    for key, text in texts:
        for sentence in _split(text):
            owner = {}
            for size in sizes:
                for start in range(len(sentence) - size + 1):
                    page = by_tokens.get(tuple(sentence[start : start + size]))
                    for i in range(start, start + size) if page else ():
                        owner.setdefault(i, page)
            out |= {(*key, *page) for page in owner.values()}
    return out


def test_longest_then_leftmost_mention(spark):
    # made up for the test
    pages = {
        "New_York": 5, "new_york": 9, "New_York_City": 1, "York_City_Hall": 2, "City_Hall_Park_(Ohio)": 3, "Hall_of": 4, "One": 50,
        "-_!": 7, "A_A": 1, "St._Ives": 6, "": 3, "Big:_Bang": 8,
    }
    texts = [
        (1, "In NEW YORK they met."), (2, "The New York City Hall park"), (3, "New. York"), (4, "a a a, one"), (5, ""), (6, None),
        (7, "york city hall of new york city"), (8, "St. Ives, big: bang"), (2, "new york!"),
    ]
    found = page_links(
        spark.createDataFrame(texts, "id long, text string"), ["id"], "text", spark.createDataFrame(list(pages.items()), "title string, views long")
    )
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows) == sorted(_links([((i,), text or "") for i, text in texts], pages))
    assert {r[1] for r in rows if r[0] == 2} == {"New_York_City", "York_City_Hall", "new_york"}
    by_text = defaultdict(set)
    for key, title, _ in rows:
        by_text[key].add(title)
    assert by_text[1] == {"new_york"} and by_text[4] == {"A_A"} and not by_text.keys() & {3, 5, 6}


@pytest.mark.parametrize("broadcast", [(True, True), (True, False), (False, False)])
def test_links_do_not_depend_on_what_is_broadcast(spark, monkeypatch, broadcast):
    """Nulls, repeated rows and phrases that run over the end of a sentence, with few and with many openings and pages."""
    answers = iter(broadcast)
    monkeypatch.setattr("feedlens.operators.links.is_small", lambda df: next(answers))
    pages = {"New_York": 5, "New_York_City": 1, "City_Hall": 2, "a_b": 3, "Big:_Bang": 8}
    texts = [
        (1, "new york city hall"), (1, "new york city hall"), (None, "Over New York"), (None, "a b a b"), (2, None), (3, "In New York. City hall, new york"),
        (4, "new york city hall"), (4, "a b. a b"),
    ]
    found = page_links(
        spark.createDataFrame(texts, "id long, text string"), ["id"], "text", spark.createDataFrame(list(pages.items()), "title string, views long")
    )
    order = lambda row: (row[0] or 0, *row[1:])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(_links([((i,), text or "") for i, text in texts], pages), key=order)


def test_texts_stay_in_place(spark):
    """Texts that already lie together by key are not shuffled again while the pages are few."""
    texts = spark.createDataFrame([(1, "new york")], "id long, text string").repartition("id")
    found = page_links(texts, ["id"], "text", spark.createDataFrame([("New_York", 5)], "title string, views long"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(id#") == 1 and "hashpartitioning(sentence#" not in plan
    assert [tuple(r) for r in found.collect()] == [(1, "New_York", 5)]


def test_no_pages_or_texts(spark):
    texts, pages = spark.createDataFrame([(1, "a b")], "id long, text string"), spark.createDataFrame([("a_b", 1)], "title string, views long")
    assert page_links(texts.limit(0), ["id"], "text", pages).isEmpty() and page_links(texts, ["id"], "text", pages.limit(0)).isEmpty()
