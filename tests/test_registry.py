"""Registry, polling and latency jobs against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
import os
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute_feeds as B
from feedlens.operators import graph
from feedlens.plans import registry

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    rows = B.load_fetches(os.path.join(base, "feed_fetches.parquet"))
    return base, B.distinct_by_fetch(rows), B.channels_and_elements(B.documents(rows), rows)


def _norm(url):
    url = B._strip(url)
    if m := re.match(r"([^:/?#]+://)([^/?#]*)(.*)\Z", url, re.S):
        url = m[1].lower() + m[2].lower() + m[3]
    return url.removesuffix("/")


def _refreshed(urls, fetches, languages):
    """``languages``: (fetched_at, fetch_id, language) per feed."""
    last = {}
    for r in sorted(fetches, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        if r["outcome"] in ("ok", "moved"):
            last[_norm(r["url"])] = r
    out = {}
    for u in urls:
        here, hops, seen = B._strip(u["url"]), 0, set()
        while (r := last.get(_norm(here))) and r["outcome"] == "moved" and "://" in (r["location"] or ""):
            if _norm(here) in seen:
                here, hops = B._strip(u["url"]), 0
                break
            seen.add(_norm(here))
            here, hops = B._strip(r["location"]), hops + 1
        stated = [x for x in languages.get(u["feed_id"], []) if B._strip(x[2])]
        lang = B._strip(max(stated)[2] if stated else u["lang"] or "").lower().split("-")[0]
        out[u["feed_id"]] = [here, hops, None, lang or None, u["added_at"], u["active"]]
    for feed, row in out.items():
        row[2] = min(f for f, other in out.items() if _norm(other[0]) == _norm(row[0]))
    return {feed: tuple(row) for feed, row in out.items()}


def test_feed_registry_refresh(spark, case, scratch):
    base, fetches, (channels, _) = case
    by_id = {r["fetch_id"]: r for r in fetches}
    languages = defaultdict(list)
    for fetch, channel in channels.items():
        languages[by_id[fetch]["feed_id"]].append((by_id[fetch]["fetched_at"], fetch, channel[3]))
    urls = pq.read_table(os.path.join(base, "feed_urls.parquet")).to_pylist()
    found = registry.feed_registry_refresh(spark, base, f"{scratch}/registry").collect()
    got = {r.feed_id: (r.url, r.hops, r.keep_id, r.lang, r.added_at.replace(tzinfo=UTC), r.active) for r in found}
    want = _refreshed(urls, [r | {"outcome": B.outcome(r)} for r in fetches], languages)
    assert {k: (*v[:4], v[4].replace(tzinfo=UTC), v[5]) for k, v in want.items()} == got
    assert spark.read.parquet(f"{scratch}/registry").count() == len(urls)


def test_redirects_chain_meet_and_loop(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    link = lambda i, a, b, outcome="moved": {"fetch_id": i, "fetched_at": t, "url": a, "outcome": outcome, "location": b}
    hops = [link(i, f"http://A/{i}", f"http://a/{i + 1}/") for i in range(20)]
    loop = [link(30, "http://l/1", "http://L/2"), link(31, "http://l/2/", " http://l/3"), link(32, "http://l/3", "http://l/2"), link(33, "http://s", "http://s/")]
    other = [link(40, "http://b", "/relative"), link(41, "http://c", "http://d"), link(42, "http://c", None, "ok"), link(43, "http://c", None, "timeout")]
    urls = ["http://a/0", " HTTP://A/5/", "http://a/20", "http://l/1", "http://l/2", "http://s", "http://b", "http://c", "no scheme/"]
    rows = [{"feed_id": i, "url": u, "lang": [" EN-us", "-", None][i % 3], "added_at": t, "active": i % 2 == 0} for i, u in enumerate(urls)]
    languages = {0: [(t, 1, "de-AT"), (t, 2, " \n")], 5: [(t, 1, "fr"), (t, 3, "RU")]}
    stated = [(feed, *x) for feed, own in languages.items() for x in own]
    found = registry.refresh_registry(
        spark.createDataFrame(rows, "feed_id long, url string, lang string, added_at timestamp, active boolean"),
        spark.createDataFrame(hops + loop + other, "fetch_id long, fetched_at timestamp, url string, outcome string, location string"),
        spark.createDataFrame(stated, "feed_id long, fetched_at timestamp, fetch_id long, language string"),
    )
    want = _refreshed(rows, hops + loop + other, languages)
    assert {r.feed_id: (r.url, r.hops, r.keep_id, r.lang) for r in found.collect()} == {k: v[:4] for k, v in want.items()}
    assert want[0][:3] == ("http://a/20/", 20, 0) and want[3][1] == want[4][1] == want[5][1] == 0
    none = spark.createDataFrame([], "node string, next string, label string")
    assert graph.follow_links(none).count() == 0


def test_fetch_latency_by_host(spark, case):
    base, fetches, _ = case
    timed = {r["fetch_id"]: r["response_ms"] for r in pq.read_table(os.path.join(base, "fetch_timings.parquet")).to_pylist()}
    hosts = defaultdict(list)
    for r in fetches:
        m = re.search(r"://([^/?]*)", B._strip(r["url"]))
        hosts[m[1].lower() if m else ""].append((B.outcome(r), timed.get(r["fetch_id"])))
    want = {}
    for host, own in hosts.items():
        ms = sorted(x for _, x in own if x is not None)
        rank = lambda p, ms=ms: ms[-(-p * len(ms) // 100) - 1] if ms else None
        want[host] = (len(own), sum(o == "timeout" for o, _ in own), len(ms), sum(x > 10_000 for x in ms), rank(50), rank(95), rank(100))
    got = {r.host: (r.n_fetches, r.n_timeouts, r.n_timed, r.n_slow, r.p50_ms, r.p95_ms, r.max_ms) for r in registry.fetch_latency_by_host(spark, base).collect()}
    assert got == want


def test_feed_poll_schedule(spark, case):
    base, fetches, (channels, elements) = case
    polls, ttls = defaultdict(list), defaultdict(list)
    for r in fetches:
        polls[r["feed_id"]].append(r["fetched_at"])
        if r["fetch_id"] in channels:
            own = [value for (fetch, _), (name, value) in sorted(elements.items()) if fetch == r["fetch_id"] and name == "ttl"] if r["feed_id"] % 5 == 0 else None
            if own and re.fullmatch("[0-9]+", B._strip(own[0])) and int(B._strip(own[0])) < 2**63:
                ttls[r["feed_id"]].append((r["fetched_at"], r["fetch_id"], int(B._strip(own[0]))))
    got = {r.feed_id: r for r in registry.feed_poll_schedule(spark, base).collect()}
    assert set(got) == set(polls)
    for feed, at in polls.items():
        at.sort()
        gaps = [(b - a) / dt.timedelta(minutes=1) for a, b in zip(at, at[1:], strict=False)]
        row, pace = got[feed], statistics.median(gaps) if gaps else None
        assert (row.n_polls, row.interval_min) == (len(at), pace if pace is None else pytest.approx(pace))
        if feed % 5 == 0:
            ttl = max(ttls[feed])[2] if ttls[feed] else None
            assert row.ttl_min == ttl and row.polls_per_ttl == (pytest.approx(ttl / pace) if ttl is not None and pace else None)
