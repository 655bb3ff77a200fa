"""Approximate jobs against exact answers computed from the same tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators import aggregates
from feedlens.plans import pagecounts, store, text


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_titles_within_five_percent(spark, base):
    exact = {
        r.project: r.n
        for r in pagecounts.pagecount_ingest(spark, base).groupBy("project").agg(F.countDistinct("title").alias("n")).collect()
    }
    got = {r.project: r.n_titles for r in pagecounts.approx_distinct_titles(spark, base).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n, p


def test_distinct_links_within_five_percent(spark, base):
    from feedlens.plans.feeds import item_table
    from feedlens.functions.web import url_host

    it = item_table(spark, base)
    link = F.regexp_replace("link", "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
    links = it.select(link.alias("link")).where(F.col("link") != "")
    exact = {
        r.host: r.n
        for r in links.groupBy(url_host("link", "/").alias("host")).agg(F.countDistinct("link").alias("n")).collect()
    }
    got = {r.host: r.n_links for r in store.approx_distinct_links_per_host(spark, base).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n, h


def test_heavy_hitters(spark, base):
    lines = spark.read.parquet(os.path.join(base, "stream_lines.parquet"))
    exact = {r.word: r.n for r in aggregates.word_count(lines, "line").collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in text.approx_top_words(spark, base).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.01 * exact[w]


def test_latency_quantiles_within_rank_tolerance(spark, base):
    lat = store.item_latency(spark, base)
    values: dict = {}
    for r in lat.collect():
        values.setdefault(r.feed_id, []).append(r.latency_min)
    got = {r.feed_id: (r.p50, r.p90) for r in store.approx_latency_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for fid, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.ceil(0.01 * n))
        for q, v in zip((0.5, 0.9), got[fid]):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol, (fid, q)
