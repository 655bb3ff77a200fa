"""The persistent item store, and how feed bodies and hot feeds are spread."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute_feeds
from feedlens.operators import feeds
from feedlens.operators.store import CONTENT, compact_store, merge_log, read_changes, read_store
from feedlens.plans import feeds as feed_plans
from feedlens.plans import history, store


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.select(sorted(df.columns)).collect())


def test_merging_in_halves_or_again_gives_the_same_store(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/feed_fetches.parquet")
    log.where("fetch_id % 2 = 0").write.parquet(f"{scratch}/even")
    log.where("fetch_id % 2 = 1 or fetch_id % 10 = 0").write.parquet(f"{scratch}/odd")
    want = _rows(store.current_items(spark, sf001))
    assert _rows(merge_log(log, f"{scratch}/whole")) == want
    for part in ("odd", "even", "even"):
        merged = merge_log(spark.read.parquet(f"{scratch}/{part}"), f"{scratch}/halves")
    assert _rows(merged) == want
    compact_store(spark, f"{scratch}/halves")
    assert _rows(read_store(spark, f"{scratch}/halves")) == want
    assert _rows(merge_log(log, f"{scratch}/halves")) == want
    # a merge that stopped before its items were complete does not count
    os.makedirs(f"{scratch}/halves/00000009-stopped/items")
    assert _rows(merge_log(log, f"{scratch}/halves")) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_changes_follow_the_store_of_each_day(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder, "feed_fetches.parquet")
    rows = brute_feeds.load_fetches(path)
    logged = {}
    for r in rows:
        logged[r["fetch_id"]] = min(logged.get(r["fetch_id"], r["logged_at"]), r["logged_at"])
    items = brute_feeds.items(brute_feeds.documents(rows))
    want, before = [], {}
    for day in sorted({at.date() for at in logged.values()}):
        now = {k: [v[name] for name in CONTENT] for k, v in brute_feeds.store([i for i in items if logged[i["fetch_id"]].date() <= day]).items()}
        want += [(day, *k, "updated" if k in before else "added", *v) for k, v in now.items() if before.get(k) != v]
        before = now
    log, dates = spark.read.parquet(path), sorted({at.date() for at in logged.values()})
    border = dates[len(dates) // 2]
    for part in (log.where(F.to_date("logged_at") < border), log.where(F.to_date("logged_at") >= border), log):
        part.write.mode("overwrite").parquet(f"{scratch}/log")
        merge_log(spark.read.parquet(f"{scratch}/log"), f"{scratch}/store", daily=True)
    plain = lambda row: repr([x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in row])
    assert sorted(map(plain, read_changes(spark, f"{scratch}/store").collect())) == sorted(map(plain, want))


def test_first_of_each_key(spark):
    keys = [["b", "a", "b", None, "a", "c", None], [], ["x"]]
    df = spark.createDataFrame([(k,) for k in keys], "keys array<string>")
    for (k,), row in zip([(k,) for k in keys], df.select(feeds._first_of_each(F.col("keys")).alias("m")).collect(), strict=True):
        assert [(m.key, m.first) for m in row.m] == [(x, x not in k[:i]) for i, x in enumerate(k)]


def test_feed_bodies_stay_where_they_are_read(spark, sf001):
    plan = feed_plans.feed_ingest(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_feed_health_of_a_hot_feed(spark, scratch):
    # made-up attempts: feed 1 fails 500 times after its success, feed 2 always fails, feed 3 ends with a success
    start = dt.datetime(2026, 3, 1)
    status = [(1, 200)] + [(1, 503)] * 500 + [(2, 404)] * 3 + [(3, 500), (3, 200)]
    rows = [(i, feed, "http://a.example/", start + dt.timedelta(minutes=i), code, None, None) for i, (feed, code) in enumerate(status)]
    schema = "fetch_id bigint, feed_id bigint, url string, fetched_at timestamp, status int, location string, error string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/feed_fetches.parquet")
    got = {r.feed_id: (r.n_fetches, r.n_ok, r.last_outcome, r.failing_streak, r.last_ok_at) for r in history.feed_health(spark, scratch).collect()}
    assert got == {
        1: (501, 1, "unavailable", 500, start),
        2: (3, 0, "not_found", 3, None),
        3: (2, 1, "ok", 0, start + dt.timedelta(minutes=505)),
    }
