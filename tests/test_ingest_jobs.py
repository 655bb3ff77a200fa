"""Batch ingest jobs that write tables: the written tables equal the lazy jobs."""

from __future__ import annotations

import os

import pytest

from feedlens.operators import feeds as feed_ops
from feedlens.plans import feeds, pagecounts


def _rows(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


def test_write_feed_tables(spark, sf001, scratch):
    paths = feeds.write_feed_tables(spark, os.path.join(sf001, "feed_fetches.parquet"), f"{scratch}/feeds")
    items = spark.read.parquet(paths["items"])
    cols = feed_ops.ITEM_COLUMNS
    assert _rows(items, cols) == _rows(feeds.feed_ingest(spark, sf001), cols)
    chans = spark.read.parquet(paths["channels"])
    assert _rows(chans, ["fetch_id", "title", "n_items"]) == _rows(
        feeds.feed_channel_table(spark, sf001), ["fetch_id", "title", "n_items"]
    )
    enc = spark.read.parquet(paths["enclosures"])
    assert enc.count() == feeds.item_enclosures(spark, sf001).count()
    q = spark.read.parquet(paths["quarantine"])
    assert _rows(q, ["fetch_id", "reason"]) == _rows(feeds.corrupt_feed_quarantine(spark, sf001), ["fetch_id", "reason"])
    assert spark.read.parquet(paths["attempts"]).count() == spark.read.parquet(
        os.path.join(sf001, "feed_fetches.parquet")
    ).select("fetch_id").distinct().count()


def test_write_pagecounts(spark, data_root, scratch):
    sf001 = os.path.join(data_root, "sf0.001")
    paths = pagecounts.write_pagecounts(spark, os.path.join(sf001, "pagecount_lines.parquet"), f"{scratch}/pc")
    typed = spark.read.parquet(paths["pagecounts"])
    cols = ["hour", "project", "title", "views", "bytes"]
    assert _rows(typed, cols) == _rows(pagecounts.pagecount_ingest(spark, sf001), cols)
    assert spark.read.parquet(paths["bad_lines"]).count() == pagecounts.pagecount_bad_lines(spark, sf001).count()


def test_strict_date_check_fails_the_job(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        base = os.path.join(data_root, "sf0.01")
    assert feeds.invalid_pub_dates(spark, base).count() > 0
    strict = feeds.invalid_pub_dates(spark, base, strict=True)
    with pytest.raises(Exception, match="unparseable pubDate"):
        strict.collect()
    with pytest.raises(Exception, match="unparseable pubDate"):
        strict.write.parquet(f"{scratch}/dates")
