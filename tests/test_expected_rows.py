"""Page-view and fetch-history reports over small tables with expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.plans import history, pagecounts, text


def _at(minute):
    return dt.datetime(2026, 3, 1, 10, minute, tzinfo=dt.timezone.utc)


# made up for the test, with malformed lines
LINES = [
    ("pagecounts-20260301-100000.gz", "en Tide 5 100"), ("pagecounts-20260301-100000.gz", "en Tide 5 100"),
    ("pagecounts-20260301-100000.gz", "en Reef 10 1"), ("pagecounts-20260301-110000.gz", "en Kelp 3 7"),
    ("pagecounts-20260301-110000.gz", "de Ebbe 1 2"), ("pagecounts-20260301-110000.gz", "de Ebbe 1x 2"),
    ("pagecounts-20260301-110000.gz", "en Tide  4 4"), ("pagecounts-20260301-110000.gz", ""),
]

# fetch_id, feed_id, url, minute, status, location, error; the fifth is logged twice
FETCHES = [
    (1, 7, "http://A.example/f", 0, 200, None, None),
    (2, 7, "http://a.example/f", 5, None, None, "Timeout: slow"),
    (3, 7, "http://a.example/f", 9, 301, "http://b.example/f", None),
    (4, 8, " http://b.example?x", 1, 404, None, None),
    (5, 8, "http://b.example/", 2, 200, None, None),
    (5, 8, "http://b.example/", 2, 200, None, None),
    (6, 9, "http://a.example/g", 6, None, None, "UnknownHost: a.example"),
    (7, 9, "nowhere", 7, None, None, "BadUrl: nowhere"),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, f, u, _at(m), s, loc, e) for i, f, u, m, s, loc, e in FETCHES]
    schema = "fetch_id long, feed_id long, url string, fetched_at timestamp, status int, location string, error string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/feed_fetches.parquet")
    spark.createDataFrame(LINES, "dump_name string, line string").write.parquet(f"{folder}/pagecount_lines.parquet")
    urls = [(7, "HTTP://a.example/f/"), (8, "http://b.example/"), (9, " http://a.example/f")]
    spark.createDataFrame(urls, "feed_id long, url string").write.parquet(f"{folder}/feed_urls.parquet")
    return folder


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_page_views(spark, base):
    assert _rows(pagecounts.pagecount_project_totals(spark, base), "project", "lines", "views", "bytes") == [("de", 1, 1, 2), ("en", 4, 23, 208)]
    hours = [(h.hour, p, v) for h, p, v in _rows(pagecounts.pagecount_hourly_views(spark, base), "hour", "project", "views")]
    assert hours == [(10, "en", 20), (11, "de", 1), (11, "en", 3)]
    # Reef and Tide are equally read
    top = _rows(pagecounts.pagecount_top_titles(spark, base, k=2), "project", "rank", "title", "views")
    assert top == [("de", 1, "Ebbe", 1), ("en", 1, "Reef", 10), ("en", 2, "Tide", 10)]
    kept = sorted((r.line, r.title, r.views, r.bytes) for r in pagecounts.pagecount_filter(spark, base, "de").collect())[:1]
    assert kept == [("de Ebbe 1 2", "Ebbe", 1, 2)]


def test_fetch_history(spark, base):
    hosts = {(r.host, r.outcome): r.n for r in history.fetch_outcome_by_host(spark, base).collect() if r.outcome != "bad_url"}
    assert hosts == {
        ("a.example", "ok"): 1, ("a.example", "timeout"): 1, ("a.example", "moved"): 1, ("a.example", "unknown_host"): 1,
        ("b.example", "not_found"): 1, ("b.example", "ok"): 1,
    }
    assert _rows(history.first_failure_per_feed(spark, base), "feed_id", "fetch_id", "outcome") == [(7, 2, "timeout"), (8, 4, "not_found"), (9, 6, "unknown_host")]
    assert _rows(history.moved_feeds(spark, base), "feed_id", "registered_url", "new_url") == [(7, "HTTP://a.example/f/", "http://b.example/f")]


def test_outages(spark, base):
    columns = ("host", "first_fetch_id", "started_at", "ended_at", "down_min", "n_fetches", "n_feeds")
    found = [tuple(r[c] for c in columns) for r in history.host_outages(spark, base).collect()]
    assert [(h, i, m, n, f) for h, i, _, _, m, n, f in found] == [("a.example", 2, 4, 2, 2)]


def test_duplicate_addresses(spark, base):
    found = [r.asDict() for r in text.duplicate_feed_urls(spark, base).collect()]
    assert len(found) == 1 and [7, 9] in [sorted(v) for v in found[0].values() if isinstance(v, list)]
