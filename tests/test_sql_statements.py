"""Spark jobs against the same jobs stated in SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from feedlens.plans import corpus, history, marks, pagecounts, text
from feedlens.streaming import word_count as stream_words

CASES = {
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "split_words": (text.split_words, text.SPLIT_WORDS_SQL),
    "line_contains_counts": (text.line_contains_counts, text.LINE_CONTAINS_COUNTS_SQL),
    "filter_contains": (text.filter_contains, text.FILTER_CONTAINS_SQL),
    "file_word_count": (text.file_word_count, text.FILE_WORD_COUNT_SQL),
    "lower_prefix_filter": (text.lower_prefix_filter, text.LOWER_PREFIX_FILTER_SQL),
    "keyed_sum_count": (text.keyed_sum_count, text.KEYED_SUM_COUNT_SQL),
    "keyed_mean": (text.keyed_mean, text.KEYED_MEAN_SQL),
    "duplicate_feed_urls": (text.duplicate_feed_urls, text.DUPLICATE_FEED_URLS_SQL),
    "pagecount_ingest": (pagecounts.pagecount_ingest, pagecounts.PAGECOUNT_INGEST_SQL),
    "pagecount_bad_lines": (pagecounts.pagecount_bad_lines, pagecounts.PAGECOUNT_BAD_LINES_SQL),
    "pagecount_project_totals": (pagecounts.pagecount_project_totals, pagecounts.PAGECOUNT_PROJECT_TOTALS_SQL),
    "pagecount_hourly_views": (pagecounts.pagecount_hourly_views, pagecounts.PAGECOUNT_HOURLY_VIEWS_SQL),
    "pagecount_top_titles": (pagecounts.pagecount_top_titles, pagecounts.PAGECOUNT_TOP_TITLES_SQL),
    "pagecount_filter": (pagecounts.pagecount_filter, pagecounts.PAGECOUNT_FILTER_SQL),
    "classify_responses": (history.classify_responses, history.CLASSIFY_RESPONSES_SQL),
    "fetch_outcome_by_host": (history.fetch_outcome_by_host, history.FETCH_OUTCOME_BY_HOST_SQL),
    "feed_health": (history.feed_health, history.FEED_HEALTH_SQL),
    "first_failure_per_feed": (history.first_failure_per_feed, history.FIRST_FAILURE_PER_FEED_SQL),
    "ok_run_before_failure": (history.ok_run_before_failure, history.OK_RUN_BEFORE_FAILURE_SQL),
    "moved_feeds": (history.moved_feeds, history.MOVED_FEEDS_SQL),
    "host_outages": (history.host_outages, history.HOST_OUTAGES_SQL),
    "term_results": (marks.term_results, marks.TERM_RESULTS_SQL),
    "time_of_day": (history.time_of_day, history.TIME_OF_DAY_SQL),
    "split_sentences": (corpus.split_sentences, corpus.SPLIT_SENTENCES_SQL),
    "sentence_sentiment": (corpus.sentence_sentiment, corpus.SENTENCE_SENTIMENT_SQL),
    "extract_quotes": (corpus.extract_quotes, corpus.EXTRACT_QUOTES_SQL),
    "stream_word_count": (stream_words.stream_word_count, stream_words.STREAM_WORD_COUNT_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duckdb_rows(base: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, name, sf):
    base = os.path.join(data_root, sf)
    job, sql = CASES[name]
    got = Counter(tuple(_norm(x) for x in row) for row in job(spark, base).collect())
    want = duckdb_rows(base, sql)
    assert sum(got.values()) == sum(want.values())
    assert got == want
