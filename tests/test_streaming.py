"""Streaming jobs: per-batch counts, restart from a checkpoint, idempotent replays."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedlens.operators import aggregates
from feedlens.plans import store
from feedlens.streaming import feed_ingest, word_count

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)


def _lines_file(folder, name, lines, arrived):
    n = len(lines)
    t = pa.table(
        {
            "seq": pa.array(range(n), pa.int64()),
            "source": pa.array(["producer-a"] * n),
            "emitted_at": pa.array([arrived] * n, pa.timestamp("us", tz="UTC")),
            "arrived_at": pa.array([arrived] * n, pa.timestamp("us", tz="UTC")),
            "line": pa.array(lines),
        }
    )
    pq.write_table(t, os.path.join(folder, name))


def _counts(spark, out):
    return {(r.batch_start, r.word): r.n for r in word_count.read_word_counts(spark, out).collect()}


def test_counts_restart_every_batch_and_resume(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    _lines_file(src, "0.parquet", ["a b a"], T0)
    _lines_file(src, "1.parquet", ["a c"], T0 + dt.timedelta(seconds=5))
    q = word_count.start_word_counts(word_count.read_line_stream(spark, src, max_files_per_trigger=1), out, ckpt,
                                     available_now=True)
    q.awaitTermination()
    b0, b1, b2 = (T0 + dt.timedelta(seconds=s) for s in (0, 5, 10))
    naive = [b.replace(tzinfo=None) for b in (b0, b1, b2)]
    assert _counts(spark, out) == {(naive[0], "a"): 2, (naive[0], "b"): 1, (naive[1], "a"): 1, (naive[1], "c"): 1}
    # stop, then restart on the same checkpoint with a new file: only the new batch runs
    _lines_file(src, "2.parquet", ["c c"], b2)
    q = word_count.start_word_counts(word_count.read_line_stream(spark, src, max_files_per_trigger=1), out, ckpt,
                                     available_now=True)
    q.awaitTermination()
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=1", "batch_id=2"]
    got = _counts(spark, out)
    assert got[(naive[2], "c")] == 2 and got[(naive[0], "a")] == 2 and len(got) == 5


def test_replayed_batch_overwrites_its_rows(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    _lines_file(src, "0.parquet", ["x y", "x"], T0)
    q = word_count.start_word_counts(word_count.read_line_stream(spark, src), out, ckpt, available_now=True)
    q.awaitTermination()
    before = _counts(spark, out)
    # a batch whose commit was lost is replayed: drop the commit marker and restart
    commits = os.path.join(ckpt, "commits")
    for f in os.listdir(commits):
        os.remove(os.path.join(commits, f))
    q = word_count.start_word_counts(word_count.read_line_stream(spark, src), out, ckpt, available_now=True)
    q.awaitTermination()
    assert _counts(spark, out) == before


def test_stream_sums_to_word_count(spark, sf001):
    got = word_count.stream_word_count(spark, sf001)
    per_word = {r.word: r.n for r in got.groupBy("word").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    lines = spark.read.parquet(f"{sf001}/stream_lines.parquet")
    want = {r.word: r.n for r in aggregates.word_count(lines, "line").collect()}
    assert per_word == want
    prev = word_count.preview(got).collect()
    assert all(1 <= r.rank <= 10 for r in prev)


@pytest.mark.parametrize("dedupe_delay", [None, "1 hour"])
def test_stream_feed_ingest_matches_batch_upsert(spark, sf001, scratch, dedupe_delay):
    log = pq.read_table(f"{sf001}/feed_fetches.parquet")
    log = log.take(pc.sort_indices(log, [("logged_at", "ascending")]))
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    n = log.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [log.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    # first half, then a stop
    for i, p in enumerate(parts[:2]):
        pq.write_table(p, f"{src}/part-{i}.parquet")
    feed_ingest.run_feed_ingest(spark, src, out, max_files_per_trigger=1, dedupe_delay=dedupe_delay)
    # compact what is there; later reads start from the snapshot
    assert feed_ingest.compact_store(spark, out) is not None
    # restart with the rest, plus a re-delivery of rows already processed
    for i, p in enumerate(parts[2:], start=2):
        pq.write_table(p, f"{src}/part-{i}.parquet")
    pq.write_table(parts[0].slice(0, 10), f"{src}/part-9-redelivered.parquet")
    feed_ingest.run_feed_ingest(spark, src, out, max_files_per_trigger=1, dedupe_delay=dedupe_delay)

    def rows(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    assert rows(feed_ingest.read_store(spark, out)) == rows(store.item_upsert(spark, sf001))
    # a second snapshot builds on the first and reads the same
    first = feed_ingest.compact_store(spark, out)
    assert feed_ingest.compact_store(spark, out) == first
    assert rows(feed_ingest.read_store(spark, out)) == rows(store.item_upsert(spark, sf001))
    quarantined = [r.fetch_id for r in feed_ingest.read_quarantine(spark, out).collect()]
    assert len(quarantined) == len(set(quarantined))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_counts_and_preview_match_plain_python(spark, data_root, tables):
    import re

    base = os.path.join(data_root, tables)
    want: dict = {}
    for r in pq.read_table(f"{base}/stream_lines.parquet", columns=["arrived_at", "line"]).to_pylist():
        micros = (r["arrived_at"].replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
        start = micros // 5_000_000 * 5_000_000
        # JVM String.split at single white-space characters: trailing empty pieces dropped
        pieces = re.split(r"[ \t\n\x0b\f\r]", r["line"])
        while len(pieces) > 1 and pieces[-1] == "":
            pieces.pop()
        if pieces == [""] and r["line"] != "":
            pieces = []
        for w in pieces:
            want[(start, w)] = want.get((start, w), 0) + 1

    def micros_of(ts):
        return (ts.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    counts = word_count.stream_word_count(spark, base)
    got = {(micros_of(r.batch_start), r.word): r.n for r in counts.collect()}
    assert got == want

    by_batch: dict = {}
    for (start, w), n in want.items():
        by_batch.setdefault(start, []).append((-n, w))
    want_top = {(s, rank): (w, -neg) for s, ws in by_batch.items() for rank, (neg, w) in enumerate(sorted(ws)[:10], 1)}
    got_top = {(micros_of(r.batch_start), r.rank): (r.word, r.n) for r in word_count.stream_preview(spark, base).collect()}
    assert got_top == want_top


def test_streams_read_tables_of_part_files(spark, sf001, scratch):
    from feedlens.streaming import feed_ingest, word_count

    for name in ("stream_lines", "feed_fetches"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(300).repartition(4).write.parquet(f"{scratch}/parts/{name}.parquet")
        spark.read.parquet(f"{scratch}/parts/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/{name}")
        (part,) = [f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet")]
        os.makedirs(f"{scratch}/one", exist_ok=True)
        os.link(f"{scratch}/{name}/{part}", f"{scratch}/one/{name}.parquet")
    for job in (word_count.stream_word_count, word_count.stream_preview, word_count.resumable_word_count, feed_ingest.stream_feed_ingest):
        parts, one = (sorted(map(str, job(spark, f"{scratch}/{form}").collect())) for form in ("parts", "one"))
        assert parts == one and parts


def test_word_counts_resume_in_a_given_folder(spark, sf001, scratch):
    from feedlens.streaming import word_count

    first = word_count.resumable_word_count(spark, sf001, f"{scratch}/run")
    rows = sorted(map(str, first.collect()))
    assert sorted(map(str, word_count.resumable_word_count(spark, sf001, f"{scratch}/run").collect())) == rows
