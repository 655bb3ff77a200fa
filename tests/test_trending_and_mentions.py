"""Trending pages and streamed mentions against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq
import pytest

from feedlens.plans import pagecounts
from feedlens.sources.pagecounts import decoded_title
from feedlens.streaming import entity_mentions

UTC = dt.timezone.utc
TOKEN = re.compile(r"[^\W_]+(?:['’:][^\W_]+)*|[^\s]")
GAZETTEER = [("North Ostrel", "LOCATION"), ("Ostrel", "LOCATION"), ("Ostrel Bank", "ORGANIZATION"), ("Ostrel  Bank", "PERSON"), ("!", "PERSON")]


def _title(raw):
    if re.search("%(?![0-9A-Fa-f]{2})", raw):
        return raw
    try:
        return unquote_to_bytes(raw).decode()
    except UnicodeDecodeError:
        return raw


def test_titles_are_decoded_or_left_alone(spark):
    titles = ["a%20b", "%D0%B0_%d0%b1", "100%", "%zz", "%ff", "%C3", "a+b", "é%C3%A9", "%2525", "", "%00x"]
    found = spark.createDataFrame([(t,) for t in titles], "title string").select("title", decoded_title().alias("t")).collect()
    assert {r.title: r.t for r in found} == {t: _title(t) for t in titles}


def _trending(rows):
    views = defaultdict(int)
    for day, project, title, n in rows:
        views[day, project, _title(title)] += n
    first, ranked = min(day for day, *_ in rows), defaultdict(list)
    for (day, project, title), n in views.items():
        before = sum(views.get((day - dt.timedelta(days=i), project, title), 0) for i in range(1, 8))
        if day >= first + dt.timedelta(days=7) and 7 * n > before:
            ranked[day, project].append((before - 7 * n, title, n, before / 7))
    return sorted((*k, i, t, n, pytest.approx(usual), pytest.approx(n - usual)) for k, own in ranked.items() for i, (_, t, n, usual) in enumerate(sorted(own)[:10], 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trending_titles(spark, data_root, folder):
    base, rows = os.path.join(data_root, folder), []
    for r in pq.read_table(os.path.join(base, "pagecount_lines.parquet")).to_pylist():
        if (m := re.fullmatch(r"([^ ]+) ([^ ]+) ([0-9]+) ([0-9]+)", r["line"])) and max(int(m[3]), int(m[4])) < 2**63:
            rows.append((dt.datetime.strptime(r["dump_name"][11:19], "%Y%m%d").date(), m[1], m[2], int(m[3])))
    assert sorted(map(tuple, pagecounts.pagecount_trending_titles(spark, base).collect())) == _trending(rows)


def _mentions(lines):
    """Names that win a token of a sentence, by hour."""
    phrases = defaultdict(list)
    for phrase, entity in GAZETTEER:
        phrases[tuple(TOKEN.findall(phrase))].append((phrase, entity))
    found = defaultdict(list)
    for seq, source, emitted, _, line in dict.fromkeys(lines):
        named = set()
        for sentence in re.findall(r"[^\s.!?][^.!?]*(?:[.!?]+[\"'”’)]*|\Z)", line, re.ASCII):
            own, best = TOKEN.findall(sentence), {}
            for tokens in phrases:
                for start in range(len(own)):
                    if tuple(own[start : start + len(tokens)]) == tokens:
                        for i in range(start, start + len(tokens)):
                            best[i] = min(best.get(i, (0, 0, ())), (-len(tokens), start, tokens))
            named |= {name for _, _, tokens in best.values() for name in phrases[tokens]}
        for name in named:
            found[emitted.replace(minute=0), *name].append((seq, source))
    return sorted((*k, len(s), len({x[1] for x in s})) for k, s in found.items())


def test_streamed_mentions_survive_stops_repeats_and_late_lines(spark, scratch):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 1, hour, minute)
    texts = ["North Ostrel and Ostrel", "Ostrel Bank fails! Ostrel", "North Ostrel. Bank", "ostrel", "", "North\tOstrel Bank", "Ostrel. North Ostrel. Ostrel"]
    lines = [(i, f"p{i % 3}", at(i % 5, i % 60), at(12), texts[i % len(texts)]) for i in range(60)]
    gazetteer = spark.createDataFrame(GAZETTEER, "phrase string, entity string")
    schema = "seq long, source string, emitted_at timestamp, arrived_at timestamp, line string"
    for batch in (lines[:20], lines[10:45], lines[40:] + lines[:3] * 2):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        stream = entity_mentions.read_line_stream(spark, f"{scratch}/lines", max_files_per_trigger=1)
        entity_mentions.start_entity_mentions(stream, gazetteer, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert sorted(map(tuple, entity_mentions.read_entity_mentions(spark, f"{scratch}/out").collect())) == _mentions(lines)


def test_whole_line_stream(spark, data_root):
    found = entity_mentions.stream_entity_mentions(spark, os.path.join(data_root, "odd"))
    assert found.columns == ["hour", "phrase", "entity", "n_lines", "n_sources"] and found.count() == found.select("hour", "phrase").distinct().count() > 0
