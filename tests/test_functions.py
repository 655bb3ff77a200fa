"""Column functions: splitting, trimming, dates, URLs, JSON, charsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions import dates, text, web
from feedlens.functions.json import json_to_map

UTC = dt.timezone.utc


def _one(spark, col, rows, schema="s string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(col.alias("out")).collect()]


def test_split_words_follows_jvm_split(spark):
    rows = [("a  b ",), (" a",), ("",), ("  ",), ("café x.",), ("...",), ("a\tb\x0bc\x0c",)]
    on_space = _one(spark, text.split_words("s"), rows)
    assert on_space == [["a", "", "b"], ["", "a"], [""], [], ["café", "x."], ["..."], ["a", "b", "c"]]
    on_non_word = _one(spark, text.split_words("s", text.NON_WORD_ASCII), rows)
    assert on_non_word == [["a", "b"], ["", "a"], [""], [], ["caf", "x"], [], ["a", "b", "c"]]
    dropped = _one(spark, text.split_words("s", drop_empty=True), rows[:2])
    assert dropped == [["a", "b"], ["a"]]
    letters = _one(spark, text.split_words("s", text.NON_WORD_UNICODE, drop_empty=True), [("",), ("--",), (" é, b",)])
    assert letters == [[], [], ["é", "b"]]


def test_trim_text_strips_control_characters(spark):
    rows = [("\n   Мост соединил два берега.\n  ",), ("\x01a b\x20",), ("   ",), (" x ",)]
    assert _one(spark, text.trim_text("s"), rows) == ["Мост соединил два берега.", "a b", "", " x "]


def test_parse_pub_date_examples(spark):
    rows = [
        ("14 Jun 2021 08:12:45 GMT",),
        ("7 Jun 2025 05:06:07 +0545",),
        ("Sat, 07 Jun 2025 05:06:07 -0330",),
        ("Sun, 08 Jun 2025 00:00:59 UTC",),
        ("Thu, 15 Feb 2018 17:42:14 +0300",),
        ("oak elm",),
        ("Mon, 23 Mar 2026 09:00:00 Europe/Moscow",),
        ("Tue, 10 Mar 2026 09:00:00 America/New_York",),
        ("31 Feb 2026 10:00:00 GMT",),
        ("2026-03-20T23:35:27Z",),
        ("",),
        (" 14 Jun 2021 08:12:45 GMT",),
        ("14 Jun 2021 08:12:45 Mars/Base",),
        (None,),
    ]
    got = _one(spark, dates.parse_pub_date("s"), rows)
    want = [
        (dt.datetime(2021, 6, 14, 8, 12, 45), 0),
        (dt.datetime(2025, 6, 6, 23, 21, 7), 345),
        (dt.datetime(2025, 6, 7, 8, 36, 7), -210),
        (dt.datetime(2025, 6, 8, 0, 0, 59), 0),
        (dt.datetime(2018, 2, 15, 14, 42, 14), 180),
        (None, None),
        (dt.datetime(2026, 3, 23, 6, 0, 0), 180),
        (dt.datetime(2026, 3, 10, 13, 0, 0), -240),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]
    assert [(r.ts, r.offset_min) for r in got] == want


def test_pub_date_at_clock_changes(spark):
    rows = [("25 Mar 2018 02:30:00 Europe/Berlin",), ("25 Mar 2018 16:24:60 +0300",), ("28 Oct 2018 12:00:00 Europe/Berlin",)]
    got = _one(spark, dates.parse_pub_date("s"), rows)
    assert [(r.ts, r.offset_min) for r in got] == [
        (dt.datetime(2018, 3, 25, 1, 30), 120), (None, None), (dt.datetime(2018, 10, 28, 11, 0), 60)
    ]


def test_json_values_keep_their_text(spark):
    rows = [('{"a": 1.10, "b":1e5,"c":-0.50 , "d":"x: 1.10,", "e\\\"":2}',), ('{"a":"b"} trailing',), ('{"a":{"b":[1]},"c":3}',), ("[1]",), ("{}",)]
    got = _one(spark, json_to_map("s"), rows)
    assert got[0] == {"a": "1.10", "b": "1e5", "c": "-0.50", "d": "x: 1.10,", 'e"': "2"}
    assert got[1:] == [None, {"a": '{"b":[1]}', "c": "3"}, None, {}]


def test_strict_date_parsing_fails_the_job(spark):
    import pytest

    df = spark.createDataFrame([("oak elm",)], "s string")
    with pytest.raises(Exception, match="unparseable pubDate"):
        df.select(dates.parse_pub_date("s", strict=True)).collect()


def test_format_pub_date_round_trips(spark):
    rows = [("Thu, 15 Feb 2018 17:42:14 +0300",), ("Sun, 08 Jun 2025 00:00:59 GMT",), ("Fri, 01 May 2026 23:59:59 -0930",)]
    df = spark.createDataFrame(rows, "s string").select("s", dates.parse_pub_date("s").alias("d"))
    out = df.select(
        "s", dates.format_pub_date("d.ts", "d.offset_min").alias("r")
    ).select("s", "r", dates.parse_pub_date("r").alias("back"), dates.parse_pub_date("s").alias("orig"))
    res = out.collect()
    assert res[0].r == "Thu, 15 Feb 2018 17:42:14 +0300"
    assert res[1].r == "Sun, 08 Jun 2025 00:00:59 +0000"
    for r in res:
        assert r.back == r.orig


def test_time_of_day_and_minutes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 4, 43, 30, 592999, tzinfo=UTC), dt.datetime(2026, 3, 1, 4, 41, 31, tzinfo=UTC))],
        "a timestamp, b timestamp",
    )
    r = df.select(
        dates.time_of_day("a").alias("clock"),
        dates.minutes_between("a", "b").alias("neg"),
        dates.minutes_between("b", "a").alias("pos"),
        dates.floor_to_seconds("a", 5).alias("floor5"),
    ).first()
    assert r.clock == "04:43:30.592"
    assert (r.neg, r.pos) == (-1, 1)
    assert r.floor5 == dt.datetime(2026, 3, 1, 4, 43, 30)


def test_outcomes(spark):
    rows = [(200, None), (301, None), (404, None), (503, None), (429, None), (None, "UnknownHost: x"),
            (None, "Timeout: read"), (None, "ConnectError: refused"), (None, "BadUrl: no scheme")]
    got = _one(spark, web.fetch_outcome("status", "error"), rows, "status int, error string")
    assert got == ["ok", "moved", "not_found", "unavailable", "http_error", "unknown_host", "timeout",
                   "connect_error", "bad_url"]


def test_resolve_charset_order(spark):
    decl_1251 = b'<?xml version="1.0" encoding="windows-1251"?><rss/>'
    rows = [
        (decl_1251, None),
        (decl_1251, "text/xml; charset=UTF-8"),
        (b"<rss/>", 'application/xml;charset="UTF-8"'),
        (b"<rss/>", None),
        (b"\xef\xbb\xbf<?xml version='1.0' encoding='UTF-8'?><rss/>", "text/html"),
        (b" <?xml version='1.0' encoding='UTF-8'?><rss/>", "text/xml; Charset='koi8-r'"),
    ]
    got = _one(spark, web.resolve_charset("b", "ct"), rows, "b binary, ct string")
    assert [(r.charset, r.source) for r in got] == [
        ("windows-1251", "declaration"), ("windows-1251", "declaration"), ("utf-8", "header"),
        ("iso-8859-1", "default"), ("utf-8", "declaration"), ("koi8-r", "header"),
    ]


def test_url_helpers(spark):
    rows = [(" HTTP://Wire.Example/feed/ ",), ("https://a.example?x=1",), ("no-scheme/path",), ("https://b.example",)]
    assert _one(spark, web.url_host("s"), rows) == ["wire.example", "a.example", "", "b.example"]
    assert _one(spark, web.normalize_url("s"), rows) == [
        "http://wire.example/feed", "https://a.example?x=1", "no-scheme/path", "https://b.example",
    ]


def test_json_to_map(spark):
    rows = [('  {"some": "json data"}  ',), ('{"k": 69, "b": true, "n": null, "o": {"x": 1}}',), ("[1]",), ("nope",), (None,)]
    got = _one(spark, json_to_map("s"), rows)
    assert got[0] == {"some": "json data"}
    assert got[1] == {"k": "69", "b": "true", "n": None, "o": '{"x":1}'}
    assert got[2:] == [None, None, None]


def test_sentence_and_token_patterns(spark):
    rows = [("A great start. Bad day's end.",), ("Ferry ‘Heron’ runs hourly from the old quay",), ("",)]
    sents = _one(spark, text.sentences("s"), rows)
    assert sents == [["A great start.", "Bad day's end."], ["Ferry ‘Heron’ runs hourly from the old quay"], []]
    toks = _one(spark, text.tokens("s"), rows[:1])
    assert toks == [["A", "great", "start", ".", "Bad", "day's", "end", "."]]
    q = _one(spark, text.quotes("s"), [('say "one" and "two" then "three',), ('""',)])
    assert q == [["one", "two"], [""]]


def test_lower_prefix_is_locale_free(spark):
    df = spark.createDataFrame([("MATHS",), (" maths",), ("Économie",)], "s string")
    assert [r[0] for r in df.select(F.lower("s")).collect()] == ["maths", " maths", "économie"]


def test_date_rendering_of_null_is_null(spark):
    from feedlens.functions.dates import format_pub_date, time_of_day

    df = spark.createDataFrame([(None, None), (None, 60)], "ts timestamp, off int")
    rows = df.select(format_pub_date("ts", "off").alias("r"), time_of_day("ts").alias("t")).collect()
    assert [(r.r, r.t) for r in rows] == [(None, None), (None, None)]


def test_json_to_map_takes_one_object_and_keeps_its_numbers(spark):
    rows = [
        ('{"a": 1.10, "b": {"c": 2.50, "d": ["1.0", -3e5]}}',), ('\n\t{"a":\n "b", "n": {"x": "y"}}\r\n',), ('{"a":1} {"b":{"c":2}}',),
        ('{"a":1}] x',), ('{"a":1}} x',), ("{1:2}",), ("{'a':1}",), ('{"a":01}',), ('{"a":NaN}',), ("{}",),
    ]
    got = _one(spark, json_to_map("s"), rows)
    assert got[:2] == [{"a": "1.10", "b": '{"c":2.50,"d":["1.0",-3e5]}'}, {"a": "b", "n": '{"x":"y"}'}]
    assert got[2:] == [None] * 7 + [{}]
