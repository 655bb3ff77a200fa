"""The feed jobs agree with a plain-Python restatement of the rules on whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute_feeds as B
from feedlens.plans import feeds, history, store

UTC = dt.timezone.utc


def _ts(v):
    if v is None:
        return None
    return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    rows = B.load_fetches(os.path.join(base, "feed_fetches.parquet"))
    docs = B.documents(rows)
    its = B.items(docs)
    return base, rows, docs, its


def test_classify_responses(spark, case):
    base, rows, _, _ = case
    got = {r.fetch_id: (r.outcome, r.location) for r in history.classify_responses(spark, base).collect()}
    want = {}
    for r in B.distinct_by_fetch(rows):
        o = B.outcome(r)
        want[r["fetch_id"]] = (o, r["location"] if o == "moved" else None)
    assert got == want


def test_charset_and_corruption(spark, case):
    base, rows, docs, _ = case
    got = {r.fetch_id: (r.charset, r.source) for r in feeds.resolve_charset(spark, base).collect()}
    want = {r["fetch_id"]: B.charset(r) for r in B.distinct_by_fetch(rows) if r["status"] == 200 and r["body"] is not None}
    assert got == want
    got_q = {r.fetch_id: r.reason for r in feeds.corrupt_feed_quarantine(spark, base).collect()}
    assert got_q == {d["fetch_id"]: d["reason"] for d in docs if d["reason"]}
    got_p = {r.fetch_id: (r.feed_id, r.corrupt) for r in feeds.parse_feeds(spark, base).collect()}
    assert got_p == {d["fetch_id"]: (d["feed_id"], d["reason"] is not None) for d in docs}


def test_items_table(spark, case):
    base, _, _, its = case
    got = {(r.fetch_id, r.item_pos): r for r in feeds.feed_ingest(spark, base).collect()}
    assert len(got) == len(its)
    for i in its:
        g = got[(i["fetch_id"], i["item_pos"])]
        assert (g.guid, g.title, g.link, g.description, list(g.categories)) == (
            i["guid"], i["title"], i["link"], i["description"], i["categories"]
        )
        assert (_ts(g.pub_ts), g.pub_offset_min) == (i["pub_ts"], i["pub_offset_min"]), i["pub_raw"]


def test_ranks_and_gaps(spark, case):
    base, _, _, its = case
    want = B.ranks(its)
    got = {(r.fetch_id, r.item_pos): r.rank for r in feeds.newest_first(spark, base).collect()}
    assert got == want
    newest = {}
    by_rank = {(fid, rk): pos for (fid, pos), rk in want.items()}
    info = {(i["fetch_id"], i["item_pos"]): i for i in its}
    gaps = {}
    for (fid, pos), rk in want.items():
        i = info[(fid, pos)]
        if i["pub_ts"] is None:
            continue
        ref = i["fetched_at"] if rk == 1 else info[(fid, by_rank[(fid, rk - 1)])]["pub_ts"]
        gaps[(fid, pos)] = B.minutes(i["pub_ts"], _ts(ref))
    got_g = {(r.fetch_id, r.item_pos): r.gap_min for r in feeds.publish_gaps(spark, base).collect()}
    assert got_g == gaps
    del newest


def test_enclosures(spark, case):
    base, _, _, its = case
    want = {}
    for i in its:
        for k, (u, t, ln) in enumerate(i["enclosures"]):
            length = int(ln) if ln is not None and ln.isascii() and ln.isdigit() and int(ln) < 2**63 else None
            want[(i["fetch_id"], i["item_pos"], k)] = (u, t, length)
    got = {(r.fetch_id, r.item_pos, r.enc_pos): (r.url, r.type, r.length) for r in feeds.item_enclosures(spark, base).collect()}
    assert got == want


def test_item_store(spark, case):
    base, _, _, its = case
    want = B.store(its)
    got = {(r.feed_id, r.item_key): r for r in store.item_upsert(spark, base).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.fetch_id == w["fetch_id"] and g.title == w["title"] and list(g.categories) == w["categories"]
        assert (_ts(g.first_seen), _ts(g.last_seen), g.n_fetches) == (_ts(w["first_seen"]), _ts(w["last_seen"]), w["n_fetches"])


def test_feed_health(spark, case):
    base, rows, _, _ = case
    per_feed: dict = {}
    for r in B.distinct_by_fetch(rows):
        per_feed.setdefault(r["feed_id"], []).append(r)
    want = {}
    for fid, fs in per_feed.items():
        fs.sort(key=lambda r: (r["fetched_at"], r["fetch_id"]))
        oc = [B.outcome(r) for r in fs]
        streak = 0
        for o in reversed(oc):
            if o == "ok":
                break
            streak += 1
        oks = [r["fetched_at"] for r, o in zip(fs, oc) if o == "ok"]
        want[fid] = (len(fs), oc.count("ok"), oc[-1], streak, _ts(oks[-1]) if oks else None)
    got = {
        r.feed_id: (r.n_fetches, r.n_ok, r.last_outcome, r.failing_streak, _ts(r.last_ok_at))
        for r in history.feed_health(spark, base).collect()
    }
    assert got == want
    run = {}
    for fid, fs in per_feed.items():
        for pos, r in enumerate(fs):
            if B.outcome(r) != "ok":
                break
            run[r["fetch_id"]] = (fid, pos)
    got_run = {r.fetch_id: (r.feed_id, r.pos) for r in history.ok_run_before_failure(spark, base).collect()}
    assert got_run == run


def test_channels_and_elements(spark, case):
    base, rows, docs, _ = case
    want_c, want_e = B.channels_and_elements(docs, rows)
    got_c = {
        r.fetch_id: (r.title, r.link, r.description, r.language, r.image_url, r.pub_date, r.n_items)
        for r in feeds.feed_channel_table(spark, base).collect()
    }
    assert got_c == want_c
    got_e = {(r.fetch_id, r.elem_pos): (r.element, r.value) for r in feeds.channel_elements(spark, base).collect()}
    assert got_e == want_e


def test_decoded_text(spark, case):
    base, rows, _, _ = case
    got = {r.fetch_id: (r.xml, r.error) for r in feeds.decode_feeds(spark, base).collect()}
    want = {
        r["fetch_id"]: (B.decode(r), None)
        for r in B.distinct_by_fetch(rows) if r["status"] == 200 and r["body"] is not None
    }
    assert got == want


def test_new_items_and_latency(spark, case):
    base, _, docs, its = case
    seen: dict = {}
    order = sorted((d for d in docs if not d["reason"]), key=lambda d: (d["fetched_at"], d["fetch_id"]))
    keys_of: dict = {}
    for i in its:
        k = i["guid"] if i["guid"] != "" else (B._strip(i["link"]) or i["title"])
        if k:
            keys_of.setdefault(i["fetch_id"], set()).add(k)
    want = {}
    for d in order:
        ks = keys_of.get(d["fetch_id"], set())
        prior = seen.setdefault(d["feed_id"], set())
        want[d["fetch_id"]] = (len(ks), len(ks - prior))
        prior |= ks
    got = {r.fetch_id: (r.n_items, r.n_new) for r in store.new_items_per_fetch(spark, base).collect()}
    assert got == want
    st = B.store(its)
    want_l = {k: B.minutes(v["pub_ts"], _ts(v["first_seen"])) for k, v in st.items() if v["pub_ts"] is not None}
    got_l = {(r.feed_id, r.item_key): r.latency_min for r in store.item_latency(spark, base).collect()}
    assert got_l == want_l


def test_feed_report(spark, case):
    base, _, docs, its = case
    from collections import Counter

    rk = B.ranks(its)
    want = {}
    for d in docs:
        if d["reason"]:
            continue
        mine = [i for i in its if i["fetch_id"] == d["fetch_id"]]
        dated = [i["pub_ts"] for i in mine if i["pub_ts"] is not None]
        cats = Counter(c for i in mine for c in i["categories"])
        top = min(cats, key=lambda c: (-cats[c], c)) if cats else None
        newest = next((i for i in mine if rk[(i["fetch_id"], i["item_pos"])] == 1), None)
        span = B.minutes(min(dated), max(dated)) if dated else None
        want[d["fetch_id"]] = (
            len(mine), min(dated) if dated else None, max(dated) if dated else None, span, top,
            newest["title"] if newest else None,
        )
    got = {
        r.fetch_id: (r.n_items, _ts(r.earliest), _ts(r.latest), r.span_min, r.top_category, r.latest_title)
        for r in feeds.feed_report(spark, base).collect()
    }
    assert got == want
    no_items = {f for f, w in want.items() if w[0] == 0}
    labels = {r.fetch_id: r.latest_labels for r in feeds.feed_report(spark, base).collect()}
    assert all(labels[f] is None for f in no_items)
    assert all(labels[f] is not None for f in want if f not in no_items)


def test_date_bounds_and_publish_rate(spark, case):
    base, _, docs, its = case
    want_b, want_r = {}, {}
    for d in docs:
        if d["reason"]:
            continue
        mine = [i for i in its if i["fetch_id"] == d["fetch_id"]]
        dated = [i["pub_ts"] for i in mine if i["pub_ts"] is not None]
        if not dated:
            continue
        lo, hi = min(dated), max(dated)
        span = B.minutes(lo, hi)
        want_b[d["fetch_id"]] = (lo, hi)
        want_r[d["fetch_id"]] = (len(mine), span, len(mine) / span if span else None,
                                 60 * len(mine) / span if span else None)
    got_b = {r.fetch_id: (_ts(r.earliest), _ts(r.latest)) for r in feeds.date_bounds(spark, base).collect()}
    got_r = {r.fetch_id: (r.n, r.span_min, r.per_min, r.per_hour) for r in feeds.publish_rate(spark, base).collect()}
    assert got_b == want_b
    assert got_r.keys() == want_r.keys()
    for k, (n, span, pm, ph) in want_r.items():
        g = got_r[k]
        assert g[:2] == (n, span)
        assert (g[2] is None) == (pm is None) and (pm is None or abs(g[2] - pm) < 1e-9)
        assert (g[3] is None) == (ph is None) and (ph is None or abs(g[3] - ph) < 1e-9)


def test_item_edits_and_charset_mismatches(spark, case):
    base, rows, _, its = case
    versions: dict = {}
    for i in its:
        k = i["guid"] if i["guid"] != "" else (B._strip(i["link"]) or i["title"])
        if k:
            versions.setdefault((i["feed_id"], k), set()).add((i["title"], i["description"]))
    got = {(r.feed_id, r.item_key): r.n_versions for r in store.item_edits(spark, base).collect()}
    assert got == {k: len(v) for k, v in versions.items()}
    import re

    want = {}
    for r in B.distinct_by_fetch(rows):
        if r["status"] != 200 or r["body"] is None:
            continue
        body = r["body"][3:] if r["body"].startswith(b"\xef\xbb\xbf") else r["body"]
        m = re.match(rb"<\?xml\s[^>]*?encoding\s*=\s*[\"']([^\"']*)[\"']", body)
        h = re.search(r";\s*charset\s*=\s*[\"']?([^\"';,\s]+)", r["content_type"] or "", re.I)
        if m and m.group(1) and h and m.group(1).decode("latin-1").lower() != h.group(1).lower():
            want[r["fetch_id"]] = (m.group(1).decode("latin-1").lower(), h.group(1).lower())
    got_c = {r.fetch_id: (r.declared, r.header) for r in feeds.charset_mismatches(spark, base).collect()}
    assert got_c == want


def test_category_reports(spark, case):
    base, _, _, its = case
    from collections import Counter

    counts: dict = {}
    lists: dict = {}
    for i in its:
        counts.setdefault(i["fetch_id"], Counter()).update(i["categories"])
        lists.setdefault(i["fetch_id"], Counter())[tuple(i["categories"])] += 1
    want_c = {(f, c): n for f, cs in counts.items() for c, n in cs.items()}
    want_l = {(f, cl): n for f, ls in lists.items() for cl, n in ls.items()}
    want_r = {
        (f, c): (cs[c], rank)
        for f, cs in counts.items()
        for rank, c in enumerate(sorted(cs, key=lambda c: (-cs[c], c)), start=1)
    }
    got_c = {(r.fetch_id, r.category): r.n for r in feeds.category_counts(spark, base).collect()}
    got_l = {(r.fetch_id, tuple(r.categories)): r.n for r in feeds.category_list_counts(spark, base).collect()}
    got_r = {(r.fetch_id, r.category): (r.n, r.rank) for r in feeds.top_categories(spark, base).collect()}
    assert got_c == want_c
    assert got_l == want_l
    assert got_r == want_r


def test_item_sentiment(spark, case):
    import pyarrow.parquet as pq
    import regex

    from feedlens.functions.text import SENTENCE_PATTERN, TOKEN_PATTERN
    from feedlens.operators import annotate

    base, _, _, its = case
    lex = {r["word"]: int(r["weight"]) for r in pq.read_table(os.path.join(base, "lexicon.parquet")).to_pylist()}
    # the patterns are JVM regexes: \s there is ASCII white space (it appears only
    # inside brackets) and \z is the very end
    def python_regex(p):
        return regex.compile(p.replace("\\s", " \\t\\n\\x0B\\f\\r").replace("\\z", "\\Z"))

    sent_re, tok_re = python_regex(SENTENCE_PATTERN), python_regex(TOKEN_PATTERN)
    names = [annotate.VERY_NEGATIVE, annotate.NEGATIVE, annotate.NEUTRAL, annotate.POSITIVE, annotate.VERY_POSITIVE]

    def labels(text):
        out = []
        for s in sent_re.findall(text or ""):
            score = sum(lex.get(t.lower(), 0) for t in tok_re.findall(s))
            out.append(names[max(-2, min(2, score)) + 2])
        return out

    want = {(i["fetch_id"], i["item_pos"]): (labels(i["title"]), labels(i["description"])) for i in its}
    got = {
        (r.fetch_id, r.item_pos): (list(r.title_labels), list(r.description_labels))
        for r in feeds.item_sentiment(spark, base).collect()
    }
    assert got == want
    rk = B.ranks(its)
    newest = {i["fetch_id"]: i for i in its if rk[(i["fetch_id"], i["item_pos"])] == 1}
    want_latest = {(f, n): lab for f, i in newest.items() for n, lab in enumerate(labels(i["description"]))}
    got_latest = {(r.fetch_id, r.sent_pos): r.label for r in feeds.latest_item_sentiment(spark, base).collect()}
    assert got_latest == want_latest
    report = {r.fetch_id: r.latest_labels for r in feeds.feed_report(spark, base).collect()}
    assert {f: list(v) for f, v in report.items() if v is not None} == {
        f: labels(i["description"]) for f, i in newest.items()
    }


def test_item_reports(spark, case):
    base, _, docs, its = case
    rk = B.ranks(its)
    ok_docs = [d for d in docs if not d["reason"]]
    n_items = {d["fetch_id"]: 0 for d in ok_docs}
    for i in its:
        n_items[i["fetch_id"]] += 1
    got = {r.fetch_id: r.n for r in feeds.feed_item_counts(spark, base).collect()}
    assert got == n_items

    want_latest = {
        i["fetch_id"]: (i["item_pos"], i["title"], i["link"], i["pub_ts"])
        for i in its if rk[(i["fetch_id"], i["item_pos"])] == 1
    }
    got_latest = {r.fetch_id: (r.item_pos, r.title, r.link, _ts(r.pub_ts)) for r in feeds.latest_items(spark, base).collect()}
    assert got_latest == want_latest

    want_first = {
        i["fetch_id"]: (i["title"], i["pub_ts"], i["categories"], len(i["enclosures"])) for i in its if i["item_pos"] == 0
    }
    got_first = {
        r.fetch_id: (r.title, _ts(r.pub_ts), list(r.categories), r.n_enclosures)
        for r in feeds.first_item_per_feed(spark, base).collect()
    }
    assert got_first == want_first

    want_bad = {(i["fetch_id"], i["item_pos"]): i["pub_raw"] for i in its if i["pub_raw"] is not None and i["pub_ts"] is None}
    got_bad = {(r.fetch_id, r.item_pos): r.raw for r in feeds.invalid_pub_dates(spark, base).collect()}
    assert got_bad == want_bad


def test_enclosure_type_counts(spark, case):
    _, _, _, its = case
    want: dict = {}
    for i in its:
        for _url, typ, length in i["enclosures"]:
            n, bad, total = want.get(typ, (0, 0, None))
            ok = length is not None and length != "" and length.isascii() and length.isdigit()
            want[typ] = (n + 1, bad + (not ok), (total or 0) + int(length) if ok else total)
    got = {r.type: (r.n, r.n_bad_length, r.total_length) for r in store.enclosure_type_counts(spark, case[0]).collect()}
    assert got == want


def test_store_reports(spark, case):
    import regex

    base, _, _, its = case
    st = B.store(its)
    trends: dict = {}
    for v in st.values():
        if v["pub_ts"] is not None:
            for c in set(v["categories"]):
                key = (v["pub_ts"].astimezone(UTC).date(), c)
                trends[key] = trends.get(key, 0) + 1
    assert {(r.day, r.category): r.n for r in store.category_trends_daily(spark, base).collect()} == trends

    as_of = dt.datetime(2026, 6, 1, tzinfo=UTC)
    newest: dict = {}
    for (feed, _), v in st.items():
        if v["pub_ts"] is not None:
            newest[feed] = max(newest.get(feed, v["pub_ts"]), v["pub_ts"])
    want_stale = {f: (n, B.minutes(n, as_of)) for f, n in newest.items() if n < as_of - dt.timedelta(days=7)}
    got_stale = {r.feed_id: (_ts(r.newest), r.age_min) for r in store.stale_feeds(spark, base).collect()}
    assert got_stale == want_stale

    words: dict = {}
    for v in st.values():
        for w in regex.findall(r"[\p{L}\p{N}_]+", v["title"]):
            words[w.lower()] = words.get(w.lower(), 0) + 1
    assert {r.word: r.n for r in store.item_word_count(spark, base).collect()} == words


def test_date_reports_and_digest(spark, case):
    base, _, _, its = case
    want_p = {(i["fetch_id"], i["item_pos"]): (i["pub_raw"], i["pub_ts"], i["pub_offset_min"]) for i in its if i["pub_raw"] is not None}
    got_p = {
        (r.fetch_id, r.item_pos): (r.raw, _ts(r.pub_ts), r.pub_offset_min)
        for r in feeds.parse_pub_date_report(spark, base).collect()
    }
    assert got_p == want_p

    got_f = {(r.fetch_id, r.item_pos): r.rendered for r in feeds.format_pub_date_report(spark, base).collect()}
    want_f = {(i["fetch_id"], i["item_pos"]): B.render_date(i["pub_ts"], i["pub_offset_min"]) for i in its if i["pub_ts"] is not None}
    assert got_f == want_f
    # rendering is a round trip through the parser
    by_key = {(i["fetch_id"], i["item_pos"]): i for i in its}
    for k, text in got_f.items():
        assert B.parse_date(text) == (by_key[k]["pub_ts"], by_key[k]["pub_offset_min"])

    rk = B.ranks(its)
    want_d = {}
    for i in its:
        date = B.render_date(i["pub_ts"], i["pub_offset_min"]) if i["pub_ts"] is not None else "?"
        text = f"{date}, {i['title']}\n{' ' * 10}{i['description']}\n[{', '.join(i['categories'])}]"
        want_d[(i["fetch_id"], rk[(i["fetch_id"], i["item_pos"])])] = text
    assert {(r.fetch_id, r.rank): r.text for r in feeds.item_digest(spark, base).collect()} == want_d


def test_feed_sentiment_summary(spark, case):
    import pyarrow.parquet as pq

    base, _, _, its = case
    lex = {r["word"]: int(r["weight"]) for r in pq.read_table(os.path.join(base, "lexicon.parquet")).to_pylist()}
    want: dict = {}
    for (feed, _), v in B.store(its).items():
        for lab in B.sentence_labels(v["description"], lex):
            want[(feed, lab)] = want.get((feed, lab), 0) + 1
    got = {(r.feed_id, r.label): r.n for r in store.feed_sentiment_summary(spark, base).collect()}
    assert got == want
