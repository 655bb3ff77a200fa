"""A plain-Python restatement of the feed rules, used to check the Spark jobs.

It reads the fetch log with pyarrow and works row by row with ElementTree,
regular expressions and zoneinfo: slow, obvious and independent of the
library's code.
"""

from __future__ import annotations

import codecs
import datetime as dt
import re
import xml.etree.ElementTree as ET
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

UTC = dt.timezone.utc
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_DATE = re.compile(
    r"(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?(\d{1,2}) (\w{3}) (\d{4}) (\d\d):(\d\d):(\d\d) (\S+)", re.ASCII
)


def load_fetches(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct_by_fetch(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r["fetch_id"] not in seen:
            seen.add(r["fetch_id"])
            out.append(r)
    return out


def outcome(r: dict) -> str:
    s = r["status"]
    if s is not None:
        return {200: "ok", 301: "moved", 404: "not_found", 503: "unavailable"}.get(s, "http_error")
    kind = (r["error"] or "").split(":", 1)[0]
    return {"UnknownHost": "unknown_host", "Timeout": "timeout", "ConnectError": "connect_error", "BadUrl": "bad_url"}.get(kind)


def charset(r: dict) -> tuple[str, str]:
    body = r["body"]
    if body.startswith(b"\xef\xbb\xbf"):
        body = body[3:]
    m = re.match(rb"<\?xml\s[^>]*?encoding\s*=\s*[\"']([^\"']*)[\"']", body)
    if m and m.group(1):
        return m.group(1).decode("latin-1").lower(), "declaration"
    ct = r["content_type"] or ""
    m = re.search(r";\s*charset\s*=\s*[\"']?([^\"';,\s]+)", ct, re.I)
    if m:
        return m.group(1).lower(), "header"
    return "iso-8859-1", "default"


def decode(r: dict) -> str | None:
    cs, _ = charset(r)
    body = r["body"]
    if body.startswith(b"\xef\xbb\xbf"):
        body = body[3:]
    try:
        text = body.decode(cs, "replace")
    except LookupError:
        return None
    return text[1:] if text.startswith("﻿") else text


def parse_date(raw: str | None):
    if raw is None:
        return None, None
    m = _DATE.fullmatch(raw)
    if not m or m.group(2) not in _MONTHS:
        return None, None
    d, mon, y, hh, mm, ss, zone = m.groups()
    try:
        wall = dt.datetime(int(y), _MONTHS.index(mon) + 1, int(d), int(hh), int(mm), int(ss))
    except ValueError:
        return None, None
    zm = re.fullmatch(r"([+-])(\d\d)(\d\d)", zone)
    if zm:
        off = (int(zm.group(2)) * 60 + int(zm.group(3))) * (-1 if zm.group(1) == "-" else 1)
        return (wall - dt.timedelta(minutes=off)).replace(tzinfo=UTC), off
    try:
        tz = UTC if zone in ("GMT", "UTC") else ZoneInfo(zone)
    except Exception:
        return None, None
    aware = wall.replace(tzinfo=tz)
    off = int(aware.utcoffset().total_seconds() // 60)
    return aware.astimezone(UTC), off


def _text(e) -> str:
    return "".join(e.itertext())


def _strip(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0x21)))


def documents(rows: list[dict]) -> list[dict]:
    """Every distinct 200 fetch with a body, parsed."""
    out = []
    for r in distinct_by_fetch(rows):
        if r["status"] != 200 or r["body"] is None:
            continue
        text = decode(r)
        doc = {"fetch_id": r["fetch_id"], "feed_id": r["feed_id"], "fetched_at": r["fetched_at"], "reason": None}
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            doc["reason"] = "malformed"
            out.append(doc)
            continue
        chan = root.find("channel") if root.tag == "rss" else None
        if chan is None:
            doc["reason"] = "no_channel"
            out.append(doc)
            continue
        doc["channel"] = chan
        out.append(doc)
    return out


def items(docs: list[dict]) -> list[dict]:
    out = []
    for d in docs:
        if d["reason"]:
            continue
        for pos, it in enumerate(d["channel"].findall("item")):
            def field(name):
                return "".join(_text(c) for c in it if c.tag == name)
            pub = [c for c in it if c.tag == "pubDate"]
            raw = "".join(_text(c) for c in pub) if pub else None
            ts, off = parse_date(raw)
            out.append(
                {
                    "fetch_id": d["fetch_id"], "feed_id": d["feed_id"], "fetched_at": d["fetched_at"],
                    "item_pos": pos, "guid": field("guid"), "title": _strip(field("title")),
                    "link": field("link"), "description": _strip(field("description")),
                    "categories": [_text(c) for c in it if c.tag == "category"],
                    "pub_raw": raw, "pub_ts": ts, "pub_offset_min": off,
                    "enclosures": [(c.get("url"), c.get("type"), c.get("length")) for c in it if c.tag == "enclosure"],
                }
            )
    return out


def minutes(a: dt.datetime, b: dt.datetime) -> int:
    us = (b - a) // dt.timedelta(microseconds=1)
    q = abs(us) // 60_000_000
    return q if us >= 0 else -q


def ranks(its: list[dict]) -> dict:
    by_doc: dict = {}
    for i in its:
        by_doc.setdefault(i["fetch_id"], []).append(i)
    out = {}
    for fid, group in by_doc.items():
        dated = sorted((i for i in group if i["pub_ts"] is not None), key=lambda i: (-i["pub_ts"].timestamp(), i["item_pos"]))
        undated = sorted((i for i in group if i["pub_ts"] is None), key=lambda i: i["item_pos"])
        for r, i in enumerate(dated + undated, 1):
            out[(fid, i["item_pos"])] = r
    return out


def store(its: list[dict]) -> dict:
    """(feed_id, item_key) -> stored row."""
    acc: dict = {}
    for i in its:
        key = i["guid"] if i["guid"] != "" else (_strip(i["link"]) if _strip(i["link"]) != "" else i["title"])
        if key == "":
            continue
        acc.setdefault((i["feed_id"], key), []).append(i)
    out = {}
    for k, versions in acc.items():
        best = max(versions, key=lambda i: (i["fetched_at"], i["fetch_id"], -i["item_pos"]))
        out[k] = {
            "fetch_id": best["fetch_id"], "title": best["title"], "link": best["link"],
            "description": best["description"], "categories": best["categories"],
            "pub_ts": best["pub_ts"], "pub_offset_min": best["pub_offset_min"],
            "first_seen": min(i["fetched_at"] for i in versions),
            "last_seen": max(i["fetched_at"] for i in versions),
            "n_fetches": len({i["fetch_id"] for i in versions}),
        }
    return out


def channels_and_elements(docs: list[dict], rows: list[dict]) -> tuple[dict, dict]:
    """fetch_id -> channel fields, and (fetch_id, elem_pos) -> (element, value), names as written."""
    from xml.dom import minidom

    by_id = {r["fetch_id"]: r for r in distinct_by_fetch(rows)}
    chans, elems = {}, {}
    for d in docs:
        if d["reason"]:
            continue
        text_ = re.sub(r"^<\?xml[^>]*\?>", "", decode(by_id[d["fetch_id"]]))
        root = minidom.parseString(text_.encode("utf-8")).documentElement
        chan = next(n for n in root.childNodes if n.nodeType == n.ELEMENT_NODE and n.tagName == "channel")
        kids = [n for n in chan.childNodes if n.nodeType == n.ELEMENT_NODE]

        def text(n):
            if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE):
                return n.data
            return "".join(text(c) for c in n.childNodes)

        def field(name):
            return "".join(text(k) for k in kids if k.tagName == name)

        image = "".join(
            text(u) for k in kids if k.tagName == "image"
            for u in k.childNodes if u.nodeType == u.ELEMENT_NODE and u.tagName == "url"
        )
        chans[d["fetch_id"]] = (
            field("title"), field("link"), field("description"), field("language"), image, field("pubDate"),
            sum(1 for k in kids if k.tagName == "item"),
        )
        others = [k for k in kids if k.tagName != "item"]
        for pos, k in enumerate(others):
            elems[(d["fetch_id"], pos)] = (k.tagName, text(k))
    return chans, elems


def render_date(ts: dt.datetime, offset_min: int) -> str:
    """``EEE, dd MMM yyyy HH:mm:ss +hhmm`` in the given offset, English names."""
    local = ts.astimezone(dt.timezone(dt.timedelta(minutes=offset_min)))
    sign = "-" if offset_min < 0 else "+"
    return local.strftime("%a, %d %b %Y %H:%M:%S ") + f"{sign}{abs(offset_min) // 60:02d}{abs(offset_min) % 60:02d}"


def sentence_labels(text: str | None, lex: dict) -> list[str]:
    """Lexicon labels of a text's sentences, with the library's sentence and token patterns."""
    import regex

    from feedlens.functions.text import SENTENCE_PATTERN, TOKEN_PATTERN

    # the patterns are JVM regexes: \s there is ASCII white space (it appears only
    # inside brackets) and \z is the very end
    def python_regex(p):
        return regex.compile(p.replace("\\s", " \\t\\n\\x0B\\f\\r").replace("\\z", "\\Z"))

    names = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]
    out = []
    for s in python_regex(SENTENCE_PATTERN).findall(text or ""):
        score = sum(lex.get(t.lower(), 0) for t in python_regex(TOKEN_PATTERN).findall(s))
        out.append(names[max(-2, min(2, score)) + 2])
    return out
