"""Items rescued from malformed feed documents."""

from __future__ import annotations

import os

import pytest

import brute_feeds as B
from feedlens.plans import feeds
from feedlens.sources.rss import name_characters, parse_document, recover_items

# made up for the test
WHOLE = """<?xml version="1.0"?><!-- a &laquo;note </item> --><rss><channel><title>Rivers</title>
<item><title>High water</title><guid>a</guid><description><![CDATA[<b>&nbsp;</item>]]></description></item>
<item><title>Low water</title><category>tides</category><enclosure url="x?a=1&amp;b=2" type="t"/></item><ttl>5</ttl>
<item><title>No water</title></item></channel></rss>"""


def titles(found):
    return [item["title"] for item in found["items"] or []]


def test_every_cut_keeps_the_items_before_it():
    whole = parse_document(WHOLE)["items"]
    ends, at = [], 0
    for title in ("High water", "Low water", "No water"):
        at = WHOLE.index("</item>", WHOLE.index("]]>") if title == "High water" else WHOLE.index(title)) + len("</item>")
        ends.append(at)
    for cut in range(len(WHOLE)):
        found = recover_items(WHOLE[:cut])
        assert (found["items"] or []) == whole[: sum(end <= cut for end in ends)], WHOLE[:cut]
        assert found["corrupt_reason"] == "malformed"


def test_well_formed_documents_need_no_rescue():
    assert recover_items(WHOLE)["items"] is None


@pytest.mark.parametrize(
    ("body", "want", "mended"),
    [
        ("<item><title>caf&eacute;&nbsp;1</title></item>", ["café 1"], True),
        ("<item><title>a</title></item><item><title>&nosuch;</title></item>", ["a"], False),
        ("<item><title>&laquo;a&raquo;</title></item><item><title>b</item>", ["«a»"], False),
        ("<item><title a='&nbsp;'>a &lt;&amp;</title></item>", ["a <&"], True),
        ("<item><title>&nbsp</title></item>", [], False),
        ("<image><item><title>inner</title></item></image><item><title>&copy;</title></item>", ["©"], True),
    ],
)
def test_named_characters(body, want, mended):
    found = recover_items(f"<rss><channel>{body}</channel></rss>")
    assert titles(found) == want
    assert (found["corrupt_reason"] is None) == mended


def test_names_of_the_document_win():
    text = '<!DOCTYPE rss [<!ENTITY copy "mine">]><rss><channel><item><title>&copy;&reg;</title></item></channel></rss>'
    assert titles(recover_items(text)) == ["mine®"]
    assert name_characters("<!-- &copy; --><![CDATA[&copy;]]>&copy;&amp;&lt;") == "<!-- &copy; --><![CDATA[&copy;]]>©&amp;&lt;"


@pytest.mark.parametrize("text", ["", "&nbsp;", "<html>&nbsp;<item>a</item></html>", "<rss>&nbsp;</rss>", "<rss/><rss/>"])
def test_documents_without_items(text):
    assert not recover_items(text)["items"]


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_rescues_only_quarantined_documents(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    rows = feeds.quarantine_recovery(spark, base).collect()
    malformed = {r.fetch_id for r in feeds.corrupt_feed_quarantine(spark, base).collect() if r.reason == "malformed"}
    assert {r.fetch_id for r in rows} <= malformed
    texts = {r["fetch_id"]: B.decode(r) for r in B.distinct_by_fetch(B.load_fetches(os.path.join(base, "feed_fetches.parquet"))) if r["fetch_id"] in malformed}
    want = {(fetch, i, B._strip(item["title"]), item["link"]) for fetch, text in texts.items() for i, item in enumerate(recover_items(text)["items"] or [])}
    assert {(r.fetch_id, r.item_pos, r.title, r.link) for r in rows} == want and len(rows) == len(want)
