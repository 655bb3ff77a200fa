"""Writing stored items as RSS documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import format_pub_date
from feedlens.functions.text import trim_text
from feedlens.session import write_once

#: Items of a published feed.
FEED_ITEMS = 50

#: Characters that an XML reader would take for markup or change, and how they are written.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;"))


def element(name: str, text: Column) -> Column:
    """An XML element that holds ``text``, from which a reader gets the very same text back."""
    text = F.coalesce(text, F.lit(""))
    for character, written in _ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(written))
    return F.concat(F.lit(f"<{name}>"), text, F.lit(f"</{name}>"))


def item_xml() -> Column:
    """The RSS item of a row of the item store. Its key is the ``guid``, so readers tell items apart as the store does."""
    fields = [element(name, F.col(name)) for name in ("title", "link", "description")]
    categories = F.array_join(F.transform("categories", lambda c: element("category", c)), "")
    dated = F.when(F.col("pub_ts").isNotNull(), element("pubDate", format_pub_date("pub_ts", "pub_offset_min")))
    parts = [*fields, element("guid", F.col("item_key")), F.coalesce(categories, F.lit("")), F.coalesce(dated, F.lit(""))]
    return F.concat(F.lit("<item>"), *parts, F.lit("</item>"))


def channel_xml(title: Column, items: Column) -> Column:
    """An RSS 2.0 document with a title and an array of items."""
    head = [element("title", title), element("link", F.lit("")), element("description", title)]
    return F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<rss version="2.0"><channel>'), *head, F.lit("\n"),
        F.array_join(items, "\n"), F.lit("\n</channel></rss>\n"),
    )


def feeds_by_category(items: DataFrame, k: int = FEED_ITEMS) -> DataFrame:
    """``category, n_items, newest, xml``: an RSS document per category with its ``k`` newest stored items.

    Categories that differ only in case or surrounding white space are one. Undated
    items come last. The items are chosen by narrow rows, of which a task sends ``k`` per
    category at most; texts are fetched for the chosen ones only.
    """
    items = write_once(items, "items-to-publish")
    named = F.array_distinct(F.filter(F.transform("categories", lambda c: F.lower(trim_text(c))), lambda c: c != ""))
    newest = Window.partitionBy("category").orderBy(F.desc_nulls_last("pub_ts"), "feed_id", "item_key")
    listed = items.select(F.explode(named).alias("category"), "pub_ts", "feed_id", "item_key")
    chosen = listed.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= k).drop("pub_ts")
    written = chosen.join(items, ["feed_id", "item_key"]).select("category", "rank", "pub_ts", item_xml().alias("xml"))
    feeds = written.groupBy("category").agg(
        F.count("*").alias("n_items"), F.max("pub_ts").alias("newest"), F.array_sort(F.collect_list(F.struct("rank", "xml"))).alias("items")
    )
    return feeds.select("category", "n_items", "newest", channel_xml(F.col("category"), F.col("items.xml")).alias("xml"))
