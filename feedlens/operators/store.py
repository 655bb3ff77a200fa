"""The item store: one current row per (feed_id, item_key), the latest fetch winning.

The store is one fold of commutative, associative aggregates over item rows:
``max_by`` on the fetch order (latest fetch, then lowest position), ``min`` and
``max`` of fetch times and a count of the documents holding the key (each
document counted once through its in-row ``key_first`` flag).  The same
aggregate runs over the whole log in batch or as a stateful streaming
aggregation, and repeated or reordered log rows give the same result once
fetches are deduplicated.  It is a partial-then-final aggregate, so an item
seen in every poll of a hot feed is combined map-side before the exchange.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_date
from feedlens.functions.text import trim_text
from feedlens.operators import feeds
from feedlens.session import complete_outputs, write_once

VERSION_FIELDS = ["fetch_id", "title", "link", "description", "categories", "pub_ts", "pub_offset_min"]

#: What consumers of the store see of an item.
CONTENT = ["title", "link", "description", "categories", "pub_ts", "pub_offset_min"]

#: In names of folders that hold the whole store.
_WHOLE = "-whole-"

STORE_COLUMNS = [
    "feed_id", "item_key", "fetch_id", "title", "link", "description", "categories",
    "pub_ts", "pub_offset_min", "first_seen", "last_seen", "n_fetches",
]


def raw_item_key(x) -> F.Column:
    """``item_key`` of a raw parsed item struct (title and link trimmed as in the items table)."""
    return F.coalesce(
        F.nullif(x["guid"], F.lit("")), F.nullif(trim_text(x["link"]), F.lit("")), trim_text(x["title"])
    )


def document_versions(docs: DataFrame) -> DataFrame:
    """Item rows of parsed documents with ``item_key`` and ``key_first``; empty keys dropped."""
    return feeds.items(docs, key=raw_item_key).where(F.col("item_key") != "")


def fold_versions(versions: DataFrame, *by: str) -> DataFrame:
    """The store from keyed item rows, in its public columns; one for each value of the columns ``by``."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), (-F.col("item_pos")).alias("neg_pos"))
    version = F.struct(*[F.col(c) for c in VERSION_FIELDS])
    folded = versions.groupBy("feed_id", "item_key", *by).agg(
        F.max_by(version, order).alias("v"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_if("key_first").alias("n_fetches"),
    )
    return flatten_store(folded, *by)


def flatten_store(merged: DataFrame, *by: str) -> DataFrame:
    """The store's public columns from a merged fold."""
    return merged.select(
        "feed_id", "item_key", *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS],
        "first_seen", "last_seen", "n_fetches", *by,
    ).select(*STORE_COLUMNS, *by)


def item_store(docs: DataFrame) -> DataFrame:
    """The whole store from the parsed documents of every fetch."""
    return fold_versions(document_versions(docs))


def merge_stores(rows: DataFrame) -> DataFrame:
    """One store from the rows of several that were built from different fetches.

    A row's version comes from the fetch that last held its item, so
    ``last_seen`` and ``fetch_id`` decide which version survives.
    """
    merged = rows.groupBy("feed_id", "item_key").agg(
        F.max_by(F.struct(*VERSION_FIELDS), F.struct("last_seen", "fetch_id")).alias("v"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_fetches").alias("n_fetches"),
    )
    return flatten_store(merged)


def _versions(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Folders of all complete merges, and of those that together hold the present store."""
    names = complete_outputs(spark, root, "items")
    whole = [i for i, name in enumerate(names) if _WHOLE in name]
    return [name for name in names if _WHOLE not in name], names[whole[-1] if whole else 0 :]


def _next_folder(spark: SparkSession, root: str, mark: str = "-") -> str:
    names = complete_outputs(spark, root, "items")
    number = int(names[-1].partition("-")[0]) + 1 if names else 0
    return f"{root}/{number:08d}{mark}{uuid.uuid4().hex}"


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The present store in ``store_dir``: one row per feed and item identity."""
    root = store_dir.rstrip("/")
    _, parts = _versions(spark, root)
    rows = spark.read.parquet(*(f"{root}/{name}/items" for name in parts))
    return rows if len(parts) == 1 else merge_stores(rows)


def merge_log(fetches: DataFrame, store_dir: str, daily: bool = False) -> DataFrame:
    """Merge the items of a fetch log into the store kept in ``store_dir``; returns the store.

    A merge writes only what its fetches hold, in a folder of its own that counts
    once its items are complete: its cost follows the change, and one that stops
    half-way leaves the store as it was.  Reading brings the folders together, and
    `compact_store` does so for good.  Every folder lists the fetches it added, and
    fetches merged before are not even parsed: logs may overlap, repeat or come in any order.

    With ``daily``, what each day changed is kept too, see `read_changes`; for that, days must
    come in order.  Run one merge at a time.
    """
    spark, root = fetches.sparkSession, store_dir.rstrip("/")
    merges, _ = _versions(spark, root)
    days = fetches.where("fetch_id is not null").groupBy("fetch_id").agg(utc_date(F.min("logged_at")).alias("day"))
    merged = None
    if merges:
        known = spark.read.parquet(*(f"{root}/{name}/fetches" for name in merges)).select("fetch_id")
        low, high = fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        merged = write_once(days.join(known.where(F.col("fetch_id").between(low, high)), "fetch_id", "left_semi").select("fetch_id"), "merged-fetches")
        days = days.join(merged, "fetch_id", "left_anti")
    folder = _next_folder(spark, root)
    days.write.parquet(f"{folder}/fetches")
    versions = document_versions(feeds.documents(fetches, skip=merged))
    if daily:
        days = spark.read.parquet(f"{folder}/fetches")
        fold_versions(versions.join(days, "fetch_id"), "day").write.parquet(f"{folder}/days")
        rows = spark.read.parquet(f"{folder}/days")
        before = read_store(spark, root) if merges else rows.limit(0).drop("day")
        _changes(before, rows).write.parquet(f"{folder}/changes")
        items = merge_stores(rows)
    else:
        items = fold_versions(versions)
    items.write.parquet(f"{folder}/items")
    return read_store(spark, root)


def _changes(before: DataFrame, days: DataFrame) -> DataFrame:
    """``day, feed_id, item_key, change`` and the content of items that are new or differ at the end of a day.

    An item has one row per day at most, so a window over its days stays small.
    """
    before = before.join(days.select("feed_id", "item_key").distinct(), ["feed_id", "item_key"], "left_semi")
    rows = before.withColumn("day", F.lit(None).cast("date")).unionByName(days)
    by_day = Window.partitionBy("feed_id", "item_key").orderBy(F.asc_nulls_first("day"))
    current = F.max(F.struct("last_seen", "fetch_id", F.struct(*CONTENT).alias("content"))).over(by_day)["content"]
    rows = rows.select("day", "feed_id", "item_key", current.alias("now")).withColumn("was", F.lag("now").over(by_day))
    change = F.when(F.col("was").isNull(), "added").when(~F.col("now").eqNullSafe(F.col("was")), "updated")
    return rows.withColumn("change", change).where("day is not null and change is not null").select("day", "feed_id", "item_key", "change", "now.*")


def read_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """What each day's log changed in the store: items that are new, or whose content differs from the day before."""
    root = store_dir.rstrip("/")
    merges, _ = _versions(spark, root)
    return spark.read.parquet(*(f"{root}/{name}/changes" for name in merges))


def compact_store(spark: SparkSession, store_dir: str) -> None:
    """Write the present store as one folder, so that reading it no longer merges. Older folders are left in place."""
    root = store_dir.rstrip("/")
    store = read_store(spark, root)
    store.write.parquet(f"{_next_folder(spark, root, _WHOLE)}/items")
