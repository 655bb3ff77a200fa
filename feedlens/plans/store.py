"""Jobs over the item store: upsert, new items per poll, latency, trends, staleness.

The store holds one current row per (feed_id, item_key), built from the items
of every fetch (see ``feedlens.operators.store``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import minutes_between, utc_date
from feedlens.functions.text import NON_WORD_UNICODE, split_words
from feedlens.functions.web import url_host
from feedlens.operators import annotate, feeds
from feedlens.operators import store as item_store_ops
from feedlens.operators.publish import feeds_by_category
from feedlens.plans.feeds import item_table, parsed
from feedlens.session import materialize, scratch_dir
from feedlens.sources.tables import read_table

# Instant and age limit of the staleness report.
STALE_AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
STALE_LIMIT = dt.timedelta(days=7)

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def current_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per feed and item identity, the latest fetch winning."""
    return item_store_ops.item_store(parsed(spark, base_dir))


def item_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the fetch log into the item store in ``store_dir`` (a new one, if none is given) and return the store."""
    return item_store_ops.merge_log(read_table(spark, base_dir, "feed_fetches"), store_dir or scratch_dir(spark, "item-store"))


def item_daily_changes(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the fetch log into the item store in ``store_dir`` and return what each day changed.

    Run it with each day's log: fetches merged before change nothing.
    """
    store_dir = store_dir or scratch_dir(spark, "item-store")
    item_store_ops.merge_log(read_table(spark, base_dir, "feed_fetches"), store_dir, daily=True)
    return item_store_ops.read_changes(spark, store_dir)


def item_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and item identity: how many distinct (title, description) versions were seen.

    An item whose text changed between polls has more than one version.
    """
    k = item_store_ops.document_versions(parsed(spark, base_dir))
    return k.groupBy("feed_id", "item_key").agg(
        F.count_distinct("title", "description").alias("n_versions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def new_items_per_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per well-formed document: distinct item keys and those never seen in an earlier poll."""
    keys = F.array_distinct(F.filter(F.transform("items", item_store_ops.raw_item_key), lambda k: k != ""))
    docs = materialize(
        feeds.well_formed(parsed(spark, base_dir)).select("fetch_id", "feed_id", "fetched_at", keys.alias("keys"))
    )
    v = docs.select("feed_id", "fetch_id", "fetched_at", F.explode("keys").alias("item_key"))
    first = v.groupBy("feed_id", "item_key").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("f"))
    n_new = first.groupBy(F.col("f.fetch_id").alias("fetch_id")).agg(F.count(F.lit(1)).alias("n_new"))
    return docs.join(n_new, "fetch_id", "left").select(
        "fetch_id", "feed_id",
        F.size("keys").cast("bigint").alias("n_items"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
    )


def _latencies(spark: SparkSession, base_dir: str) -> DataFrame:
    s = current_items(spark, base_dir).where(F.col("pub_ts").isNotNull())
    return s.select("feed_id", "item_key", minutes_between("pub_ts", "first_seen").alias("latency_min"))


def item_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from publication to first sighting of each stored dated item."""
    return _latencies(spark, base_dir)


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of first-seen latency per feed."""
    q = F.percentile_approx("latency_min", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _latencies(spark, base_dir)
        .groupBy("feed_id")
        .agg(q.alias("q"))
        .select("feed_id", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )


def category_trends_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored items per category and UTC publication day."""
    s = current_items(spark, base_dir).where(F.col("pub_ts").isNotNull())
    return (
        s.select(utc_date("pub_ts").alias("day"), F.explode(F.array_distinct("categories")).alias("category"))
        .groupBy("day", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """One merged RSS feed per category, with the newest stories of all sources."""
    columns = ["feed_id", "item_key", "title", "link", "description", "categories", "pub_ts", "pub_offset_min"]
    return feeds_by_category(current_items(spark, base_dir).select(*columns))


def stale_feeds(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = STALE_AS_OF, limit: dt.timedelta = STALE_LIMIT
) -> DataFrame:
    """Feeds whose newest stored item is older than ``limit`` at ``as_of``."""
    ref = F.lit(as_of).cast("timestamp")
    cutoff = F.lit(as_of - limit).cast("timestamp")
    newest = current_items(spark, base_dir).groupBy("feed_id").agg(F.max("pub_ts").alias("newest"))
    return newest.where(F.col("newest") < cutoff).select(
        "feed_id", "newest", minutes_between("newest", ref).alias("age_min")
    )


def item_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of stored item titles, letters of any script, lower-cased."""
    s = current_items(spark, base_dir)
    words = s.select(F.explode(split_words("title", NON_WORD_UNICODE, drop_empty=True)).alias("w"))
    return words.groupBy(F.lower("w").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def feed_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence labels over each feed's stored item descriptions."""
    s = current_items(spark, base_dir).select("feed_id", "item_key", "description")
    lex = read_table(spark, base_dir, "lexicon")
    labelled = annotate.sentence_sentiment(s, ["feed_id", "item_key"], "description", lex)
    return labelled.groupBy("feed_id", "label").agg(F.count(F.lit(1)).alias("n"))


def enclosure_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enclosures per media type, unusable lengths and total declared bytes."""
    e = feeds.enclosures(item_table(spark, base_dir))
    return e.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("length").isNull()).alias("n_bad_length"),
        F.sum("length").cast("bigint").alias("total_length"),
    )


def approx_distinct_links_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct item links per host, from a mergeable HyperLogLog++ sketch."""
    it = item_table(spark, base_dir)
    link = F.regexp_replace("link", "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
    links = it.select(link.alias("link")).where(F.col("link") != "")
    return (
        links.groupBy(url_host("link", stop="/").alias("host"))
        .agg(F.approx_count_distinct("link", DISTINCT_RSD).cast("double").alias("n_links"))
    )
