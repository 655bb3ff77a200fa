"""Jobs that look after the registry of feeds: present addresses, polling pace and the speed of hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.functions.text import trim_text
from feedlens.functions.web import normalize_url, url_host
from feedlens.operators import feeds
from feedlens.operators.graph import follow_links
from feedlens.operators.ordering import ordinals
from feedlens.plans.feeds import parsed
from feedlens.plans.history import attempts
from feedlens.session import scratch_dir, write_once
from feedlens.sources.tables import read_table

#: Milliseconds after which a read is given up.
READ_TIMEOUT_MS = 10_000
MICROS_PER_MINUTE = 60_000_000


def redirects(fetches: DataFrame) -> DataFrame:
    """``node, next, label``: addresses whose latest usable answer is a permanent redirect, and where it leads.

    Addresses are compared in normal form; ``label`` is the next one as written.
    """
    answered = fetches.where("outcome in ('ok', 'moved')").groupBy(normalize_url("url").alias("node"))
    last = answered.agg(F.max_by(F.struct("outcome", "location"), F.struct("fetched_at", "fetch_id")).alias("last")).select("node", "last.*")
    moved = last.where("outcome = 'moved' and contains(location, '://')")
    return moved.select("node", normalize_url("location").alias("next"), trim_text("location").alias("label"))


def refresh_registry(registry: DataFrame, fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """The registry with present addresses, the id to keep where several meet, and languages.

    ``fetches`` has one row per attempt with its ``outcome``, ``channels`` one per well-formed document. An
    address that redirects in a loop stays as registered.
    """
    found = follow_links(redirects(fetches))
    urls = registry.withColumn("node", normalize_url("url"))
    urls = urls.join(found, "node", "left").select(
        "feed_id", F.coalesce("label", trim_text("url")).alias("url"), F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        F.coalesce("last", "node").alias("node"), F.col("lang").alias("registered"), "added_at", "active",
    )
    kept = urls.groupBy("node").agg(F.min("feed_id").alias("keep_id"))
    stated = channels.select("feed_id", "fetched_at", "fetch_id", trim_text("language").alias("language")).where("language != ''")
    stated = stated.groupBy("feed_id").agg(F.max_by("language", F.struct("fetched_at", "fetch_id")).alias("language"))
    short = F.substring_index(F.lower(trim_text(F.coalesce("language", "registered"))), "-", 1)
    return urls.join(kept, "node").join(stated, "feed_id", "left").select(
        "feed_id", "url", "hops", "keep_id", F.nullif(short, F.lit("")).alias("lang"), "added_at", "active"
    )


def feed_registry_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the registry, brought up to date from the fetch log, to the new folder ``out_dir`` and return it."""
    path = out_dir or scratch_dir(spark, "registry")
    channels = feeds.channels(parsed(spark, base_dir))
    refresh_registry(read_table(spark, base_dir, "feed_urls"), attempts(spark, base_dir), channels).write.parquet(path)
    return spark.read.parquet(path)


def fetch_latency_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast each host answers and how often it runs into the time limits.

    Percentiles are exact nearest ranks over the counts of each distinct time, of
    which a host has few however often it is polled.
    """
    timed = read_table(spark, base_dir, "fetch_timings").where("response_ms is not null").groupBy("fetch_id").agg(F.max("response_ms").alias("ms"))
    fetches = attempts(spark, base_dir).select("fetch_id", url_host("url").alias("host"), "outcome")
    counts = fetches.join(timed, "fetch_id", "left").groupBy("host", "ms").agg(
        F.count("*").alias("n"), F.count_if(F.col("outcome") == "timeout").alias("n_timeouts")
    )
    by_time = Window.partitionBy("host").orderBy(F.asc_nulls_first("ms"))
    n_timed = F.when(F.col("ms").isNotNull(), F.col("n")).otherwise(0)
    ranked = counts.select(
        "*", n_timed.alias("timed"), F.sum(n_timed).over(by_time).alias("up_to"), F.sum(n_timed).over(Window.partitionBy("host")).alias("n_timed")
    )
    share = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("n_timed"), F.col("ms")))
    return ranked.groupBy("host").agg(
        F.sum("n").alias("n_fetches"), F.sum("n_timeouts").alias("n_timeouts"), F.sum("timed").alias("n_timed"),
        F.sum(F.when(F.col("ms") > READ_TIMEOUT_MS, F.col("n")).otherwise(0)).alias("n_slow"),
        share(50).alias("p50_ms"), share(95).alias("p95_ms"), F.max("ms").alias("max_ms"),
    )


def medians(df: DataFrame, by: str, value: str, tie: str) -> DataFrame:
    """``by, median`` of the whole numbers ``value``, exact; ``tie`` tells rows of a group with equal values apart.

    Values are sorted by range, so a group may fill many tasks.
    """
    placed = ordinals(df.select(by, value, tie), [by], [value, tie], "_pos")
    middle = placed.join(df.groupBy(by).agg(F.count("*").alias("_n")), by).where("_pos in ((_n - 1) div 2, _n div 2)")
    return middle.groupBy(by).agg(F.avg(value).alias("median"))


def feed_poll_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each feed is polled, and how often it asks to be: above 1 a feed is polled too often."""
    polls = ordinals(attempts(spark, base_dir).select("feed_id", "fetch_id", "fetched_at"), ["feed_id"], ["fetched_at", "fetch_id"])
    polls = write_once(polls.select("feed_id", "fetch_id", "pos", F.unix_micros("fetched_at").alias("at")), "polls")
    before = polls.select("feed_id", (F.col("pos") + 1).alias("pos"), F.col("at").alias("before"))
    gaps = write_once(polls.join(before, ["feed_id", "pos"]).select("feed_id", "fetch_id", (F.col("at") - F.col("before")).alias("gap")), "gaps")
    paced = medians(gaps, "feed_id", "gap", "fetch_id").select("feed_id", (F.col("median") / MICROS_PER_MINUTE).alias("interval_min"))

    docs = feeds.well_formed(parsed(spark, base_dir))
    ttl = trim_text(F.get(F.filter("elements", lambda e: e["element"] == "ttl"), F.lit(0))["value"])
    stated = docs.select("feed_id", "fetched_at", "fetch_id", F.when(ttl.rlike(r"^[0-9]+\z"), ttl.try_cast("bigint")).alias("ttl_min"))
    stated = stated.where("ttl_min is not null").groupBy("feed_id").agg(F.max_by("ttl_min", F.struct("fetched_at", "fetch_id")).alias("ttl_min"))
    found = polls.groupBy("feed_id").agg(F.count("*").alias("n_polls")).join(paced, "feed_id", "left").join(stated, "feed_id", "left")
    return found.select("feed_id", "n_polls", "interval_min", "ttl_min", F.try_divide("ttl_min", "interval_min").alias("polls_per_ttl"))
