"""Feed document jobs over the fetch log: ingest, parse, channel and item reports.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  ``write_feed_tables`` is the batch ingest job that
persists channels, items, enclosures and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import format_pub_date, minutes_between
from feedlens.functions.web import declared_encoding, header_charset
from feedlens.operators import annotate, feed_stats, feeds
from feedlens.session import materialize
from feedlens.sources.tables import read_table


def fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_fetches")


def parsed(spark: SparkSession, base_dir: str, keep_xml: bool = False) -> DataFrame:
    return feeds.documents(fetch_log(spark, base_dir), keep_xml=keep_xml)


def item_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.items(parsed(spark, base_dir))


def resolve_charset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charset of each successful body: declaration, then header, then ISO-8859-1 (one row per fetch)."""
    b = feeds.successful_bodies(fetch_log(spark, base_dir))
    return b.select("fetch_id", "charset", F.col("charset_source").alias("source"))


def charset_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful bodies whose XML declaration and Content-Type name different charsets.

    The declaration wins when decoding; this lists the disagreements (names
    compared lower-cased) so that misconfigured servers can be found.
    """
    ok = fetch_log(spark, base_dir).where((F.col("status") == 200) & F.col("body").isNotNull())
    named = ok.select(
        "fetch_id", "feed_id",
        F.lower(declared_encoding("body")).alias("declared"), F.lower(header_charset("content_type")).alias("header"),
    ).dropDuplicates(["fetch_id"])
    return named.where(F.col("declared").isNotNull() & F.col("header").isNotNull() & (F.col("declared") != F.col("header")))


def decode_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each successful body decoded to text in its resolved charset."""
    return parsed(spark, base_dir, keep_xml=True).select(
        "fetch_id", "feed_id", "xml", F.col("decode_error").alias("error")
    )


def parse_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags documents that are not well-formed RSS with a channel."""
    return parsed(spark, base_dir).select(
        "fetch_id", "feed_id", F.col("corrupt_reason").isNotNull().alias("corrupt")
    )


def corrupt_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrupt documents set aside with the reason, charset and body size."""
    return feeds.quarantine(parsed(spark, base_dir))


def quarantine_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items rescued from malformed documents: those complete before a break, or all where only character names were undeclared."""
    columns = [c for c in feeds.ITEM_COLUMNS if c not in ("fetch_id", "feed_id", "item_pos")]
    return feeds.recovered_items(fetch_log(spark, base_dir)).select("fetch_id", "feed_id", "item_pos", "mended", *columns)


def feed_channel_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One channel record per well-formed document."""
    return feeds.channels(parsed(spark, base_dir))


def channel_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-item child element of each channel, with its text."""
    return feeds.channel_elements(parsed(spark, base_dir))


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The items table of every well-formed fetched document."""
    return item_table(spark, base_dir).select(*feeds.ITEM_COLUMNS)


def item_enclosures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media enclosures of every item with a usable or NULL length."""
    return feeds.enclosures(item_table(spark, base_dir))


def feed_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items per well-formed document, 0 for an empty channel."""
    return feeds.channels(parsed(spark, base_dir)).select(
        "fetch_id", "feed_id", F.col("n_items").cast("bigint").alias("n")
    )


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category occurrences per document, counted inside each document's row."""
    return feed_stats.category_counts_in_row(feeds.well_formed(parsed(spark, base_dir)))


def category_list_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items per whole ordered category list per document, counted inside each document's row."""
    return feed_stats.category_list_counts_in_row(feeds.well_formed(parsed(spark, base_dir)))


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest publication instant per document with a dated item (in-row, no shuffle)."""
    b = feed_stats.document_bounds(feeds.ordered_documents(parsed(spark, base_dir)))
    return b.where(F.col("earliest").isNotNull()).select("fetch_id", "earliest", "latest")


def publish_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item count, span and publishing rate per document (in-row, no shuffle)."""
    return feed_stats.document_rate(feeds.ordered_documents(parsed(spark, base_dir)))


def publish_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from each dated item to the next newer one, the newest to the fetch."""
    return feed_stats.publish_gaps(item_table(spark, base_dir))


def newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items ranked newest first within each document."""
    return item_table(spark, base_dir).select("fetch_id", "item_pos", F.col("rank").cast("int").alias("rank"))


def latest_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest item of each document."""
    return feed_stats.latest_items(item_table(spark, base_dir)).select(
        "fetch_id", "item_pos", "title", "link", "pub_ts"
    )


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """All categories of each document ranked by use, ranked inside each document's row."""
    return feed_stats.top_categories_in_row(feeds.well_formed(parsed(spark, base_dir)))


def first_item_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first item in document order of each document."""
    return feed_stats.first_items(item_table(spark, base_dir))


def item_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printable digest entries, newest first."""
    return feed_stats.item_digest(item_table(spark, base_dir)).select(
        "fetch_id", F.col("rank").cast("int").alias("rank"), "text"
    )


def parse_pub_date_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item's pubDate text with its instant and written offset."""
    return item_table(spark, base_dir).where(F.col("pub_raw").isNotNull()).select(
        "fetch_id", "item_pos", F.col("pub_raw").alias("raw"), "pub_ts", "pub_offset_min"
    )


def invalid_pub_dates(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Items whose pubDate is present but does not parse.

    With ``strict`` the job fails on the first such item instead.
    """
    rows = item_table(spark, base_dir).where(F.col("pub_raw").isNotNull() & F.col("pub_ts").isNull())
    raw = F.col("pub_raw")
    if strict:
        raw = F.raise_error(F.concat(F.lit("unparseable pubDate: "), raw)).cast("string")
    return rows.select("fetch_id", "item_pos", raw.alias("raw"))


def format_pub_date_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dated item's publication time rendered in its original offset."""
    return item_table(spark, base_dir).where(F.col("pub_ts").isNotNull()).select(
        "fetch_id", "item_pos", format_pub_date("pub_ts", "pub_offset_min").alias("rendered")
    )


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon")


def item_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence labels of every item's title and description.

    Both fields go through one sentiment pass as ``(item, field, text)`` rows;
    one aggregate per item then splits the labels back by field.
    """
    keys = ["fetch_id", "item_pos"]
    texts = item_table(spark, base_dir).select(
        *keys,
        F.explode(F.array(F.struct(F.lit("title").alias("field"), F.col("title").alias("text")),
                          F.struct(F.lit("description").alias("field"), F.col("description").alias("text")))).alias("t"),
    ).select(*keys, "t.field", "t.text")
    s = annotate.scored_sentences(texts, [*keys, "field"], "text", _lexicon(spark, base_dir))
    return s.groupBy(*keys).agg(
        annotate.labels_in_order(F.col("field") == "title").alias("title_labels"),
        annotate.labels_in_order(F.col("field") == "description").alias("description_labels"),
    )


def latest_item_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence labels of the newest item's description in every document."""
    latest = feed_stats.latest_items(item_table(spark, base_dir)).select("fetch_id", "description")
    s = annotate.sentence_sentiment(latest, ["fetch_id"], "description", _lexicon(spark, base_dir))
    return s.select("fetch_id", F.col("sent_pos").cast("int").alias("sent_pos"), "sentence", "label")


def feed_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-document report: title, counts, date bounds, rate, top category, newest item.

    Every figure but the sentiment labels is read from the document's own row
    (its channel, its raw items and its items sorted newest first), so items
    are neither exploded nor shuffled.  The per-document figures are written
    once and read twice: for the report row and for the sentence labels of
    the newest description, which are joined back on ``fetch_id``.
    """
    per_doc = materialize(
        feeds.ordered_documents(
            parsed(spark, base_dir),
            extra=(F.col("channel.title").alias("channel_title"),
                   feed_stats.top_category_in_row("items").alias("top_category")),
        ).select("fetch_id", "feed_id", "channel_title", "top_category", *feed_stats.document_figures())
    )
    # documents without items get NULL labels from the left join
    newest = per_doc.where(F.col("newest").isNotNull()).select(
        "fetch_id", F.col("newest.description").alias("description")
    )
    labels = annotate.labels_per_text(newest, ["fetch_id"], "description", _lexicon(spark, base_dir))
    out = per_doc.withColumnRenamed("n", "n_items").join(labels, "fetch_id", "left")
    span = F.when(F.col("earliest").isNotNull(), minutes_between("earliest", "latest"))
    out = out.withColumn("span_min", span)
    n = F.col("n_items")
    return out.select(
        "fetch_id", "feed_id", "channel_title", F.col("n_items").cast("int").alias("n_items"), "earliest", "latest",
        "span_min",
        F.try_divide(n.cast("double"), F.col("span_min").cast("double")).alias("per_min"),
        F.try_divide((n * 60).cast("double"), F.col("span_min").cast("double")).alias("per_hour"),
        "top_category", F.col("newest.title").alias("latest_title"), F.col("labels").alias("latest_labels"),
    )


def write_feed_tables(spark: SparkSession, fetch_log_path: str, out_dir: str, mode: str = "overwrite") -> dict:
    """Batch ingest: parse the fetch log once and write the feed tables.

    Writes ``attempts``, ``documents`` (the parsed nested rows), then
    ``channels``, ``items``, ``enclosures`` and ``quarantine`` derived from the
    written documents, so the bodies are decoded and parsed exactly once and a
    lost executor only recomputes its own part.  Returns the written paths.
    """
    log = spark.read.parquet(fetch_log_path)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ("attempts", "documents", "channels", "items", "enclosures", "quarantine")}
    feeds.fetch_attempts(log).write.mode(mode).parquet(paths["attempts"])
    feeds.documents(log).drop("xml").write.mode(mode).parquet(paths["documents"])
    docs = spark.read.parquet(paths["documents"])
    feeds.channels(docs).write.mode(mode).parquet(paths["channels"])
    feeds.quarantine(docs).write.mode(mode).parquet(paths["quarantine"])
    it = feeds.items(docs)
    it.drop("enclosures", "newer_ts").write.mode(mode).parquet(paths["items"])
    feeds.enclosures(it).write.mode(mode).parquet(paths["enclosures"])
    return paths
