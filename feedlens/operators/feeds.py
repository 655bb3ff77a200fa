"""Feed payloads to tables: attempts, documents, channels, items and enclosures.

A row logged twice repeats its ``fetch_id``; the copies are identical, so
any one may be kept.  One copy per fetch is chosen from narrow columns only
(``fetch_id`` and the row's place in its Parquet file, aggregated map-side).
Fetches logged more than once are few, so their list goes to every task and
the bodies are not shuffled.  Where the list is too large for that, the bodies
are semi-joined to the chosen copies on ``(fetch_id, copy)``; copies of one
fetch hash to different tasks there, so a fetch logged very many times never
lands in one task.  Per-document orderings (newest first, the next newer item) are
computed inside each document's row by sorting its items array, so exploding
the items needs no further shuffle either.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.arrays import bind
from feedlens.functions.dates import parse_pub_date
from feedlens.functions.text import trim_text
from feedlens.functions.web import fetch_outcome, resolve_charset
from feedlens.operators.lookup import bounded, is_small
from feedlens.session import write_once
from feedlens.sources.rss import parse_payloads

ATTEMPT_COLUMNS = ["fetch_id", "feed_id", "url", "fetched_at", "status", "location", "error"]


def fetch_attempts(fetches: DataFrame) -> DataFrame:
    """One row per distinct ``fetch_id`` with its ``outcome`` and redirect ``location``.

    The body is never read, so the scan prunes it.
    """
    return (
        one_copy_each(fetches, ATTEMPT_COLUMNS, keep_repeats=False)
        .withColumn("outcome", fetch_outcome("status", "error"))
        .withColumn("location", F.when(F.col("outcome") == "moved", F.col("location")))
    )


def _row_identity(df: DataFrame) -> Column | None:
    """A stable id of each scanned row (its file and row index), or None if ``df`` is not a file scan."""
    if df.isStreaming:
        return None
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return None
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def one_copy_each(
    fetches: DataFrame, cols: list[str], where: Column | None = None, keep_repeats: bool = True
) -> DataFrame:
    """``cols`` of one copy of each fetch (rows equal in ``fetch_id`` are copies), filtered by ``where``.

    Over a Parquet scan the copy is chosen from narrow columns (see the module
    notes).  With ``keep_repeats``, meant for wide rows, the fetches logged more
    than once are listed first, so that the rows stay where they were read
    unless that list is too large to send to every task.  Any other input is
    hash-partitioned on ``fetch_id`` with its copies still present when
    ``keep_repeats`` (the parse pass then drops repeats in-partition), or
    deduplicated with ``dropDuplicates`` otherwise.  A stream should drop
    copies with streaming state before this point.
    """
    copy = _row_identity(fetches)
    if copy is None:
        rows = fetches if where is None else fetches.where(where)
        rows = rows.select(*cols)
        return rows.repartition("fetch_id") if keep_repeats else rows.dropDuplicates(["fetch_id"])
    # copies are identical rows, so the chosen copy passes ``where`` exactly when any
    # copy does, and the narrow side never reads the wide columns
    copies = fetches.select("fetch_id", copy.alias("_copy")).groupBy("fetch_id")
    rows = (fetches if where is None else fetches.where(where)).select(*cols, copy.alias("_copy"))
    if keep_repeats:
        repeated = copies.agg(F.min("_copy").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
        repeated = write_once(repeated, "repeated-fetches")
        if is_small(repeated):
            kept = rows.where("fetch_id is not null").join(F.broadcast(repeated), "fetch_id", "left")
            return kept.where("_kept is null or _kept = _copy").drop("_kept", "_copy")
    chosen = copies.agg(F.min("_copy").alias("_copy"))
    return rows.join(chosen.hint("shuffle_hash"), ["fetch_id", "_copy"], "left_semi").drop("_copy")


def successful_bodies(fetches: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """One copy of each fetch with status 200 and a body, with ``charset`` and ``charset_source``.

    Fetches whose ``fetch_id`` is in ``skip`` are left out.
    """
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    docs = one_copy_each(fetches, ["fetch_id", "feed_id", "fetched_at", "content_type", "body"], ok)
    if skip is not None:
        docs = docs.join(bounded(skip), "fetch_id", "left_anti")
    cs = resolve_charset("body", "content_type")
    return docs.select(
        "fetch_id", "feed_id", "fetched_at", "body",
        cs["charset"].alias("charset"), cs["source"].alias("charset_source"),
        F.length("body").cast("bigint").alias("size"),
    )


def documents(fetches: DataFrame, keep_xml: bool = False, skip: DataFrame | None = None, recover: bool = False) -> DataFrame:
    """Decoded and parsed documents, one row per successful distinct fetch that is not in ``skip``.

    Columns: fetch_id, feed_id, fetched_at, charset, charset_source, size, xml
    (only with ``keep_xml``), decode_error, corrupt_reason (NULL, ``malformed``
    or ``no_channel``), channel, elements and items (nested, NULL when corrupt).
    With ``recover``, malformed documents keep the items that can be read, and all others have none.
    """
    bodies = successful_bodies(fetches, skip).withColumn("fetched_us", F.unix_micros("fetched_at"))
    keys = ["fetch_id", "feed_id", "fetched_us", "charset", "charset_source", "size"]
    parsed = parse_payloads(bodies, keys, keep_xml=keep_xml, dedupe_key="fetch_id", recover=recover)
    return parsed.withColumn("fetched_at", F.timestamp_micros("fetched_us")).drop("fetched_us")


def well_formed(docs: DataFrame) -> DataFrame:
    """Documents with an ``rss/channel``; corrupt ones are set aside."""
    return docs.where(F.col("corrupt_reason").isNull())


def channels(docs: DataFrame) -> DataFrame:
    """One channel record per well-formed document, untrimmed, with its item count."""
    c = F.col("channel")
    return well_formed(docs).select(
        "fetch_id", "feed_id", "fetched_at",
        c["title"].alias("title"), c["link"].alias("link"), c["description"].alias("description"),
        c["language"].alias("language"), c["image_url"].alias("image_url"), c["pub_date"].alias("pub_date"),
        F.size("items").alias("n_items"),
    )


def channel_elements(docs: DataFrame) -> DataFrame:
    """Every direct child of each channel other than its items, in document order."""
    return well_formed(docs).select(
        "fetch_id", F.posexplode("elements").alias("elem_pos", "e")
    ).select("fetch_id", "elem_pos", F.col("e.element").alias("element"), F.col("e.value").alias("value"))


def _first_of_each(keys: Column) -> Column:
    """``array<struct<i, key, first>>`` in the order of ``keys``: whether each is the first of its value.

    Equal keys are brought together by sorting, so the cost does not grow with
    the square of a document's items.
    """
    by_key = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("i"))))

    def mark(s: Column) -> Column:
        return F.transform(
            s,
            lambda r, j: F.struct(
                r["i"].alias("i"), r["key"].alias("key"),
                ((j == 0) | ~r["key"].eqNullSafe(F.get(s, j - 1)["key"])).alias("first"),
            ),
        )

    return F.sort_array(bind(by_key, mark))


def ordered_documents(docs: DataFrame, key=None, extra: tuple = ()) -> DataFrame:
    """``(fetch_id, feed_id, fetched_at, ordered)``: each well-formed document with its items sorted newest first.

    ``ordered`` holds one struct per item (the ``items`` columns plus
    ``undated`` and ``newest_key``), sorted inside the document's row: dated
    items newest first, then undated ones, ties by ``item_pos``.  Per-document
    figures (date bounds, the newest item) read this array directly, so they
    need neither an explode nor a shuffle.  See ``items`` for the fields and
    for ``key``; ``extra`` are further columns computed on the document row.
    """
    def enrich(y):
        # ``y`` carries the raw item, its position and its parsed date; the
        # parse sits in an inner transform so it runs once per item (common
        # subexpressions are not shared inside lambda functions).
        x, i, d = y["x"], y["i"], y["d"]
        keyed = [] if key is None else [y["k"]["key"].alias("item_key"), y["k"]["first"].alias("key_first")]
        return F.struct(
            d["ts"].isNull().alias("undated"),
            (-F.unix_micros(d["ts"])).alias("newest_key"),
            i.alias("item_pos"),
            x["guid"].alias("guid"),
            trim_text(x["title"]).alias("title"),
            x["link"].alias("link"),
            trim_text(x["description"]).alias("description"),
            x["categories"].alias("categories"),
            x["pub_date"].alias("pub_raw"),
            d["ts"].alias("pub_ts"),
            d["offset_min"].alias("pub_offset_min"),
            x["enclosures"].alias("enclosures"),
            *keyed,
        )

    with_dates = F.transform(
        "items", lambda x, i: F.struct(x.alias("x"), i.alias("i"), parse_pub_date(x["pub_date"]).alias("d"))
    )
    if key is not None:
        with_dates = F.zip_with(
            with_dates,
            _first_of_each(F.transform("items", key)),
            lambda y, k: F.struct(y["x"].alias("x"), y["i"].alias("i"), y["d"].alias("d"), k.alias("k")),
        )
    return well_formed(docs).select(
        "fetch_id", "feed_id", "fetched_at", *extra,
        F.sort_array(F.transform(with_dates, enrich)).alias("ordered"),
    )


def items(docs: DataFrame, key=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of every well-formed document.

    title and description are trimmed of characters up to U+0020; link, guid
    and categories are kept as written; ``pub_raw`` is the pubDate text (NULL
    without a pubDate child) and ``pub_ts``/``pub_offset_min`` its parse.

    ``rank`` numbers the document's items newest first (undated last, ties by
    ``item_pos``) and ``newer_ts`` is the ``pub_ts`` of the item ranked just
    before (NULL for rank 1).  Both come from sorting the items array inside
    the document's row, so no shuffle is involved.

    With ``key`` (a function from a raw item struct to a string column), each
    row also gets ``item_key`` and ``key_first``: whether it is the first item
    of its document with that key, worked out inside the document's row.
    ``extra`` names further columns of the documents to keep.
    """
    ordered = ordered_documents(docs, key, extra)
    ranked = ordered.select(
        "fetch_id", "feed_id", "fetched_at", *extra,
        F.posexplode(
            F.transform(
                "ordered",
                lambda x, i: F.struct(
                    x.alias("it"),
                    F.when(i > 0, F.col("ordered")[i - 1]["pub_ts"]).alias("newer_ts"),
                ),
            )
        ).alias("rank0", "r"),
    )
    it = F.col("r.it")
    return ranked.select(
        "fetch_id", "feed_id", "fetched_at", *extra,
        it["item_pos"].alias("item_pos"),
        it["guid"].alias("guid"),
        it["title"].alias("title"),
        it["link"].alias("link"),
        it["description"].alias("description"),
        it["categories"].alias("categories"),
        it["pub_raw"].alias("pub_raw"),
        it["pub_ts"].alias("pub_ts"),
        it["pub_offset_min"].alias("pub_offset_min"),
        it["enclosures"].alias("enclosures"),
        (F.col("rank0") + 1).alias("rank"),
        F.col("r.newer_ts").alias("newer_ts"),
        *([it["item_key"].alias("item_key"), it["key_first"].alias("key_first")] if key is not None else []),
    )


ITEM_COLUMNS = [
    "fetch_id", "feed_id", "item_pos", "guid", "title", "link", "description",
    "categories", "pub_ts", "pub_offset_min",
]


def enclosures(item_rows: DataFrame) -> DataFrame:
    """One row per enclosure of every item; a length that is not all digits is NULL."""
    e = item_rows.select(
        "fetch_id", "item_pos", F.posexplode("enclosures").alias("enc_pos", "e")
    )
    raw = F.col("e.length")
    return e.select(
        "fetch_id", "item_pos", "enc_pos",
        F.col("e.url").alias("url"), F.col("e.type").alias("type"),
        F.when(raw.rlike("^[0-9]+\\z"), raw.try_cast("bigint")).alias("length"),
    )


def recovered_items(fetches: DataFrame) -> DataFrame:
    """Items of malformed documents that are complete before the first fault, with ``mended``.

    Named HTML characters are no fault here; ``mended`` tells whether they were the only one.
    """
    found = documents(fetches, recover=True).where("items is not null").withColumn("mended", F.col("corrupt_reason").isNull())
    return items(found.withColumn("corrupt_reason", F.lit(None).cast("string")), extra=("mended",))


def quarantine(docs: DataFrame) -> DataFrame:
    """Corrupt documents with the reason, resolved charset and body size."""
    return docs.where(F.col("corrupt_reason").isNotNull()).select(
        "fetch_id", "feed_id", F.col("corrupt_reason").alias("reason"), "charset", "size"
    )
