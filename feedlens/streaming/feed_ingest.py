"""Streaming ingest of the fetch log into parsed documents and the item store.

Two chained, checkpointed queries:

1. ``documents``: the fetch log as a file stream, deduplicated on ``fetch_id``
   (streaming state, so a row logged twice or delivered again is dropped
   whichever batch it lands in; see ``dedupe_delay`` to bound that state),
   decoded and parsed, appended to a Parquet
   documents table by the exactly-once file sink.  Corrupt documents are in
   that table with their reason, each once; the quarantine is a filter of it.
2. ``store``: the documents table as a file stream, expanded into keyed item
   rows and folded by ``(feed_id, item_key)`` as a stateful streaming
   aggregation in update mode.  Each micro-batch writes only the keys it
   changed, with their full current values, to ``updates/batch_id=N``
   (overwrite, so a replayed batch rewrites its own rows).  The current store
   is the latest written row of each key.

The fold is order-independent (``max_by`` on fetch order, ``min``/``max``,
counts of distinct documents), so late-logged fetches never replace a version
from a later fetch and the result does not depend on batch boundaries or
restarts.  Per micro-batch the work grows with the batch, not with the store;
the aggregation state lives in the state store under the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import feeds
from feedlens.operators import store as store_ops
from feedlens.session import complete_outputs, scratch_dir
from feedlens.sources.tables import stream_source

FETCH_LOG_SCHEMA = (
    "fetch_id bigint, feed_id bigint, url string, fetched_at timestamp, logged_at timestamp, status int, "
    "content_type string, location string, error string, body binary"
)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def documents_schema(spark: SparkSession):
    """Schema of the parsed documents table."""
    empty = spark.createDataFrame([], FETCH_LOG_SCHEMA)
    return feeds.documents(empty).drop("xml").schema


def start_documents(
    spark: SparkSession,
    folder: str,
    docs_dir: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    interval: str = "5 seconds",
    dedupe_delay: str | None = None,
) -> StreamingQuery:
    """Query 1: fetch-log files arriving in ``folder`` to the parsed documents table.

    By default every ``fetch_id`` ever seen is kept in the dedupe state, which
    is exact whatever the arrival order but grows with the log.  Copies of a
    fetch are identical rows, ``logged_at`` included, so when rows arrive in
    about ``logged_at`` order a ``dedupe_delay`` such as ``"1 hour"`` bounds
    the state: ids are forgotten once the watermark on ``logged_at`` passes
    them.  A row arriving more than that delay behind the newest ``logged_at``
    seen is then dropped as late, so choose the delay above the log's
    worst-case arrival lag.
    """
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(folder)
    if dedupe_delay:
        distinct = log.withWatermark("logged_at", dedupe_delay).dropDuplicatesWithinWatermark(["fetch_id"])
    else:
        distinct = log.dropDuplicates(["fetch_id"])
    docs = feeds.documents(distinct).drop("xml")
    w = docs.writeStream.format("parquet").option("path", docs_dir).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def start_store(
    spark: SparkSession,
    docs_dir: str,
    updates_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Query 2: the documents table to per-batch store updates."""
    reader = spark.readStream.schema(documents_schema(spark))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.parquet(docs_dir)
    folded = store_ops.fold_versions(store_ops.document_versions(docs))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir.rstrip('/')}/batch_id={batch_id}")

    w = folded.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def _paths(out_dir: str) -> dict:
    out = out_dir.rstrip("/")
    return {
        "documents": f"{out}/documents",
        "updates": f"{out}/store_updates",
        "documents_checkpoint": f"{out}/_checkpoints/documents",
        "store_checkpoint": f"{out}/_checkpoints/store",
    }


def start_feed_ingest(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    interval: str = "5 seconds",
    dedupe_delay: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries to run continuously; stop them with ``word_count.stop_gracefully``."""
    p = _paths(out_dir)
    docs_q = start_documents(
        spark, folder, p["documents"], p["documents_checkpoint"], file_glob, max_files_per_trigger, False, interval,
        dedupe_delay,
    )
    store_q = start_store(spark, p["documents"], p["updates"], p["store_checkpoint"], None, False, interval)
    return docs_q, store_q


def run_feed_ingest(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    dedupe_delay: str | None = None,
) -> None:
    """Process everything available now through both queries, then stop.

    Running it again later resumes both queries from their checkpoints.
    """
    p = _paths(out_dir)
    q = start_documents(
        spark, folder, p["documents"], p["documents_checkpoint"], file_glob, max_files_per_trigger, True,
        dedupe_delay=dedupe_delay,
    )
    q.awaitTermination()
    q = start_store(spark, p["documents"], p["updates"], p["store_checkpoint"], max_files_per_trigger, True)
    q.awaitTermination()


def _snapshots(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch ids of the complete store snapshots under ``out_dir``, ascending."""
    names = complete_outputs(spark, f"{out_dir.rstrip('/')}/store_snapshots")
    return sorted(int(name.removeprefix("upto=")) for name in names if name.startswith("upto="))


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current store: for each key, its row from the latest batch that changed it.

    Reads the newest complete snapshot (see ``compact_store``) and only the
    update batches written after it; the batch folders before it are pruned
    from the scan.
    """
    cols = [F.col(c) for c in store_ops.STORE_COLUMNS]
    updates = spark.read.parquet(_paths(out_dir)["updates"])
    snaps = _snapshots(spark, out_dir)
    if snaps:
        upto = snaps[-1]
        snap = spark.read.parquet(f"{out_dir.rstrip('/')}/store_snapshots/upto={upto}")
        updates = snap.select(*cols, F.lit(upto).alias("batch_id")).unionByName(
            updates.where(F.col("batch_id") > upto).select(*cols, "batch_id")
        )
    latest = updates.groupBy("feed_id", "item_key").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select("r.*")


def compact_store(spark: SparkSession, out_dir: str) -> int | None:
    """Write the current store as a snapshot covering every update batch written so far.

    The snapshot goes to a new folder ``store_snapshots/upto=N`` (N the last
    batch it covers) and counts once its ``_SUCCESS`` marker exists, so it can
    run beside the streaming queries; later reads start from it.  Older
    snapshots and update folders are left in place.  Returns N, or None when
    nothing has been written yet.
    """
    updates = spark.read.parquet(_paths(out_dir)["updates"])
    row = updates.agg(F.max("batch_id").alias("m")).first()
    if row is None or row.m is None:
        return None
    upto = int(row.m)
    if upto in _snapshots(spark, out_dir):
        return upto
    cols = [F.col(c) for c in store_ops.STORE_COLUMNS]
    snaps = [s for s in _snapshots(spark, out_dir) if s < upto]
    base = updates.where(F.col("batch_id") <= upto).select(*cols, "batch_id")
    if snaps:
        prev = spark.read.parquet(f"{out_dir.rstrip('/')}/store_snapshots/upto={snaps[-1]}")
        base = prev.select(*cols, F.lit(snaps[-1]).alias("batch_id")).unionByName(
            base.where(F.col("batch_id") > snaps[-1])
        )
    current = base.groupBy("feed_id", "item_key").agg(F.max_by(F.struct(*cols), "batch_id").alias("r")).select("r.*")
    current.write.parquet(f"{out_dir.rstrip('/')}/store_snapshots/upto={upto}")
    return upto


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Corrupt documents seen by the stream, each once."""
    return feeds.quarantine(spark.read.parquet(_paths(out_dir)["documents"]))


def stream_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming ingest over the whole fetch log and return the final store."""
    run = scratch_dir(spark, "feed-ingest")
    folder, glob = stream_source(base_dir, "feed_fetches")
    run_feed_ingest(spark, folder, run, file_glob=glob)
    return read_store(spark, run)

