"""Per-batch word counts over a line stream, checkpointed and resumable.

A line's batch is its arrival time truncated to a multiple of five seconds, so
counts depend only on the data, never on when a trigger fires.  Each
micro-batch is counted inside ``foreachBatch`` (no cross-batch state: counts
start again every batch) and written to its own ``batch_id`` folder with
overwrite, so a replayed micro-batch replaces its own rows.  A five-second
batch that straddles two micro-batches has a partial count in each;
``read_word_counts`` adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.dates import floor_to_seconds
from feedlens.functions.text import split_words
from feedlens.session import scratch_dir
from feedlens.sources.tables import stream_source

BATCH_SECONDS = 5
STREAM_LINES_SCHEMA = "seq bigint, source string, emitted_at timestamp, arrived_at timestamp, line string"


def batch_word_counts(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """``(batch_start, word, n)`` of a set of lines; every row counts, repeats included."""
    words = lines.select(
        floor_to_seconds("arrived_at", seconds).alias("batch_start"), F.explode(split_words("line")).alias("word")
    )
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def read_line_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The line stream from Parquet files arriving in ``folder`` (matching ``file_glob``)."""
    reader = spark.readStream.schema(STREAM_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_word_counts(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    interval: str | None = f"{BATCH_SECONDS} seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start writing per-batch counts to ``out_dir/batch_id=N``; resumes from ``checkpoint``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_word_counts(batch).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    w = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def stop_gracefully(query: StreamingQuery, timeout_s: float = 60.0) -> None:
    """Let the running micro-batch finish, then stop the query."""
    import time

    deadline = time.time() + timeout_s
    while query.isActive and query.status.get("isTriggerActive") and time.time() < deadline:
        time.sleep(0.1)
    query.stop()


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_start, word, n)`` over all written micro-batches."""
    return spark.read.parquet(out_dir).groupBy("batch_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def preview(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(batch_start, rank, word, n)``: the ``k`` most frequent words of each batch.

    The rank filter is planned as a per-task group limit ahead of the exchange.
    """
    w = Window.partitionBy("batch_start").orderBy(F.col("n").desc(), F.col("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("batch_start", F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def run_to_end(
    spark: SparkSession, folder: str, file_glob: str | None, out_dir: str, checkpoint: str
) -> DataFrame:
    """Process every line file available in ``folder``, stop, and read the counts back."""
    q = start_word_counts(read_line_stream(spark, folder, file_glob), out_dir, checkpoint, available_now=True)
    q.awaitTermination()
    return read_word_counts(spark, out_dir)


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch word counts of the whole line stream, run as a stream."""
    run = scratch_dir(spark, "word-count")
    folder, glob = stream_source(base_dir, "stream_lines")
    return run_to_end(spark, folder, glob, f"{run}/out", f"{run}/checkpoint")


def resumable_word_count(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """The checkpointed job: a later start on the same folder ``run`` resumes, adding nothing twice.

    Without a folder it starts anew, stops at the end of the input and resumes once.
    """
    run = run or scratch_dir(spark, "resumable-word-count")
    folder, glob = stream_source(base_dir, "stream_lines")
    out, ckpt = f"{run}/out", f"{run}/checkpoint"
    run_to_end(spark, folder, glob, out, ckpt)
    return run_to_end(spark, folder, glob, out, ckpt)


def stream_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words of each five-second batch."""
    return preview(stream_word_count(spark, base_dir))


# The per-batch counts stated in DuckDB SQL over the whole line
# table, used by the test suite to check the stream's output.
STREAM_WORD_COUNT_SQL = r"""
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS batch_start, word, count(*)::BIGINT AS n
FROM (SELECT arrived_at,
             unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []
                         ELSE regexp_split_to_array(rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                                    '[ \t\n\x0B\f\r]') END) AS word
      FROM stream_lines)
GROUP BY ALL
"""
