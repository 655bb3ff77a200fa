"""Hourly counts of known names in a line stream, exact however late or often lines come.

Lines that were seen before are dropped by streaming state on disk that never
expires. Each micro-batch adds its mentions per hour, phrase and source in a folder of
its own, which a replayed batch writes anew. Reading adds the folders up, so batch
borders, order and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.dates import floor_to_seconds
from feedlens.operators.annotate import mentions
from feedlens.session import disk_backed_state, scratch_dir
from feedlens.sources.tables import read_table, stream_source
from feedlens.streaming.word_count import read_line_stream


def hourly_mentions(lines: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``hour, phrase, entity, source, n_lines`` of lines (``seq, source, emitted_at, line``) that differ in ``seq``."""
    rows = lines.select("seq", "source", floor_to_seconds("emitted_at", 3600).alias("hour"), "line")
    keys = ["seq", "source", "hour"]
    mentioned = mentions(rows, keys, "line", gazetteer).select(*keys, "phrase", "entity").distinct()
    return mentioned.groupBy("hour", "phrase", "entity", "source").agg(F.count("*").alias("n_lines"))


def start_entity_mentions(lines: DataFrame, gazetteer: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Count the mentions in all lines that are available, then stop; resumes from ``checkpoint``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_mentions(batch, gazetteer).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    with disk_backed_state(lines.sparkSession):
        writer = lines.dropDuplicates(["seq"]).writeStream.foreachBatch(write_batch)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_entity_mentions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour, phrase, entity, n_lines, n_sources`` over all batches written so far."""
    by_source = spark.read.parquet(out_dir).groupBy("hour", "phrase", "entity", "source").agg(F.sum("n_lines").alias("n"))
    return by_source.groupBy("hour", "phrase", "entity").agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_sources"))


def stream_entity_mentions(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Hourly mentions over the whole line stream; a later start on the same folder ``run`` adds only new lines."""
    run = run or scratch_dir(spark, "entity-mentions")
    lines = read_line_stream(spark, *stream_source(base_dir, "stream_lines"))
    start_entity_mentions(lines, read_table(spark, base_dir, "gazetteer"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_entity_mentions(spark, f"{run}/out")
