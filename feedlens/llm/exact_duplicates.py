"""Exact duplicates found by a stream that remembers every text it has read.

The documents are read as a stream. Its state, kept on disk and never expired,
holds one small row per distinct text: the digest, the largest ``doc_id``, how
many rows had the text and where the content of the kept row lies (file and row).
New files only add to that state, so a later run reads just those.

Texts whose digest was seen before are compared byte by byte with the content
that the state points to. Copies are combined before every shuffle, so a text
that makes up much of the corpus is sent about once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.lookup import bounded
from feedlens.session import disk_backed_state, scratch_dir, write_once


def sha256(text: Column) -> Column:
    """The digest that names a text."""
    return F.sha2(text, 256)


def _located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``doc_id, text, digest, place`` of rows read from files; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), digest(text).alias("digest"), place.alias("place"))


def _kept(rows: DataFrame, *keys: str) -> DataFrame:
    """The row with the largest ``doc_id`` for each key, and the number of rows."""
    return rows.groupBy(*keys).agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("copies"))


def remember_texts(
    spark: SparkSession, path: str, state_dir: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> DataFrame:
    """Add the texts of all new Parquet files in ``path`` to the state in ``state_dir`` and return the state.

    The state has the columns ``digest, keep, copies``; ``keep`` has the ``doc_id``
    and the ``place`` of the row to keep. A run that is stopped goes on where it
    was, and files are never counted twice.
    """
    # a pattern that only this path matches: the source takes a single file only by pattern
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    source = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    state = _kept(_located(source.parquet(f"{head}[{last}]"), digest).drop("text"), "digest")
    with disk_backed_state(spark):
        writer = state.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
        query = writer.option("checkpointLocation", state_dir).start()
    query.awaitTermination()
    stored = spark.read.format("statestore").load(state_dir)
    return stored.select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("copies"))


def exact_duplicates(
    spark: SparkSession, path: str, state_dir: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group the documents (``doc_id, text``) in the Parquet table ``path`` by equal texts.

    Returns one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.
    Of equal texts the row with the largest ``doc_id`` is kept; of rows that
    repeat that too, exactly one is. Null counts as the empty text, and empty texts are equal. An
    empty table gives no rows. Other columns are not read. ``state_dir`` keeps
    what was read for the next run; files once read must stay in ``path``.
    """
    state = write_once(remember_texts(spark, path, state_dir or scratch_dir(spark, "seen-texts"), digest), "seen-texts")
    rows = _located(spark.read.parquet(path), digest)
    hits = rows.join(bounded(state.where("copies > 1").select("digest", F.col("keep.place").alias("stored"))), "digest")
    compared = hits.groupBy("digest").agg(
        F.min("text").alias("low"), F.max("text").alias("high"),
        F.max(F.when(F.col("place") == F.col("stored"), F.col("text"))).alias("content"),
    )
    unequal = write_once(compared.where("not (low <=> content and high <=> content)").select("digest"), "unequal-texts")
    found = rows.drop("text").join(state, "digest")
    if not unequal.isEmpty():  # different texts with one digest: they are told apart by their bytes
        apart = rows.join(bounded(unequal), "digest")
        exact = apart.join(_kept(apart, "digest", "text"), ["digest", "text"])
        found = found.join(bounded(unequal), "digest", "left_anti").unionByName(exact.drop("text"))
        found = found.join(rows.select("place", sha256(F.col("text")).alias("text_sha256")), "place")
    else:
        found = found.withColumn("text_sha256", F.col("digest"))
    return found.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("place") == F.col("keep.place")).alias("kept"), "text_sha256",
    )
