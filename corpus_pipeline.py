"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents again, with the same columns; the last one returns where every
document lies in the training sequences. Stages hand over through Parquet in the
output folder, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import find_leaks
from feedlens.llm.near_duplicates import drop_near_duplicates
from feedlens.llm.packing import pack_documents, training_sequences
from feedlens.llm.secrets import redact_secrets
from feedlens.llm.toxicity import score_toxicity
from feedlens.session import scratch_dir
from feedlens.sources.tables import read_table

#: Documents that score this much are rejected as toxic.
TOXIC = 0.7


def _filtered(docs: DataFrame, add: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` that meet a condition on columns that ``add`` adds, whatever their own columns are named."""
    aside = {name: f"_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    found = add(docs.withColumnsRenamed(aside)).where(condition)
    return found.select(*(F.col(aside.get(name, name)).alias(name) for name in docs.columns))


def reject_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the labels' terms mark as toxic.

    Null and empty texts stay, and so do all documents where there are no labels. Repeated rows are judged alike.
    """
    labels = read_table(spark, base_dir, "labels")
    return _filtered(docs, lambda rows: score_toxicity(rows, labels), f"score < {TOXIC}")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest ``doc_id``.

    Documents without words are duplicates of nothing. Of rows that repeat id and text, one stays.
    """
    return drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Null and empty texts hold none, and an empty benchmark drops nothing.
    """
    benchmark = read_table(spark, base_dir, "benchmark")
    return _filtered(docs, lambda rows: find_leaks(rows, benchmark), "size(leaks) = 0")


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark. Null texts stay null, and every row stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens; a null or empty text is its end mark alone."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaked),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``base_dir`` and return where each lies in the training sequences.

    Every stage's result stays in a folder of its name in ``out_dir``, a new one if none is given.
    `sequences` reads the finished sequences from there.
    """
    out_dir = (out_dir or scratch_dir(spark, "pipeline")).rstrip("/")
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


def sequences(spark: SparkSession, out_dir: str) -> DataFrame:
    """``sequence_id, ids``: the token ids of all training sequences that `run` made in ``out_dir``."""
    before, last = (spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name, _ in STAGES[-2:])
    return training_sequences(before, last)
