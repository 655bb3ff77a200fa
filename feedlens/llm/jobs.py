"""Corpus jobs over the tables in a folder, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    conversation_trie,
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    ranked_search,
    secrets,
    substring_dedup,
    token_counts,
    toxicity,
    vector_search,
    warc,
)
from feedlens.session import scratch_dir
from feedlens.sources.tables import read_table, table_path


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), words=2).drop("text_hash")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; the rest is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(read_table(spark, base_dir, "documents").select("doc_id", "text"), labels)
    columns = ["doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")]
    return scored.select(*columns, "n_terms", "n_misspelled", "n_quoted")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts and positions, and a digest of those found by fixed patterns."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != secrets.LITERAL)
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the evidence."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    embeddings = read_table(spark, base_dir, "embeddings")
    vectors = embeddings.select(F.col("vec_id").cast("long"), vector_search.scaled("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What web archives written from all pages hold of each page."""
    path = scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    found = warc.archived_payloads(warc.reassemble(warc.read_records(spark, path)))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+):", 1)
    number = lambda name: F.nullif(page(name), F.lit("")).cast("long")
    columns = [number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type"]
    return found.select(*columns, number("refers_to").alias("refers_to"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every page, with letters learned from the labelled documents."""
    return language.identify_languages(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "documents"))


def masked_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document before and after its web and mail addresses and long numbers are masked."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    edited = token_counts.edited_token_counts(token_counts.count_leaves(token_counts.masking_edits(docs)))
    return edited.drop("text", "leaves")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    left = substring_dedup.drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with the very same text, and which of them to keep."""
    return exact_duplicates.exact_duplicates(spark, table_path(base_dir, "documents"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def shared_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix tree of conversations whose first 0 to 3 turns are those of the first in their group of 20."""
    turns = read_table(spark, base_dir, "conversations")
    return conversation_trie.conversation_trie(turns, "conv_id - conv_id % 20", "crc32(string(conv_id)) % 4")
