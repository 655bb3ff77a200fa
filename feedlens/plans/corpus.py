"""Annotation jobs over the document corpus and feed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import annotate
from feedlens.sources.tables import read_table

# Position of the token picked by ``token_at`` (0-based: the eleventh token).
TOKEN_INDEX = 10


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered sentences of every document."""
    return annotate.split_sentences(documents(spark, base_dir), ["doc_id"], "text").select(
        "doc_id", F.col("sent_pos").cast("int").alias("sent_pos"), "sentence"
    )


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered tokens of every document with sentence and document positions."""
    return annotate.tokenize(documents(spark, base_dir), ["doc_id"], "text").select(
        "doc_id", F.col("sent_pos").cast("int").alias("sent_pos"),
        F.col("token_pos").cast("int").alias("token_pos"), "token",
    )


def token_at(spark: SparkSession, base_dir: str, index: int = TOKEN_INDEX) -> DataFrame:
    """The token at a fixed position of every document."""
    return annotate.token_at(documents(spark, base_dir), ["doc_id"], "text", index)


def sentence_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score and label of every sentence of every document."""
    s = annotate.sentence_sentiment(documents(spark, base_dir), ["doc_id"], "text", read_table(spark, base_dir, "lexicon"))
    return s.select("doc_id", F.col("sent_pos").cast("int").alias("sent_pos"), "sentence", "score", "label")


def tag_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part of speech and lemma of every token from the tag dictionary."""
    toks = annotate.tokenize(documents(spark, base_dir), ["doc_id"], "text")
    tagged = annotate.tag_tokens(toks, read_table(spark, base_dir, "word_tags"))
    return tagged.select("doc_id", F.col("token_pos").cast("int").alias("token_pos"), "token", "pos", "lemma")


def tag_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gazetteer entity of every token, ``O`` when none covers it."""
    e = annotate.tag_entities(documents(spark, base_dir), ["doc_id"], "text", read_table(spark, base_dir, "gazetteer"))
    return e.select("doc_id", F.col("token_pos").cast("int").alias("token_pos"), "token", "entity")


def extract_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quoted passages of every document in order."""
    q = annotate.extract_quotes(documents(spark, base_dir), ["doc_id"], "text")
    return q.select("doc_id", F.col("quote_pos").cast("int").alias("quote_pos"), "quote")


# Some of these jobs stated in DuckDB SQL over the same tables,
# used by the test suite to check the Spark plans.

_SENTENCES_SQL = r"""
WITH s AS (
  SELECT doc_id, generate_subscripts(ss, 1) - 1 AS sent_pos, unnest(ss) AS sentence
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\s.!?][^.!?]*(?:[.!?]+["''”’)]*|\z)') AS ss FROM documents))
"""

SPLIT_SENTENCES_SQL = _SENTENCES_SQL + "SELECT doc_id, sent_pos::INTEGER AS sent_pos, sentence FROM s"

SENTENCE_SENTIMENT_SQL = _SENTENCES_SQL + r""",
t AS (SELECT doc_id, sent_pos,
             lower(unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+(?:[''’:][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]'))) AS word
      FROM s),
sc AS (SELECT t.doc_id, t.sent_pos, sum(l.weight)::BIGINT AS score FROM t JOIN lexicon l ON l.word = t.word
       GROUP BY t.doc_id, t.sent_pos)
SELECT s.doc_id, s.sent_pos::INTEGER AS sent_pos, s.sentence, coalesce(sc.score, 0)::BIGINT AS score,
       CASE WHEN coalesce(sc.score, 0) <= -2 THEN 'VERY_NEGATIVE' WHEN coalesce(sc.score, 0) = -1 THEN 'NEGATIVE'
            WHEN coalesce(sc.score, 0) = 0 THEN 'NEUTRAL' WHEN coalesce(sc.score, 0) = 1 THEN 'POSITIVE'
            ELSE 'VERY_POSITIVE' END AS label
FROM s LEFT JOIN sc ON s.doc_id = sc.doc_id AND s.sent_pos = sc.sent_pos"""

EXTRACT_QUOTES_SQL = r"""
SELECT doc_id, generate_subscripts(q, 1)::INTEGER - 1 AS quote_pos, unnest(q) AS quote
FROM (SELECT doc_id, regexp_extract_all(text, '"([^"]*)"', 1) AS q FROM documents)
"""
