"""Line-stream and corpus text jobs: word counts, splits, substring filters, marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.json import json_to_map as to_map
from feedlens.functions.text import split_words as split
from feedlens.functions.web import normalize_url
from feedlens.operators import aggregates, filters
from feedlens.session import write_once
from feedlens.sources.tables import read_table

# Heavy hitters: every word at or above this share of all words is reported...
HEAVY_SHARE = 0.01
# ...and none below this share.  Words in between are reported from this cut.
REPORT_SHARE = 0.0075


def stream_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stream_lines")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every white-space separated word of the line stream."""
    return aggregates.word_count(stream_lines(spark, base_dir), "line")


def file_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the document corpus split on runs of non-word ASCII characters."""
    return aggregates.file_word_count(read_table(spark, base_dir, "documents").select("text"), "text")


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct stream line as its array of words."""
    s = stream_lines(spark, base_dir).select("seq", "line").dropDuplicates(["seq"])
    return s.select("seq", split("line").alias("words"))


def line_contains_counts(spark: SparkSession, base_dir: str, needles: tuple = ("a", "b")) -> DataFrame:
    """Lines containing each needle, counted in one scan."""
    return aggregates.count_containing(stream_lines(spark, base_dir), "line", list(needles))


def filter_contains(spark: SparkSession, base_dir: str, needle: str = "Velmora") -> DataFrame:
    """Stream lines containing a literal text."""
    return filters.filter_contains(stream_lines(spark, base_dir).select("seq", "line"), "line", needle)


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter words of the whole line stream with their counts.

    Words are counted once and the counts written; their total is a single number, and
    the share cut is a literal filter on the written counts.
    """
    counts = write_once(word_count(spark, base_dir), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * REPORT_SHARE)).select(
        "word", F.col("n").cast("double").alias("n_est")
    )


def lower_prefix_filter(spark: SparkSession, base_dir: str, prefix: str = "ma") -> DataFrame:
    """Lower-cased subjects of the marks table that start with a prefix."""
    return filters.lower_prefix_filter(read_table(spark, base_dir, "marks"), "subject", prefix)


def keyed_sum_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count of marks per subject as stored."""
    return aggregates.sum_count_by_key(read_table(spark, base_dir, "marks"), "subject", "mark")


def keyed_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer and exact mean mark per subject."""
    return aggregates.mean_by_key(read_table(spark, base_dir, "marks"), "subject", "mark")


def json_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events' ``props`` JSON objects as string maps."""
    return read_table(spark, base_dir, "events").select("event_id", to_map("props").alias("props_map"))


def duplicate_feed_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised feed addresses registered under more than one id."""
    urls = read_table(spark, base_dir, "feed_urls").select("feed_id", normalize_url("url").alias("url_norm"))
    return (
        urls.groupBy("url_norm")
        .agg(F.array_sort(F.collect_list("feed_id")).alias("feed_ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


# Some of these jobs stated in DuckDB SQL over the same tables,
# used by the test suite to check the Spark plans.

# The pieces of ``line`` split JVM-style at single blanks (space, tab, LF, VT, FF, CR).
_BLANK_SPLIT_SQL = r"""CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []
     ELSE regexp_split_to_array(rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                '[ \t\n\x0B\f\r]') END"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_BLANK_SPLIT_SQL}) AS word FROM stream_lines)
GROUP BY word
"""

SPLIT_WORDS_SQL = f"""
SELECT seq, {_BLANK_SPLIT_SQL} AS words
FROM (SELECT DISTINCT seq, line FROM stream_lines)
"""

LINE_CONTAINS_COUNTS_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a'))::BIGINT AS n FROM stream_lines
UNION ALL
SELECT 'b' AS needle, count(*) FILTER (WHERE contains(line, 'b'))::BIGINT AS n FROM stream_lines
"""

FILTER_CONTAINS_SQL = """
SELECT seq, line FROM stream_lines WHERE contains(line, 'Velmora')
"""

FILE_WORD_COUNT_SQL = r"""
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
pieces AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN NOT regexp_matches(line, '[A-Za-z0-9_]') THEN []
              WHEN regexp_matches(line, '^[^A-Za-z0-9_]')
                   THEN list_concat([''], regexp_extract_all(line, '[A-Za-z0-9_]+'))
              ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END AS w
  FROM lines)
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(w) AS word FROM pieces) GROUP BY word
"""

LOWER_PREFIX_FILTER_SQL = """
SELECT lower(subject) AS value FROM marks WHERE starts_with(lower(subject), 'ma')
"""

KEYED_SUM_COUNT_SQL = """
SELECT subject, sum(mark)::BIGINT AS total, count(mark)::BIGINT AS n FROM marks GROUP BY subject
"""

KEYED_MEAN_SQL = """
SELECT subject,
       CASE WHEN count(mark) > 0 THEN trunc(sum(mark)::DOUBLE / count(mark))::BIGINT END AS mean_int,
       avg(mark)::DOUBLE AS mean
FROM marks GROUP BY subject
"""

DUPLICATE_FEED_URLS_SQL = r"""
WITH u AS (
  SELECT feed_id, regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u FROM feed_urls),
n AS (
  SELECT feed_id,
         regexp_replace(
           CASE WHEN regexp_matches(u, '^[^:/?#]+://')
                THEN lower(regexp_extract(u, '^([^:/?#]+://)', 1))
                     || lower(regexp_extract(u, '^[^:/?#]+://([^/?#]*)', 1))
                     || regexp_extract(u, '^[^:/?#]+://[^/?#]*(.*)$', 1)
                ELSE u END, '/$', '') AS url_norm
  FROM u)
SELECT url_norm, list(feed_id ORDER BY feed_id) AS feed_ids, count(*)::BIGINT AS n
FROM n GROUP BY url_norm HAVING count(*) >= 2
"""
