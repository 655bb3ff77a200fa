"""Generic aggregates: row counts, keyed sums and means, word counts, skew profile.

All of them are hash aggregates planned as a partial aggregate inside each
task followed by a final one after the exchange, so a hot key is combined
before it is shuffled and the result does not depend on how rows are
partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import NON_WORD_ASCII, NON_WORD_UNICODE, WHITESPACE, split_words


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_counts(df: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """``(by..., n)``: rows per group, or one total row without ``by``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def count_containing(df: DataFrame, col: str, needles: list[str]) -> DataFrame:
    """``(needle, n)``: rows whose ``col`` contains each needle, in one scan."""
    counts = df.agg(*[F.count_if(F.col(col).contains(F.lit(n))).alias(f"_{i}") for i, n in enumerate(needles)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_{i}").alias("n")) for i, n in enumerate(needles)])
    )
    return counts.select(stacked.alias("s")).select("s.needle", F.col("s.n").cast("bigint").alias("n"))


def range_sum(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """``(total double)``: sum of the integers ``lo`` to ``hi`` inclusive, 0.0 when empty."""
    return spark.range(lo, hi + 1).agg(F.coalesce(F.sum("id"), F.lit(0)).cast("double").alias("total"))


def sum_count_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, total, n)``: sum and count of non-NULL values; total is NULL when n is 0."""
    return df.groupBy(key).agg(
        F.sum(F.col(value).cast("bigint")).alias("total"), F.count(value).alias("n")
    )


def mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, mean_int, mean)``: integer mean truncated toward zero and the exact mean."""
    s = sum_count_by_key(df, key, value)
    n = F.col("n")
    total = F.col("total")
    # truncation toward zero on integers, as integer division does
    mean_int = F.when(n > 0, ((total - total % n) / n).cast("bigint"))
    return s.select(key, mean_int.alias("mean_int"), F.try_divide(total.cast("double"), n.cast("double")).alias("mean"))


def word_count(df: DataFrame, col: str, pattern: str = WHITESPACE, drop_empty: bool = False) -> DataFrame:
    """``(word, n)``: occurrences of each piece of ``col`` split JVM-style on ``pattern``."""
    words = df.select(F.explode(split_words(col, pattern, drop_empty)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def file_word_count(df: DataFrame, col: str, unicode: bool = False) -> DataFrame:
    """``(word, n)`` over the lines of ``col`` split on runs of non-word characters.

    Lines are cut at line feeds; a NULL text has no lines.  ASCII word
    characters by default, so ``café`` counts as ``caf``; ``unicode=True``
    keeps letters of any script.
    """
    pattern = NON_WORD_UNICODE if unicode else NON_WORD_ASCII
    text = F.col(col)
    # no word crosses a line, so all are found at once; each line that is empty or starts with a mark before a word adds one ''
    within = pattern.replace("]+", "\\n]++")
    opened = F.regexp_count(F.concat(F.lit("\n"), text), F.lit(f"\n(?:(?=\n|\\z)|{within}(?=[^\n]))"))
    pieces = F.concat(split_words(text, pattern, drop_empty=True), F.array_repeat(F.lit(""), opened))
    return df.select(F.explode(pieces).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def partition_profile(df: DataFrame) -> DataFrame:
    """``(partition_id, n)``: rows held by each non-empty partition, to expose skew."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n"))
