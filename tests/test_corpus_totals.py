"""Whole-corpus totals of the word counts and text patterns over the documents table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedlens.functions.text import sentences, tokens
from feedlens.operators import aggregates

# (distinct words, total words, count of "the") splitting whole texts on single blanks
BLANK_SPLIT = {"sf0.001": (27_782, 79_047, 2_475), "sf0.01": (93_796, 390_171, 11_605)}
# (distinct words, total words, count of the empty word) splitting lines on non-word runs
NON_WORD_SPLIT = {"sf0.001": (20_626, 81_485, 90), "sf0.01": (60_815, 402_242, 491)}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_word_count_totals(spark, data_root, sf):
    docs = spark.read.parquet(os.path.join(data_root, sf, "documents.parquet"))
    wc = aggregates.word_count(docs, "text")
    agg = wc.agg(F.count("*"), F.sum("n"), F.sum(F.when(F.col("word") == "the", F.col("n")))).first()
    assert tuple(agg) == BLANK_SPLIT[sf]
    fwc = aggregates.file_word_count(docs, "text")
    agg = fwc.agg(F.count("*"), F.sum("n"), F.sum(F.when(F.col("word") == "", F.col("n")))).first()
    assert tuple(agg) == NON_WORD_SPLIT[sf]


def test_pattern_match_totals(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    r = docs.select(F.size(sentences("text")).alias("s"), F.size(tokens("text")).alias("t")).agg(F.sum("s"), F.sum("t")).first()
    assert tuple(r) == (37_936, 497_333)
