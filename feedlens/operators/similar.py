"""Set-similarity join: pairs of word sets that have much in common, without comparing all pairs.

Words are ranked from rare to common. Two sets that share half of all their words
must share two among the rarer half of each, so sets meet only over pairs of such
words; very small and large sets meet over single ones. Of those that meet, most are
told apart by a few bits drawn from their words, before the words are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import write_once

#: Words from which on the pairs of a set would be too many.
LARGE = 40
#: Bits that are drawn from a set, in columns of 64.
SKETCH = [f"bits{i}" for i in range(8)]


def rare_words(sets: DataFrame) -> DataFrame:
    """``id, n, ranked`` and the columns `SKETCH`: of each set (``id, words``) its size and its words, rarest first.

    A bit tells whether an odd number of the words hash to it, so two sets differ in at
    least as many words as bits.
    """
    words = sets.select("id", F.explode("words").alias("word"))
    ranked = words.join(words.groupBy("word").agg(F.count("*").alias("n")), "word").withColumn("hash", F.xxhash64("word"))
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    column = F.shiftright("hash", 6).bitwiseAND(F.lit(len(SKETCH) - 1))
    sketch = [F.coalesce(F.bit_xor(F.when(column == i, bit)), F.lit(0)).alias(name) for i, name in enumerate(SKETCH)]
    ranked = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"), *sketch)
    return ranked.select("id", F.size("ranked").alias("n"), F.col("ranked.word").alias("ranked"), *SKETCH)


def _rarest(more: int) -> Column:
    """The rarer half of a set's words and ``more``: they hold ``more`` of the words shared with any similar set."""
    return F.slice("ranked", 1, F.expr(f"n div 2 + {more}"))


def _word_pairs(words: Column) -> Column:
    return F.flatten(F.transform(words, lambda a, i: F.transform(F.slice(words, i + 2, F.size(words)), lambda b: F.xxhash64(a, b))))


def _met(sets: DataFrame, keys: Column, sketch: list[Column]) -> DataFrame:
    """``u, v``: sets in the same or the next slot with a key in common whose sizes and bits allow for half of all words."""
    bits = [f"b{i}" for i in range(len(sketch))]
    keyed = sets.select("id", "n", "slot", *(c.alias(name) for c, name in zip(sketch, bits)), F.explode(keys).alias("key"))
    later = keyed.select(
        "key", *(F.col(name).alias(f"_{name}") for name in ("id", "n", "slot", *bits)), F.explode(F.array("slot", F.col("slot") - 1)).alias("slot")
    )
    # of a and b words, sharing half of all means that (a + b) / 3 or more are shared and at most as many differ
    sizes = F.col("n") + F.col("_n")
    differing = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"_{name}"))) for name in bits), F.lit(0))
    met = keyed.join(later, ["key", "slot"]).where((F.col("_slot") > F.col("slot")) | (F.col("id") < F.col("_id")))
    return met.where((3 * F.least("n", "_n") >= sizes) & (3 * differing <= sizes)).select(F.col("id").alias("u"), F.col("_id").alias("v"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """``u, v``: ids of different sets in the same or the next slot that share at least half of all their words.

    ``sets`` has ``id, words, slot, low, high``: distinct words, a whole number, and
    the range of a value that must come within one slot's width, ``width``, of
    the other's. Every pair is returned once.
    """
    ranked = write_once(rare_words(sets).join(sets.select("id", "slot"), "id"), "ranked-sets")
    xor = lambda names: reduce(Column.bitwiseXOR, map(F.col, names))
    by_pair = _met(ranked.where(F.col("n") <= LARGE), _word_pairs(_rarest(2)), [xor(SKETCH[::2]), xor(SKETCH[1::2])])
    # a set is at most twice as large as one similar to it; only sets of one or two words can be similar by one word
    single = F.transform(_rarest(1), lambda word: F.xxhash64(word))
    by_word = _met(ranked.where((F.col("n") <= 2) | (2 * F.col("n") > LARGE)), single, [F.col(name) for name in SKETCH])

    own = sets.select(F.col("id").alias("u"), "words", "high", "width")
    other = sets.select(F.col("id").alias("v"), F.col("words").alias("_words"), F.col("low").alias("_low"))
    near = by_pair.union(by_word).distinct().join(own, "u").join(other, "v").where(F.col("_low") - F.col("high") <= F.col("width"))
    return near.where(3 * F.size(F.array_intersect("words", "_words")) >= F.size("words") + F.size("_words")).select("u", "v")
