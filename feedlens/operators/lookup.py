"""Joins against lookup tables with a checked broadcast.

Use these for base lookup tables, whose row count is cheap to check.  A table
derived inside the same plan should be joined plainly: adaptive execution
measures its shuffle output and converts the join to a broadcast when small,
without computing it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is broadcast to every task, in rows and in bytes.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 << 20


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and 64 MiB; reads at most ``max_rows + 1`` rows."""
    width = F.length(F.to_json(F.struct(*(F.col(f"`{name}`") for name in df.columns))))
    found = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return found[0] <= max_rows and found[1] <= BROADCAST_MAX_BYTES


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is small enough.

    Beyond the bound the join is left to a shuffle join, with adaptive
    execution splitting skewed keys.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Column | list, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting the lookup only when it is small."""
    return df.join(bounded(lookup, max_rows), on, how)


#: Rows with one key from which on its lookup row goes to every task.
FREQUENT_ROWS = 100_000


def join_frequent(df: DataFrame, counted: DataFrame, on: str, n: str) -> DataFrame:
    """Inner join of ``df`` to ``counted``, which has one row per key ``on`` and the rows ``n`` that ``df`` has with it.

    Frequent keys are few, so their lookup rows go to every task and their rows
    stay where they are; the others are shuffled. No key fills a task.
    """
    often = F.broadcast(counted.where(F.col(n) >= FREQUENT_ROWS))  # at most the rows of df / FREQUENT_ROWS
    rest = df.join(often, on, "left_anti").join(counted.where(F.col(n) < FREQUENT_ROWS), on)
    return rest.unionByName(df.join(often, on))
