"""Row filters over text columns.  Each is a plain predicate, so Catalyst pushes
what it can (``contains``, equality on a column) down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` (case-sensitive, literal)."""
    return df.where(F.col(col).contains(F.lit(needle)))


def lower_prefix_filter(df: DataFrame, col: str, prefix: str, out: str = "value") -> DataFrame:
    """``(out)``: ``col`` lower-cased, kept when it starts with ``prefix``; repeats kept."""
    v = F.lower(F.col(col))
    return df.select(v.alias(out)).where(F.col(out).startswith(F.lit(prefix)))


def filter_field(df: DataFrame, col: str, index: int, value: str, sep: str = " ") -> DataFrame:
    """Rows whose ``index``-th ``sep``-separated field of ``col`` equals ``value``."""
    return df.where(F.get(F.split(F.col(col), sep, -1), index) == F.lit(value))
