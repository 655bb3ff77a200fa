"""Orderings within groups: skew-safe ordinals, leading runs and first matches.

A window partitioned by a group key sends the whole group to one task, which
fails when one key holds a large share of the rows.  ``ordinals`` numbers rows
within groups through a range-partitioned sort instead: a hot group is split
over several tasks, each task counts its slice, and a small per-slice offset
table turns local row numbers into group positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import write_once


def ordinals(df: DataFrame, by: list[str], order: list[str | Column], name: str = "pos") -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its ``by`` group.

    ``order`` must be a total order within each group.  Rows are range
    partitioned on ``(by, order)`` and sorted within partitions; a row's
    position is its offset inside its partition's slice of the group plus the
    sizes of the group's slices in earlier partitions.  The sorted rows are
    written once and read twice: two sorts could draw different slice borders.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(c) for c in by] + order_cols
    sorted_rows = write_once(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id()),
        "ordinals",
    )
    slices = sorted_rows.groupBy("_slice", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        sorted_rows.join(offsets, ["_slice", *by])
        .withColumn(name, (F.col("_rid") - F.col("_first") + F.col("_base")).cast("int"))
        .drop("_slice", "_rid", "_first", "_base")
    )


def take_while(df: DataFrame, by: list[str], order: list[str | Column], pred: Column) -> DataFrame:
    """Rows of each group's leading run in ``order`` for which ``pred`` holds.

    The first row where ``pred`` is false or NULL ends the run.  The boundary
    per group is found with an aggregate (partial per task, so skew-safe) and
    joined back; adaptive execution broadcasts it when its measured size is
    small.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key = F.struct(*order_cols)
    tagged = df.withColumn("_key", key).withColumn("_fails", ~F.coalesce(pred, F.lit(False)))
    first_fail = tagged.where("_fails").groupBy(*by).agg(F.min("_key").alias("_stop"))
    joined = tagged.join(first_fail, by, "left")
    return joined.where(F.col("_stop").isNull() | (F.col("_key") < F.col("_stop"))).drop("_key", "_fails", "_stop")


def find_first(df: DataFrame, by: list[str], order: list[str | Column], pred: Column) -> DataFrame:
    """The first row of each group in ``order`` for which ``pred`` holds; none if no match."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    cols = df.columns
    hit = df.where(F.coalesce(pred, F.lit(False)))
    return hit.groupBy(*by).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_r")
    ).select("_r.*")


def head_rows(df: DataFrame, n: int, order: list[str | Column], by: list[str] | tuple = ()) -> DataFrame:
    """The first ``n`` rows in ``order``, overall or per ``by`` group, with a ``rank`` column.

    Overall this plans as a top-k (``TakeOrderedAndProject``); per group the
    rank filter becomes a group limit applied in each task before the exchange.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if not by:
        w = Window.orderBy(*order_cols)
        top = df.orderBy(*order_cols).limit(n)
        return top.withColumn("rank", F.row_number().over(w))
    w = Window.partitionBy(*by).orderBy(*order_cols)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
