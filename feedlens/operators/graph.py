"""Graphs that no single machine can hold: connected components and chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import write_once


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least of them: the larger ones, or the others."""
    both = edges if not larger else edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = both.join(least, "u")
    if larger:
        moved = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.withColumnRenamed("m", "v"))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``u, v``; the component is its least node.

    Alternates the two star operations until every node hangs on its
    component's least node. Each is an aggregate and a join, so a node with very
    many edges is combined before the shuffle and split after it. Edges between
    a node and itself, or with a null end, are ignored; no edges give no rows.
    """
    u, v = edges.columns
    edges = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u != v").distinct()
    edges, seen = write_once(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v"), F.col("v")).distinct()
            )
        seen = state
        edges = write_once(_towards_least(_towards_least(edges, larger=True), larger=False), "edges")


def follow_links(links: DataFrame) -> DataFrame:
    """``node, last, label, hops``: where the chain of links from each node ends.

    ``links`` has ``node, next, label`` with one link per node. ``label`` is that of
    the last link. Nodes whose chain runs into a loop are left out. Every
    step doubles the links followed at once, so a chain of n links takes log n
    steps.
    """
    reached = write_once(links.select("node", F.col("next").alias("last"), "label", F.lit(1).alias("hops")), "links")
    unfinished = None
    while True:
        ahead = reached.select(F.col("node").alias("last"), F.col("last").alias("_last"), F.col("label").alias("_label"), F.col("hops").alias("_hops"))
        going = reached.join(ahead, "last", "left")
        left = going.where("_last is not null").count()
        # each step ends some chains as long as any can end; what then remains are loops and ways into them
        if left in (0, unfinished):
            return going.where("_last is null").select("node", "last", "label", "hops")
        unfinished = left
        reached = write_once(going.select(
            "node", F.coalesce("_last", "last").alias("last"), F.coalesce("_label", "label").alias("label"),
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
        ), "links")
