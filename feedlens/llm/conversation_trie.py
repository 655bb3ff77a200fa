"""A prefix tree of conversations that share their openings, without writing any rebuilt conversation.

A turn is named by the digest of its role and text. A run of turns has a
fingerprint, the sum of its turns' names times powers of a base, and the power
that its length stands for. Two such pairs combine into that of the joined run,
so the fingerprint of every opening follows from one shared head and the sums of
a conversation's own turns: no text and no rebuilt list of turns is made.

Openings with equal fingerprints are one node. Each of its members points to the
stored turn that it ends with and to the node before, and both must agree. Sums
along a conversation are made in blocks of turns, so a conversation with very many
turns is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ordering import ordinals
from feedlens.session import write_once

#: Fingerprints are four sums modulo this prime, each with a base of its own.
PRIME = 2**31 - 1
BASES = (1_284_865_837, 912_559_411, 1_740_033_877, 623_387_341)

#: Turns of a conversation that are summed in one task, and conversation ids that are joined into one row.
BLOCK_TURNS, BLOCK_IDS = 1024, 256

SUMS = [f"sum{k}" for k in range(len(BASES))]
NODE = ["depth", "high", "low"]


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each power modulo the prime."""
    result, square, left = np.ones(len(exponents), np.int64), base, exponents.copy()
    while left.any():
        result = np.where(left & 1, result * square % PRIME, result)
        square, left = square * square % PRIME, left >> 1
    return result


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the place of each turn by what it adds to the sums there."""
    for batch in batches:
        names = np.frombuffer(b"".join(batch["turn_id"].to_pylist()), ">u8").reshape(-1, len(BASES))
        at = batch["at"].to_numpy()
        added = [pa.array((names[:, k] % PRIME).astype(np.int64) * _powers(base, at) % PRIME) for k, base in enumerate(BASES)]
        yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, *SUMS])


def _sums_before(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per conversation and block: the sums of ``columns`` over the blocks before."""
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "block").agg(*(F.sum(name).alias(name) for name in columns))
    return totals.select("conv_id", "block", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in columns))


def _sums_within(place: str | Column, column: str) -> Column:
    """The sum up to a row's own place, from rows joined with `_sums_before`."""
    return F.col(f"{column}_before") + F.sum(column).over(Window.partitionBy("conv_id", "block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0))


def _named(sums: list[Column]) -> list[Column]:
    """A fingerprint's four sums in two numbers."""
    sums = [F.pmod(value, F.lit(PRIME)) for value in sums]
    return [F.shiftleft(sums[0], 31) + sums[1], F.shiftleft(sums[2], 31) + sums[3]]


def _openings(turns: DataFrame, base_of: str, n_head: str) -> DataFrame:
    """Every opening of every rebuilt conversation: ``conv_id``, its node and the node before, its last turn, and whether it is the whole.

    The first ``n_head`` turns come from the conversation ``base_of``, the others are the conversation's own.
    """
    turn_id = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    named = write_once(turns.select("conv_id", "turn", turn_id.alias("turn_id"), words.alias("words")), "named-turns")
    placed = ordinals(named, ["conv_id"], ["turn", "turn_id"], "at")
    kinds = ", ".join(f"{name} long" for name in SUMS)
    weighed = placed.select("conv_id", "at", "turn_id", "words").mapInArrow(_weigh, f"conv_id long, at int, turn_id binary, words long, {kinds}")
    weighed = write_once(weighed.withColumn("block", F.floor(F.col("at") / BLOCK_TURNS)), "turns")

    first = F.when(F.col("at") < 3, F.struct("at", "turn_id", "words", *SUMS))
    convs = weighed.groupBy("conv_id").agg(F.count("*").alias("n_own"), F.array_sort(F.collect_list(first)).alias("first"))
    heads = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("head"))
    convs = convs.withColumn("base", F.expr(base_of)).withColumn("n_head", F.expr(n_head).cast("int")).join(heads, "base", "left")
    convs = convs.withColumn("head", F.slice(F.coalesce("head", F.slice("first", 1, 0)), 1, F.col("n_head")))
    total = lambda turns, name: F.aggregate(turns, F.lit(0).cast("long"), lambda s, x: s + x[name])
    own = F.greatest(F.col("n_own") - F.col("n_head"), F.lit(0))
    convs = write_once(convs.select(
        "conv_id", "n_head", "head", (F.size("head") + own).alias("n_turns"), (F.col("n_head") - F.size("head")).alias("shift"),
        *(total(F.col("head"), name).alias(f"{name}_head") for name in SUMS),
        *(total(F.slice("first", 1, F.col("n_head")), name).alias(f"{name}_skipped") for name in SUMS),
    ), "rebuilt")

    start = convs.select("conv_id", F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(name) for name in ("high", "low")),
                         *(F.lit(None).cast("long").alias(name) for name in ("high_above", "low_above")),
                         F.lit(None).cast("binary").alias("turn_id"), F.lit(0).cast("long").alias("words"), (F.col("n_turns") == 0).alias("whole"))
    part = lambda size: [total(F.slice("head", 1, size), name) for name in SUMS]
    headed = convs.select("conv_id", "head", "n_turns", F.posexplode("head").alias("i", "x"))
    headed = headed.select("conv_id", (F.col("i") + 1).alias("depth"), *_named(part(F.col("i") + 1)), *_named(part(F.col("i"))),
                           "x.turn_id", "x.words", F.col("i") + 1 == F.col("n_turns"))

    # where the shared head is shorter than asked for, own turns move up: their sums lose as many powers
    moved = lambda value, base: F.pmod(value, F.lit(PRIME)) * F.element_at(
        F.array(*(F.lit(pow(base, -k, PRIME)) for k in range(4))), F.col("shift") + 1)
    rows = weighed.join(_sums_before(weighed, SUMS).join(convs.drop("head"), "conv_id"), ["conv_id", "block"])
    rows = rows.select("*", *(_sums_within("at", name).alias(f"{name}_here") for name in SUMS)).where("at >= n_head")
    here = [F.col(f"{name}_head") + moved(F.col(f"{name}_here") - F.col(f"{name}_skipped"), base) for name, base in zip(SUMS, BASES, strict=True)]
    above = [F.col(f"{name}_head") + moved(F.col(f"{name}_here") - F.col(name) - F.col(f"{name}_skipped"), base) for name, base in zip(SUMS, BASES, strict=True)]
    depth = (F.col("at") + 1 - F.col("shift")).cast("int")
    return start.union(headed).union(rows.select("conv_id", depth, *_named(here), *_named(above), "turn_id", "words", depth == F.col("n_turns")))


def _digest_ids(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its ``conv_id`` s, ascending and joined by commas."""

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.column_stack([batch[name].to_numpy() for name in NODE])
            new = np.ones(len(node), bool)
            new[1:] = (node[1:] != node[:-1]).any(axis=1)
            opens = np.flatnonzero(new)
            since = np.arange(len(node)) - np.repeat(opens, np.diff(opens, append=len(node)))
            opens = np.flatnonzero(since % BLOCK_IDS == 0)
            ids = batch["conv_id"].to_pylist()
            joined = [",".join(map(str, ids[i:j])) for i, j in zip(opens, [*opens[1:], len(ids)], strict=True)]
            yield pa.record_batch([*batch.take(pa.array(opens)).columns, pa.array(joined, pa.string())], [*batch.schema.names, "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch[name].to_pylist() for name in [*NODE, "ids"]), strict=True):
                if node == last:
                    state.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, state.hexdigest()))
                last, state = node, hashlib.sha256(ids.encode())
            yield _digests(done)
        if last:
            yield _digests([(*last, state.hexdigest())])

    order = [*NODE, "conv_id"]
    joined = ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join_ids, "depth int, high long, low long, conv_id long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(digest, "depth int, high long, low long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("depth", pa.int32()), ("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())]
    return pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], row, strict=True)) for row in rows], pa.schema(kinds))


def conversation_trie(turns: DataFrame, base_of: str, n_head: str) -> DataFrame:
    """The prefix tree of conversations (``conv_id, turn, role, text``) that open with turns of others.

    Every conversation is read as the first ``n_head`` turns (3 at most) of the conversation
    ``base_of``, then its own turns after its first ``n_head``; both are SQL expressions over
    ``conv_id``. Turns go by ``turn``, null first; repeated places by a digest of role and text. A null role or text is
    empty, rows without ``conv_id`` are left out. Without turns to share, an opening is
    shorter. Other columns are not read, and an empty table gives no rows.

    Returns one row per distinct opening: ``conv_id``, the smallest that has it;
    ``depth``, its turns; ``parent_conv_id`` of the opening one turn shorter; ``n_convs`` with
    this opening; ``n_children`` one turn longer; ``n_leaves``, the openings at or below it that none continues;
    ``saved_tokens``, the words that need not be stored again at or below it; and
    ``ends_sha256`` of the ids of those that end here.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text")).where("conv_id is not null")
    openings = write_once(_openings(turns, base_of, n_head), "openings")

    above = F.struct("high_above", "low_above")
    agree = F.min("turn_id").eqNullSafe(F.max("turn_id")) & F.min(above).eqNullSafe(F.max(above))
    nodes = openings.groupBy(*NODE).agg(
        F.when(agree, F.min("conv_id")).otherwise(F.raise_error(F.lit("two openings have one fingerprint"))).alias("conv_id"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max(above).alias("above"),
    ).select("*", "above.*").drop("above")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("high_above").alias("high"), F.col("low_above").alias("low"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, "n_children")
    nodes = write_once(nodes, "nodes")

    # a node counts where its smallest conversation passes; from there its value moves up along that conversation
    values = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    rows = openings.select(*NODE, "conv_id").join(values, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    rows = write_once(rows.withColumn("block", F.floor(-F.col("depth") / BLOCK_TURNS)), "values")
    rows = rows.join(_sums_before(rows, ["saved", "leaf"]), ["conv_id", "block"])
    upward = rows.select(*NODE, *(_sums_within(F.desc("depth"), name).alias(name) for name in ("saved", "leaf")))
    below = upward.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("high_above"), F.col("low").alias("low_above"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["depth", "high_above", "low_above"], "left").join(below, NODE).join(_digest_ids(openings.where("whole")), NODE, "left")
    return found.select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
