"""Packing token sequences of fixed capacity from whole documents.

Only lengths matter for packing, and there are at most ``capacity`` of them. So
the corpus is reduced to a count per length, the plan is made on those counts,
and Spark then gives every piece the place that the plan has for its length and
rank. The plan first fixes the sequences that the dominance criterion of
Martello and Toth proves optimal, which shrinks the instance, and packs the
remainder by best fit, longest pieces first.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tokens import encode_texts, load_encoding
from feedlens.llm.words import slices
from feedlens.session import write_once

#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 200_000

#: Text encoded at once: the more, the more often its words repeat.
ENCODED_BYTES = 6 << 20

#: A number of equal sequences, each holding ``(length, copies)`` in order.
Pattern = tuple[int, list[tuple[int, int]]]


class Run(NamedTuple):
    """Pieces of one length with ranks from ``rank`` on, ``per`` of them to a sequence."""

    length: int
    rank: int
    per: int
    sequence: int
    offset: int


def dominant_set(counts: list[int], size: int) -> list[int] | None:
    """Lengths to pack with one piece of ``size`` that no other choice can beat, if provable.

    A set dominates another if each part of a partition of the other fits in
    place of one of its members. ``counts[s]`` is the number of pieces of length
    ``s``, the piece itself included.
    """
    capacity = len(counts) - 1
    free = capacity - size
    left = lambda s: counts[s] - (s == size)
    fitting = [s for s in range(1, free + 1) if left(s) > 0]
    if not fitting:
        return []
    least = [s for s in fitting[:3] for _ in range(min(3, left(s)))]
    most = fitting[-1]
    if most == free or len(least) < 2 or least[0] + least[1] > free:
        return [most]
    if len(least) > 2 and sum(least[:3]) <= free:
        return None
    low, high, pair = 0, len(fitting) - 1, (0, 0)
    while low <= high:
        a, b = fitting[high], fitting[low]
        if a + b > free or (low == high and left(a) < 2):
            high -= 1
            continue
        pair = max(pair, (a, b), key=sum)
        low += 1
    if most >= sum(pair):
        return [most]
    above = [s for s in fitting if s > pair[1] for _ in range(min(2, left(s)))][:2]
    if pair[0] == most and (len(above) < 2 or sum(above) > free):
        return list(pair)
    return None


def reduce_counts(counts: list[int]) -> tuple[list[Pattern], list[int]]:
    """Fix every provably optimal sequence; return them and the counts that remain."""
    counts, fixed = list(counts), []
    for size in range(len(counts) - 1, 0, -1):
        while counts[size] and (others := dominant_set(counts, size)) is not None:
            used = Counter([size, *others])
            times = min(counts[s] // n for s, n in used.items())
            # with three copies of each length left, the proof holds for every repetition
            times = times if not others else max(1, times - 3)
            for s, n in used.items():
                counts[s] -= n * times
            fixed.append((times, list(used.items())))
    return fixed, counts


def best_fit(counts: list[int]) -> list[Pattern]:
    """Best fit of the counted pieces, longest first, over groups of equal sequences."""
    capacity = len(counts) - 1
    groups: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(room: int, times: int, held: list[tuple[int, int]]) -> None:
        if times:
            if not groups.get(room):
                groups[room] = []
                bisect.insort(rooms, room)
            groups[room].append((times, held))

    for size in range(capacity, 0, -1):
        while (n := counts[size]) > 0:
            at = bisect.bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, held = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, times, held = capacity, n, []
            per = room // size
            full = min(times, n // per)
            put(room - per * size, full, [*held, (size, per)])
            n -= full * per
            if n and full < times:
                put(room - n % per * size, 1, [*held, (size, n % per)])
                times, n = times - 1, 0
            if held:
                put(room, times - full, held)
            counts = [*counts[:size], n, *counts[size + 1 :]]
    return [pattern for held in groups.values() for pattern in held]


def plan_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go, as runs of consecutive ranks."""
    fixed, rest = reduce_counts([counts.get(size, 0) for size in range(capacity + 1)])
    used, runs, sequence = Counter(), [], 0
    for times, held in fixed + best_fit(rest):
        offset = 0
        for size, per in held:
            runs.append(Run(size, used[size], per, sequence, offset))
            used[size] += per * times
            offset += per * size
        sequence += times
    return sorted(runs)


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    A document is its text's ids and ``end_id``. Only one longer than
    ``capacity`` is cut: its first piece takes the remainder, the others are
    full. Returns ``doc_id, piece, start, length, ids_crc32``, the checksum over
    little-endian 32-bit ids; and ``ids`` themselves if asked for. A null text is empty, so it has ``end_id`` only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_dir)
        end = np.array([end_id], "<u4")
        for batch in (part for whole in batches for part in slices(whole, "text", ENCODED_BYTES)):
            bounds, ids = encode_texts(batch["text"], encoding)
            rows = []
            for doc, low, high in zip(batch["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = np.concatenate([ids[low:high], end]).astype("<u4")
                first = (len(own) - 1) % capacity + 1
                cuts = [0, *range(first, len(own) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc, k, a, b - a, zlib.crc32(own[a:b]), *([own[a:b].astype(np.int32)] if with_ids else [])))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names[: 5 + with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Sequences have no gaps and hold at most ``capacity``. Ranks within a length
    are counted in groups of bounded size, so a length that most pieces share
    is spread over tasks. Repeated rows each get a place of their own.
    """
    pieces = write_once(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = plan_runs(counts, capacity)
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(sum(counts.values()) // RANKED_TOGETHER + 1))
    dealt = pieces.withColumn("_share", share)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_share")) - F.col("count")
    shares = dealt.groupBy("length", "_share").count().select("length", "_share", before.alias("_before"))
    order = Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "start")
    ranked = dealt.withColumn("_rank", F.row_number().over(order) - 1).join(shares, ["length", "_share"])

    table = np.array(runs, np.int64).reshape(-1, len(Run._fields))
    lengths, ranks, per, sequence, offset = table.T
    first = np.searchsorted(lengths, np.arange(capacity + 2))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["length"].to_numpy()
            rank = batch["_rank"].to_numpy().astype(np.int64) + batch["_before"].to_numpy()
            run = np.empty(len(size), np.int64)
            for s in np.unique(size):
                own = size == s
                run[own] = first[s] + np.searchsorted(ranks[first[s] : first[s + 1]], rank[own], side="right") - 1
            k = rank - ranks[run]
            places = [pa.array(sequence[run] + k // per[run]), pa.array(offset[run] + k % per[run] * size)]
            yield pa.record_batch([*(batch[c] for c in names), *places], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id, text``) into few sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Other columns are ignored; no documents give no rows.
    """
    return place_pieces(token_pieces(docs, capacity, end_id, tokenizer_dir), capacity)


def training_sequences(docs: DataFrame, places: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """``sequence_id, ids``: the token ids of every sequence, from documents and what `pack_documents` returned for them.

    Each ``doc_id`` must occur once in ``docs``. ``capacity`` and ``end_id`` are those of the packing.
    """
    pieces = token_pieces(docs, capacity, end_id, tokenizer_dir, with_ids=True).select("doc_id", "piece", "ids")
    held = places.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"]).groupBy("sequence_id")
    return held.agg(F.flatten(F.expr("array_sort(collect_list(struct(offset, ids))).ids")).alias("ids"))
