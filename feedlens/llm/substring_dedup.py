"""Removal of passages that other documents hold already.

Every run of words gets a global name, built in rounds: a pair of names that
stand side by side gets the name of the run they cover together. Names are
fingerprints of what they cover, so equal runs get equal names in every task
without asking another. The last round names windows of the wanted length, and
one exchange by name shows where each window occurs first.

Names travel in packed arrays, one row for the windows that a batch sends to a
task. Copies of a whole text are settled before, and of a window that repeats
within a batch only the first document's travels by name. Whatever is settled is
dealt by document, so a text or passage with very many copies fills no task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import hash_words, join_hashes, slices, split_words
from feedlens.operators.lookup import bounded

#: Bytes of text whose windows are compared in one task, and whose repeats are removed in one.
COMPARED_BYTES, REMOVED_BYTES = 12 << 20, 12 << 20

#: Texts that occur more than once whose hashes are broadcast.
BROADCAST_TEXTS = 500_000

_PACKED = "docs binary, counts binary, starts binary"


def name_windows(hashes: np.ndarray, words: int) -> np.ndarray:
    """The name of every run of ``words`` words; rounds double the length and the last two names overlap."""
    names, length = hashes, 1
    while length < words:
        step = min(length, words - length)
        names = join_hashes(names[: max(0, len(names) - step)], names[step:])
        length += step
    return names


def _pack(doc: np.ndarray, start: np.ndarray, keys: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Window starts by document, in order; keys has two columns that tell documents apart."""
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    gaps = np.diff(start, prepend=0).astype("<i4")
    gaps[first] = start[first]
    # bytes of the same weight side by side: the upper ones are mostly 0 and compress away
    planes = np.ascontiguousarray(gaps).view(np.uint8).reshape(-1, 4).T
    return keys[doc[first]].tobytes(), np.diff(first, append=len(doc)).astype("<i4").tobytes(), planes.tobytes()


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc, start, keys)`` of all rows that `_pack` made."""
    keys = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64).reshape(-1, 2)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<i4")
    gaps = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<i4").ravel() for x in table["starts"].to_pylist()]
    sums = np.cumsum(np.concatenate([*gaps, np.zeros(0, "<i4")]), dtype=np.int64)
    before = np.concatenate([[0], sums])[np.cumsum(counts) - counts]
    doc = np.repeat(np.arange(len(keys)), counts)
    return doc, sums - before[doc], keys


def drop_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Remove every word in a window of ``words`` words that also starts in a document with a smaller ``doc_id``.

    Returns one row per row of ``docs`` (``doc_id, text``): ``doc_id, n_words,
    n_removed, kept``, the words left, joined by one space. Windows are judged
    on the input, not on what is left. A null text has no words. Rows without a
    ``doc_id`` keep all words and take none from others; rows that repeat one
    are judged alike.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    unnamed = docs.where("doc_id is null").select("doc_id", "text", F.lit(0).cast("long").alias("key"), F.lit(False).alias("copy"))
    docs = docs.withColumn("hash", F.xxhash64("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks, groups = size // COMPARED_BYTES + 1, size // REMOVED_BYTES + 1
    # a second hash of the text makes chance agreement as unlikely as that of a 128-bit one
    texts = docs.where("doc_id is not null").groupBy("hash", F.xxhash64(F.lit(1), "text").alias("check"))
    copied = texts.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    copied = bounded(copied.select(F.col("hash").alias("_hash"), "check", "first"), BROADCAST_TEXTS)
    same = (F.col("hash") == F.col("_hash")) & (F.xxhash64(F.lit(1), "text") == F.col("check"))
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    # tells documents apart together with doc_id, and spreads the copies of a text
    key = F.xxhash64("doc_id", "hash").alias("key")
    docs = docs.join(copied, same, "left").select("doc_id", "text", key, copy.alias("copy"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            bounds, codes, vocabulary = split_words(batch["text"])
            ids, keys = batch["doc_id"].to_numpy(), np.column_stack([batch["doc_id"].to_numpy(), batch["key"].to_numpy()])
            names = name_windows(hash_words(vocabulary)[codes], words)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            inside = np.flatnonzero(owner[: len(names)] == owner[words - 1 :][: len(names)])
            names, owner = names[inside], owner[inside]
            start = inside - bounds[owner]
            order = np.argsort(names)
            opens = np.flatnonzero(np.diff(names[order], prepend=~names[order][:1]))
            least = np.minimum.reduceat(ids[owner[order]], opens) if len(order) else ids[:0]
            known = np.zeros(len(names), bool)
            known[order] = ids[owner[order]] > np.repeat(least, np.diff(opens, append=len(order)))
            task = np.where(known, (keys[:, 1] % tasks)[owner], (names % np.uint64(tasks)).astype(np.int64))
            part = 2 * task + known
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            rows = []
            for own in np.split(order, cuts[1:]) if len(order) else []:
                named = None if known[own[0]] else names[own].tobytes()
                rows.append((int(task[own[0]]), named, *_pack(owner[own], start[own], keys)))
            if rows:
                kinds = [pa.int32(), *[pa.binary()] * 4]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch(columns, ["task", "names", "docs", "counts", "starts"])

    def compare(table: pa.Table) -> pa.Table:
        settled, open_ = table.filter(pc.is_null(table["names"])), table.filter(pc.is_valid(table["names"]))
        names = np.frombuffer(b"".join(open_["names"].to_pylist()), np.uint64)
        doc, start, keys = _unpack(open_)
        order = np.argsort(names)
        opens = np.flatnonzero(np.diff(names[order], prepend=~names[order][:1]))
        ids = keys[doc[order], 0]
        repeated = np.zeros(len(names), bool)
        if len(order):
            repeated[order] = ids > np.repeat(np.minimum.reduceat(ids, opens), np.diff(opens, append=len(order)))
        rows = []
        for doc, start, keys in ((doc[repeated], start[repeated], keys), _unpack(settled)):
            group = (keys[:, 1] % groups)[doc]
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            rows += [(int(group[own[0]]), *_pack(doc[own], start[own], keys)) for own in np.split(order, cuts[1:]) if len(own)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int32(), *[pa.binary()] * 3]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["group", "docs", "counts", "starts"])

    nothing = pa.table({name: pa.array([], pa.binary()) for name in ("docs", "counts", "starts")})
    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        doc, start, keys = _unpack(repeats)
        starts: dict[tuple[int, int], list[np.ndarray]] = {}
        for key, own in zip(keys.tolist(), np.split(start, np.flatnonzero(np.diff(doc)) + 1), strict=len(keys) > 0):
            starts.setdefault(tuple(key), []).append(own)
        parts = []
        for batch in (part for whole in texts.to_batches() for part in slices(whole, "text")):
            bounds, codes, vocabulary = split_words(batch["text"])
            covered = np.zeros(len(codes) + 1, np.int64)
            for row, (doc_id, key, copy) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_id", "key", "copy")), strict=True)):
                low, high = bounds[row], bounds[row + 1]
                if copy and high - low >= words:
                    covered[low] += 1
                    covered[high] -= 1
                for own in starts.get((doc_id, key), []) if not copy else []:
                    np.add.at(covered, low + own, 1)
                    np.add.at(covered, low + own + words, -1)
            left = np.cumsum(covered[:-1]) == 0
            ends = np.concatenate([[0], np.cumsum(left)])[bounds]
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), vocabulary.take(pa.array(codes[left])))
            sizes = np.diff(bounds)
            columns = [batch["doc_id"], pa.array(sizes), pa.array(sizes - np.diff(ends)), pc.binary_join(kept, " ")]
            parts.append(pa.table(columns, ["doc_id", "n_words", "n_removed", "kept"]))
        return pa.concat_tables(parts) if parts else pa.table({"doc_id": [], "n_words": [], "n_removed": [], "kept": []}).cast(result)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from remove(pa.Table.from_batches([batch]), nothing).to_batches()

    sent = docs.where("doc_id is not null and not copy").select("doc_id", "text", "key")
    packed = sent.mapInArrow(send, f"task int, names binary, {_PACKED}")
    repeats = packed.groupBy("task").applyInArrow(compare, f"group int, {_PACKED}")
    dealt = docs.where("doc_id is not null").withColumn("group", F.pmod("key", F.lit(groups)).cast("int"))
    schema = "doc_id long, n_words long, n_removed long, kept string"
    judged = dealt.groupBy("group").cogroup(repeats.groupBy("group")).applyInArrow(remove, schema)
    return judged.union(unnamed.mapInArrow(keep, schema))
