"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct shingles. One permutation shuffles the
shingle space, a second one, shifted by one place per coordinate, gives all
coordinates of the signature. Documents that agree on a band of coordinates are
candidates, and every link is confirmed on the full sets.

Documents with equal sets are one node from the start. Within a band, all
members are first compared with one hub, which joins most groups. Only members
left outside the largest component of a band are compared with all the others,
in blocks of bounded size. So a large group of copies costs little more than its
size, and no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import hash_words, join_hashes, mix, slices, split_words
from feedlens.operators.graph import connected_components
from feedlens.operators.lookup import bounded
from feedlens.session import write_once

#: Two documents at the similarity 0.8 share no band with a probability of 5e-8.
BANDS, BAND_ROWS = 32, 4

#: Shingles compared with one another in a task.
BLOCK_SHINGLES = 1_000_000

#: Candidate documents whose ids, 8 bytes each, are broadcast.
BROADCAST_IDS = 1_000_000


def _permute(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return values ^ (values >> np.uint32(16))


def signature(shingles: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Circulant MinHash: coordinate ``k`` is the least of the permutation shifted by ``k``."""
    places = mix(shingles).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), 2048):
        np.minimum(least, _permute(places[None, at : at + 2048] + shifts).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    pairs = np.ascontiguousarray(least).view(np.uint64).reshape(BANDS, -1)
    keys = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for column in pairs.T:
        keys = join_hashes(keys, column)
    return keys.view(np.int64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``words`` words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    bounds, codes, vocabulary = split_words(texts, lower=True)
    hashes = hash_words(vocabulary)[codes]
    joined = hashes
    for k in range(1, words):
        joined = join_hashes(joined[: len(hashes) - k], hashes[k:])
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= words:
            sets.append(np.unique(joined[low : high - words + 1]))
        else:
            whole = hashes[low : min(low + 1, high)]
            for k in range(low + 1, high):
                whole = join_hashes(whole, hashes[k : k + 1])
            sets.append(whole)
    return sets


def _class_of(shingles: np.ndarray) -> bytes | None:
    """Names the documents with this very set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _links(sets: list[np.ndarray], left: np.ndarray, groups: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of a set in ``left`` and one of another group that are similar enough, one per group."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(codes.max() + 1, np.int64)
    for i in left:
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        near = np.flatnonzero((100 * shared >= percent * (sizes[i] + sizes - shared)) & (groups != groups[i]))
        for j in near[np.unique(groups[near], return_index=True)[1]]:
            yield i, j


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id, text``) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest ``doc_id`` reachable over links. A document
    without words is linked with nothing. Rows that repeat a ``doc_id`` are
    documents of their own with the same id; a null id never names a component
    that has another. ``text_hash`` is Spark's 64-bit hash of the text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = shingle_sets(batch["text"], words)
            columns = [
                batch["doc_id"],
                batch["text_hash"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_class_of(s) for s in sets], pa.binary()),
                pa.array([band_keys(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "n_shingles", "class", "bands"])

    kinds = "doc_id long, text_hash long, n_shingles long, class binary, bands array<long>"
    signed = write_once(docs.mapInArrow(sign, kinds), "signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    banded = write_once(classes.select("class", "doc_id", "n", F.explode("bands").alias("band")), "bands")
    hubs = banded.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub < last")
    members = write_once(banded.join(hubs.drop("last"), "band"), "members")

    ids = bounded(members.select(F.coalesce("doc_id", F.lit(-1)).alias("id")).distinct(), BROADCAST_IDS)
    chosen = docs.join(ids, F.coalesce(docs.doc_id, F.lit(-1)) == ids.id, "left_semi")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = [s for s in shingle_sets(batch["text"], words) if len(s)]
            columns = [pa.array([_class_of(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.record_batch(columns, ["class", "shingles"])

    sets = write_once(chosen.mapInArrow(collect_sets, "class binary, shingles binary"), "shingles")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, other in zip(batch["shingles"], batch["others"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(near, pa.bool_()))

    stars = members.select(F.col("class").alias("u"), F.col("hub").alias("v")).where("u != v").distinct()
    pairs = stars.join(sets.withColumnRenamed("class", "u"), "u").join(sets.select(F.col("class").alias("v"), F.col("shingles").alias("others")), "v")
    links = write_once(pairs.mapInArrow(confirm, "u binary, v binary"), "links")
    grouped = connected_components(links)

    links = links.union(_missed_links(members, grouped, sets, percent))
    components = connected_components(links)

    named = classes.select("class", "doc_id").join(components.withColumnRenamed("node", "class"), "class", "left")
    named = write_once(named.withColumn("component", F.coalesce("component", "class")), "classes")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = named.join(least, "component").select("class", "component_id")
    result = signed.select("doc_id", "text_hash", "n_shingles", "class").join(component, "class", "left")
    component_id = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    result = result.select("doc_id", "n_shingles", component_id.alias("component_id"), "text_hash")
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    found = write_once(near_duplicates(docs, words, percent).select("doc_id", "text_hash", "kept", "n_shingles"), "kept")
    repeated = found.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1").drop("count")
    same = lambda keys: docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == keys["text_hash"])
    dropped = bounded(found.where("not kept").select("doc_id", "text_hash").union(repeated), BROADCAST_IDS)
    kept = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    once = bounded(repeated, BROADCAST_IDS)
    return kept.union(docs.join(once, same(once), "left_semi").dropDuplicates(["doc_id", "text"]))


def _missed_links(members: DataFrame, grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within a band that its hub does not show: ``u, v``.

    Looks only at bands whose members, the hub aside, still lie in several
    components, and at one band of those with the same members.
    """
    placed = members.join(grouped.withColumnRenamed("node", "class"), "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class"))
    apart = F.when(F.col("class") != F.col("hub"), F.col("component"))
    sizes = placed.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.sum("n").alias("shingles"), F.min(apart).alias("apart"),
        F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("members"),
    )
    bands = sizes.groupBy("band").agg(
        F.max_by("component", "n").alias("main"), F.sum("shingles").alias("all"),
        (F.sum("shingles") - F.max_by("shingles", "n")).alias("rest"), F.sum("members").alias("members"),
        F.min("apart").alias("low"), F.max("apart").alias("high"),
    ).where("low < high")
    first = bands.groupBy("members").agg(F.min("band").alias("band"))
    bands = bands.join(first.select("band"), "band").select(
        "band", "main", (F.col("all") / BLOCK_SHINGLES).cast("int").alias("i_last"), (F.col("rest") / BLOCK_SHINGLES).cast("int").alias("j_last")
    )
    rows = placed.join(bands, "band").select("band", "class", "component", "main", "i_last", "j_last")
    spot = lambda last: F.pmod(F.xxhash64("class"), F.col(last) + 1).cast("int")
    every = lambda last: F.explode(F.sequence(F.lit(0), F.col(last)))
    against = rows.withColumn("i", spot("i_last")).withColumn("j", every("j_last")).withColumn("left", F.lit(False))
    left = rows.where("component != main").withColumn("j", spot("j_last")).withColumn("i", every("i_last")).withColumn("left", F.lit(True))
    dealt = against.union(left.select(against.columns)).select("band", "i", "j", "class", "component", "left")

    def compare(table: pa.Table) -> pa.Table:
        left = np.flatnonzero(table["left"].to_numpy(zero_copy_only=False))
        classes, found = table["class"].to_pylist(), []
        if len(left):
            own = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            groups = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
            found = [(classes[i], classes[j]) for i, j in _links(own, left, groups, percent)]
        return pa.table({"u": pa.array([u for u, _ in found], pa.binary()), "v": pa.array([v for _, v in found], pa.binary())})

    return dealt.join(sets, "class").groupBy("band", "i", "j").applyInArrow(compare, "u binary, v binary")
