"""Exact top-k search by inner product over blocks of vectors.

Rows are laid out so that similar vectors share a block. Every block is a small
forward index with the least and greatest value of each component, which bound
the score of all its vectors for any query. Each query takes blocks in the order of
its own bounds, and leaves the search once they fall below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import write_once

#: Vectors with common bounds, and queries that one pass over the vectors answers.
BLOCK_ROWS, PASS_QUERIES = 512, 16_384

#: Leading components whose signs decide which vectors lie together.
LAYOUT_BITS = 12


def scaled(vector: Column | str, scale: int = 1024) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; null if one is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; short ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return matrix


def _for_products(*matrices: np.ndarray) -> Iterator[np.ndarray]:
    """The matrices as float64, whose products are much faster, where these hold all sums of products exactly."""
    greatest = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in matrices]
    exact = matrices[0].shape[1] * greatest[0] * greatest[1] < 2**53
    return (m.astype(np.float64) if exact else m for m in matrices)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` greatest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


#: Score of a vector that takes no part, and a threshold that every vector reaches.
_NONE = np.iinfo(np.int64).min

#: Numbers of queries, ids and scores found so far.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]
NOTHING: Found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def search_blocks(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, held: Found = NOTHING
) -> tuple[Found, int]:
    """The ``k`` best vectors per query, but those with the query's own id, among these and ``held``; and how many scores it took.

    Every query goes through the blocks in the order of its own bounds, until one falls below its ``k``-th score.
    """
    queries, vectors = _for_products(queries, vectors)
    blocks = [slice(at, at + BLOCK_ROWS) for at in range(0, len(ids), BLOCK_ROWS)]
    most, least = (np.array([f(vectors[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = (np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T).astype(np.int64)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scored = 0
    for turn in range(len(blocks)):
        kth = np.full(len(queries), np.iinfo(np.int64).max)
        np.minimum.at(kth, held[0], held[2])
        kth[np.bincount(held[0], minlength=len(queries)) < k] = _NONE
        block = order[:, turn]
        active = np.flatnonzero(bounds[np.arange(len(queries)), block] >= kth)
        if not len(active):
            break
        found = [held]
        for number in np.unique(block[active]):
            asked, own = active[block[active] == number], ids[blocks[number]]
            scores = (queries[asked] @ vectors[blocks[number]].T).astype(np.int64)
            scores[query_ids[asked][:, None] == own] = _NONE
            scored += scores.size
            floor = kth[asked]
            if len(own) > k:
                floor = np.maximum(floor, np.partition(scores, len(own) - k, axis=1)[:, len(own) - k])
            row, column = np.nonzero((scores >= floor[:, None]) & (scores > _NONE))
            found.append((asked[row], own[column], scores[row, column]))
        held = tuple(np.concatenate(parts) for parts in zip(*found, strict=True))
        kept = _best(*held, k)
        held = tuple(part[kept] for part in held)
    return held, scored


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``; both have ``vec_id, vector`` of whole numbers.

    Returns ``query_id, rank`` from 1, ``vec_id, score``, fewer where there are
    fewer. Ties go to the smaller id. Rows without an id or a vector take no
    part, and a missing component counts as 0. A query never finds its own id.
    Queries are answered in passes of bounded size over all vectors.
    """
    usable = "vec_id is not null and vector is not null"
    queries = write_once(queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"]), "queries")
    signs = F.transform(F.slice("vector", 1, LAYOUT_BITS), lambda x: F.when(x < 0, "0").otherwise("1"))
    laid = vectors.where(usable).select("vec_id", "vector", F.array_join(signs, "").alias("_layout"))
    # spread by range, with the id as a part of the key, so that equal vectors fill as many tasks as they need
    laid = write_once(laid.repartitionByRange("_layout", "vec_id").sortWithinPartitions("_layout", "vec_id").drop("_layout"), "vectors")
    passes = queries.count() // PASS_QUERIES + 1
    schema = "query_id long, vec_id long, score long"
    found = laid.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        if not rows.num_rows:
            continue
        shared = laid.sparkSession.sparkContext.broadcast((rows["vec_id"].to_numpy(), rows["vector"].combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, asked = shared.value
            held = NOTHING
            for batch in batches:
                if batch.num_rows:
                    width = max(int(v.value_lengths().to_numpy().max()) for v in (asked, batch["vector"]))
                    own = _matrix(asked, width), query_ids, _matrix(batch["vector"], width), batch["vec_id"].to_numpy()
                    held, _ = search_blocks(*own, k, held)
            query, ids, scores = held
            yield pa.record_batch([query_ids[query], ids, scores], ["query_id", "vec_id", "score"])

        found = found.union(laid.mapInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
