"""The best documents for each query text, with exact scores, by sequential reads only.

A first pass writes, for every document, its length and how often it holds each
term of the queries. The second pass turns a segment of documents at a time into
one list per term, sorted by impact, and reads the lists of a query from their
tops. Every document has a score interval: what was read of it, and that plus
what the unread rest of the lists could add. Reading goes on until every document
that can still reach the best ones has a final score, so ties are settled too.

A task carries the best documents of each query from segment to segment, which
ends later searches early, and returns only those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.words import slices, split_words
from feedlens.session import write_once

#: Bytes of query texts that are sent to every task together.
QUERY_BYTES = 8 << 20

#: Documents whose lists are searched together, and entries read from each list at first.
SEGMENT_DOCS, FIRST_READ = 16_384, 64

#: Place of a document without an id among documents with equal scores: the last.
NO_ID = np.iinfo(np.int64).max

_NO_TERM = r"[\x00-/:-@\[-`{-\x7F]+"


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case, as `split_words` gives words."""
    return split_words(pc.replace_substring_regex(pc.fill_null(texts, ""), _NO_TERM, " "), lower=True)


class Queries(NamedTuple):
    """Queries by their ids, all their terms, and how often each query has which term (by its number)."""

    ids: list[int | None]
    terms: pa.Array
    counts: list[dict[int, int]]


def _number_terms(queries: list[tuple[int | None, str | None]]) -> Queries:
    bounds, codes, terms = split_terms(pa.array([text for _, text in queries], pa.string()))
    counts = [dict(Counter(codes[low:high].tolist())) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]
    return Queries([query_id for query_id, _ in queries], terms, counts)


def _count_terms(batches: Iterator[pa.RecordBatch], terms: pa.Array) -> Iterator[pa.RecordBatch]:
    """Per document with terms: its number of terms, and which of ``terms`` it holds how often."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        bounds, codes, vocabulary = split_terms(batch["text"])
        number = pc.fill_null(pc.index_in(vocabulary, terms), -1).to_numpy(zero_copy_only=False)[codes]
        length = np.diff(bounds)
        owner = np.repeat(np.arange(len(length)), length)[number >= 0]
        held, times = np.unique(owner * max(1, len(terms)) + number[number >= 0], return_counts=True)
        owner, number = np.divmod(held, max(1, len(terms)))
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(length)))]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (number, times)]
        counted = pa.record_batch([batch["doc_id"], pa.array(length, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])
        yield counted.filter(pa.array(length > 0))


def best_of_lists(
    lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int = 1, first_read: int = FIRST_READ
) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents that can be among the ``k`` best, their final scores, and the number of entries read.

    Each list has documents and what it adds to their scores, greatest first. Documents with scores under
    ``floor`` don't count.
    """
    low, seen = np.zeros(n_docs, np.int64), np.zeros((len(lists), n_docs), bool)
    start, end, read = 0, first_read, 0
    while True:
        unread = np.zeros(len(lists), np.int64)
        for i, (docs, gains) in enumerate(lists):
            block = docs[start:end]
            low[block] += gains[start:end]
            seen[i, block] = True
            read += len(block)
            unread[i] = gains[end] if end < len(gains) else 0
        gap = np.full(n_docs, unread.sum())
        for i in np.flatnonzero(unread):
            gap -= unread[i] * seen[i]
        if n_docs > k:
            floor = max(floor, np.partition(low, -k)[-k])
        hopeful = low + gap >= floor
        if not gap[hopeful].any():
            docs = np.flatnonzero(hopeful)
            return docs, low[docs], read
        start, end = end, 2 * end


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= SEGMENT_DOCS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of a task's documents for each query: ``query, doc_id, score``."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
    for table in _segments(batches):
        ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
        length = table["n"].to_numpy()
        times = table["times"].combine_chunks()
        sizes = pc.list_value_length(times).to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        term, times = (column.flatten().to_numpy().astype(np.int64) for column in (table["terms"].combine_chunks(), times))
        impact = 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * length * n_docs // n_terms)[owner])
        order = np.lexsort((-impact, term))
        owner, impact = owner[order], impact[order]
        starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(weights)))])
        for query, counts in enumerate(queries.counts):
            lists = [
                (owner[starts[t] : starts[t + 1]], impact[starts[t] : starts[t + 1]] * (weights[t] * times))
                for t, times in counts.items()
                if starts[t] < starts[t + 1] and weights[t]
            ]
            if not lists:
                continue
            top_ids, top_scores = best[query]
            docs, scores, _ = best_of_lists(lists, len(ids), k, int(top_scores[-1]) if len(top_scores) == k else 1)
            top_ids, top_scores = np.concatenate([top_ids, ids[docs]]), np.concatenate([top_scores, scores])
            kept = np.lexsort((top_ids, -top_scores))[:k]
            best[query] = top_ids[kept], top_scores[kept]
    sizes = [len(ids) for ids, _ in best]
    if sum(sizes):
        found, scores = (np.concatenate(parts) for parts in zip(*best, strict=True))
        ids = pa.array(found, pa.int64(), mask=found == NO_ID)
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), sizes)), ids, pa.array(scores)], ["query", "doc_id", "score"])


def _rank(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query, rank, doc_id, score`` for one set of queries."""
    counted = docs.mapInArrow(lambda batches: _count_terms(batches, queries.terms), "doc_id long, n long, terms array<int>, times array<int>")
    counted = write_once(counted, "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))
    found = counted.where("size(terms) > 0").select("doc_id", "n", "terms", "times").mapInArrow(
        lambda batches: _search(batches, *shared.value, n_docs, n_terms, k), "query long, doc_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) with the highest scores above 0 for each query (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``; equal scores go by ``doc_id``, a null one last. A term's
    weight falls with the share of documents that hold it, and its repeats in a document count less
    the longer that is. Null texts have no terms. Repeated rows of documents are documents of
    their own, repeated rows of queries are one query; a query without a match gives no row.
    Other columns are not read. Queries are searched in sets of bounded size.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    parts = size // QUERY_BYTES + 1
    ranked = []
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        numbered = _number_terms([tuple(row) for row in rows])
        ids = docs.sparkSession.createDataFrame(list(enumerate(numbered.ids)), "query long, item_id long")
        ranked.append(_rank(docs, numbered, k).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    result = ranked[0]
    for more in ranked[1:]:
        result = result.union(more)
    return result
