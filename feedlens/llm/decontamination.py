"""Benchmark items that leaked into training documents.

The items form an inverted index with BM25 weights, cut into blocks of items
that each know the greatest weight of every term. Every passage of every
document is a query. What is retrieved is verified by its overlap with the item's
question and answer, and each item's threshold is the least score that a passage
with enough overlap can have.

A block is scored only where the sum of its maxima over the passage reaches a
threshold, so most passages touch no posting at all. Terms that many items share
are frequent in passages too, so they are not looked up, and an item's threshold is
lowered by all that it can gain from them, which is half of it at most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import bare_words, slices, split_words

#: BM25: saturation of repeated terms, and weight of an item's length.
K1, B = 1.2, 0.75

#: Items with common maxima, and items in one index, which is sent to every task.
BLOCK_ITEMS, INDEX_ITEMS = 16, 20_000

#: Pairs of a passage and an item that are scored at once.
SCORED_TOGETHER = 1_000_000

#: Terms in more than this share of the items are common, unless an item consists mostly of them.
COMMON = 0.05

#: Shares of the word runs of question and answer that show a leak together, and of the question alone.
LEAST_OVERLAP, QUESTION_ALONE = 0.5, 0.8

#: Words of a run. A question or answer with fewer is too common to show anything, so it is joined to the other.
RUN = 3

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


class Index(NamedTuple):
    """Postings by term: ``items`` and ``weights`` from ``starts[t]`` to ``starts[t + 1]``.

    ``least`` is the score that a match of an item has at least, ``needed`` what
    of it must come from terms that are not common, and ``bounds`` the least ``needed`` in a block.
    ``by_item`` sorts the postings by item, from ``opens[i]`` to ``opens[i + 1]``; ``posted`` has their terms, ``asked`` tells those of
    question words, of which a match lacks ``lacking`` at most.
    """

    ids: list[int]
    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray
    common: np.ndarray
    least: np.ndarray
    needed: np.ndarray
    bounds: np.ndarray
    by_item: np.ndarray
    opens: np.ndarray
    asked: np.ndarray
    lacking: np.ndarray
    posted: np.ndarray
    questions: tuple[list[str], ...]
    answers: tuple[list[str], ...]
    passage: int


def _words(text: str) -> list[str]:
    bounds, codes, vocabulary = split_words(pa.array([text]))
    words = bare_words(vocabulary).to_pylist()
    return [words[code] for code in codes if words[code]]


def _runs(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _most_missing(part: list[str], weights: dict[str, float], overlap: float) -> float:
    """The most weight that a passage can lack which holds this share of the part's word runs.

    Each word that it lacks costs a run at least, and a run that it holds has a word.
    """
    own = sorted((weights[word] for word in set(part)), reverse=True)
    runs = len(_runs(part, min(RUN, len(part)))) if part else 0
    return sum(own[: max(0, min(int((1 - overlap) * runs + 1e-9), len(own) - 1))])


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index items ``(id, text)`` by BM25, each item's weights scaled to a sum of 1.

    The last sentence of an item is its answer, what stands before is the question.
    """
    texts = [_SENTENCE_END.split(text.strip()) for _, text in items]
    questions = [_words(" ".join(parts[:-1] or parts)) for parts in texts]
    answers = [_words(parts[-1]) if len(parts) > 1 else [] for parts in texts]
    parts = [(q, a) if min(len(q), len(a)) >= RUN else (q + a, []) for q, a in zip(questions, answers, strict=True)]
    questions, answers = zip(*parts, strict=True)
    held = [q + a for q, a in zip(questions, answers, strict=True)]
    terms = sorted({word for words in held for word in words})
    number = {term: i for i, term in enumerate(terms)}
    mean = sum(map(len, held)) / max(1, len(held))
    rows = []
    for item, words in enumerate(held):
        found, counts = np.unique([number[w] for w in words], return_counts=True)
        rows += [(int(t), item, c * (K1 + 1) / (c + K1 * (1 - B + B * len(words) / mean))) for t, c in zip(found, counts, strict=True)]
    term, item, weight = np.array(sorted(rows), float).reshape(-1, 3).T
    term, item = term.astype(np.int64), item.astype(np.int64)
    df = np.bincount(term, minlength=len(terms))
    weight = weight * np.log1p((len(items) - df + 0.5) / (df + 0.5))[term]
    weight /= np.bincount(item, weight, minlength=len(items))[item]
    common = df > COMMON * len(items)
    least = np.zeros(len(items))
    by_item = np.argsort(item, kind="stable")
    opens = np.concatenate([[0], np.cumsum(np.bincount(item, minlength=len(items)))])
    asked, lacking = np.zeros(len(term), bool), np.zeros(len(items), np.int64)
    for i, own in enumerate(np.split(by_item, opens[1:-1])):
        weights = dict(zip((terms[t] for t in term[own].tolist()), weight[own].tolist(), strict=True))
        question, answer = questions[i], answers[i]
        asked[own] = np.isin(term[own], [number[word] for word in question])
        lacking[i] = int((1 - (LEAST_OVERLAP if answer else QUESTION_ALONE)) * len(_runs(question, min(RUN, len(question)))) + 1e-9)
        alone = sum(weights[word] for word in set(question)) - _most_missing(question, weights, QUESTION_ALONE)
        both = 1 - _most_missing(question, weights, LEAST_OVERLAP) - _most_missing(answer, weights, LEAST_OVERLAP) if answer else 1
        least[i] = min(alone, max(both, min(weights.values()))) - 1e-9
        frequent = own[np.argsort(-df[term[own]], kind="stable")]
        gained = np.cumsum(weight[frequent] * common[term[frequent]])
        common[term[frequent[gained > least[i] / 2]]] = False
    needed = least - np.bincount(item, weight * common[term], minlength=len(items))
    common = np.append(common, False)
    # items that need alike share a block, so that its bounds are tight
    order = np.argsort(needed, kind="stable")
    block = np.empty(len(items), np.int64)
    block[order] = np.arange(len(items)) // BLOCK_ITEMS
    maxima = np.zeros(((len(items) - 1) // BLOCK_ITEMS + 1, len(terms) + 1))
    np.maximum.at(maxima, (block[item], term), weight)
    bounds = needed[order][::BLOCK_ITEMS]
    starts = np.concatenate([[0], np.cumsum(df)])
    ids = [item_id for item_id, _ in items]
    longest = max(map(len, held), default=0)
    return Index(
        ids, pa.array(terms, pa.string()), starts, item, weight, maxima, common, least, needed, bounds,
        by_item, opens, asked, lacking, term, questions, answers, longest,
    )


def _candidates(index: Index, term: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """``(passage, item, score)`` wherever the passage of ``term`` from ``start`` to ``end`` has the least score.

    Looks at the rare terms first, and at all terms of the items that these leave.
    """
    rare = np.flatnonzero(~index.common[term] & (term < len(index.terms)))
    low, high = np.searchsorted(rare, start), np.searchsorted(rare, end)
    hopeful = np.zeros(len(start), bool)
    for maxima, bound in zip(index.maxima, index.bounds, strict=True):
        sums = np.concatenate([[0], np.cumsum(maxima[term[rare]])])
        hopeful |= sums[high] - sums[low] >= bound - 1e-6
    step = max(1, SCORED_TOGETHER // len(index.ids))
    chosen = np.flatnonzero(hopeful)
    for passages in (chosen[at : at + step] for at in range(0, len(chosen), step)):
        sizes = end[passages] - start[passages]
        at = np.repeat(start[passages] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        row, known = np.repeat(np.arange(len(passages)), sizes), term[at] < len(index.terms)
        held = np.unique(row[known] * len(index.terms) + term[at[known]])
        passage, own = np.divmod(held, len(index.terms))
        passage, own = passage[~index.common[own]], own[~index.common[own]]
        sizes = index.starts[own + 1] - index.starts[own]
        at = np.repeat(index.starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(passage, sizes) * len(index.ids) + index.items[at]
        scores = np.bincount(cells, index.weights[at], minlength=len(passages) * len(index.ids)).reshape(len(passages), -1)
        pairs = np.argwhere(scores >= index.needed - 1e-6)
        for row, item in (part.T for part in np.array_split(pairs, len(pairs) * index.passage // SCORED_TOGETHER + 1) if len(part)):
            sizes = index.opens[item + 1] - index.opens[item]
            at = index.by_item[np.repeat(index.opens[item] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            pair, key = np.repeat(np.arange(len(item)), sizes), np.repeat(row, sizes) * len(index.terms) + index.posted[at]
            found = held[np.minimum(np.searchsorted(held, key), len(held) - 1)] == key
            score = np.bincount(pair, index.weights[at] * found, minlength=len(item))
            lacking = np.bincount(pair, index.asked[at] & ~found, minlength=len(item))
            good = (score >= index.least[item] - 1e-6) & (lacking <= index.lacking[item])
            yield from zip(passages[row[good]].tolist(), item[good].tolist(), score[good].tolist(), strict=True)


def _overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's word runs that the passage holds; nothing of an absent part."""
    size = min(RUN, len(part))
    runs = _runs(part, size)
    return len(runs & _runs(passage, size)) / len(runs) if part else 0.0


def _passages(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, start, end)`` of passages twice the longest item long that overlap by half."""
    lengths = np.diff(bounds)
    n = np.where(lengths > 0, np.maximum(1, -(-lengths // size) - 1), 0)
    owner = np.repeat(np.arange(len(n)), n)
    start = bounds[owner] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * size
    return owner, start, np.minimum(start + 2 * size, bounds[owner + 1])


def search(texts: pa.Array, index: Index) -> Iterator[tuple[int, int, float, float, float]]:
    """``(text, item, score, question, answer)`` for every verified leak, the best passage of each."""
    bounds, codes, vocabulary = split_words(texts)
    words = bare_words(vocabulary)
    none = len(index.terms)
    term = pc.fill_null(pc.index_in(words, index.terms), none).to_numpy(zero_copy_only=False)[codes]
    owner, start, end = _passages(bounds, index.passage)
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage, item, score in _candidates(index, term, start, end):
        text = [w for w in words.take(pa.array(codes[start[passage] : end[passage]])).to_pylist() if w]
        question, answer = _overlap(index.questions[item], text), _overlap(index.answers[item], text)
        short = len(index.questions[item]) < RUN and len(text) > len(index.questions[item])
        if question >= QUESTION_ALONE and not short or min(question, answer) >= LEAST_OVERLAP:
            key = int(owner[passage]), item
            best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
    for (text, item), found in best.items():
        yield text, item, *found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks``: the items of ``benchmark`` (``item_id, text``) that each whole ``text`` holds.

    ``leaks`` is an array of ``item_id, score, question, answer``, the BM25 score
    and overlaps from 0 to 1. Other columns of ``docs`` are kept. A null or empty
    text holds nothing, and items without words are ignored. An item of one or two
    words is held only by a text that says nothing else. Large benchmarks
    are searched in several indexes of bounded size, one after another.
    """
    docs = docs.drop("leaks").withColumn("text", F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(r"text rlike '[\\p{L}\\p{N}]'").distinct()
    parts = items.count() // INDEX_ITEMS + 1
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())]))
    names = docs.columns
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in docs.dtypes)
    schema += ", leaks array<struct<item_id:long,score:double,question:double,answer:double>>"
    docs = docs.withColumn("leaks", F.expr("cast(array() as array<struct<item_id:long,score:double,question:double,answer:double>>)"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("text", "item_id").collect()
        if not rows:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(build_index([tuple(row) for row in rows]))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in (part for whole in batches for part in slices(whole, "text")):
                leaks = batch["leaks"].to_pylist()
                for text, item, score, question, answer in search(batch["text"], index):
                    leaks[text].append({"item_id": index.ids[item], "score": score, "question": question, "answer": answer})
                yield pa.record_batch([*(batch[name] for name in names), pa.array(leaks, kind)], [*names, "leaks"])

        docs = docs.mapInArrow(find, schema)
    return docs
