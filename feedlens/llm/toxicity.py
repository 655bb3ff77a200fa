"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and stems with changing
endings, that toxic documents hold significantly more often than others, be it in
all uses or in those outside quotations. Its trie is
intersected with Levenshtein automata of one edit, and the result is made
deterministic, so that one table decides for all distinct words of a batch at
once which are terms, which are misspelled terms and which are neither.

A term counts in full where it abuses and little where its surroundings show a
quotation. A logistic model turns the sum into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import bare_words, hash_words, join_hashes, mix, slices, split_words
from feedlens.session import write_once

#: Labelled documents of each kind that the lexicon and the model are learned from, at most.
TOXIC_ROWS, CLEAN_ROWS = 4_000, 8_000

#: Least hashes of a text's words that near copies among the labelled documents have in common.
SKETCH_VALUES = 4

#: Lengths of word beginnings that may become terms.
STEMS = range(4, 13)

#: A term is more than this many times as frequent in toxic as in clean documents, by so many standard deviations.
LEAST_RATIO, LEAST_DEVIATIONS = 5, 3

#: Words on either side of a term in which quotation marks show a quotation, and what a quoted term counts.
QUOTE_WINDOW, QUOTED_WEIGHT = 12, 0.2

EXACT, MISSPELLED = 1, 2
_END = "\n"  # ends a whole word in the lexicon; no word holds it
_COUNTS = ["toxic", "clean", "plain_toxic", "plain_clean"]
_QUOTES = "\"“”„«»‟"


class Matcher(NamedTuple):
    """A deterministic automaton over letters, for words of any length."""

    alphabet: np.ndarray
    steps: np.ndarray
    kinds: np.ndarray
    longest: int

    def match(self, words: list[str] | np.ndarray) -> np.ndarray:
        """0, `EXACT` or `MISSPELLED` for each word."""
        kinds = np.zeros(len(words), np.int8)
        if not len(words) or len(self.steps) == 1:
            return kinds
        letters = np.asarray(words, dtype=f"U{self.longest}").view(np.uint32).reshape(len(words), -1)
        live, state = np.arange(len(words)), np.ones(len(words), np.int64)
        for column in range(self.longest):
            letter = letters[live, column]
            ended = letter == 0
            kinds[live[ended]] = self.kinds[state[ended]]
            at = np.minimum(np.searchsorted(self.alphabet, letter), len(self.alphabet) - 1)
            state = self.steps[state, np.where(self.alphabet[at] == letter, at, len(self.alphabet))]
            on = ~ended & (state > 0)
            live, state = live[on], state[on]
        kinds[live] = self.kinds[state]
        return kinds


def build_matcher(lexicon: list[str]) -> Matcher:
    """Intersect the lexicon's trie with automata of one edit after the first letter.

    An entry that ends with a line feed is a whole word, any other a stem that
    may go on. Words under 5 and stems under 7 letters must match exactly.
    """
    trie: list[dict[str, int]] = [{}]
    ends: dict[int, tuple[bool, int]] = {}
    for entry in lexicon:
        node, term = 0, entry.rstrip(_END)
        for letter in term:
            if letter not in trie[node]:
                trie[node][letter] = len(trie)
                trie.append({})
            node = trie[node][letter]
        stem = entry == term
        if node not in ends or stem:
            ends[node] = (stem, int(len(term) >= (7 if stem else 5)))
    alphabet = sorted({letter for node in trie for letter in node})

    def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Also leave out a letter of the term, once, after its first."""
        skipped = {(child, 1) for node, edits in places if node and not edits for child in trie[node].values()}
        return frozenset(p for p in places | skipped if not (p[1] and (p[0], 0) in places))

    def kind_of(places: frozenset[tuple[int, int]], stems_only: bool = False) -> int:
        found = [edits for node, edits in places if node in ends and edits <= ends[node][1] and (ends[node][0] or not stems_only)]
        return (MISSPELLED if min(found) else EXACT) if found else 0

    start = frozenset({(0, 0)})
    states, todo = {frozenset(): 0, start: 1}, [start]
    steps, kinds = {0: [0] * (len(alphabet) + 1)}, {0: 0, 1: 0}
    while todo:
        places = todo.pop()
        row = []
        for letter in [*alphabet, None]:
            after = {(trie[node][letter], edits) for node, edits in places if letter in trie[node]}
            after |= {(child, 1) for node, edits in places if node and not edits for child in trie[node].values()}
            after |= {(node, 1) for node, edits in places if node and not edits}
            following = closed(after)
            if kind := kind_of(following, stems_only=True):
                following = frozenset({(-kind, 0)})  # a stem is complete, whatever follows
            if following not in states:
                states[following] = len(states)
                kinds[states[following]] = kind or kind_of(following)
                if kind:
                    steps[states[following]] = [states[following]] * (len(alphabet) + 1)
                else:
                    todo.append(following)
            row.append(states[following])
        steps[states[places]] = row
    table = np.array([steps[i] for i in range(len(states))], np.int64)
    letters = np.array([ord(x) for x in alphabet] or [0], np.uint32)
    if not alphabet:
        return Matcher(letters, np.zeros((1, 2), np.int64), np.zeros(1, np.int8), 1)
    longest = max(len(entry.rstrip(_END)) for entry in lexicon) + 2
    return Matcher(letters, table, np.array([kinds[i] for i in range(len(states))], np.int8), longest)


def _in_quotes(places: np.ndarray, owner: np.ndarray, bounds: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Whether words have quotation marks on both sides within `QUOTE_WINDOW`; ``marked`` counts those of every word."""
    quotes = np.concatenate([[0], np.cumsum(marked)])
    low = np.maximum(places - QUOTE_WINDOW, bounds[owner])
    high = np.minimum(places + QUOTE_WINDOW + 1, bounds[owner + 1])
    return (quotes[places + 1] > quotes[low]) & (quotes[high] > quotes[places]) & (quotes[high] - quotes[low] > 1)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents of a batch that hold each word and word beginning, at all and outside quotations."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        bounds, codes, vocabulary = split_words(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        words = bare_words(vocabulary)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        marked = pc.count_substring_regex(vocabulary, f"[{_QUOTES}]").to_numpy(zero_copy_only=False)
        plain = ~_in_quotes(np.arange(len(codes)), owner, bounds, marked[codes])
        for length in [None, *STEMS]:
            parts = pc.binary_join_element_wise(words, _END, "") if length is None else pc.utf8_slice_codeunits(words, 0, length)
            coded = parts.dictionary_encode()
            fits = sizes[codes] >= (length or STEMS[0])
            n = []
            for chosen in (fits, fits & plain):
                held = np.unique(coded.indices.to_numpy()[codes[chosen]].astype(np.int64) * batch.num_rows + owner[chosen])
                term, row = held // batch.num_rows, held % batch.num_rows
                n += [np.bincount(term[own], minlength=len(coded.dictionary)) for own in (toxic[row], ~toxic[row])]
            some = pa.array(n[0] + n[1] > 0)
            columns = [coded.dictionary, *map(pa.array, n)]
            yield pa.record_batch([c.filter(some) for c in columns], ["term", *_COUNTS])


def choose_terms(toxic: dict[str, int]) -> list[str]:
    """The lexicon from the beginnings and words that mark toxic documents, with their counts.

    Starts from each shortest beginning and goes on while one continuation
    stands for most of its documents; the others then are terms of their own.
    What ends there is a word, else a stem.
    """
    chosen, todo = [], [sorted(toxic)]
    while todo:
        terms = todo.pop()
        while terms:
            term = terms[0]
            end = next((i for i, other in enumerate(terms) if not other.startswith(term)), len(terms))
            longer, terms = terms[1:end], terms[end:]
            if any(len(other) == len(term) + 1 and toxic[other] >= 0.8 * toxic[term] for other in longer):
                todo.append(longer)
            else:
                chosen.append(term)
    return sorted(chosen)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled documents, ``doc_id, text, toxic``, of near copies mostly one."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    rows = known.where("toxic").orderBy(*order).limit(TOXIC_ROWS).union(known.where("not toxic").orderBy(*order).limit(CLEAN_ROWS))
    chosen = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")  # at most TOXIC_ROWS + CLEAN_ROWS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            bounds, codes, vocabulary = split_words(batch["text"])
            hashes, filled = hash_words(vocabulary)[codes], np.flatnonzero(np.diff(bounds))
            sketch = np.zeros(batch.num_rows, np.uint64)
            for k in range(SKETCH_VALUES if len(filled) else 0):
                least = np.minimum.reduceat(mix(hashes ^ np.uint64(k)), bounds[filled])
                sketch[filled] = join_hashes(sketch[filled], least)
            yield pa.record_batch([*batch.columns, pa.array(sketch.view(np.int64))], [*batch.schema.names, "sketch"])

    sketched = chosen.mapInArrow(sketch, "doc_id long, text string, toxic boolean, sketch long")
    return write_once(sketched.dropDuplicates(["sketch", "toxic"]).drop("sketch"), "labelled")


def _exceeds(toxic: Column, clean: Column, expected: float) -> Column:
    """Whether toxic documents are significantly more than the expected share, by the likelihood ratio."""
    total = toxic + clean
    part = lambda n, share: F.when(n > 0, n * F.log(n / (total * share))).otherwise(0.0)
    ratio = 2 * (part(toxic, expected) + part(clean, 1 - expected))
    return (toxic > total * expected) & (ratio >= LEAST_DEVIATIONS**2)


def learn_lexicon(rows: DataFrame) -> list[str]:
    """Terms that mark the toxic documents among ``rows`` (``text, toxic``)."""
    n = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    toxic, clean = n.get(True, 0), n.get(False, 0)
    if not toxic or not clean:
        return []
    counts = rows.select("text", "toxic").mapInArrow(_count_stems, "term string, " + ", ".join(f"{name} long" for name in _COUNTS))
    counts = counts.groupBy("term").agg(*(F.sum(name).alias(name) for name in _COUNTS))
    expected = LEAST_RATIO * toxic / (LEAST_RATIO * toxic + clean)
    marks = _exceeds(F.col("toxic"), F.col("clean"), expected) | _exceeds(F.col("plain_toxic"), F.col("plain_clean"), expected)
    # bounded: the sample is, and a document can hold few terms that clean ones lack
    return choose_terms({row["term"]: row["toxic"] for row in counts.where(marks).collect()})


def find_terms(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Terms in every whole text: ``doc_id, n_terms, n_misspelled, n_quoted, abuse, doubtful``.

    ``abuse`` and ``doubtful`` are the weights of exact and misspelled terms,
    a quoted one counting `QUOTED_WEIGHT`. Columns with other names are kept.
    """
    added = {"n_terms": "int", "n_misspelled": "int", "n_quoted": "int", "abuse": "double", "doubtful": "double"}
    docs = docs.drop(*added)
    names = docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            bounds, codes, vocabulary = split_words(batch["text"])
            kinds = matcher.match(bare_words(vocabulary).to_numpy(zero_copy_only=False))
            marked = pc.count_substring_regex(vocabulary, f"[{_QUOTES}]").to_numpy(zero_copy_only=False)
            hits = np.flatnonzero(kinds[codes])
            owner = np.searchsorted(bounds, hits, side="right") - 1
            quoted = _in_quotes(hits, owner, bounds, marked[codes])
            weight = np.where(quoted, QUOTED_WEIGHT, 1.0)
            exact = kinds[codes[hits]] == EXACT
            total = lambda w: np.bincount(owner, w, minlength=batch.num_rows)
            columns = [total(exact | ~exact), total(~exact), total(quoted), total(weight * exact), total(weight * ~exact)]
            arrays = [pa.array(c.astype(np.int32 if i < 3 else np.float64)) for i, c in enumerate(columns)]
            yield pa.record_batch([*batch.columns, *arrays], [*names, *added])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*docs.dtypes, *added.items()])
    return docs.mapInArrow(find, schema)


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly damped; the last weight is the bias."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, damping = np.zeros(x.shape[1]), np.array([1e-2] * features.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - damping * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(damping), slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text``), learning from ``labels`` (``doc_id, toxic``).

    Adds ``score`` from 0 to 1 and what `find_terms` counts; columns of ``docs``
    with these names are replaced. An empty or null text has no terms. Without
    labels of both kinds nothing can be learned, and every score is 0.
    """
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    rows = training_rows(docs, labels)
    matcher = build_matcher(learn_lexicon(rows))
    found = find_terms(docs.drop("score"), matcher)
    seen = find_terms(rows, matcher).select("abuse", "doubtful", "toxic").toPandas()  # bounded, as the sample is
    if len(matcher.steps) == 1 or seen["toxic"].nunique() < 2:
        return found.withColumn("score", F.lit(0.0))
    # misspelled terms count by how toxic the documents are that have no others, and nearly in full until some are seen
    alone = seen.loc[(seen["doubtful"] > 0) & (seen["abuse"] == 0), "toxic"]
    trust = (alone.sum() + 2) / (len(alone) + 2.5)
    terms = seen["abuse"] + trust * seen["doubtful"]
    slope, bias = fit_weights(np.log1p(terms.to_numpy())[:, None], seen["toxic"].to_numpy(float)).tolist()
    logit = F.log1p(F.col("abuse") + float(trust) * F.col("doubtful")) * slope + bias
    return found.withColumn("score", 1 / (1 + F.exp(-logit)))
