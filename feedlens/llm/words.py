"""Word codes for whole batches of texts, computed with Arrow and numpy.

A word is a maximal run of characters other than the six ASCII white-space
characters. Splitting, dictionary encoding and hashing run over a batch at a
time, so per-word Python work is limited to the distinct words of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; bounds the memory of a task whatever the batch holds.
SLICE_BYTES = 3 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``limit`` bytes."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of every text: ``(bounds, codes, vocabulary)``.

    Text ``i`` has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    A null text has none. ``lower`` folds the letters A-Z only.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    bounds = kept[offsets - offsets[0]]
    coded = words.filter(full).dictionary_encode()
    return bounds, coded.indices.to_numpy(), coded.dictionary


def bare_words(vocabulary: pa.Array) -> pa.Array:
    """Words in lower case without the marks around them."""
    return pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    with np.errstate(over="ignore"):
        return mix(left * _MIX + mix(right))
