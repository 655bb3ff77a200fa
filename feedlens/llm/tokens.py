"""Byte-pair token ids for whole batches of texts.

Most of a text's tokens never cross a single space between two words, so a
batch is cut at such spaces and each distinct word is encoded once. Texts where
white space meets a space are encoded whole, because there the split of the
white space depends on what follows.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How the vocabulary's training split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256

#: White space that meets a space, or ends the text with one.
_WIDE_SPACE = r"[\s\x0b\x{85}\p{Z}] | [\s\x0b\x{85}\p{Z}]| \z"


@functools.lru_cache(maxsize=4)
def load_encoding(folder: str | None = None) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID}
    )


@functools.lru_cache(maxsize=4)
def _opens_with_space(encoding: tiktoken.Encoding) -> np.ndarray:
    """For every id, whether its bytes begin with a space."""
    return np.array([encoding.decode_single_token_bytes(i).startswith(b" ") for i in range(encoding.n_vocab)])


def encode_texts(texts: pa.Array, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """``(bounds, ids)``: text ``i`` has the ids ``ids[bounds[i]:bounds[i + 1]]``; null is empty.

    The text of a special token counts as that token.
    """
    encode = functools.partial(encoding.encode_to_numpy, allowed_special="all")
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, _WIDE_SPACE)
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = parts.offsets.to_numpy()
    offsets = offsets - offsets[0]
    opening = np.zeros(offsets[-1], bool)
    opening[offsets[:-1]] = True

    # one call encodes all distinct words; each starts at the only id that opens with a space
    coded = parts.flatten().filter(pa.array(~opening)).dictionary_encode()
    words = pc.binary_join(pa.array([coded.dictionary], pa.list_(pa.string())), " ")[0].as_py()
    flat = encode(" " + words) if len(coded.dictionary) else np.zeros(0, np.uint32)
    starts = np.flatnonzero(_opens_with_space(encoding)[flat])
    # the first word of a text has no space before it; a text encoded whole takes its place
    heads = pc.if_else(whole, texts, pc.list_element(parts, 0)).to_pylist()
    first = [encode(head) for head in heads]
    lengths = np.concatenate([np.diff(starts, append=len(flat)), np.fromiter(map(len, first), np.int64, len(first))])
    flat = np.concatenate([flat, *first])
    starts = np.cumsum(lengths) - lengths

    codes = np.empty(len(opening), np.int64)
    codes[~opening] = coded.indices.to_numpy()
    codes[opening] = len(coded.dictionary) + np.arange(len(first))
    taken = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(taken)])
    ids = flat[np.repeat(starts[codes] - ends[:-1], taken) + np.arange(ends[-1])]
    return ends[offsets], ids
