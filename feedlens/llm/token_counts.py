"""Token counts that follow edits without encoding whole documents again.

A text is cut into leaves at single spaces between words, where no token can
cross. A tree over the leaves sums their characters and tokens. An edit descends
the tree to the leaves it touches; these, with neighbours where a cut is no
longer safe, are encoded again, and only the sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tokens import encode_texts, load_encoding
from feedlens.llm.words import slices

#: Least characters of a leaf but the last, and text encoded at once.
LEAF_CHARS, ENCODED_BYTES = 512, 6 << 20

#: An edit puts ``text`` in place of the characters from ``start`` to ``end``.
Edit = tuple[int, int, str]


def _safe(text: str, at: int) -> bool:
    """Whether no token crosses ``at``: a single space between two words starts there."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def cut_leaves(text: str) -> list[str]:
    """The text in pieces whose token counts add up to its own."""
    leaves, start = [], 0
    while (at := text.find(" ", start + LEAF_CHARS)) >= 0:
        while at >= 0 and not _safe(text, at):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        leaves.append(text[start:at])
        start = at
    return [*leaves, text[start:]]


class CountTree:
    """Sums of characters and tokens over a row of leaves; node 1 is the root."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(chars)] = np.column_stack([chars, tokens])
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if char >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Change a leaf and the sums above it."""
        node = leaf + self.size
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def _divides(left: str, right: str) -> bool:
    """Whether no token crosses from one leaf to the next."""
    return _safe(left[-1:] + right[:2], 1) if len(right) > 1 and right[0] == " " else False


def apply_edits(leaves: list[str], tree: CountTree, edits: list[Edit], count) -> int:
    """Edit the text that ``leaves`` make up and bring them and ``tree`` up to date; returns the characters encoded again.

    Edits refer to the text as given and must not overlap. ``count`` gives the
    tokens of a string. The leaves that edits touch are joined and encoded once, with their neighbours
    where a cut is no longer safe. A leaf that went into another is left empty.
    """
    regions: list[tuple[int, int, int, list[Edit]]] = []  # first and last leaf, where the first starts, edits
    for edit in sorted(edits):
        first, low = tree.find(max(0, edit[0] - 1))
        last, _ = tree.find(max(edit[0], edit[1]))
        if regions and first <= regions[-1][1]:
            first, until, low, own = regions.pop()
            own.append(edit)
            regions.append((first, max(last, until), low, own))
        else:
            regions.append((first, last, low, [edit]))
    touched = set()
    for first, last, low, own in regions:
        text, parts, at = "".join(leaves[first : last + 1]), [], 0
        for start, end, new in own:
            parts += [text[at : start - low], new]
            at = end - low
        leaves[first : last + 1] = ["".join([*parts, text[at:]]), *[""] * (last - first)]
        touched.update(range(first, last + 1))

    runs: list[tuple[int, list[str]]] = []  # leaves that stay together, by the place of the first
    for i, leaf in enumerate(leaves):
        if leaf and runs and (i in touched or runs[-1][0] in touched) and not _divides(runs[-1][1][-1], leaf):
            runs[-1][1].append(leaf)
            touched.update((i, runs[-1][0]))
            leaves[i] = ""
        elif leaf:
            runs.append((i, [leaf]))
    for i, parts in runs:
        if i in touched:
            leaves[i] = "".join(parts)
    for i in touched:
        tree.put(i, len(leaves[i]), count(leaves[i]) if leaves[i] else 0)
    return sum(len(leaves[i]) for i in touched)


_LEAVES = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))


def count_leaves(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``leaves``, the ``chars`` and ``tokens`` of the pieces of each whole ``text``, from which later edits are counted.

    A null text has one empty leaf.
    """
    docs = docs.drop("leaves").withColumn("text", F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_dir)
        for batch in (part for whole in batches for part in slices(whole, "text", ENCODED_BYTES)):
            leaves = [cut_leaves(text or "") for text in batch["text"].to_pylist()]
            flat = [leaf for own in leaves for leaf in own]
            tokens = np.diff(encode_texts(pa.array(flat, pa.string()), encoding)[0])
            values = pa.StructArray.from_arrays(
                [pa.array([len(leaf) for leaf in flat], pa.int32()), pa.array(tokens, pa.int32())], fields=list(_LEAVES.value_type)
            )
            ends = np.cumsum([0, *map(len, leaves)]).astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, values)], [*batch.schema.names, "leaves"])

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in docs.dtypes)
    return docs.mapInArrow(measure, f"{schema}, leaves array<struct<chars:int,tokens:int>>")


def edited_token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of texts before and after edits, without encoding what the edits leave alone.

    ``docs`` has ``doc_id, text``, the ``leaves`` that `count_leaves` or an earlier edit gave, and ``edits``,
    an array of ``start, end, text`` in code points that do not overlap. Returns per row ``doc_id,
    n_tokens, n_tokens_edited, n_chars_encoded``, the last being what the edits made necessary, and
    the new ``text`` and ``leaves``. A null text is empty, and null edits are none.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_dir)
        count = lambda text: len(encoding.encode(text, allowed_special="all"))
        names = ["doc_id", "n_tokens", "n_tokens_edited", "n_chars_encoded", "text", "leaves"]
        kinds = [*[pa.int64()] * 4, pa.string(), _LEAVES]
        for batch in (part for whole in batches for part in slices(whole, "text", ENCODED_BYTES)):
            rows = []
            for doc, text, edits, leaves in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "edits", "leaves")), strict=True):
                before, encoded = sum(leaf["tokens"] for leaf in leaves), 0
                after = before
                if edits:
                    ends = np.cumsum([leaf["chars"] for leaf in leaves]).tolist()
                    own = [(text or "")[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                    tree = CountTree(*(np.array([leaf[name] for leaf in leaves]) for name in ("chars", "tokens")))
                    encoded = apply_edits(own, tree, [(e["start"], e["end"], e["text"]) for e in edits], count)
                    after, text = tree.tokens, "".join(own)
                    sums = tree.sums[tree.size : tree.size + len(own)].tolist()
                    leaves = [{"chars": chars, "tokens": tokens} for chars, tokens in sums if chars] or [{"chars": 0, "tokens": 0}]
                rows.append((doc, before, after, encoded, text, leaves))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "edits", "leaves")
    counts = "doc_id long, n_tokens long, n_tokens_edited long, n_chars_encoded long"
    return rows.mapInArrow(measure, f"{counts}, text string, leaves array<struct<chars:int,tokens:int>>")


#: Mail addresses, web addresses, and numbers such as those of phones and cards.
_PERSONAL = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w|https?://[^\s<>\"]+|\+?\d(?:[ -]?\d){7,}")


def masking_edits(docs: DataFrame, mask: str = "[MASKED]") -> DataFrame:
    """Add ``edits`` that put ``mask`` in place of personal addresses and numbers in every whole ``text``."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
    docs = docs.drop("edits").withColumn("text", F.col("text").cast("string"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            spans = ((m.span() for m in _PERSONAL.finditer(text or "")) for text in batch["text"].to_pylist())
            edits = [[{"start": a, "end": b, "text": mask} for a, b in own] for own in spans]
            yield pa.record_batch([*batch.columns, pa.array(edits, kind)], [*batch.schema.names, "edits"])

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in docs.dtypes)
    return docs.mapInArrow(find, f"{schema}, edits array<struct<start:int,end:int,text:string>>")
