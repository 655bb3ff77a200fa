"""Secrets in source code, configuration and prose.

Fixed patterns find keys of known shapes. Beyond them, every text is read as
assignments of names to literals: constants are carried along, also through
concatenation, and a literal is scored by how sensitive the name is that it
ends up under and by how random it looks. A constant keeps references to its
parts, never its joined text, so time and memory follow the length of the text.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import slices


class Span(NamedTuple):
    """Characters ``start`` to ``end``, end exclusive."""

    kind: str
    start: int
    end: int


#: In the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, LITERAL = KINDS = "assign", "access", "hex", "literal"

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_QUOTED = r'''"""(?:[^"\\]|\\.|"(?!""))*+"""|"(?:[^"\\\n]|\\.)*+"|\'(?:[^'\\\n]|\\.)*+\'|`[^`\n]*+`'''
_TERM = rf"""(?:{_QUOTED}|[\w$+/=.@!%^&*~-]++)"""
#: What stands between a name and the equals sign before a quoted value: ``: str``, ``: &'static str``, ``: Optional[str]``.
_TYPE = r"""(?::[ \t]*+&?(?:'\w++[ \t]++)?[A-Za-z_][\w.]*+(?:[\[<][^\n=\[<>\]]*+[\]>])?\??[ \t]*+(?==[ \t]*+["'`]))?"""
_NAMED = re.compile(
    r"""(?<![\w$.:>-])([A-Za-z_$][\w$]*+(?:(?:\.|->|::|-)[A-Za-z_$][\w$]*+)*+)["'`]?\]?[ \t]*+"""
    rf"""{_TYPE}(?::=|=>|=(?!=)|:(?!:))[ \t]*+({_TERM}(?:[ \t]*+\+[ \t]*+{_TERM})*+)"""
)
#: A name and its value as two attributes of one element.
_ATTRIBUTES = re.compile(r"""(?i)\b(?:key|name|id)=(["'])([\w.:-]++)\1\s++(?:value|content)=(["'])([^"'<>\n]*+)\3""")
_TERMS = re.compile(_TERM)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.9, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "bearer": 0.9, "private": 0.7, "auth": 0.7, "key": 0.7,
    "signature": 0.6, "signing": 0.7, "salt": 0.7, "cookie": 0.6, "session": 0.5, "access": 0.5,
}
#: Parts that say the value only describes a secret.
HARMLESS = {"name", "path", "file", "url", "uri", "id", "type", "length", "size", "count", "field", "public", "hint", "label"}
_PLACEHOLDER = re.compile(r"(?i)example|change.?me|placeholder|redacted|your[_-]|dummy|x{4}|\*{3}|^[$<{%]")
THRESHOLD = 0.5


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns: leftmost and without overlap within a kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        spans += [Span(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span(ACCESS, *m.span()) for m in _ACCESS.finditer(text)]
    return spans + [Span(HEX, *m.span()) for m in _HEX.finditer(text)]


def name_score(name: str) -> float:
    """From 0 to 1, how sensitive the values of this name are."""
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    return 0.0 if HARMLESS & set(parts[-1:]) else max((SENSITIVE.get(part, 0.0) for part in parts), default=0.0)


class Value:
    """What a name stands for: literals in the text and values of other names, and how random it all looks."""

    def __init__(self, parts: list[Span | Value]):
        self.parts = parts
        self.length, self.shares, self.plain = -1.0, {}, False

    def measure(self, text: str) -> None:
        """Find length, share of each character and whether it only stands in for a secret; of every part once."""
        waiting = [self]
        while waiting:
            value = waiting[-1]
            unknown = [part for part in value.parts if isinstance(part, Value) and part.length < 0]
            if unknown and value.length < 0:
                waiting += unknown
                continue
            waiting.pop()
            if value.length < 0:
                value._join(text)

    def _join(self, text: str) -> None:
        counts: Counter[str] = Counter()
        for part in self.parts:
            if isinstance(part, Value):
                counts.update({c: share * part.length for c, share in part.shares.items()})
                self.plain |= part.plain
            else:
                literal = text[part.start : part.end]
                counts.update(literal)
                self.plain |= bool(_PLACEHOLDER.search(literal))
        length = sum(counts.values())
        self.shares = {c: n / length for c, n in counts.items() if n}
        self.length = min(length, 1e9)

    def score(self) -> float:
        """From 0 to 1, how much the value looks chosen at random."""
        if self.length < 8 or self.plain or len(self.shares) == 1 or any(c.isspace() for c in self.shares):
            return 0.0
        entropy = -sum(share * math.log2(share) for share in self.shares.values())
        kinds = sum(any(test(c) for c in self.shares) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
        return min(1.0, entropy / 4) * (1.0 if kinds > 1 and any(c.isdigit() for c in self.shares) else 0.5)


def _assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Names and their values, in the order of the text."""
    constants: dict[str, Value] = {}
    for match in _NAMED.finditer(text):
        parts: list[Span | Value] = []
        for term in _TERMS.finditer(text, *match.span(2)):
            if term[0][0] in "\"'`":
                quotes = 3 if len(term[0]) > 5 and term[0].startswith('"""') else 1
                parts.append(Span(LITERAL, term.start() + quotes, term.end() - quotes))
            elif term[0].strip("+"):
                parts.append(constants.get(term[0]) or Span(LITERAL, *term.span()))
        constants[match[1]] = Value(parts)
        yield match[1], constants[match[1]]
    for match in _ATTRIBUTES.finditer(text):
        yield match[2], Value([Span(LITERAL, *match.span(4))])


def assigned_spans(text: str) -> list[Span]:
    """Literals that end up under a sensitive name, wherever in the text they stand."""
    if "=" not in text and ":" not in text:
        return []
    found: dict[Span, None] = {}
    told: set[int] = set()
    values = []  # kept alive, so that no two share an id
    for name, value in _assignments(text):
        values.append(value)
        if not (sensitive := name_score(name)):
            continue
        value.measure(text)
        reached = [value] if sensitive * value.score() >= THRESHOLD else []
        while reached:
            value = reached.pop()
            if id(value) not in told:
                told.add(id(value))
                found.update((part, None) for part in value.parts if isinstance(part, Span))
                reached += (part for part in value.parts if isinstance(part, Value))
    return list(found)


def secret_spans(text: str) -> list[Span]:
    """All secrets of a text by start, then kind. A literal that a fixed pattern touches is not repeated."""
    order = lambda s: (s.start, KINDS.index(s.kind), s.end)
    base = sorted(base_spans(text), key=order)
    starts, ends = [s.start for s in base], [0, *itertools.accumulate((s.end for s in base), max)]
    added = [s for s in assigned_spans(text) if s.end > s.start >= ends[bisect.bisect_left(starts, s.end)]]
    return sorted(base + added, key=order)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` in code points, for every whole ``text``.

    A null text has none. All columns of ``docs`` are kept but one named ``secrets``.
    """
    docs = docs.drop("secrets").withColumn("text", F.col("text").cast("string"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            spans = [[s._asdict() for s in secret_spans(text.as_py() or "")] for text in batch["text"]]
            yield pa.record_batch([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "secrets"])

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in docs.dtypes)
    return docs.mapInArrow(find, f"{schema}, secrets array<struct<kind:string,start:long,end:long>>")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with ``mark`` in place of every secret; spans that overlap become one mark."""
    kept, at = [], 0
    for span in secret_spans(text):
        if span.start >= at:
            kept += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join([*kept, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets in ``text`` replaced by a mark; ``n_chars``, if there, follows the text."""
    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [None if text is None else redact(text) for text in batch["text"].to_pylist()]
            at = names.index("text")
            yield pa.record_batch([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 :]], names)

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in names:
        changed = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
        cleaned = cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cleaned
