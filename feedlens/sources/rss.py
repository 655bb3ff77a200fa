"""Decode and parse fetched RSS payloads, one Arrow batch at a time.

This is the only Python step of the feed pipeline.  Spark cannot decode every
charset a feed may declare (windows-1251 among them) and its XML reader neither
keeps element names as written nor tells a missing channel from a malformed
document, so each body is decoded with Python codecs and read with the standard
library's expat parser inside ``mapInArrow``.  The pass is a narrow map with at
most one output row per input row, holding the channel, its other elements and
its items as nested arrays that Spark flattens afterwards.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.entities import name2codepoint
from xml.parsers import expat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

MALFORMED = "malformed"
NO_CHANNEL = "no_channel"

_BOM = b"\xef\xbb\xbf"

# Bytes of bodies that a task parses before it hands the documents on.
BYTES_HELD = 1 << 20

# Text fields of a channel read from its direct children, by element name.
CHANNEL_FIELDS = ("title", "link", "description", "language", "pubDate")
# Text fields of an item read from its direct children, by element name.
ITEM_FIELDS = ("title", "link", "description", "guid")

_ENCLOSURE = pa.struct([("url", pa.string()), ("type", pa.string()), ("length", pa.string())])
_ITEM = pa.struct(
    [
        ("title", pa.string()),
        ("link", pa.string()),
        ("description", pa.string()),
        ("guid", pa.string()),
        ("categories", pa.list_(pa.string())),
        ("pub_date", pa.string()),
        ("enclosures", pa.list_(_ENCLOSURE)),
    ]
)
_CHANNEL = pa.struct(
    [
        ("title", pa.string()),
        ("link", pa.string()),
        ("description", pa.string()),
        ("language", pa.string()),
        ("image_url", pa.string()),
        ("pub_date", pa.string()),
    ]
)
_ELEMENT = pa.struct([("element", pa.string()), ("value", pa.string())])

# Spark schema of the parsed rows appended to the pass-through key columns.
PARSED_DDL = (
    "xml string, decode_error string, corrupt_reason string, "
    "channel struct<title:string,link:string,description:string,language:string,image_url:string,pub_date:string>, "
    "elements array<struct<element:string,value:string>>, "
    "items array<struct<title:string,link:string,description:string,guid:string,categories:array<string>,"
    "pub_date:string,enclosures:array<struct<url:string,type:string,length:string>>>>"
)


def decode_body(body: bytes, charset: str) -> tuple[str | None, str | None]:
    """Decode ``body`` in ``charset``; returns ``(text, error)``.

    A leading byte-order mark is removed and undecodable bytes become U+FFFD.
    An unknown charset, or a name of something else than a charset, gives
    ``(None, "unknown charset: ...")``.
    """
    if body.startswith(_BOM):
        body = body[len(_BOM):]
    try:
        # unlike the codec itself, this refuses codecs that do not give text
        text = body.decode(charset, "replace")
    except (LookupError, ValueError):
        return None, f"unknown charset: {charset}"
    # some charsets can spell halves of surrogate pairs, which are not text
    text = text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return text.removeprefix("\ufeff"), None


class _Node:
    __slots__ = ("name", "attrs", "content")

    def __init__(self, name: str, attrs: dict):
        self.name = name
        self.attrs = attrs
        self.content: list = []

    def children(self) -> Iterator[_Node]:
        return (c for c in self.content if isinstance(c, _Node))

    def text(self) -> str:
        """Text content: own and descendants' character data in document order."""
        out: list[str] = []
        stack: list = [iter(self.content)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, _Node):
                    stack.append(iter(c.content))
                    break
                out.append(c)
            else:
                stack.pop()
        return "".join(out)


def _read(text: str) -> tuple[_Node | None, list[_Node], expat.ExpatError | None]:
    """``(root, still_open, error)``: a light element tree of ``text`` up to the first error, and what is not closed there.

    Namespace processing is off, so element names keep their prefix as written.
    """
    parser = expat.ParserCreate(encoding="utf-8")
    parser.buffer_text = True
    root: list[_Node] = []
    stack: list[_Node] = []

    def start(name, attrs):
        node = _Node(name, attrs)
        if stack:
            stack[-1].content.append(node)
        else:
            root.append(node)
        stack.append(node)

    def end(_name):
        stack.pop()

    def chars(data):
        if stack:
            stack[-1].content.append(data)

    def other(data):
        # an entity that only an external DTD could declare is passed on here as written
        if stack and data.startswith("&"):
            raise expat.ExpatError(f"undeclared entity: {data}")

    parser.DefaultHandlerExpand = other
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(text.encode("utf-8"), True)
    except expat.ExpatError as error:
        return (root[0] if root else None), stack, error
    return root[0], stack, None


# What is read as it stands (comments, CDATA, processing instructions), or a named character.
_NAMED_CHARACTER = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<\?.*?(?:\?>|\Z)|&([A-Za-z][A-Za-z0-9]*);", re.S)
_XML_NAMES = frozenset(("amp", "lt", "gt", "quot", "apos"))


def _declared_names(text: str) -> set[str]:
    """Names of the entities that a document declares itself."""
    names: set[str] = set()
    if "<!ENTITY" in text:
        parser = expat.ParserCreate(encoding="utf-8")
        parser.EntityDeclHandler = lambda name, is_parameter, *_: is_parameter or names.add(name)
        try:
            parser.Parse(text.encode("utf-8"), True)
        except expat.ExpatError:
            pass  # declarations come before the elements, whatever is wrong with those
    return names


def name_characters(text: str) -> str:
    """Replace HTML names such as ``&nbsp;`` by their characters, unless XML or the document defines them."""
    own = _XML_NAMES | _declared_names(text)

    def character(found: re.Match) -> str:
        name = found[1]
        return found[0] if name is None or name in own or name not in name2codepoint else chr(name2codepoint[name])

    return _NAMED_CHARACTER.sub(character, text)


def _item(node: _Node) -> dict:
    fields = {f: "" for f in ITEM_FIELDS}
    categories: list[str] = []
    pub_date: str | None = None
    enclosures: list[dict] = []
    for child in node.children():
        name = child.name
        if name in fields:
            fields[name] += child.text()
        elif name == "category":
            categories.append(child.text())
        elif name == "pubDate":
            pub_date = (pub_date or "") + child.text()
        elif name == "enclosure":
            a = child.attrs
            enclosures.append({"url": a.get("url"), "type": a.get("type"), "length": a.get("length")})
    return {**fields, "categories": categories, "pub_date": pub_date, "enclosures": enclosures}


_NOTHING = {"corrupt_reason": MALFORMED, "channel": None, "elements": None, "items": None}


def _channel_of(root: _Node | None) -> _Node | None:
    return next((c for c in root.children() if c.name == "channel"), None) if root and root.name == "rss" else None


def recover_items(text: str) -> dict:
    """Items of a malformed document that are complete before its first fault, once named characters are replaced.

    In the form of `parse_document`; ``corrupt_reason`` is NULL if nothing else was
    wrong. A document that is well-formed as it stands has nothing to recover.
    """
    if _read(text)[2] is None:
        return _NOTHING
    root, still_open, error = _read(name_characters(text))
    channel = _channel_of(root)
    complete = [_item(c) for c in channel.children() if c.name == "item" and c not in still_open] if channel else None
    return {**_NOTHING, "corrupt_reason": error and MALFORMED, "items": complete}


def parse_document(text: str) -> dict:
    """Channel fields, other channel elements and items of one RSS document.

    ``corrupt_reason`` is ``malformed`` for text that is not well-formed XML
    and ``no_channel`` for a document without an ``rss`` root holding a
    ``channel``; both give no channel and no items.
    """
    root, _, error = _read(text)
    if error:
        return _NOTHING
    channel = _channel_of(root)
    if channel is None:
        return {**_NOTHING, "corrupt_reason": NO_CHANNEL}
    fields = {f: "" for f in CHANNEL_FIELDS}
    image_url = ""
    elements: list[dict] = []
    items: list[dict] = []
    for child in channel.children():
        name = child.name
        if name == "item":
            items.append(_item(child))
            continue
        elements.append({"element": name, "value": child.text()})
        if name in fields:
            fields[name] += child.text()
        elif name == "image":
            image_url += "".join(u.text() for u in child.children() if u.name == "url")
    chan = {
        "title": fields["title"],
        "link": fields["link"],
        "description": fields["description"],
        "language": fields["language"],
        "image_url": image_url,
        "pub_date": fields["pubDate"],
    }
    return {"corrupt_reason": None, "channel": chan, "elements": elements, "items": items}


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose bodies have at most `BYTES_HELD` together, a larger one alone."""
    start = held = 0
    for at, size in enumerate(pc.binary_length(batch.column("body")).to_pylist()):
        held += size or 0
        if held > BYTES_HELD and at > start:
            yield batch.slice(start, at - start)
            start, held = at, size or 0
    yield batch.slice(start)


def _parse_batches(keys: list[str], keep_xml: bool, dedupe_key: str | None, recover: bool):
    read = recover_items if recover else parse_document

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        xml, errors, reasons, channels, elements, items = [], [], [], [], [], []
        for body, charset in zip(batch.column("body"), batch.column("charset")):
            text, error = decode_body(body.as_py(), charset.as_py())
            doc = _NOTHING if text is None else read(text)
            xml.append(text if keep_xml else None)
            errors.append(error)
            reasons.append(doc["corrupt_reason"])
            channels.append(doc["channel"])
            elements.append(doc["elements"])
            items.append(doc["items"])
        cols = [batch.column(k) for k in keys] + [
            pa.array(xml, pa.string()),
            pa.array(errors, pa.string()),
            pa.array(reasons, pa.string()),
            pa.array(channels, _CHANNEL),
            pa.array(elements, pa.list_(_ELEMENT)),
            pa.array(items, pa.list_(_ITEM)),
        ]
        names = keys + ["xml", "decode_error", "corrupt_reason", "channel", "elements", "items"]
        return pa.RecordBatch.from_arrays(cols, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            if dedupe_key is not None:
                ids = batch.column(dedupe_key).to_pylist()
                keep = []
                for i, k in enumerate(ids):
                    if k not in seen:
                        seen.add(k)
                        keep.append(i)
                if len(keep) < len(ids):
                    batch = batch.take(pa.array(keep, pa.int64()))
            yield from map(parse, _slices(batch))

    return run


def parse_payloads(
    df: DataFrame, keys: list[str], keep_xml: bool = False, dedupe_key: str | None = None, recover: bool = False
) -> DataFrame:
    """Decode ``body`` in ``charset`` and parse it, keeping the ``keys`` columns.

    ``keys`` must be columns of integral or string type; timestamps should be
    carried as ``unix_micros`` and restored after the pass.  ``xml`` holds the
    decoded text only when ``keep_xml`` is set, so that the common path does
    not carry every document twice.  With ``dedupe_key``, a row whose key was
    already seen in the same partition is dropped; hash-partition the input on
    that key first so that identical copies share a partition.
    """
    # ship this module's code with the task, so executors need no installed copy
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    ddl = ", ".join(f"{k} {fields[k]}" for k in keys) + ", " + PARSED_DDL
    inp = df.select(*keys, "body", *([] if "charset" in keys else ["charset"]))
    return inp.mapInArrow(_parse_batches(list(keys), keep_xml, dedupe_key, recover), ddl)
