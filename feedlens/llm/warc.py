"""Web archives: writing pages as WARC records and reading them back.

Long records are written in segments. Reading groups the continuation records
by the identifier of the record they continue, puts them in order, verifies the
total length and removes the chunked framing of the HTTP body.

Archives are plain files of concatenated gzip members, one per record, which any
WARC reader can take. Spark's text writer puts them on whatever store the path
names: its line separator is the byte that ends every member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.lookup import bounded

#: Compressed bytes of an archive file, and a record's bytes before it is segmented.
FILE_BYTES, SEGMENT_BYTES = 8 << 20, 64 << 10
CHUNK_BYTES = 8 << 10

#: Payloads that occur more than once whose digests, 28 bytes each, are broadcast.
BROADCAST_DIGESTS = 500_000

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")

_RECORD = "record_id string, type string, refers_to string, digest string, origin string, number int, total long, block binary"
#: A member's last byte is the highest one of its length, which is 0 below 16 MiB.
_MEMBER_END = "\x00"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in {**headers, "Content-Length": len(block)}.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def response_records(record_id: str, url: str, payload: bytes, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """A response with a chunked body, in as many segments as its length needs."""
    chunks = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": url}
    headers |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if len(block) <= segment_bytes:
        yield _record(headers, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, at in enumerate(starts, 1):
        if number > 1:
            headers = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Segment-Origin-ID": f"<{record_id}>"}
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(starts) else {}
        yield _record(headers | {"WARC-Segment-Number": number} | last, block[at : at + segment_bytes])


def revisit_record(record_id: str, url: str, refers_to: str, payload: bytes) -> bytes:
    """A record that stands for a payload archived elsewhere."""
    headers = {
        "WARC-Type": "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": url, "WARC-Refers-To": f"<{refers_to}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    return _record(headers, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Archive ``pages`` (``page_id, url, html``) as WARC files in the new folder ``path``.

    Of equal payloads of at least ``least_bytes``, that with the largest
    ``page_id`` is stored and the others revisit it. A null html is an empty
    payload. Record identifiers are ``urn:page:<page_id>:<digest>``.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.col("url").cast("string"), r"[\r\n]", "").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("_sha1", F.sha1("payload"))
    equal = pages.where(F.octet_length("payload") >= least_bytes).groupBy("_sha1").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
    marked = pages.join(bounded(equal.where("n > 1").drop("n"), BROADCAST_DIGESTS), "_sha1", "left").drop("_sha1")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page, url, payload, response in zip(*(batch[c] for c in ("page_id", "url", "payload", "response_id")), strict=True):
                page, url, payload, response = page.as_py(), url.as_py() or "", payload.as_py(), response.as_py()
                digest = payload_digest(payload)
                name = f"urn:page:{page}:{digest}"
                if response is None or response == page:
                    held += response_records(name, url, payload, segment_bytes)
                else:
                    held.append(revisit_record(name, url, f"urn:page:{response}:{digest}", payload))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield pa.record_batch([pa.array([b"".join(held)[:-1]])], ["value"])
                    held, size = [], 0
        if held:
            yield pa.record_batch([pa.array([b"".join(held)[:-1]])], ["value"])

    files = marked.mapInArrow(archive, "value binary").select(F.col("value").cast("string"))
    files.write.option("lineSep", _MEMBER_END).option("maxRecordsPerFile", 1).text(path)


def _whole(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"[0-9]{1,18}", value) else None


def parse_archive(archive: bytes) -> Iterator[tuple]:
    """Records of one archive, with the columns of `read_records`.

    A record without a usable length, or the place where an archive breaks off, has the type ``broken``.
    """
    broken = None, "broken", None, None, None, None, None, b""
    with gzip.open(io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive) as stream:
        try:
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                headers: dict[str, str] = {}
                while (line := stream.readline().strip()) != b"":
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    headers[name.strip().lower()] = value.strip()
                length = _whole(headers.get("content-length"))
                block = stream.read(length or 0)
                if length is None or len(block) < length:
                    yield broken
                    continue
                bare = lambda name, headers=headers: headers[name].strip("<>") if name in headers else None
                number, total = _whole(headers.get("warc-segment-number")), _whole(headers.get("warc-segment-total-length"))
                origin = bare("warc-segment-origin-id") or (bare("warc-record-id") if number else None)
                digest = headers.get("warc-payload-digest", "")
                digest = digest[5:].upper() if digest.lower().startswith("sha1:") else None
                yield bare("warc-record-id"), headers.get("warc-type", "broken"), bare("warc-refers-to"), digest, origin, number, total, block
        except (EOFError, OSError, zlib.error):
            yield broken


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``, segments apart."""
    schema = pa.schema([
        ("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
        ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary()),
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for row in parse_archive(archive.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= FILE_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records again: ``record_id, type, refers_to, digest, block``, and ``complete``.

    A segmented record is complete if no segment is missing and they add up to
    the stated total. Records archived twice stay two rows.
    """
    columns = ["record_id", "type", "refers_to", "digest", "block"]
    whole = records.where("origin is null and type != 'broken'").select(*columns, F.lit(True).alias("complete"))
    segments = F.array_sort(F.collect_set(F.struct("number", F.col("block").cast("string").alias("block"))))
    first = lambda name: F.min(F.when(F.col("number") == 1, F.col(name)))
    grouped = records.where("origin is not null").groupBy(F.col("origin").alias("record_id")).agg(
        first("type").alias("type"), first("refers_to").alias("refers_to"), first("digest").alias("digest"),
        segments.alias("segments"), F.max("total").alias("total"), F.greatest(F.count_if(F.col("number") == 1), F.lit(1)).alias("copies"),
    )
    block = F.array_join("segments.block", "").cast("binary")
    unbroken = F.element_at("segments.number", -1) == F.size("segments")
    joined = grouped.withColumn("block", block).withColumn("complete", F.coalesce(unbroken & (F.octet_length("block") == F.col("total")), F.lit(False)))
    return whole.union(joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*columns, "complete"))


def http_payload(block: bytes) -> tuple[bytes, int | None]:
    """The body of an HTTP response without its chunked framing, and the length its header states."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    length = headers.get(b"content-length")
    if headers.get(b"transfer-encoding", b"").strip() != b"chunked":
        return body, _whole(length.strip().decode("latin-1")) if length else None
    parts, at = [], 0
    while head := _CHUNK_SIZE.match(body, at):
        size, at = int(head[1], 16), head.end()
        if not size:
            return b"".join(parts), None
        parts.append(body[at : at + size])
        at += size + 2
    return body, None  # many archives hold bodies whose framing was removed, but not its header


def archived_payloads(records: DataFrame) -> DataFrame:
    """``record_id, record_type, refers_to, payload_bytes, payload_digest, payload`` of whole records.

    A revisit has no payload of its own but states the length and digest. A
    response that is incomplete or differs from the digest it states has a null payload,
    length and digest; one that states none is taken as it is.
    """
    names = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                payload, stated = http_payload(row["block"]) if row["complete"] else (None, None)
                known = row["record_id"], row["type"], row["refers_to"]
                if row["type"] == "revisit":
                    rows.append((*known, stated, row["digest"], None))
                elif payload is None or (row["digest"] or payload_digest(payload)) != payload_digest(payload):
                    rows.append((*known, None, None, None))
                else:
                    rows.append((*known, len(payload), payload_digest(payload), payload))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    schema = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return records.mapInArrow(decode, schema)
