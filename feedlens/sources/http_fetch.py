"""Fetch registered feed addresses over HTTP, one attempt per address.

The address table is spread over tasks by host plus a small salt, so a host
with many feeds is fetched by a few tasks rather than one.  A task waits for many
hosts at once, but sends the requests of its share of one host one after another.  Every attempt becomes a row: the status,
headers and body of a response, or the kind of transport failure.  Redirects
are recorded, not followed.  Fetching is a side effect, so ``write_fetches``
materialises the responses once; later jobs read the written log.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import socket
import ssl
import sys
import threading
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.web import url_host
from feedlens.sources.tables import read_table

CONNECT_TIMEOUT_S = 3.0
READ_TIMEOUT_S = 10.0
# Tasks per host: a host's feeds are split over this many salted partitions.
HOST_SALT = 4
# Bodies that a task holds before it hands them on.
ROWS_HELD = 50
# Requests that a task has under way at once.
REQUESTS = 16

FETCH_DDL = (
    "fetch_id bigint, feed_id bigint, url string, fetched_at timestamp, logged_at timestamp, status int, "
    "content_type string, location string, error string, body binary"
)

Response = dict  # keys: status, content_type, location, error, body


def http_get(url: str, connect_timeout: float = CONNECT_TIMEOUT_S, read_timeout: float = READ_TIMEOUT_S) -> Response:
    """One GET without following redirects; failures come back as ``Kind: detail``."""
    try:
        parts = urlsplit(url)
        if parts.scheme.lower() not in ("http", "https") or not parts.hostname:
            return {"error": f"BadUrl: {url}"}
        cls = http.client.HTTPSConnection if parts.scheme.lower() == "https" else http.client.HTTPConnection
        conn = cls(parts.hostname, parts.port, timeout=connect_timeout)
        conn.connect()
        conn.sock.settimeout(read_timeout)
        path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        conn.request("GET", path, headers={"User-Agent": "feedlens", "Accept": "application/rss+xml, */*"})
        resp = conn.getresponse()
        body, deadline = bytearray(), time.monotonic() + read_timeout
        while part := resp.read1(1 << 16):
            body += part
            if time.monotonic() > deadline:
                raise TimeoutError("the body took too long")
        if resp.length:
            raise http.client.IncompleteRead(bytes(body), resp.length)
        conn.close()
        return {
            "status": resp.status,
            "content_type": resp.getheader("Content-Type"),
            "location": resp.getheader("Location"),
            "body": bytes(body),
        }
    except socket.gaierror as e:
        return {"error": f"UnknownHost: {e}"}
    except (socket.timeout, TimeoutError) as e:
        return {"error": f"Timeout: {e}"}
    except ssl.SSLError as e:
        return {"error": f"ConnectError: {e}"}
    except (ValueError, http.client.InvalidURL) as e:
        return {"error": f"BadUrl: {e}"}
    except http.client.HTTPException as e:
        return {"error": f"ConnectError: malformed reply, {type(e).__name__}"}
    except OSError as e:
        return {"error": f"ConnectError: {e}"}


def _attempt_id(feed_id: int, at: dt.datetime) -> int:
    digest = hashlib.blake2b(f"{feed_id}:{at.isoformat()}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & 0x7FFF_FFFF_FFFF_FFFF


def _attempt(transport: Callable[[str], Response], turn: threading.Lock, feed_id: int, url: str) -> dict:
    with turn:
        r = transport(url)
        fetched = dt.datetime.now(dt.timezone.utc)
    return {
        "fetch_id": _attempt_id(feed_id, fetched),
        "feed_id": feed_id,
        "url": url,
        "fetched_at": fetched,
        "logged_at": dt.datetime.now(dt.timezone.utc),
        "status": r.get("status"),
        "content_type": r.get("content_type"),
        "location": r.get("location"),
        "error": r.get("error") if r.get("status") is None else None,
        "body": r.get("body") if r.get("status") is not None else None,
    }


def _fetcher(transport: Callable[[str], Response]):
    def attempts(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        turns: dict = defaultdict(threading.Lock)
        under_way: deque = deque()
        with ThreadPoolExecutor(REQUESTS) as pool:
            for frame in frames:
                for feed_id, url, host, salt in zip(frame["feed_id"], frame["url"], frame["_host"], frame["_salt"]):
                    under_way.append(pool.submit(_attempt, transport, turns[host, salt], int(feed_id), url))
                    if len(under_way) >= REQUESTS:
                        yield under_way.popleft().result()
            while under_way:
                yield under_way.popleft().result()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = attempts(frames)
        while out := list(islice(rows, ROWS_HELD)):
            res = pd.DataFrame(out, columns=[c.split(" ")[0] for c in FETCH_DDL.split(", ")])
            res["status"] = res["status"].astype("Int32")
            yield res

    return run


def fetch_urls(urls: DataFrame, transport: Callable[[str], Response] | None = None) -> DataFrame:
    """One fetch attempt per row of ``(feed_id, url)``; see the module notes.

    ``transport`` is called from several threads at once.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    t = transport or http_get
    clean = urls.select("feed_id", F.trim("url").alias("url"))
    # addresses are few bytes but long waits: with a fixed number, small partitions are not put together
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (
        clean.withColumn("_host", url_host("url"))
        .withColumn("_salt", F.pmod(F.xxhash64("feed_id"), F.lit(HOST_SALT)))
        .repartition(tasks, "_host", "_salt")
    )
    return spread.mapInPandas(_fetcher(t), FETCH_DDL)


def fetch_feeds(spark: SparkSession, base_dir: str, transport: Callable[[str], Response] | None = None) -> DataFrame:
    """Fetch every registered feed address once."""
    return fetch_urls(read_table(spark, base_dir, "feed_urls"), transport)


def write_fetches(spark: SparkSession, urls_path: str, out_path: str, transport=None, mode: str = "append") -> None:
    """Fetch every address in ``urls_path`` and append the attempts to the fetch log."""
    fetch_urls(spark.read.parquet(urls_path), transport).write.mode(mode).parquet(out_path)
