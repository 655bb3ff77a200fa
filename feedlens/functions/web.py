"""Column functions over HTTP fetch records and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fetch outcomes, one per attempt.
OK, MOVED, NOT_FOUND, UNAVAILABLE, HTTP_ERROR = "ok", "moved", "not_found", "unavailable", "http_error"
UNKNOWN_HOST, TIMEOUT, CONNECT_ERROR, BAD_URL = "unknown_host", "timeout", "connect_error", "bad_url"

# Transport error kinds as logged (``Kind: detail``) and the outcome each gives.
ERROR_KINDS = {
    "UnknownHost": UNKNOWN_HOST,
    "Timeout": TIMEOUT,
    "ConnectError": CONNECT_ERROR,
    "BadUrl": BAD_URL,
}

# An XML declaration with an encoding attribute at the very start of a body,
# after an optional UTF-8 byte-order mark (seen here through ISO-8859-1).
_DECLARED_ENCODING = "^(?:\u00ef\u00bb\u00bf)?<\\?xml[ \\t\\r\\n][^>]*?encoding[ \\t\\r\\n]*=[ \\t\\r\\n]*[\"']([^\"']*)[\"']"
# A charset parameter of a Content-Type header; name in any case, value maybe quoted.
_HEADER_CHARSET = "(?i);[ \\t]*charset[ \\t]*=[ \\t]*[\"']?([^\"';, \\t]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fetch_outcome(status: Column | str = "status", error: Column | str = "error") -> Column:
    """Outcome label of one fetch attempt from its HTTP status or transport error."""
    st, err = _col(status), _col(error)
    kind = F.substring_index(err, ":", 1)
    by_error = F.lit(None).cast("string")
    for k, label in reversed(list(ERROR_KINDS.items())):
        by_error = F.when(kind == k, label).otherwise(by_error)
    return (
        F.when(st == 200, OK)
        .when(st == 301, MOVED)
        .when(st == 404, NOT_FOUND)
        .when(st == 503, UNAVAILABLE)
        .when(st.isNotNull(), HTTP_ERROR)
        .otherwise(by_error)
    )


def declared_encoding(body: Column | str = "body") -> Column:
    """Encoding named by the body's XML declaration, or NULL."""
    # the pattern cannot go past the declaration's own end, however long it is
    head = F.decode(_col(body), "ISO-8859-1")
    return F.nullif(F.regexp_extract(head, _DECLARED_ENCODING, 1), F.lit(""))


def header_charset(content_type: Column | str = "content_type") -> Column:
    """Charset parameter of a Content-Type header, or NULL."""
    return F.nullif(F.regexp_extract(_col(content_type), _HEADER_CHARSET, 1), F.lit(""))


def resolve_charset(body: Column | str = "body", content_type: Column | str = "content_type") -> Column:
    """``struct<charset, source>``: declaration first, then header, then ISO-8859-1."""
    decl, hdr = declared_encoding(body), header_charset(content_type)
    return F.struct(
        F.lower(F.coalesce(decl, hdr, F.lit("iso-8859-1"))).alias("charset"),
        F.when(decl.isNotNull(), "declaration").when(hdr.isNotNull(), "header").otherwise("default").alias("source"),
    )


def url_host(url: Column | str, stop: str = "/?") -> Column:
    """Lower-cased text between the first ``://`` and the next stop character.

    Surrounding blanks are removed first; a URL without ``://`` gives ''.
    """
    u = F.regexp_replace(_col(url), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
    return F.lower(F.regexp_extract(u, f"://([^{stop}]*)", 1))


def normalize_url(url: Column | str) -> Column:
    """Trimmed URL with scheme and host lower-cased and one trailing ``/`` removed."""
    u = F.regexp_replace(_col(url), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")
    pattern = "^([^:/?#]+://)([^/?#]*)(.*)\\z"
    has_scheme = u.rlike(pattern)
    lowered = F.concat(
        F.lower(F.regexp_extract(u, pattern, 1)), F.lower(F.regexp_extract(u, pattern, 2)), F.regexp_extract(u, pattern, 3)
    )
    v = F.when(has_scheme, lowered).otherwise(u)
    return F.regexp_replace(v, "/\\z", "")
