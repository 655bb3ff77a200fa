"""JSON column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Control characters that no JSON text may hold stand around numbers while strings are told apart from them.
_OPEN, _CLOSE = "\x02", "\x03"
# A string that starts like this is a number; the parser would write numbers in its own way.
_MARK = r"\u0001#"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _quoted_numbers(text: Column) -> Column:
    """JSON text with every number, at any depth, as a marked string."""
    apart = F.regexp_replace(text, f"({_STRING})|({_NUMBER})", f"$1{_OPEN}$2{_CLOSE}")
    apart = F.replace(apart, F.lit(_OPEN + _CLOSE), F.lit(""))
    return F.replace(F.replace(apart, F.lit(_OPEN), F.lit(f'"{_MARK}')), F.lit(_CLOSE), F.lit('"'))


def json_to_map(col: Column | str) -> Column:
    """A JSON object as ``map<string,string>``.

    String values are unquoted, numbers and booleans keep their JSON text,
    nested values stay JSON text and ``null`` becomes NULL. White space around the
    object is allowed.  Text that is not one JSON object, and NULL, give NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    quoted = _quoted_numbers(text)
    # text after the object would be ignored, but no such text can follow both within a list and within an object
    found = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<map<string,string>>", _STRICT)
    alone = F.from_json(F.concat(F.lit('{"":'), quoted, F.lit("}")), "map<string,string>", _STRICT)
    valid = (
        text.rlike(r"(?s)^[ \t\r\n]*+\{.*\}[ \t\r\n]*+\z") & ~text.rlike(f"[{_OPEN}{_CLOSE}]")
        & ~quoted.rlike(r'"\\u0001#[^"]*"\s*:') & (F.size(found) == 1) & (F.size(alone) == 1)
    )
    plain = lambda _, value: F.regexp_replace(F.regexp_replace(value, "^\x01#", ""), r'"\\u0001#([^"]*)"', "$1")
    return F.when(valid, F.transform_values(F.element_at(found, 1), plain))
