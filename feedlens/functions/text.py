"""Text column functions: JVM-style splitting, trimming and the annotation patterns.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.arrays import bind

# One white-space character as the JVM's ``\s`` sees it: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# A run of characters that are not ASCII letters, digits or underscore (the
# JVM's ``\W+``).
NON_WORD_ASCII = "[^A-Za-z0-9_]+"

# A run of characters that are not letters, digits (any script) or underscore.
NON_WORD_UNICODE = "[^\\p{L}\\p{N}_]+"

# Word runs matching the complement of each run separator above.
_WORDS_OF = {
    NON_WORD_ASCII: "[A-Za-z0-9_]+",
    NON_WORD_UNICODE: "[\\p{L}\\p{N}_]+",
}

# The characters of WHITESPACE, for trimming them off the end without a regex.
_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

# A sentence: starts at a character that is neither blank nor a terminal mark
# and runs to the next run of terminal marks (plus closing quotes or a
# bracket), or to the end of the text.
SENTENCE_PATTERN = "[^\\s.!?][^.!?]*+(?:[.!?]++[\"'”’)]*+|\\z)"

# A token: a word of letters and digits, possibly joined by an apostrophe or a
# colon (``day's``, ``10:30``), or any single other non-blank character.
TOKEN_PATTERN = "[\\p{L}\\p{N}]++(?:['’:][\\p{L}\\p{N}]++)*+|[^\\s\\p{L}\\p{N}]"

# Control characters and space, the characters the JVM's String.trim strips.
_TRIM_EDGES = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(col: Column | str, pattern: str = WHITESPACE, drop_empty: bool = False) -> Column:
    """Split like the JVM's ``String.split(pattern)``.

    Leading and inner empty pieces are kept, trailing ones dropped; an empty
    string gives ``['']`` and a string made only of separators gives ``[]``.
    ``drop_empty=True`` removes every empty piece instead.

    No regex here is anchored at the end of the text, so long lines whose
    characters are mostly separators (Cyrillic text under an ASCII word class)
    stay linear.  For run separators (``NON_WORD_*``) the pieces are the word
    runs, plus a leading ``''`` when the text starts with a separator.
    """
    c = _col(col)
    empty = F.array().cast("array<string>")
    if pattern in _WORDS_OF and drop_empty:
        return F.regexp_extract_all(c, F.lit(_WORDS_OF[pattern]), 0)
    if pattern in _WORDS_OF:
        first_is_sep = F.substring(c, 1, 1).rlike(f"^{pattern}")

        def assemble(words: Column) -> Column:
            return (
                F.when(c == "", F.array(F.lit("")))
                .when(F.size(words) == 0, empty)
                .when(first_is_sep, F.concat(F.array(F.lit("")), words))
                .otherwise(words)
            )

        return bind(F.regexp_extract_all(c, F.lit(_WORDS_OF[pattern]), 0), assemble)
    if pattern == WHITESPACE:
        body = F.rtrim(c, F.lit(_WHITESPACE_CHARS))
    else:
        body = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    parts = bind(
        body,
        lambda b: F.when(c == "", F.array(F.lit(""))).when(b == "", empty).otherwise(F.split(b, pattern, -1)),
    )
    if drop_empty:
        parts = F.filter(parts, lambda w: w != "")
    return parts


def trim_text(col: Column | str) -> Column:
    """Strip characters up to U+0020 (including newlines) from both ends."""
    return F.regexp_replace(_col(col), _TRIM_EDGES, "")


def sentences(col: Column | str) -> Column:
    """Array of the sentences of a text, in order (empty for blank text)."""
    return F.regexp_extract_all(F.coalesce(_col(col), F.lit("")), F.lit(SENTENCE_PATTERN), 0)


def tokens(col: Column | str) -> Column:
    """Array of the tokens of a text, punctuation marks included."""
    return F.regexp_extract_all(F.coalesce(_col(col), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def quotes(col: Column | str) -> Column:
    """Passages between paired straight double quotes, left to right.

    The regex engine consumes a quote pair per match, so the first quote pairs
    with the second, the third with the fourth, and an unpaired last quote is
    left alone.
    """
    return F.regexp_extract_all(F.coalesce(_col(col), F.lit("")), F.lit('"([^"]*)"'), 1)
