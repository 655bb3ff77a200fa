"""Hourly page-view dump lines: ``project title views bytes``, space separated.

Dumps are named ``pagecounts-YYYYMMDD-HH0000.gz`` after the UTC hour they
cover.  ``read_pagecount_dumps`` reads the gzipped text files themselves;
``typed_pagecounts`` validates and types lines from either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DUMP_NAME = "pagecounts-([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})0000\\.gz"
_DIGITS = "^[0-9]+\\z"


def read_pagecount_dumps(spark: SparkSession, path: str) -> DataFrame:
    """``(dump_name, line)`` from dump files (gzip is decompressed by the text reader)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("dump_name"), F.col("value").alias("line")
    )


def dump_hour(dump_name: Column | str = "dump_name") -> Column:
    """The UTC hour a dump file covers, from its name (NULL for another name)."""
    c = F.col(dump_name) if isinstance(dump_name, str) else dump_name
    name = F.regexp_extract(c, _DUMP_NAME, 0)

    def part(pos: int, length: int) -> Column:
        return F.substring(name, pos, length).try_cast("int")

    # "pagecounts-" is 11 characters: the date starts at 12 and the hour at 21
    return F.try_make_timestamp(part(12, 4), part(16, 2), part(18, 2), part(21, 2), F.lit(0), F.lit(0), F.lit("UTC"))


def fields(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, " ", -1)


def field(line: Column | str, index: int) -> Column:
    """The ``index``-th (from 0) space-separated field, or NULL past the last one."""
    c = F.col(line) if isinstance(line, str) else line
    return F.get(fields(c), index)


def lenient_number(value: Column) -> Column:
    """A field as bigint when it is decimal digits only (and fits), else NULL."""
    return F.when(value.rlike(_DIGITS), value.try_cast("bigint"))


# Four non-empty fields separated by single spaces, the last two all digits.
_SHAPE = "^[^ ]+ [^ ]+ [0-9]+ [0-9]+\\z"


def is_valid(line: Column | str = "line") -> Column:
    """Exactly four non-empty fields, the last two decimal digits fitting a bigint.

    One linear regex checks the shape; the two numbers are then cut out with
    ``substring_index`` (no regex, no array) to check that they fit.
    """
    c = F.col(line) if isinstance(line, str) else line
    views = F.substring_index(F.substring_index(c, " ", 3), " ", -1)
    size = F.substring_index(c, " ", -1)
    return c.rlike(_SHAPE) & views.try_cast("bigint").isNotNull() & size.try_cast("bigint").isNotNull()


def decoded_title(title: Column | str = "title") -> Column:
    """A title with its percent escapes read as UTF-8.

    A title with a ``%`` that starts no escape, or whose bytes are not valid UTF-8, stays as written.
    """
    c = F.col(title) if isinstance(title, str) else title
    pieces = F.regexp_extract_all(c, F.lit("%[0-9A-Fa-f]{2}|[^%]+"), 0)
    written = F.array_join(F.transform(pieces, lambda p: F.when(p.startswith("%"), F.substring(p, 2, 2)).otherwise(F.hex(p))), "")
    decoded = F.try_validate_utf8(F.unhex(written).cast("string"))
    return F.when(c.contains("%") & ~c.rlike("%(?![0-9A-Fa-f]{2})"), F.coalesce(decoded, c)).otherwise(c)


def typed_pagecounts(df: DataFrame) -> DataFrame:
    """``(hour, project, title, views, bytes)`` for valid lines; repeats kept."""
    p = fields("line")
    return df.where(is_valid("line")).select(
        dump_hour("dump_name").alias("hour"),
        F.get(p, 0).alias("project"),
        F.get(p, 1).alias("title"),
        F.get(p, 2).cast("bigint").alias("views"),
        F.get(p, 3).cast("bigint").alias("bytes"),
    )


def bad_lines(df: DataFrame) -> DataFrame:
    """``(dump_name, line)`` of lines that fail validation; repeats kept."""
    return df.where(~is_valid("line")).select("dump_name", "line")
