"""Date and time column functions for RSS publication dates and fetch times.

Everything here is independent of ``spark.sql.session.timeZone``: instants are
built from explicit offsets or zone ids and rendered by integer arithmetic on
``unix_micros``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.arrays import bind

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# English month abbreviations in calendar order; a month's number is its
# position in this string divided by three.
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# A parsed publication date: the instant and the offset it was written in.
PUB_DATE_TYPE = "struct<ts:timestamp,offset_min:int>"

# RFC 822 style publication date: optional weekday and comma, day (1-2 digits),
# month abbreviation, four-digit year, HH:mm:ss and a zone (+hhmm/-hhmm or a
# zone id such as GMT, UTC or Europe/Moscow).  Matched against the whole text.
RFC822_PATTERN = (
    "^(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?"
    "([0-9]{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{4}) "
    "([0-9]{2}):([0-9]{2}):([0-5][0-9]) "
    "(?:([+-])([0-9]{2})([0-9]{2})|([A-Za-z][A-Za-z0-9_+-]*(?:/[A-Za-z0-9_+-]+)*))\\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, signed, truncated toward zero."""
    d = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((d - d % MICROS_PER_MINUTE) / MICROS_PER_MINUTE).cast("bigint")


def parse_pub_date(col: Column | str, strict: bool = False) -> Column:
    """Parse an RSS ``pubDate`` into ``struct<ts timestamp, offset_min int>``.

    The text is read exactly (no trimming).  Text that does not match the RFC
    822 shape, names an impossible date or time, or an unknown zone gives a
    struct of NULLs.  With ``strict=True`` a non-NULL text that fails to parse
    raises an error and fails the job instead.

    The text is matched once and split once; each intermediate value is bound
    and evaluated a single time.
    """
    c = _col(col)
    # [day, month, year, hour, minute, second, zone] once the weekday is dropped
    fields = F.when(c.rlike(RFC822_PATTERN), F.split(F.regexp_replace(c, "^[A-Za-z]{3}, ", ""), "[ :]", -1))

    def from_fields(f: Column) -> Column:
        month = ((F.instr(F.lit(_MONTHS), f[1]) + 2) / 3).cast("int")
        wall = F.try_make_timestamp(
            f[2].cast("int"), month, f[0].cast("int"), f[3].cast("int"), f[4].cast("int"), f[5].cast("int"),
            F.lit("UTC"),
        )
        zone = f[6]
        numeric = zone.rlike("^[+-][0-9]{4}\\z")
        hh, mm = F.substring(zone, 2, 2).cast("int"), F.substring(zone, 4, 2).cast("int")
        minutes = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1) * (hh * 60 + mm)
        wall_text = F.concat(
            f[2], F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), F.lpad(f[0], 2, "0"),
            F.lit(" "), f[3], F.lit(":"), f[4], F.lit(":"), f[5], F.lit(" "), zone,
        )

        def with_wall(w: Column) -> Column:
            ts = F.when(w.isNull(), F.lit(None).cast("timestamp")).when(
                numeric,
                F.when(
                    (hh <= 18) & (mm < 60),
                    F.timestamp_micros(F.unix_micros(w) - minutes.cast("bigint") * MICROS_PER_MINUTE),
                ),
            ).otherwise(F.try_to_timestamp(wall_text, F.lit("yyyy-MM-dd HH:mm:ss VV")))
            # a wall time that a clock change skips is no guide to the zone's offset
            local = lambda t: F.when(numeric, w).otherwise(F.from_utc_timestamp(t, zone))
            return bind(
                ts,
                lambda t: F.struct(
                    t.alias("ts"),
                    F.when(t.isNotNull(), ((F.unix_micros(local(t)) - F.unix_micros(t)) / MICROS_PER_MINUTE).cast("int"))
                    .alias("offset_min"),
                ),
            )

        return bind(wall, with_wall)

    out = bind(fields, from_fields)
    if strict:
        out = bind(
            out,
            lambda o: F.when(
                c.isNotNull() & o["ts"].isNull(),
                F.raise_error(F.concat(F.lit("unparseable pubDate: "), c)).cast(PUB_DATE_TYPE),
            ).otherwise(o),
        )
    return out


def _clock(micros_of_day: Column, with_millis: bool) -> Column:
    """``HH:mm:ss[.SSS]``; NULL for NULL (``format_string`` alone would print ``null``)."""
    ms = F.floor(micros_of_day / 1000).cast("bigint")
    h = (ms / 3_600_000).cast("int")
    m = ((ms % 3_600_000) / 60_000).cast("int")
    s = ((ms % 60_000) / 1000).cast("int")
    if with_millis:
        text = F.format_string("%02d:%02d:%02d.%03d", h, m, s, (ms % 1000).cast("int"))
    else:
        text = F.format_string("%02d:%02d:%02d", h, m, s)
    return F.when(micros_of_day.isNotNull(), text)


def _split_day(micros: Column) -> tuple[Column, Column]:
    day = F.floor(micros / MICROS_PER_DAY).cast("int")
    of_day = micros - day.cast("bigint") * MICROS_PER_DAY
    return day, of_day


def format_pub_date(ts: Column | str, offset_min: Column | str) -> Column:
    """Render an instant in its original offset: ``EEE, dd MMM yyyy HH:mm:ss +hhmm``.

    NULL when the instant or the offset is NULL.
    """
    off = _col(offset_min)
    local = F.unix_micros(_col(ts)) + off.cast("bigint") * MICROS_PER_MINUTE
    day, of_day = _split_day(local)
    a = F.abs(off)
    zone = F.format_string(
        "%s%02d%02d", F.when(off < 0, "-").otherwise("+"), (a / 60).cast("int"), (a % 60).cast("int")
    )
    text = F.concat_ws(
        " ", F.date_format(F.date_from_unix_date(day), "EEE, dd MMM yyyy"), _clock(of_day, False), zone
    )
    return F.when(local.isNotNull(), text)


def time_of_day(ts: Column | str) -> Column:
    """UTC clock time ``HH:mm:ss.SSS``, sub-millisecond digits truncated."""
    _, of_day = _split_day(F.unix_micros(_col(ts)))
    return _clock(of_day, True)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    day, _ = _split_day(F.unix_micros(_col(ts)))
    return F.date_from_unix_date(day)


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(step)))
