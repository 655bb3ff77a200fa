"""Fetch history jobs: outcomes per host, feed health, failures and redirects.

A feed's fetches are ordered by ``(fetched_at, fetch_id)``.  Per-feed results
are aggregates (``max_by``/``min_by`` on that order, ``count_if``), which are
combined partially inside each task, so a feed holding a large share of the
log never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import minutes_between
from feedlens.functions.dates import time_of_day as clock
from feedlens.functions.web import BAD_URL, CONNECT_ERROR, TIMEOUT, UNAVAILABLE, UNKNOWN_HOST, url_host
from feedlens.operators import feeds
from feedlens.operators.ordering import ordinals, take_while
from feedlens.session import materialize
from feedlens.sources.tables import read_table

# Tasks over which one feed's failures are spread.
FEED_SLICES = 64

# Outcomes at which the host itself is down.
HOST_DOWN = (UNAVAILABLE, UNKNOWN_HOST, TIMEOUT, CONNECT_ERROR)


def attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.fetch_attempts(read_table(spark, base_dir, "feed_fetches"))


def _order() -> F.Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def classify_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every distinct fetch attempt; a failure is a row, never an error."""
    return attempts(spark, base_dir).select("fetch_id", "feed_id", "outcome", "location")


def fetch_outcome_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches per host and outcome."""
    a = attempts(spark, base_dir)
    return a.groupBy(url_host("url").alias("host"), "outcome").agg(F.count(F.lit(1)).alias("n"))


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: attempts, successes, last outcome, trailing failure streak, last success.

    The deduplicated attempts are written once and read by both aggregates. The
    streak compares each failure with its feed's last success; that join spreads
    the failures of a feed over `FEED_SLICES` tasks, whose counts are then added.
    """
    a = materialize(attempts(spark, base_dir).select("feed_id", "fetch_id", "fetched_at", "outcome")).withColumn(
        "_o", _order()
    )
    ok = F.col("outcome") == "ok"
    summary = a.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(ok).alias("n_ok"),
        F.max_by("outcome", "_o").alias("last_outcome"),
        F.max(F.when(ok, F.col("_o"))).alias("_last_ok"),
    )
    failures = a.where(~F.coalesce(ok, F.lit(False))).select(
        "feed_id", "_o", F.pmod(F.xxhash64("fetch_id"), F.lit(FEED_SLICES)).alias("_slice")
    )
    last_ok = summary.select(
        "feed_id", "_last_ok", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(FEED_SLICES - 1).cast("bigint"))).alias("_slice")
    )
    streak = (
        failures.join(last_ok, ["feed_id", "_slice"])
        .where(F.col("_last_ok").isNull() | (F.col("_o") > F.col("_last_ok")))
        .groupBy("feed_id", "_slice").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("feed_id").agg(F.sum("n").alias("n"))
    )
    return summary.join(streak, "feed_id", "left").select(
        "feed_id", "n_fetches", "n_ok", "last_outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("failing_streak"),
        F.col("_last_ok.fetched_at").alias("last_ok_at"),
    )


def ok_run_before_failure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's leading run of successful fetches, with positions."""
    a = attempts(spark, base_dir).select("feed_id", "fetch_id", "fetched_at", "outcome")
    run = take_while(a, ["feed_id"], ["fetched_at", "fetch_id"], F.col("outcome") == "ok")
    return ordinals(run, ["feed_id"], ["fetched_at", "fetch_id"], "pos").select("feed_id", "fetch_id", "pos")


def first_failure_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's first fetch that did not succeed (an unclassifiable attempt counts as a failure)."""
    a = attempts(spark, base_dir).where(~F.coalesce(F.col("outcome") == "ok", F.lit(False)))
    first = a.groupBy("feed_id").agg(
        F.min_by(F.struct("fetch_id", "fetched_at", "outcome"), _order()).alias("f")
    )
    return first.select("feed_id", "f.fetch_id", "f.fetched_at", "f.outcome")


def moved_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeds whose latest answer is a permanent redirect, with the address to register."""
    a = attempts(spark, base_dir)
    last = a.groupBy("feed_id").agg(F.max_by(F.struct("outcome", "location", "fetched_at"), _order()).alias("l"))
    moved = last.where(F.col("l.outcome") == "moved").select(
        "feed_id", F.col("l.location").alias("new_url"), F.col("l.fetched_at").alias("moved_at")
    )
    urls = read_table(spark, base_dir, "feed_urls").select("feed_id", F.col("url").alias("registered_url"))
    return moved.join(urls, "feed_id", "left").select("feed_id", "registered_url", "new_url", "moved_at")


def outages(fetches: DataFrame) -> DataFrame:
    """Longest unbroken runs of fetches (``host, fetch_id, feed_id, fetched_at, outcome``) at which their host is down.

    A host's fetches are numbered in time, and so are those at which it is down: the
    two numbers differ by the same amount all through a run. Both orders are
    range-partitioned, and the fetch that ends a run is found by its number,
    so a host that holds much of the log fills no task.
    """
    numbered = ordinals(fetches, ["host"], ["fetched_at", "fetch_id"])
    down = ordinals(numbered.where(F.col("outcome").isin(*HOST_DOWN)), ["host"], ["pos"], "nth")
    runs = down.groupBy("host", (F.col("pos") - F.col("nth")).alias("run")).agg(
        F.min(F.struct("pos", "fetch_id", "fetched_at")).alias("first"), (F.max("pos") + 1).alias("pos"),
        F.count("*").alias("n_fetches"), F.count_distinct("feed_id").alias("n_feeds"),
    )
    ends = numbered.select("host", "pos", F.col("fetched_at").alias("ended_at"))
    return runs.join(ends, ["host", "pos"], "left").select(
        "host", F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("started_at"), "ended_at",
        minutes_between("first.fetched_at", "ended_at").alias("down_min"), "n_fetches", "n_feeds",
    )


def host_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each host went down, for how long, and how many feeds that hit.

    Malformed addresses never reach a host and are left out. An outage that lasts to the end of the log has no end.
    """
    reached = attempts(spark, base_dir).where(~F.col("outcome").eqNullSafe(BAD_URL))
    return outages(reached.select(url_host("url").alias("host"), "fetch_id", "feed_id", "fetched_at", "outcome"))


def time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clock time of every fetch in UTC to the millisecond."""
    return attempts(spark, base_dir).select("fetch_id", clock("fetched_at").alias("clock"))


# The same jobs stated in DuckDB SQL over the same tables, used by
# the test suite to check the Spark plans.

_ATTEMPTS_SQL = r"""
WITH a AS (
  SELECT DISTINCT fetch_id, feed_id, url, fetched_at, status, location,
         CASE WHEN status = 200 THEN 'ok' WHEN status = 301 THEN 'moved' WHEN status = 404 THEN 'not_found'
              WHEN status = 503 THEN 'unavailable' WHEN status IS NOT NULL THEN 'http_error'
              WHEN split_part(error, ':', 1) = 'UnknownHost' THEN 'unknown_host'
              WHEN split_part(error, ':', 1) = 'Timeout' THEN 'timeout'
              WHEN split_part(error, ':', 1) = 'ConnectError' THEN 'connect_error'
              WHEN split_part(error, ':', 1) = 'BadUrl' THEN 'bad_url' END AS outcome
  FROM feed_fetches)
"""

CLASSIFY_RESPONSES_SQL = _ATTEMPTS_SQL + """
SELECT fetch_id, feed_id, outcome, CASE WHEN outcome = 'moved' THEN location END AS location FROM a"""

FETCH_OUTCOME_BY_HOST_SQL = _ATTEMPTS_SQL + r"""
SELECT lower(regexp_extract(regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '://([^/?]*)', 1)) AS host,
       outcome, count(*)::BIGINT AS n
FROM a GROUP BY ALL"""

FEED_HEALTH_SQL = _ATTEMPTS_SQL + """,
o AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at, fetch_id) AS pos FROM a),
last_ok AS (SELECT feed_id, max(pos) FILTER (WHERE outcome = 'ok') AS ok_pos FROM o GROUP BY feed_id)
SELECT o.feed_id, count(*)::BIGINT AS n_fetches, count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS n_ok,
       arg_max({'o': outcome}, pos).o AS last_outcome,
       count(*) FILTER (WHERE l.ok_pos IS NULL OR pos > l.ok_pos)::BIGINT AS failing_streak,
       max(fetched_at) FILTER (WHERE outcome = 'ok') AS last_ok_at
FROM o JOIN last_ok l USING (feed_id) GROUP BY o.feed_id"""

HOST_OUTAGES_SQL = _ATTEMPTS_SQL + r""",
h AS (SELECT *, lower(regexp_extract(regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '://([^/?]*)', 1)) AS host,
             coalesce(outcome IN ('unavailable', 'unknown_host', 'timeout', 'connect_error'), false) AS down
      FROM a WHERE outcome IS DISTINCT FROM 'bad_url'),
o AS (SELECT *, count(*) FILTER (WHERE NOT down) OVER w AS ups, lead(fetched_at) OVER w AS next_at
      FROM h WINDOW w AS (PARTITION BY host ORDER BY fetched_at, fetch_id)),
r AS (SELECT host, arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id, min(fetched_at) AS started_at,
             arg_max({'at': next_at}, (fetched_at, fetch_id)).at AS ended_at,
             count(*)::BIGINT AS n_fetches, count(DISTINCT feed_id)::BIGINT AS n_feeds
      FROM o WHERE down GROUP BY host, ups)
SELECT host, first_fetch_id, started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 AS down_min, n_fetches, n_feeds
FROM r"""

FIRST_FAILURE_PER_FEED_SQL = _ATTEMPTS_SQL + """
SELECT feed_id, r.fetch_id, r.fetched_at, r.outcome FROM (
  SELECT feed_id, arg_min({'fetch_id': fetch_id, 'fetched_at': fetched_at, 'outcome': outcome}, (fetched_at, fetch_id)) AS r
  FROM a WHERE outcome IS DISTINCT FROM 'ok' GROUP BY feed_id)"""

OK_RUN_BEFORE_FAILURE_SQL = _ATTEMPTS_SQL + """,
o AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at, fetch_id) - 1 AS pos,
             count(*) FILTER (WHERE outcome IS DISTINCT FROM 'ok') OVER (PARTITION BY feed_id ORDER BY fetched_at, fetch_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fails
      FROM a)
SELECT feed_id, fetch_id, pos::INTEGER AS pos FROM o WHERE fails = 0"""

MOVED_FEEDS_SQL = _ATTEMPTS_SQL + """,
l AS (SELECT feed_id, r.outcome, r.location AS new_url, r.fetched_at AS moved_at FROM (
        SELECT feed_id, arg_max({'outcome': outcome, 'location': location, 'fetched_at': fetched_at},
                                (fetched_at, fetch_id)) AS r
        FROM a GROUP BY feed_id))
SELECT l.feed_id, u.url AS registered_url, l.new_url, l.moved_at
FROM l LEFT JOIN feed_urls u USING (feed_id) WHERE l.outcome = 'moved'"""

TIME_OF_DAY_SQL = """
SELECT DISTINCT fetch_id, strftime(fetched_at AT TIME ZONE 'UTC', '%H:%M:%S.%g') AS clock FROM feed_fetches"""
