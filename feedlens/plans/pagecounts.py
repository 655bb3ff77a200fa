"""Page-view dump jobs: ingest, totals, top titles, hourly views, forecasts, bad lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_date
from feedlens.operators.aggregates import partition_profile as profile
from feedlens.operators.forecast import WEEK, daily_series, next_week
from feedlens.session import write_once
from feedlens.sources import pagecounts as pc
from feedlens.sources.tables import read_table

# Distinct-count sketch precision (relative standard deviation).
DISTINCT_RSD = 0.01


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pagecount_lines")


def pagecount_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid dump lines as a typed table of hour, project, title, views and bytes."""
    return pc.typed_pagecounts(lines(spark, base_dir))


def pagecount_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump lines that fail validation, unchanged."""
    return pc.bad_lines(lines(spark, base_dir))


def write_pagecounts(spark: SparkSession, lines_path: str, out_dir: str, mode: str = "overwrite") -> dict:
    """Batch ingest: write the typed table partitioned by hour and the quarantined lines."""
    src = spark.read.parquet(lines_path)
    paths = {"pagecounts": f"{out_dir.rstrip('/')}/pagecounts", "bad_lines": f"{out_dir.rstrip('/')}/bad_lines"}
    pc.typed_pagecounts(src).write.mode(mode).partitionBy("hour").parquet(paths["pagecounts"])
    pc.bad_lines(src).write.mode(mode).parquet(paths["bad_lines"])
    return paths


def pagecount_filter(spark: SparkSession, base_dir: str, project: str = "en") -> DataFrame:
    """Lines of one wiki project with leniently parsed title, views and bytes."""
    kept = lines(spark, base_dir).where(F.substring_index("line", " ", 1) == F.lit(project))
    return kept.select(
        "dump_name", "line", pc.field("line", 1).alias("title"),
        pc.lenient_number(pc.field("line", 2)).alias("views"), pc.lenient_number(pc.field("line", 3)).alias("bytes"),
    )


def pagecount_project_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines, views and bytes per project over the whole dump."""
    return pagecount_ingest(spark, base_dir).groupBy("project").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("views").alias("views"), F.sum("bytes").alias("bytes")
    )


def pagecount_hourly_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per project per hour."""
    return pagecount_ingest(spark, base_dir).groupBy("hour", "project").agg(F.sum("views").alias("views"))


def page_views(spark: SparkSession, base_dir: str, project: str) -> DataFrame:
    """``title, views``: all views of each page of one wiki project, percent escapes decoded."""
    pages = pagecount_ingest(spark, base_dir).where(F.col("project") == project)
    return pages.groupBy(pc.decoded_title("title").alias("title")).agg(F.sum("views").alias("views"))


def trending_titles(counts: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` titles per project and day whose views most exceed the daily mean of the ``days`` days before.

    ``counts`` has ``hour, project, title, views``. Days without views count as 0, so days
    too close to the first one are left out. A title has one row per day at
    most, which bounds what one task sees of it.
    """
    daily = write_once(
        counts.groupBy(utc_date("hour").alias("day"), "project", pc.decoded_title("title").alias("title")).agg(F.sum("views").alias("views")), "daily-views"
    )
    before = Window.partitionBy("project", "title").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    known = daily.withColumn("before", F.coalesce(F.sum("views").over(before), F.lit(0)))
    first = F.broadcast(daily.agg(F.min("day").alias("first")))  # one row
    rising = known.join(first).where((F.datediff("day", "first") >= days) & (days * F.col("views") > F.col("before")))
    best = Window.partitionBy("project", "day").orderBy(F.desc(days * F.col("views") - F.col("before")), "title")
    usual = F.col("before") / F.lit(days)
    ranked = rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("day", "project", "rank", "title", "views", usual.alias("usual"), (F.col("views") - usual).alias("rise"))


def pagecount_trending_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages of each wiki project that suddenly draw more views than in the week before, day by day."""
    return trending_titles(pagecount_ingest(spark, base_dir))


def forecast_views(counts: DataFrame) -> DataFrame:
    """``project, day, held_out, forecast``: expected daily views, from ``hour, project, views``.

    The last seven days of the counts are held out: their forecasts use earlier days
    only, to show what the forecasts of the seven days to come are worth. Projects
    first seen in the held-out days have none.
    """
    daily = counts.groupBy(F.col("project").alias("name"), utc_date("hour").alias("day")).agg(F.sum("views").alias("value"))
    daily = write_once(daily.where("day is not null"), "project-days")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    first = last and min(first, last - dt.timedelta(WEEK))
    split = last and last - dt.timedelta(WEEK - 1)
    if last is None:
        return daily.select(F.col("name").alias("project"), "day", F.lit(True).alias("held_out"), F.col("value").cast("double").alias("forecast"))
    known = daily.join(daily.where(F.col("day") < F.lit(split)).select("name").distinct(), "name", "left_semi")
    series = write_once(daily_series(known, first, last), "project-series")
    parts = []
    for start, held_out in ((split, True), (last + dt.timedelta(1), False)):
        day = F.date_add(F.lit(start), F.col("ahead"))
        week = next_week(series, (start - first).days)
        parts.append(week.select(F.col("name").alias("project"), day.alias("day"), F.lit(held_out).alias("held_out"), "forecast"))
    return parts[0].unionByName(parts[1])


def pagecount_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily page views to expect of each wiki project in the coming week, and in the last one as a test."""
    return forecast_views(pagecount_ingest(spark, base_dir))


def pagecount_top_titles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed titles of each project.

    The rank filter is planned as a group limit inside each task before the
    exchange, so a project with many titles sends at most ``k`` rows per task.
    """
    totals = pagecount_ingest(spark, base_dir).groupBy("project", "title").agg(F.sum("views").alias("views"))
    w = Window.partitionBy("project").orderBy(F.col("views").desc(), F.col("title"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("project", F.col("rank").cast("int").alias("rank"), "title", "views")
    )


def approx_distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct titles per project from a HyperLogLog++ sketch."""
    return pagecount_ingest(spark, base_dir).groupBy("project").agg(
        F.approx_count_distinct("title", DISTINCT_RSD).cast("double").alias("n_titles")
    )


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per partition of the dump-line table as the scan reads it, to expose skew."""
    return profile(read_table(spark, base_dir, "pagecount_lines"))


# The same jobs stated in DuckDB SQL over the same tables, used by
# the test suite to check the Spark plans.

_VALID_LINES_SQL = r"""
WITH f AS (SELECT dump_name, line, string_split(line, ' ') AS p FROM pagecount_lines),
checked AS (
  SELECT *, (len(p) = 4 AND p[1] <> '' AND p[2] <> ''
             AND regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
             AND regexp_full_match(p[4], '[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL) AS ok
  FROM f),
v AS (
  SELECT strptime(regexp_extract(dump_name, 'pagecounts-([0-9]{8}-[0-9]{2})', 1), '%Y%m%d-%H') AS hour,
         p[1] AS project, p[2] AS title, p[3]::BIGINT AS views, p[4]::BIGINT AS bytes
  FROM checked WHERE ok)
"""

PAGECOUNT_INGEST_SQL = _VALID_LINES_SQL + "SELECT hour, project, title, views, bytes FROM v"

PAGECOUNT_BAD_LINES_SQL = _VALID_LINES_SQL + "SELECT dump_name, line FROM checked WHERE NOT ok"

PAGECOUNT_PROJECT_TOTALS_SQL = _VALID_LINES_SQL + """
SELECT project, count(*)::BIGINT AS lines, sum(views)::BIGINT AS views, sum(bytes)::BIGINT AS bytes
FROM v GROUP BY project"""

PAGECOUNT_HOURLY_VIEWS_SQL = _VALID_LINES_SQL + """
SELECT hour, project, sum(views)::BIGINT AS views FROM v GROUP BY hour, project"""

PAGECOUNT_TOP_TITLES_SQL = _VALID_LINES_SQL + """
SELECT project, rank::INTEGER AS rank, title, views FROM (
  SELECT project, title, views,
         row_number() OVER (PARTITION BY project ORDER BY views DESC, title) AS rank
  FROM (SELECT project, title, sum(views)::BIGINT AS views FROM v GROUP BY project, title))
WHERE rank <= 10"""

PAGECOUNT_FILTER_SQL = r"""
SELECT dump_name, line, p[2] AS title,
       CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS views,
       CASE WHEN regexp_full_match(p[4], '[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS bytes
FROM (SELECT dump_name, line, string_split(line, ' ') AS p FROM pagecount_lines)
WHERE p[1] = 'en'
"""
