"""Daily forecasts from a series' own past, by the rule that would have served best lately.

Every rule takes the median of some past days, so single peaks do not move it: of
the last days, or of the same weekday in the last weeks. Which one suits the series
is settled on the weeks before the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK = 7

#: Rules as (days between the values used, how many values).
RULES = ((7, 3), (7, 5), (7, 9), (1, 7), (1, 27), (1, 55))

#: Weeks before the forecast on which the rules are tried.
TRIED_WEEKS = 4


def daily_series(counts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``name, series`` from ``name, day, value``: each name's sums on all days from ``first`` to ``last``, 0 without rows."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    every = counts.groupBy("name", "day").agg(F.sum("value").alias("value"))
    every = every.unionByName(every.select("name").distinct().select("name", days, F.lit(0).cast("bigint").alias("value")))
    summed = every.groupBy("name", "day").agg(F.sum("value").alias("value")).groupBy("name")
    return summed.agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("s")).select("name", F.col("s.value").alias("series"))


def _expected(rule: tuple[int, int], start: Column, ahead: Column) -> Column:
    """What ``rule`` expects ``ahead`` days after day ``start`` of the series, from the days before ``start``."""
    step, n = rule
    latest = start - 1 if step == 1 else start + ahead - WEEK
    used = F.transform(F.lit(list(range(0, step * n, step))), lambda back: F.get("series", latest - back))
    used = F.sort_array(F.filter(used, lambda value: value.isNotNull()))
    return F.coalesce(F.get(used, F.floor((F.size(used) - 1) / 2).cast("int")), F.get("series", start - 1))


def _days(starts: list[int]) -> Column:
    """``start, ahead, day`` for the week from each of these days of the series on."""
    return F.inline(F.array(*(F.struct(F.lit(s).alias("start"), F.lit(d).alias("ahead"), F.lit(s + d).alias("day")) for s in starts for d in range(WEEK))))


def best_rule(series: DataFrame, start: int) -> tuple[int, int]:
    """The rule with the smallest error of logarithms in the weeks before day ``start``; only that sum reaches the driver."""
    tried = [start - WEEK * back for back in range(1, TRIED_WEEKS + 1) if start - WEEK * back >= WEEK]
    if not tried:
        return RULES[0]
    days = series.select("series", _days(tried))
    miss = lambda rule: F.abs(F.log1p(_expected(rule, F.col("start"), F.col("ahead"))) - F.log1p(F.get("series", F.col("day"))))
    errors = days.agg(*(F.sum(miss(rule)) for rule in RULES)).first()
    return RULES[min(range(len(RULES)), key=lambda i: (round(errors[i] or 0.0, 9), i))]


def next_week(series: DataFrame, start: int) -> DataFrame:
    """``name, ahead, forecast`` for the seven days from day ``start`` of the series on, from the days before it only."""
    expected = _expected(best_rule(series, start), F.col("start"), F.col("ahead"))
    return series.select("name", "series", _days([start])).select("name", "ahead", expected.cast("double").alias("forecast"))
