"""Forecasts of daily views."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from feedlens.plans import pagecounts

SCHEMA = "hour timestamp, project string, views long"
START = dt.datetime(2026, 1, 5, 7, tzinfo=dt.timezone.utc)


def _at(day):
    return START + dt.timedelta(day)


def _forecasts(spark, rows):
    found = pagecounts.forecast_views(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({(r.project, r.day) for r in found}) == len(found)
    return {(r.project, (r.day - START.date()).days): (r.held_out, r.forecast) for r in found}


def test_weekly_pattern_repeats(spark):
    got = _forecasts(spark, [(_at(d), p, k * (100 + 50 * (d % 7))) for d in range(42) for p, k in (("a", 1), ("b", 3))])
    assert got == {(p, d): (d < 42, k * (100.0 + 50 * (d % 7))) for d in range(35, 49) for p, k in (("a", 1), ("b", 3))}


def test_held_out_views_are_not_used(spark):
    rows = [(_at(d), "a", 10 + d * d % 11) for d in range(50)] + [(_at(3), "rare", 4)]
    before = {k: v for k, v in _forecasts(spark, rows + [(_at(56), "a", 1)]).items() if v[0]}
    after = {k: v for k, v in _forecasts(spark, rows + [(_at(d), p, 10**6) for d in range(50, 57) for p in ("a", "rare", "new")]).items() if v[0]}
    assert before == after and {p for p, _ in after} == {"a", "rare"} and len(after) == 14


def test_short_and_empty_logs(spark):
    assert _forecasts(spark, []) == {}
    assert _forecasts(spark, [(_at(0), "a", 5)]) == {}
    assert _forecasts(spark, [(None, "a", 5)]) == {}
    got = _forecasts(spark, [(_at(0), "a", 5), (_at(7), "b", 5)])
    assert sorted(got) == [("a", d) for d in range(1, 15)] and all(f >= 0 for _, f in got.values())


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_better_than_repeating_the_week_before(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    views = defaultdict(int)
    for r in pagecounts.pagecount_hourly_views(spark, base).collect():
        views[r.project, r.hour.date()] += r.views
    held = [r for r in pagecounts.pagecount_forecast(spark, base).collect() if r.held_out]
    miss = lambda r, forecast: abs(math.log1p(forecast) - math.log1p(views[r.project, r.day]))
    repeated = sum(miss(r, views[r.project, r.day - dt.timedelta(7)]) for r in held)
    assert sum(miss(r, r.forecast) for r in held) < 0.85 * repeated
