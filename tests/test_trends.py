"""Change points against all possible cuts, and distinct counts over day ranges against exact ones.

All events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from conftest import duck, tables_dir
from logsift.jobs import trends as jobs
from logsift.jobs.events import EVENTS_CTE
from logsift.plans.trends import change_points, count_change_points

EVENTS = "host string, event_time timestamp, thread string, level string, message string"
START = dt.datetime(2024, 3, 4)


def best_cut(hits, totals):
    """The best of all possible cuts, tried one by one."""
    n, found = len(hits), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            value = -2 * math.log(n) * k
            for a, b in zip((0, *cuts), (*cuts, n), strict=True):
                s, t = sum(hits[a:b]), sum(totals[a:b])
                value += s * math.log(s / t) if s else 0
            found.append((-round(value, 7), k, cuts))
    return list(min(found)[2])


def test_change_points_equal_the_best_of_all_cuts():
    rng = random.Random(1)
    for _ in range(150):
        n, share = rng.randrange(1, 10), 0.1
        hits, totals = [], []
        for _ in range(n):
            share = rng.choice((share, share, 0.0, 0.5, 0.9))
            totals.append(rng.choice((1, 20, 60)))
            hits.append(round(totals[-1] * share))
        assert change_points(np.array(hits), np.array(totals)) == best_cut(hits, totals)


def test_a_planted_shift_is_found_and_more_of_everything_is_none(spark):
    rows = []
    for hour in range(24):
        errors, infos = (1, 9) if hour < 15 else (6, 4)
        times = 5 if hour > 8 else 1
        at = START + dt.timedelta(hours=hour)
        rows += [(None, at, "t", "ERROR", "m")] * errors * times + [(None, at, "t", "INFO", "m")] * infos * times
        rows += [("steady", at, "t", level, "m") for level in ("ERROR", "INFO", "INFO") for _ in range(times * 4)]
    got = count_change_points(spark.createDataFrame(rows, EVENTS)).orderBy("level").collect()
    at = START + dt.timedelta(hours=15)
    assert [tuple(row) for row in got] == [(None, "ERROR", at, 0.1, 0.6), (None, "INFO", at, 0.9, 0.4)]
    assert count_change_points(spark.createDataFrame([], EVENTS)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, scale):
    exact = f"""WITH {EVENTS_CTE}, dated_events AS (SELECT *, CAST(event_time AS DATE) AS date FROM events),
      ends AS (SELECT DISTINCT host, date AS last_day, days FROM dated_events, (SELECT unnest([1, 7, 30]) AS days))
      SELECT a.host, last_day, days, count(DISTINCT thread), count(DISTINCT message) FROM ends a JOIN dated_events e
        ON a.host IS NOT DISTINCT FROM e.host AND date > last_day - days AND date <= last_day GROUP BY ALL"""
    expected = {row[:3]: row[3:] for row in duck(scale).execute(exact).fetchall()}
    rows = jobs.distinct_threads_by_day_range_job(spark, tables_dir(scale)).collect()
    assert len(rows) == len(expected)
    for row in rows:
        for got, true in zip(row[3:], expected[tuple(row[:3])], strict=True):
            assert abs(got - true) <= max(1, 0.05 * true)


def test_a_new_day_is_added_without_the_earlier_ones(spark, scratch):
    path = f"{scratch}/summaries"
    for day, threads in ((0, "ab"), (3, "bc"), (3, "bc"), (12, "")):
        at = START + dt.timedelta(days=day)
        rows = [("h", at, thread, "INFO", thread) for thread in [*threads, ""]]
        jobs.add_daily_summaries(spark.createDataFrame(rows, EVENTS), path)
    rows = jobs.distinct_threads_by_day_range(spark, path).orderBy("last_day", "days").collect()
    assert [row.approx_threads for row in rows] == [3, 3, 3, 3, 4, 4, 1, 1, 4]
    assert [row.approx_messages for row in rows] == [3, 3, 3, 3, 4, 4, 1, 1, 4]
