"""Sessions, template mining, interval clustering, baselines and the level model.

Checked against brute-force versions or on made-up rows with a known answer.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logsift.operators.eventtime import gap_sessions


def brute_sessions(times: dict, gap: int) -> set:
    out = set()
    for key, ts in times.items():
        ts = sorted(set(ts))
        start = prev = ts[0]
        for t in ts[1:]:
            if t - prev > gap:
                out.add((key, start, prev))
                start = t
            prev = t
        out.add((key, start, prev))
    return out


def test_gap_sessions_match_brute_force(spark):
    rng = random.Random(3)
    times: dict[str, list[int]] = {}
    rows = []
    for key in ("hot", "a", "b"):
        t = 0
        n = 3000 if key == "hot" else 50
        for _ in range(n):
            t += rng.choice([0, 1_000, 30_000, 59_000, 60_000, 61_000, 3_600_000, 7_300_000])
            times.setdefault(key, []).append(t)
            rows.append((key, t))
    df = spark.createDataFrame([(k, t, 2) for k, t in rows], "k string, t bigint, two int")
    sessions = gap_sessions(df, ["k"], "t", 60_000, ["two"], bucket_ms=600_000).collect()
    assert {(r.k, r.first_ms, r.last_ms) for r in sessions} == brute_sessions(times, 60_000)
    assert sum(r.n for r in sessions) == len(rows) and all(r.two == 2 * r.n for r in sessions)
