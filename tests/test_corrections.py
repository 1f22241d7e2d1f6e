"""Streams that correct their results, fed in shuffled orders, with stops in between.

All log lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logsift.jobs import landing
from logsift.streaming.corrections import run_dedup_level_totals, run_thread_sessions, written_sessions
from logsift.streaming.reports import stream_log_lines

LINES = "file_id bigint, byte_offset bigint, line string, received_at timestamp"
FILES = "file_id bigint, path string, host string, day date, size_bytes bigint, modified_at timestamp"


def landings(seed: int, n: int = 160) -> list[tuple]:
    """File lines with copies that differ in text, landing time or both."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        for _ in range(rng.choice((1, 1, 2, 3))):
            at = f"10:{rng.randrange(25):02d}:{rng.randrange(60):02d}.000"
            level = rng.choice(("INFO", "WARN", "ERROR"))
            text = rng.choice((f"{at} [t{i % 3}] {level} a - m", f"99:00:00.000 [t] {level} a - m", "no record", None))
            rows.append((i % 2, i, text, dt.datetime(2024, 3, 4, 12, 0, rng.randrange(3))))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("seed", "files_at_once"), [(1, 1), (2, 2), (3, None)])
def test_results_follow_the_earliest_copies(spark, scratch, seed, files_at_once):
    rows, table = landings(seed), f"{scratch}/log_lines.parquet"
    listing = spark.createDataFrame([(0, "/a", "h", dt.date(2024, 3, 2), 0, None)], FILES)
    listing.write.parquet(f"{scratch}/log_files.parquet")
    for at in range(0, len(rows), len(rows) // 3):
        spark.createDataFrame(rows[at : at + len(rows) // 3], LINES).coalesce(1).write.mode("append").parquet(table)
        if files_at_once != 1 and at:
            continue
        # A run that stops here; later ones go on from it.
        run_dedup_level_totals(spark, stream_log_lines(spark, table), f"{scratch}/totals")
        run_thread_sessions(spark, stream_log_lines(spark, table), listing, f"{scratch}/sessions")
    lines = stream_log_lines(spark, table, files_at_once)
    totals = run_dedup_level_totals(spark, lines, f"{scratch}/totals").collect()
    assert totals == landing.level_totals_deduplicated_job(spark, scratch).collect()
    sessions = run_thread_sessions(spark, lines, listing, f"{scratch}/sessions").collect()
    assert sorted(sessions) == sorted(landing.thread_activity_sessions_job(spark, scratch).collect())


def test_sessions_are_written_once_closed_and_corrected(spark, scratch):
    files = spark.createDataFrame([(1, "/a", "h", dt.date(2024, 3, 4), 0, None)], FILES)
    table = f"{scratch}/log_lines"

    def land(*times: str):
        rows = [(1, int(at.replace(":", "")), f"{at}.000 [t] INFO a - m", dt.datetime(2024, 3, 4, 12)) for at in times]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(table)
        run_thread_sessions(spark, stream_log_lines(spark, table), files, f"{scratch}/work")
        written = written_sessions(spark, f"{scratch}/work").orderBy("session_start").collect()
        return [(f"{row.session_start:%H:%M:%S}", f"{row.session_end:%H:%M:%S}", row.records) for row in written]

    assert land("10:00:00", "10:00:50") == []
    assert land("10:01:40", "10:05:00") == [("10:00:00", "10:01:40", 3)]
    assert land("10:03:30") == [("10:00:00", "10:01:40", 3), ("10:03:30", "10:03:30", 1)]
    # A late record joins both written sessions into one.
    assert land("10:02:35") == [("10:00:00", "10:03:30", 5)]
