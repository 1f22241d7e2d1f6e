"""The event log, stack traces, precursors, coverage and clocks on small inputs.

All log lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logsift.jobs import tasks
from logsift.operators.events import resolve_events
from logsift.plans.coverage import clock_offsets, coverage_gaps, lower_median
from logsift.plans.events import error_precursors, recurring_traces, stack_traces

LINES = "file_id bigint, byte_offset bigint, line string, received_at timestamp"
FILES = "file_id bigint, path string, host string, day date, size_bytes bigint"
LANDED = dt.datetime(2024, 3, 9, 23, 30)


def lines_of(spark, texts, file_id=1, landed=LANDED):
    rows, at = [], 0
    for text in texts:
        rows.append((file_id, at, text, landed))
        at += len((text or "").encode()) + 1
    return spark.createDataFrame(rows, LINES)


def files(spark, *rows):
    return spark.createDataFrame(list(rows) or [(1, "/logs/app.log", "web-1", dt.date(2024, 3, 5), 0)], FILES)


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("10:00:00.001 [t] INFO a - m", (dt.datetime(2024, 3, 5, 10, 0, 0, 1000), "file")),
        ("2024-02-29 10:00:00.000 [t] INFO a - m", (dt.datetime(2024, 2, 29, 10), "line")),
        ("2024-03-01T09:00:00Z stdout F 10:00:00.000 [t] INFO a - m", (dt.datetime(2024, 3, 1, 10), "prefix")),
        ("2024-03-01T09:00:00Z stderr F 2024-03-02 10:00:00.000 [t] INFO a - m", (dt.datetime(2024, 3, 2, 10), "line")),
        ("25:61:61.000 [t] INFO a - m\r", (dt.datetime(2024, 3, 6, 2, 2, 1), "file")),
        ("2023-02-29 10:00:00.000 [t] INFO a - m", "no such date"),
        ("2024-03-01T09:00:00Z stdout P 10:00:00.000 [t] INFO a - m", "no record"),
        ("10:00:00.000 [t] INFO a - m\r\r", "no record"),
        ("\tat a.B.c(B.java:1)", "no record"),
        (" \t\r", "blank line"),
        ("", "blank line"),
        (None, "null line"),
    ],
)
def test_layouts_and_reasons(spark, line, expected):
    (row,) = resolve_events(lines_of(spark, [line]), files(spark)).collect()
    assert expected == (row.reason or (row.event_time, row.date_from))
    assert row.line == line


def test_unlisted_file_takes_the_landing_date(spark):
    (row,) = resolve_events(lines_of(spark, ["10:00:00.000 [t] INFO a - m"], file_id=9), files(spark)).collect()
    assert (row.host, row.event_time, row.date_from) == (None, dt.datetime(2024, 3, 9, 10), "landing")


FRAME = "\tat app.Main.run(Main.java:7)"


@pytest.mark.parametrize("range_bytes", [1 << 20, 64, 8, 1])
def test_traces_cross_ranges(spark, range_bytes):
    texts = [FRAME, "10:00:00.000 [t] ERROR app.A - m", "app.OddError: x\r", FRAME, FRAME, " ... 3 more", None, FRAME]
    texts += ["2024-03-01 10:00:00.000 [t] WARN app.B - m", "Caused by: y", "", "Caused by: y", "app.Error", "x.Exceptional"]
    found = stack_traces(resolve_events(lines_of(spark, texts), files(spark)), range_bytes)
    got = sorted(((row.trace, row.lines, row.logger) for row in found.collect()), key=str)
    assert got == sorted(
        [
            (FRAME, 1, None),
            (f"app.OddError: x\n{FRAME}\n{FRAME}\n ... 3 more", 4, "app.A"),
            (FRAME, 1, None),
            ("Caused by: y", 1, "app.B"),
            ("Caused by: y\napp.Error", 2, None),
        ],
        key=str,
    )
    assert {(row.trace, row.logger): row.n for row in recurring_traces(found).collect()}[FRAME, None] == 2


def test_precursors_equal_all_pairs(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 4, 23, 50)
    rows = []
    for _ in range(400):
        # Times on a grid of 100 s, so gaps of exactly 300 s occur.
        at = start + dt.timedelta(seconds=rng.choice((0, 0, 0.001)) + 100 * rng.randrange(80))
        rows.append((rng.randrange(3), at, rng.choice(("WARN", "ERROR", "INFO", "INFO")), rng.choice(("a", "b", "", "c"))))
    want = {}
    window = dt.timedelta(seconds=300)
    for file_id, at, level, logger in rows:
        before = {w[3] for w in rows if w[0] == file_id and w[2] == "WARN" and dt.timedelta(0) < at - w[1] <= window}
        for name in before:
            errors, events = want.get((name, logger), (0, 0))
            want[name, logger] = (errors + (level == "ERROR"), events + 1)
    got = error_precursors(spark.createDataFrame(rows, "file_id long, event_time timestamp, level string, logger string"))
    total = {name: sum(row[3] == name for row in rows) for name in "abc"} | {"": sum(row[3] == "" for row in rows)}
    assert {
        (row.warn_logger, row.error_logger): (row.errors_after, round(row.usual_share * total[row.error_logger])) for row in got.collect()
    } == {pair: counts for pair, counts in want.items() if counts[0]}


@pytest.mark.parametrize("range_bytes", [1 << 20, 7])
def test_coverage_equals_byte_counts(spark, range_bytes):
    rng = random.Random(range_bytes)
    rows, listed = [], []
    for file_id in range(12):
        starts = rng.sample(range(60), rng.randrange(0, 9))
        rows += [(file_id, at, rng.choice((None, "", "é", "x" * rng.randrange(25))), LANDED) for at in starts]
        if file_id % 5:
            listed.append((file_id, f"/logs/{file_id}.log{'.gz' if file_id % 3 == 0 else ''}", "h", None, rng.choice((0, 30, 90))))
    want = []
    for file_id in {row[0] for row in rows} | {row[0] for row in listed}:
        spans = [(at, at + len((text or "").encode()) + 1) for f, at, text, _ in rows if f == file_id]
        path, size = next(((row[1], row[4]) for row in listed if row[0] == file_id), (None, 0))
        if path and path.endswith(".gz"):
            size = 0
            if not spans:
                want.append((file_id, path, "missing", 0, None))
        depth = [sum(a <= byte < b for a, b in spans) for byte in range(max([size, *(b for _, b in spans)]))]
        kinds = ["missing" if n == 0 else "overlap" if n > 1 else None for n in depth]
        at = 0
        while at < len(kinds):
            to = next((i for i in range(at, len(kinds)) if kinds[i] != kinds[at]), len(kinds))
            if kinds[at]:
                want.append((file_id, path, kinds[at], at, to))
            at = to
    got = coverage_gaps(spark.createDataFrame(rows, LINES), files(spark, *listed), range_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_medians_are_exact(spark):
    rng = random.Random(2)
    rows = [("a", v) for v in range(-5, 5)] + [("b", rng.randrange(-(10**10), 10**10)) for _ in range(301)] + [("c", 7)] * 4
    got = lower_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()
    for key in "abc":
        values = sorted(v for k, v in rows if k == key)
        assert next((row.n, row.median) for row in got if row.k == key) == (len(values), values[(len(values) - 1) // 2])


def test_planted_clock_offset_is_found(spark):
    rng, rows = random.Random(4), []
    for host in range(5):
        for i in range(60):
            landed = dt.datetime(2024, 3, 4, 12) + dt.timedelta(seconds=i)
            ahead = 90 if host == 3 else 0
            rows.append((f"h{host}", landed - dt.timedelta(seconds=rng.random()) + dt.timedelta(seconds=ahead), landed))
    found = clock_offsets(spark.createDataFrame(rows, "host string, event_time timestamp, received_at timestamp")).collect()
    assert {row.host for row in found if abs(row.ahead_us) > 1_000_000} == {"h3"}
    assert abs(next(row.ahead_us for row in found if row.host == "h3") - 90_000_000) < 1_000_000


def test_report_reads_one_day_only(spark, scratch):
    message = "ae0" * 5
    rows = [
        (1, i, "h", dt.date(2024, 3, day) if day else None, "10:00:00.000", "[t]", "INFO", "a", message)
        for i, day in enumerate((4, 4, 5, None))
    ]
    schema = "file_id long, byte_offset long, host string, day date, ts_text string, thread string, level string, logger string, message string"
    spark.createDataFrame(rows, schema).write.partitionBy("day").parquet(f"{scratch}/table")
    counts = {day: tasks.level_counts_for_day(spark, f"{scratch}/table", dt.date(2024, 3, day)) for day in (4, 5, 6)}
    assert {day: [row.n for row in report.collect()] for day, report in counts.items()} == {4: [2], 5: [1], 6: []}
    assert [row.n for row in tasks.level_counts_for_day(spark, f"{scratch}/table").collect()] == [1]
    plan = counts[4]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
