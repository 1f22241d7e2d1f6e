"""Landing jobs on a few made-up rows whose answers follow from the rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logsift.jobs import landing
from logsift.operators.records import parse_log_records
from logsift.plans import analysis
from logsift.sources.tables import SCHEMAS, read_log_lines

NOON = dt.datetime(2024, 3, 4, 12, 0, 0, tzinfo=dt.UTC)


def tables(spark, folder, lines, files=((1, "/data/logs/day=2024-03-04/web/a.log", "web", dt.date(2024, 3, 4)),)):
    rows = [(f, at, line, NOON + dt.timedelta(microseconds=late)) for f, at, line, late in lines]
    spark.createDataFrame(rows, SCHEMAS["log_lines"]).write.parquet(f"{folder}/log_lines.parquet")
    spark.createDataFrame([(*f, 0, NOON) for f in files], SCHEMAS["log_files"]).write.parquet(f"{folder}/log_files.parquet")
    return folder


def line(clock: str, level: str = "INFO") -> str:
    return f"{clock} [t] {level:<5} a.B - made up"


def test_a_damaged_first_copy_does_not_hide_a_record(spark, scratch):
    lines = [
        (1, 0, "damaged", 0), (1, 0, line("12:00:00.000"), 5),
        (1, 9, line("12:01:00.000", "ERROR"), 0), (1, 9, line("12:01:00.000", "ERROR"), 7),
        (1, 20, line("12:02:00.001"), 0), (1, 30, line("25:00:00.000"), 0),
    ]
    got = landing.thread_activity_sessions_job(spark, tables(spark, scratch, lines)).orderBy("session_start").collect()
    assert [(r.session_start.minute, r.session_end.minute, r.records, r.errors) for r in got] == [(0, 1, 2, 1), (2, 2, 1, 0)]


def test_half_a_millisecond_late_is_late(spark, scratch):
    lines = [(1, 0, line("11:50:00.000"), 0), (1, 9, line("11:50:00.000"), 500)]
    got = landing.on_time_event_window_counts_job(spark, tables(spark, scratch, lines)).collect()
    assert [(r.on_time, r.late) for r in got] == [(1, 1)]


def test_skipped_files_are_chosen_before_parsing(spark, scratch):
    files = [(1, "/data/logs/day=2024-03-04/web/a.log", "web", None), (2, "/data/logs/legacy/b.log", "web", None)]
    lines = [(1, 0, line("11:50:00.000"), 0), (2, 0, line("11:50:00.000"), 0), (2, 9, None, 0)]
    got = landing.skipped_file_lines_job(spark, tables(spark, scratch, lines, files))
    assert [(r.file_id, r.rows, r.parsed) for r in got.collect()] == [(2, 2, 1)]


def test_samples_do_not_depend_on_scan_splits(spark, scratch):
    spark.range(40_000).selectExpr("id file_id", "id byte_offset", "'x' line", "now() received_at").write.parquet(f"{scratch}/log_lines.parquet")
    samples = []
    for size in ("128m", "32k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append({r.file_id for r in analysis.sample_lines(read_log_lines(spark, scratch)).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and 300 < len(samples[0]) < 500


def test_widths_are_swept_in_one_pass(spark):
    rows = [(line(c).replace("made up", "ae0" * 5),) for c in ("00:00:01.000", "12:34:56.000", "23:59:59.000", "25:61:61.000")]
    records = parse_log_records(spark.createDataFrame(rows, "line string"))
    sweep = analysis.interval_width_sweep(records, (300, 420))
    for width in (300, 420):
        alone = analysis.interval_counts(records, interval_seconds=width).collect()
        rolled = sweep.where(F.col("interval_seconds") == width).select("time_interval", "level", "n").collect()
        assert sorted(map(tuple, rolled)) == sorted(map(tuple, alone))


def test_bursts_of_very_large_counts(spark, monkeypatch):
    """Squares of counts above 3 billion do not fit 64 bits."""
    counts = spark.range(100).selectExpr("concat('i', id) time_interval", "if(id = 7, 9000000000, 4000000000) n")
    monkeypatch.setattr(analysis, "interval_counts", lambda *a, **k: counts)
    records = spark.createDataFrame([], "level string, message string, ts_text string")
    assert [r.time_interval for r in analysis.error_burst_intervals(records).collect()] == ["i7"]
