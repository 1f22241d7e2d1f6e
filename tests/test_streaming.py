"""Streaming reports and incremental totals on small landings built by the tests.

The log lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from logsift.operators.records import parse_log_records
from logsift.streaming import corrections, incremental, reports
from logsift.streaming.reports import (
    ARRIVAL_WINDOWS_SCHEMA,
    INTERVAL_COUNTS_SCHEMA,
    arrival_window_counts_stream,
    busiest_intervals_stream,
    level_totals_stream,
    run_report_stream,
    stream_log_lines,
)
from logsift.streaming.sinks import committed_epochs, epoch_writer

SCHEMA = "file_id bigint, byte_offset bigint, line string, received_at timestamp"


def batch(spark, start: int, n: int, level: str = "INFO", day: int = 4):
    at = dt.datetime(2024, 3, day, 12, 0, 0)
    rows = [
        (1, start + i, f"10:0{i % 10}:00.000 [t{i % 3}] {level:<5} app.A - msg {'ae0' * 5}", at + dt.timedelta(seconds=i))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_incremental_runs_neither_lose_nor_repeat(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    batch(spark, 0, 30).write.parquet(landing)
    first = dict(incremental.run_incremental_level_totals(spark, landing, work).collect())
    assert first == {"INFO": 30}
    batch(spark, 100, 20, "ERROR").write.mode("append").parquet(landing)
    # A run stopped right away, then a full run.
    incremental.start_incremental_level_totals(spark, landing, work).stop()
    second = dict(incremental.run_incremental_level_totals(spark, landing, work).collect())
    assert second == {"INFO": 30, "ERROR": 20}
    # Nothing new: a rerun leaves the totals as they are.
    third = dict(incremental.run_incremental_level_totals(spark, landing, work).collect())
    assert third == second


def test_stream_equals_batch_across_files(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(3):
        batch(spark, i * 100, 10 + i, "ERROR").write.mode("append").parquet(landing)
    lines = stream_log_lines(spark, landing, max_files_per_trigger=1)
    got = run_report_stream(spark, busiest_intervals_stream(lines), INTERVAL_COUNTS_SCHEMA, "t", [F.col("n").desc(), F.col("time_interval").desc()])
    want = parse_log_records(spark.read.parquet(landing))
    from logsift.plans.reports import busiest_intervals

    assert got.collect() == busiest_intervals(want).collect()


def test_interrupted_epoch_is_not_read(spark, scratch):
    result = f"{scratch}/result"
    spark.createDataFrame([("INFO", 1)], "level string, n bigint").write.parquet(f"{result}/epoch=00000000000000000000")
    # An epoch folder without its success marker, as a crash mid-write leaves it.
    spark.createDataFrame([("INFO", 2)], "level string, n bigint").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{result}/epoch=00000000000000000001")
    import os

    marker = f"{result}/epoch=00000000000000000001/_SUCCESS"
    if os.path.exists(marker):
        os.remove(marker)
    assert [p.rsplit("/", 1)[1] for p in committed_epochs(spark, result)] == ["epoch=00000000000000000000"]


def test_upsert_applies_each_batch_once_and_lets_a_day_grow(spark, scratch):
    target, merge = f"{scratch}/target", incremental.merge_landed_lines
    files = spark.createDataFrame([(1, dt.date(2024, 3, 4))], "file_id bigint, day date")
    first, second = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    lines = batch(spark, 0, 2)
    assert merge(spark, target, lines, files) == [first]
    assert merge(spark, target, lines, files) == []
    lines = lines.union(batch(spark, 10, 3, "WARN"))
    assert merge(spark, target, lines, files) == [first]
    unlisted = batch(spark, 20, 2, day=5).withColumn("file_id", F.lit(9).cast("bigint"))
    damaged = batch(spark, 30, 1, day=5).withColumn("line", F.lit("no record"))
    lines = lines.union(unlisted).union(damaged)
    assert merge(spark, target, lines, files) == [second]
    assert merge(spark, target, lines, files) == []
    got = sorted((str(r.day), r.level, r.n) for r in incremental.read_upserted_table(spark, target).collect())
    assert got == [("2024-03-04", "INFO", 2), ("2024-03-04", "WARN", 3), ("None", "INFO", 2)]


def test_arrival_windows_keep_files_that_land_out_of_order(spark, scratch):
    landing = f"{scratch}/landing"
    for i, hours in enumerate((8, 9, -2)):
        rows = batch(spark, i * 100, 4).withColumn("received_at", F.col("received_at") + F.expr(f"INTERVAL {hours} HOURS"))
        rows.coalesce(1).write.mode("append").parquet(landing)
    lines = stream_log_lines(spark, landing, max_files_per_trigger=1)
    result = run_report_stream(
        spark, arrival_window_counts_stream(lines), ARRIVAL_WINDOWS_SCHEMA, "w", ["window_start"], f"{scratch}/work"
    )
    assert [(r.window_start.hour, r.level, r.n) for r in result.collect()] == [(10, "INFO", 4), (20, "INFO", 4), (21, "INFO", 4)]
    assert 1 <= len(committed_epochs(spark, f"{scratch}/work/result")) <= 2


def test_new_files_with_old_modification_times_count(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    batch(spark, 0, 3).coalesce(1).write.parquet(landing)
    assert dict(incremental.run_incremental_level_totals(spark, landing, work).collect()) == {"INFO": 3}
    before = set(os.listdir(landing))
    batch(spark, 10, 2).coalesce(1).write.mode("append").parquet(landing)
    month_ago = time.time() - 30 * 86_400
    for name in set(os.listdir(landing)) - before:
        os.utime(f"{landing}/{name}", (month_ago, month_ago))
    assert dict(incremental.run_incremental_level_totals(spark, landing, work).collect()) == {"INFO": 5}


@pytest.mark.parametrize(
    "job",
    [
        reports.streaming_level_totals_job,
        reports.streaming_level_counts_by_interval_job,
        reports.streaming_busiest_intervals_job,
        reports.streaming_longest_match_job,
        corrections.streaming_dedup_level_totals_job,
        reports.streaming_arrival_window_counts_job,
    ],
)
def test_reports_resume_after_a_stop(spark, scratch, job):
    table = f"{scratch}/log_lines.parquet"
    batch(spark, 0, 12, "ERROR").write.parquet(table)
    first = job(spark, scratch, f"{scratch}/work").collect()
    batch(spark, 100, 7, "ERROR").write.mode("append").parquet(table)
    resumed = job(spark, scratch, f"{scratch}/work").collect()
    assert resumed == job(spark, scratch).collect()
    assert first and (resumed != first or job is reports.streaming_longest_match_job)


def test_failure_between_result_and_checkpoint_repeats_nothing(spark, scratch):
    """The epoch is written, then the run fails before its progress is recorded."""
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    batch(spark, 0, 6).write.parquet(landing)
    write = epoch_writer(f"{work}/totals", ["level"])

    def write_and_fail(rows, epoch_id):
        write(rows, epoch_id)
        raise RuntimeError("stopped here")

    stream = level_totals_stream(stream_log_lines(spark, landing)).writeStream.outputMode("complete")
    query = stream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(write_and_fail).start()
    with pytest.raises(Exception, match="stopped here"):
        query.awaitTermination()
    assert len(committed_epochs(spark, f"{work}/totals")) == 1
    batch(spark, 50, 3).write.mode("append").parquet(landing)
    assert dict(incremental.run_incremental_level_totals(spark, landing, work).collect()) == {"INFO": 9}


def test_ordered_result_is_sorted_once(spark, scratch, monkeypatch):
    """The result is gathered and then sorted, not sorted in ranges that one task holds together."""
    batch, plans = spark.range(500).selectExpr("cast(id % 97 as string) AS level", "id AS n"), []
    write = type(batch).write
    monkeypatch.setattr(type(batch), "write", property(lambda df: plans.append(df._jdf.queryExecution().toString()) or write.fget(df)))
    epoch_writer(f"{scratch}/totals", ["level", "n"])(batch, 0)
    assert "rangepartitioning" not in plans[0]
    rows = [tuple(row) for row in spark.read.parquet(f"{scratch}/totals/epoch={0:020d}").collect()]
    assert rows == sorted((str(i % 97), i) for i in range(500))
