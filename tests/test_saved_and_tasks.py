"""Saved reports, the task runner, the single-pass job and the records table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from logsift.jobs import tasks
from logsift.jobs.reports import load_records
from logsift.operators.records import parse_log_records
from logsift.plans.reports import busiest_intervals, level_counts_by_interval, level_totals, longest_match_by_level
from logsift.sources.tables import  table_path

SCALE = "sf0.01"


@pytest.mark.parametrize("task", [0, 5, True, None, "1"])
def test_bad_task_is_rejected_before_reading(spark, scratch, task):
    out = f"{scratch}/out"
    with pytest.raises(ValueError):
        tasks.run_report_task(spark, task, f"{scratch}/no-input", out)
    assert not os.path.exists(out)


def test_missing_arguments_are_rejected(spark, scratch):
    with pytest.raises(ValueError):
        tasks.run_report_task(spark, 1, "", f"{scratch}/out")
    with pytest.raises(ValueError):
        tasks.run_report_task(spark, 1, f"{scratch}/in", "")


def test_existing_output_is_refused_and_kept(spark, scratch):
    out = f"{scratch}/out"
    os.makedirs(out)
    with open(f"{out}/keep", "w") as fh:
        fh.write("x")
    with pytest.raises(FileExistsError):
        tasks.run_report_task(spark, 3, table_path(tables_dir(SCALE), "log_lines"), out)
    assert os.listdir(out) == ["keep"]


def test_each_task_writes_its_report(spark, scratch):
    records = load_records(spark, tables_dir(SCALE))
    expected = {1: level_counts_by_interval, 2: busiest_intervals, 3: level_totals, 4: longest_match_by_level}
    for task, report in expected.items():
        got = tasks.run_report_task(spark, task, table_path(tables_dir(SCALE), "log_lines"), f"{scratch}/t{task}")
        want = [",".join(str(v) for v in row) for row in report(records).collect()]
        assert [r.line for r in got.orderBy("line_no").collect()] == want


def test_single_pass_equals_tasks_alone(spark, scratch):
    dirs = {t: f"{scratch}/all-{t}" for t in (1, 2, 3, 4)}
    combined = tasks.all_reports_single_pass(spark, tables_dir(SCALE), dirs)
    for task in (1, 2, 3, 4):
        alone = tasks.run_report_task(spark, task, table_path(tables_dir(SCALE), "log_lines"), f"{scratch}/alone-{task}")
        mine = combined.where(F.col("task") == task).orderBy("line_no").select("line_no", "line")
        assert mine.collect() == alone.orderBy("line_no").collect()


def test_single_pass_refuses_before_writing(spark, scratch):
    dirs = {t: f"{scratch}/x-{t}" for t in (1, 2, 3, 4)}
    os.makedirs(dirs[4])
    with pytest.raises(FileExistsError):
        tasks.all_reports_single_pass(spark, tables_dir(SCALE), dirs)
    assert not any(os.path.exists(dirs[t]) for t in (1, 2, 3))


def test_records_table_reruns_reports(spark, scratch):
    path = f"{scratch}/records"
    table = tasks.write_parsed_records_table(spark, tables_dir(SCALE), path)
    assert "day=__HIVE_DEFAULT_PARTITION__" in os.listdir(path)
    records = load_records(spark, tables_dir(SCALE))
    for report in (level_counts_by_interval, busiest_intervals, level_totals, longest_match_by_level):
        assert report(table).collect() == report(records).collect()
    with pytest.raises(FileExistsError):
        tasks.write_parsed_records_table(spark, tables_dir(SCALE), path)


def test_records_table_prunes_days(spark, scratch):
    import datetime as dt

    path = f"{scratch}/records"
    tasks.write_parsed_records_table(spark, tables_dir(SCALE), path)
    one_day = tasks.read_parsed_records_table(spark, path).where(F.col("day") == F.lit(dt.date(2024, 3, 5)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-03-05" in plan
    assert one_day.select("day").distinct().collect() == [(dt.date(2024, 3, 5),)]


def test_tasks_take_all_settings(spark, scratch):
    # Made-up dated lines.
    dated = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3})\s(\[.+\])\s(ERROR|WARN|DEBUG|INFO)\s+(.*)\s-\s(.+)"
    lines = [
        "2024-03-05 10:01:00.000 [a] WARN  x.Y - slow query", "2024-03-06 10:09:00.000 [a] WARN  x.Y - slow query",
        "2024-03-05 11:00:00.000 [a] ERROR x.Y - slow query", "2024-03-05 10:02:00.000 [a] WARN  x.Y - fine",
    ]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{scratch}/in")
    settings = {"pattern": "slow \\w+", "time_format": "yyyy-MM-dd HH:mm:ss.SSS", "interval_seconds": 600, "level": "WARN"}
    expected = {
        1: ["10:00:00 - 10:09:59,WARN,2", "11:00:00 - 11:09:59,ERROR,1"],
        2: ["10:00:00 - 10:09:59,2"],
        3: ["ERROR,1", "WARN,3"],
        4: ["ERROR,10", "WARN,10"],
    }
    for task, want in expected.items():
        got = tasks.run_report_task(spark, task, f"{scratch}/in", f"{scratch}/out{task}", line_pattern=dated, **settings)
        assert [r.line for r in got.orderBy("line_no").collect()] == want
    records = parse_log_records(spark.read.parquet(f"{scratch}/in"), dated)
    both = tasks.write_all_reports(records, {t: f"{scratch}/all{t}" for t in expected}, **settings).collect()
    assert {t: [r.line for r in both if r.task == t] for t in expected} == expected
