"""Keyed aggregations, orderings and the task runner on plain text logs."""

from __future__ import annotations

import os

from logsift.jobs import tasks
from logsift.operators.aggregates import count_by_key, max_by_key, sort_by_count_desc, with_position
from logsift.operators.records import parse_log_records
from logsift.plans.reports import level_totals
from test_parsing import corpus


def test_count_by_key_counts_rows_or_adds_weights(spark):
    df = spark.createDataFrame([("a", 2), ("a", 5), ("b", 1)], "k string, w bigint")
    assert sorted(tuple(r) for r in count_by_key(df, "k").collect()) == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in count_by_key(df, ["k"], weight="w").collect()) == [("a", 7), ("b", 1)]


def test_max_by_key_ignores_nulls(spark):
    df = spark.createDataFrame([("a", 2), ("a", None), ("b", None)], "k string, v bigint")
    assert sorted(tuple(r) for r in max_by_key(df, "k", "v").collect()) == [("a", 2), ("b", None)]


def test_sort_by_count_desc_breaks_ties_by_later_key(spark):
    df = spark.createDataFrame([("10:00", 1), ("11:00", 3), ("12:00", 1)], "time_interval string, n bigint")
    got = [tuple(r) for r in sort_by_count_desc(df).collect()]
    assert got == [("11:00", 3), ("12:00", 1), ("10:00", 1)]
    from pyspark.sql import functions as F

    ranked = with_position(df, [F.col("n").desc(), F.col("time_interval").desc()]).orderBy("position")
    assert [r.position for r in ranked.collect()] == [1, 2, 3]


def test_task_runner_reads_text_logs(spark, scratch):
    folder = f"{scratch}/logs"
    os.makedirs(folder)
    text = "\n".join(line for line in corpus() if line is not None)
    with open(f"{folder}/app.log", "w", encoding="utf-8") as fh:
        fh.write(text + "\n")
    got = tasks.run_report_task(spark, 3, folder, f"{scratch}/out", input_format="text")
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    want = [f"{r.level},{r.n}" for r in level_totals(parse_log_records(lines)).collect()]
    assert [r.line for r in got.orderBy("line_no").collect()] == want
    # A carriage return ends a line in text files, so that line parses here.
    assert want == ["DEBUG,1", "ERROR,5", "INFO,4", "WARN,2"]


def test_task_runner_on_input_without_records(spark, scratch):
    folder = f"{scratch}/logs"
    os.makedirs(folder)
    # Made-up input holding only a stack-trace line.
    with open(f"{folder}/app.log", "w", encoding="utf-8") as fh:
        fh.write("\tat app.A.run(A.java:1)\n")
    for task in (1, 2, 3, 4):
        got = tasks.run_report_task(spark, task, folder, f"{scratch}/out-{task}", input_format="text")
        assert got.count() == 0
        assert os.path.isdir(f"{scratch}/out-{task}")
