"""Joining rows to the file listing: broadcast and sharded paths agree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import tables_dir
from logsift.jobs.reports import load_records
from logsift.operators.files import attach_file_attributes, skipped_by_folder_read
from logsift.plans.analysis import busiest_intervals_by_host
from logsift.sources.tables import read_log_files


def test_sharded_join_equals_broadcast(spark):
    records = load_records(spark, tables_dir("sf0.01")).select("file_id", "byte_offset", "level")
    files = read_log_files(spark, tables_dir("sf0.01"))
    small = attach_file_attributes(records, files, ["host", "day"])
    sharded = attach_file_attributes(records, files, ["host", "day"], max_broadcast_rows=0, salt_shards=7)
    assert sorted(small.collect()) == sorted(sharded.collect())
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert "_shard" in plan


def test_hot_and_unlisted_files(spark):
    rows = [(1, i) for i in range(500)] + [(2, 0), (3, 0)]
    df = spark.createDataFrame(rows, "file_id bigint, byte_offset bigint")
    files = spark.createDataFrame([(1, "web-01", dt.date(2024, 3, 4)), (2, "web-02", None)], "file_id bigint, host string, day date")
    got = attach_file_attributes(df, files, ["host", "day"], max_broadcast_rows=0, salt_shards=4)
    counts = {(r.file_id, r.host): r.n for r in got.groupBy("file_id", "host").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {(1, "web-01"): 500, (2, "web-02"): 1, (3, None): 1}


def test_files_of_one_host_are_counted_together(spark):
    # Made-up records: files 1 and 2 belong to one host, file 3 is not listed.
    hits = [(1, "10:00:01.000"), (2, "10:04:59.999"), (2, "10:05:00.000"), (3, "10:00:00.000"), (None, "10:00:00.000")]
    rows = [(f, t, "ERROR", "a hit") for f, t in hits] + [(1, "10:05:00.000", "WARN", "a hit"), (1, "10:05:00.000", "ERROR", "none")]
    records = spark.createDataFrame(rows, "file_id bigint, ts_text string, level string, message string")
    files = spark.createDataFrame([(1, "web-01"), (2, "web-01")], "file_id bigint, host string")
    got = [tuple(r) for r in busiest_intervals_by_host(records, files, pattern="hit").collect()]
    assert got == [
        (None, "10:00:00 - 10:04:59", 2, 1),
        ("web-01", "10:00:00 - 10:04:59", 2, 1),
        ("web-01", "10:05:00 - 10:09:59", 1, 2),
    ]


def test_folder_read_skips(spark):
    paths = [
        "/data/logs/day=2024-03-07/web-03/b0000012/app.1.log.gz",
        "/data/logs/day=2024-03-08/web-04/b0000003/.app.3.log.crc",
        "/data/logs/day=2024-03-08/web-04/b0000003/_app.3.log",
        "/data/logs/day=2024-03-09/web-07/b0000002/archive/app.2.log",
        "/data/logs/console/web-01/console.out",
        "/data/logs/legacy/app.log",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r.s for r in df.select(skipped_by_folder_read(F.col("path")).alias("s")).collect()]
    assert got == [False, True, True, True, True, True]


def test_spreading_keyless_lines_splits_a_repeated_line(spark):
    from logsift.session import spread_for_parsing

    # Made-up text input: one line repeated many times, as blank lines are.
    lines = spark.createDataFrame([("",)] * 800 + [("x",)] * 8, "line string").coalesce(1)
    spread = spread_for_parsing(lines)
    sizes = spread.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in sizes) < 800
