"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from conftest import spark_rows, tables_dir
from logsift.jobs import landing, reports
from logsift.streaming import incremental

JOBS = [
    landing.late_arrival_report_job,
    landing.on_time_event_window_counts_job,
    landing.arrival_window_counts_job,
    landing.thread_activity_sessions_job,
    reports.dated_layout_level_counts_job,
    reports.level_counts_odd_width_job,
    incremental.upsert_daily_level_totals_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_another_zone(spark, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(spark_rows(job(spark, tables_dir("sf0.001"))), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        kolkata = sorted(spark_rows(job(spark, tables_dir("sf0.001"))), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == kolkata


@pytest.mark.parametrize(
    "job",
    [reports.level_counts_by_interval_job, reports.dated_layout_level_counts_job, landing.late_arrival_report_job],
    ids=lambda j: j.__name__,
)
def test_same_result_without_ansi_mode(spark, job):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(spark_rows(job(spark, tables_dir("sf0.001"))), key=repr)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted(spark_rows(job(spark, tables_dir("sf0.001"))), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
