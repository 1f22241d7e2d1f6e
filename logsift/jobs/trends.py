"""Jobs that follow each host's logging over time, from the unified event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.jobs.events import read_events, write_event_log
from logsift.plans import trends
from logsift.session import fresh_dir

SUMMARIES_SCHEMA = "host string, date date, thread binary, message binary"


def add_daily_summaries(events: DataFrame, summaries_dir: str) -> None:
    """Add the summaries of `events`, such as those of a new day, to the table at `summaries_dir`.

    Nothing that was added before is read. Events of a known date, and events added
    twice, are merged when the table is queried.
    """
    trends.daily_summaries(events).write.mode("append").parquet(summaries_dir)


def distinct_threads_by_day_range(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """Different threads and messages per host over the last 1, 7 and 30 days, from saved summaries alone."""
    return trends.distinct_by_day_range(spark.read.schema(SUMMARIES_SCHEMA).parquet(summaries_dir))


def distinct_threads_by_day_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of all landed lines, from summaries saved in a new folder."""
    path = fresh_dir(spark, "daily-summaries")
    add_daily_summaries(read_events(spark, write_event_log(spark, tables_dir)), path)
    return distinct_threads_by_day_range(spark, path)


def count_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from which a host logs a level more or less often than before."""
    return trends.count_change_points(read_events(spark, write_event_log(spark, tables_dir)))
