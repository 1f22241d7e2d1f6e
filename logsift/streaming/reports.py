"""The task reports kept current over a stream of landed log lines.

The batch operators are reused unchanged on the streaming frame: parsing is a
generator, the reports are aggregations. Interval labels carry no date, so
their state is bounded by the number of intervals in a day times the levels
and needs no watermark; nothing is dropped as late. Reports that count each
file line once are in `logsift.streaming.corrections`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.patterns import REPORT_LEVEL, SEARCH_PATTERN
from logsift.functions.text import longest_match_length
from logsift.jobs import landing as batch_landing
from logsift.jobs import reports as batch_reports
from logsift.operators.aggregates import busiest_first
from logsift.operators.records import filter_level, parse_log_records
from logsift.plans.reports import interval_counts
from logsift.session import fresh_dir
from logsift.sources.tables import table_path
from logsift.streaming.sinks import latest_result, run_until_caught_up

# By default a stream ignores files a week older than the newest one, such as
# logs moved or copied with their times kept.
MAX_FILE_AGE = "36500d"

LEVEL_COUNTS_SCHEMA = "level string, n bigint"
INTERVAL_LEVEL_COUNTS_SCHEMA = "time_interval string, level string, n bigint"
INTERVAL_COUNTS_SCHEMA = "time_interval string, n bigint"
MAX_LENGTHS_SCHEMA = "level string, max_len bigint"
ARRIVAL_WINDOWS_SCHEMA = "window_start timestamp, window_end timestamp, level string, n bigint"


def stream_log_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream: a folder of Parquet files, or one Parquet file.

    New files appearing in the folder are picked up by later micro-batches,
    however old their modification times are. The schema is taken from the
    files present now.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def level_totals_stream(lines: DataFrame) -> DataFrame:
    return parse_log_records(lines).groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def level_counts_by_interval_stream(lines: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    return interval_counts(parse_log_records(lines), ("level",), pattern)


def busiest_intervals_stream(lines: DataFrame, level: str = REPORT_LEVEL, pattern: str = SEARCH_PATTERN) -> DataFrame:
    return interval_counts(filter_level(parse_log_records(lines), level), (), pattern)


def longest_match_stream(lines: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    lengths = parse_log_records(lines).select("level", longest_match_length(F.col("message"), pattern).alias("_len"))
    return lengths.where(F.col("_len").isNotNull()).groupBy("level").agg(F.max("_len").cast("bigint").alias("max_len"))


def arrival_window_counts_stream(lines: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Records per level in windows of landing time.

    Files may be picked up in any order, so no row is ever too late. The state
    is one row per window and level.
    """
    counts = parse_log_records(lines).groupBy(F.window("received_at", width), "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "level", "n"
    )


def run_report_stream(
    spark: SparkSession,
    report: DataFrame,
    schema: str,
    name: str,
    order=None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run `report` until caught up and return its current result.

    Result and progress are kept in `work_dir`, by default a new folder. A later
    run with the same folder goes on where this one stopped.
    """
    work_dir = work_dir or fresh_dir(spark, name)
    run_until_caught_up(report, f"{work_dir}/result", f"{work_dir}/checkpoint", "complete", order)
    out = latest_result(spark, f"{work_dir}/result", schema)
    return out.orderBy(*order) if order else out


def streaming_level_totals_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Task 3 over the landed lines read as a stream."""
    lines = stream_log_lines(spark, table_path(tables_dir, "log_lines"))
    return run_report_stream(spark, level_totals_stream(lines), LEVEL_COUNTS_SCHEMA, "level-totals", ["level"], work_dir)


def streaming_level_counts_by_interval_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Task 1 over the landed lines read as a stream."""
    lines = stream_log_lines(spark, table_path(tables_dir, "log_lines"))
    return run_report_stream(spark, level_counts_by_interval_stream(lines), INTERVAL_LEVEL_COUNTS_SCHEMA, "level-counts", ["time_interval", "level"], work_dir)


def streaming_busiest_intervals_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Task 2 over the landed lines read as a stream, busiest first."""
    lines = stream_log_lines(spark, table_path(tables_dir, "log_lines"))
    return run_report_stream(spark, busiest_intervals_stream(lines), INTERVAL_COUNTS_SCHEMA, "busiest-intervals", busiest_first(), work_dir)


def streaming_longest_match_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Task 4 over the landed lines read as a stream."""
    lines = stream_log_lines(spark, table_path(tables_dir, "log_lines"))
    return run_report_stream(spark, longest_match_stream(lines), MAX_LENGTHS_SCHEMA, "longest-match", ["level"], work_dir)


def streaming_arrival_window_counts_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Arrival-time window counts over the landed lines read as a stream."""
    lines = stream_log_lines(spark, table_path(tables_dir, "log_lines"))
    return run_report_stream(spark, arrival_window_counts_stream(lines), ARRIVAL_WINDOWS_SCHEMA, "arrival-windows", ["window_start", "level"], work_dir)


# ------------------------------------------------ reference SQL (batch results)

STREAMING_LEVEL_TOTALS_SQL = batch_reports.LEVEL_TOTALS_SQL
STREAMING_LEVEL_COUNTS_BY_INTERVAL_SQL = batch_reports.LEVEL_COUNTS_BY_INTERVAL_SQL
STREAMING_BUSIEST_INTERVALS_SQL = batch_reports.BUSIEST_INTERVALS_SQL
STREAMING_LONGEST_MATCH_SQL = batch_reports.LONGEST_MATCH_BY_LEVEL_SQL
STREAMING_ARRIVAL_WINDOW_COUNTS_SQL = batch_landing.ARRIVAL_WINDOW_COUNTS_SQL
