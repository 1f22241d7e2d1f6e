"""Report jobs over a tables folder: parse, report, and save.

Each job takes the Spark session and the folder holding the landed tables
(see `logsift.sources.tables`). Jobs that save a report write it to a new
folder (by default a fresh folder under the session's shared folder) and
return the saved report as read back, so what is returned is what was
written. The `*_SQL` constants restate each result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.patterns import (
    ANY_MESSAGE_PATTERN,
    DATED_LINE_PATTERN,
    DATED_TIME_FORMAT,
    LINE_PATTERN,
    REPORT_LEVEL,
    SEARCH_PATTERN,
)
from logsift.jobs.sql import (
    DATED_LINE_PATTERN_RE2,
    SEARCH_PATTERN_RE2,
    interval_sql,
    label_sql,
    records_cte,
)
from logsift.operators.records import (
    assign_time_interval,
    extract_pattern_matches,
    filter_level,
    filter_message_pattern,
    parse_log_records,
)
from logsift.plans.reports import busiest_intervals, level_counts_by_interval, level_totals, longest_match_by_level
from logsift.session import fresh_dir, spread_for_parsing
from logsift.sources.report_files import read_report, refuse_existing, write_report
from logsift.sources.tables import read_log_lines

LEVEL_COUNTS_SCHEMA = "time_interval string, level string, n bigint"
INTERVAL_COUNTS_SCHEMA = "time_interval string, n bigint"
LEVEL_TOTALS_SCHEMA = "level string, n bigint"
MAX_LENGTHS_SCHEMA = "level string, max_len bigint"

RECORD_COLUMNS = ("file_id", "byte_offset", "ts_text", "thread", "level", "logger", "message")


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines, spread over all cores when the scan has few splits."""
    return spread_for_parsing(read_log_lines(spark, tables_dir), "file_id", "byte_offset")


def load_records(spark: SparkSession, tables_dir: str, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """Well-formed records of the landed lines."""
    return parse_log_records(load_lines(spark, tables_dir), line_pattern)


def save_report(report: DataFrame, schema: str, name: str, output_dir: str | None = None) -> DataFrame:
    """Write `report` to a new folder and return it as read back from there."""
    spark = report.sparkSession
    path = output_dir or fresh_dir(spark, name)
    write_report(report, path)
    return read_report(spark, path, schema)


def parse_log_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed landed line as a record with its five captures."""
    return load_records(spark, tables_dir)


def assign_time_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records labelled with their five-minute time-of-day interval."""
    labelled = assign_time_interval(load_records(spark, tables_dir), 300)
    return labelled.select("file_id", "byte_offset", "ts_text", "level", "message", "time_interval")


def extract_pattern_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search-pattern match in the records' messages, with its length."""
    matches = extract_pattern_matches(load_records(spark, tables_dir), SEARCH_PATTERN)
    return matches.select("file_id", "byte_offset", "level", "match_pos", "match_text", "match_len")


def filter_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of level ERROR."""
    return filter_level(load_records(spark, tables_dir), REPORT_LEVEL).select(*RECORD_COLUMNS)


def filter_message_pattern_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose message contains the search pattern."""
    return filter_message_pattern(load_records(spark, tables_dir), SEARCH_PATTERN).select(*RECORD_COLUMNS)


def level_counts_by_interval_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Task 1, saved: pattern-bearing records per five-minute interval and level."""
    if output_dir:
        refuse_existing(spark, output_dir)
    report = level_counts_by_interval(load_records(spark, tables_dir))
    return save_report(report, LEVEL_COUNTS_SCHEMA, "level-counts-by-interval", output_dir)


def busiest_intervals_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Task 2, saved: pattern-bearing ERROR records per interval, busiest first."""
    if output_dir:
        refuse_existing(spark, output_dir)
    report = busiest_intervals(load_records(spark, tables_dir))
    return save_report(report, INTERVAL_COUNTS_SCHEMA, "busiest-intervals", output_dir)


def level_totals_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Task 3, saved: well-formed records per level."""
    if output_dir:
        refuse_existing(spark, output_dir)
    report = level_totals(load_records(spark, tables_dir))
    return save_report(report, LEVEL_TOTALS_SCHEMA, "level-totals", output_dir)


def longest_match_by_level_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Task 4, saved: length of the longest search-pattern match per level."""
    if output_dir:
        refuse_existing(spark, output_dir)
    report = longest_match_by_level(load_records(spark, tables_dir))
    return save_report(report, MAX_LENGTHS_SCHEMA, "longest-match-by-level", output_dir)


def level_counts_hourly_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Task 1 with one-hour intervals, saved."""
    if output_dir:
        refuse_existing(spark, output_dir)
    report = level_counts_by_interval(load_records(spark, tables_dir), interval_seconds=3600)
    return save_report(report, LEVEL_COUNTS_SCHEMA, "level-counts-hourly", output_dir)


def busiest_warn_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 for WARN records."""
    return busiest_intervals(load_records(spark, tables_dir), level="WARN")


def busiest_intervals_any_message_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 with the search disabled: all ERROR records per interval, busiest first."""
    return busiest_intervals(load_records(spark, tables_dir), pattern=ANY_MESSAGE_PATTERN)


def level_counts_odd_width_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 with 420-second intervals, which wrap past midnight."""
    return level_counts_by_interval(load_records(spark, tables_dir), interval_seconds=420)


def dated_layout_level_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 for the dated layout, hourly, with its own line pattern and time format."""
    records = load_records(spark, tables_dir, DATED_LINE_PATTERN)
    return level_counts_by_interval(records, interval_seconds=3600, time_format=DATED_TIME_FORMAT)


def plain_word_search_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 searching for the plain text `slow query`."""
    return level_counts_by_interval(load_records(spark, tables_dir), pattern="slow query")


# ---------------------------------------------------------------- reference SQL

_RECORDS = "WITH " + records_cte()

PARSE_LOG_RECORDS_SQL = _RECORDS + "\nSELECT * FROM records"

ASSIGN_TIME_INTERVAL_SQL = (
    _RECORDS + f"\nSELECT file_id, byte_offset, ts_text, level, message, {interval_sql(300)} AS time_interval FROM records"
)

EXTRACT_PATTERN_MATCHES_SQL = (
    _RECORDS
    + f""",
matches AS (
  SELECT file_id, byte_offset, level, unnest(regexp_extract_all(message, '{SEARCH_PATTERN_RE2}', 0)) AS match_text,
         generate_subscripts(regexp_extract_all(message, '{SEARCH_PATTERN_RE2}', 0), 1) - 1 AS match_pos
  FROM records
)
SELECT file_id, byte_offset, level, CAST(match_pos AS BIGINT) AS match_pos, match_text,
       CAST(length(match_text) AS BIGINT) AS match_len
FROM matches"""
)

FILTER_LEVEL_SQL = (
    _RECORDS + "\nSELECT file_id, byte_offset, ts_text, thread, level, logger, message FROM records WHERE level = 'ERROR'"
)

FILTER_MESSAGE_PATTERN_SQL = (
    _RECORDS
    + "\nSELECT file_id, byte_offset, ts_text, thread, level, logger, message FROM records"
    + f"\nWHERE regexp_matches(message, '{SEARCH_PATTERN_RE2}')"
)


def _level_counts_sql(width: int, search: str = SEARCH_PATTERN_RE2, cte: str = _RECORDS, label: str | None = None) -> str:
    lab = label or interval_sql(width)
    return (
        cte
        + f"""
SELECT {lab} AS time_interval, level, CAST(count(*) AS BIGINT) AS n
FROM records WHERE regexp_matches(message, '{search}')
GROUP BY ALL ORDER BY time_interval, level"""
    )


def _busiest_sql(level: str, search: str = SEARCH_PATTERN_RE2, width: int = 300) -> str:
    return (
        _RECORDS
        + f"""
SELECT {interval_sql(width)} AS time_interval, CAST(count(*) AS BIGINT) AS n
FROM records WHERE level = '{level}' AND regexp_matches(message, '{search}')
GROUP BY ALL ORDER BY n DESC, time_interval DESC"""
    )


LEVEL_COUNTS_BY_INTERVAL_SQL = _level_counts_sql(300)
LEVEL_COUNTS_HOURLY_SQL = _level_counts_sql(3600)
LEVEL_COUNTS_ODD_WIDTH_SQL = _level_counts_sql(420)
PLAIN_WORD_SEARCH_COUNTS_SQL = _level_counts_sql(300, search="slow query")
BUSIEST_INTERVALS_SQL = _busiest_sql("ERROR")
BUSIEST_WARN_INTERVALS_SQL = _busiest_sql("WARN")
BUSIEST_INTERVALS_ANY_MESSAGE_SQL = _busiest_sql("ERROR", search="(.+)")

LEVEL_TOTALS_SQL = _RECORDS + "\nSELECT level, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY level ORDER BY level"

LONGEST_MATCH_BY_LEVEL_SQL = (
    _RECORDS
    + f"""
SELECT level, CAST(max(length(m)) AS BIGINT) AS max_len
FROM (SELECT level, unnest(regexp_extract_all(message, '{SEARCH_PATTERN_RE2}', 0)) AS m FROM records)
GROUP BY level ORDER BY level"""
)

# Dated layout: the date-time is read in UTC; the label keeps the time of day.
DATED_LAYOUT_LEVEL_COUNTS_SQL = _level_counts_sql(
    3600,
    cte="WITH " + records_cte(DATED_LINE_PATTERN_RE2),
    label=label_sql("epoch(strptime(ts_text, '%Y-%m-%d %H:%M:%S.%g'))::BIGINT", 3600),
)

