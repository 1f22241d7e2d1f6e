"""Running the report tasks by number, all at once, or from a saved records table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.clock import clock_seconds, interval_label, interval_start
from logsift.functions.patterns import INTERVAL_SECONDS, LINE_PATTERN, REPORT_LEVEL, SEARCH_PATTERN, TIME_FORMAT
from logsift.functions.text import all_matches
from logsift.jobs.reports import load_records
from logsift.operators.aggregates import busiest_first
from logsift.operators.files import attach_file_attributes
from logsift.operators.records import parse_log_records
from logsift.plans.reports import busiest_intervals, level_counts_by_interval, level_totals, longest_match_by_level
from logsift.session import cut_lineage, fresh_dir, path_exists, spread_for_parsing
from logsift.sources.report_files import read_report_lines, refuse_existing, write_report
from logsift.sources.tables import read_log_files, table_path
from logsift.sources.text import scan_log_lines

TASKS = {1: level_counts_by_interval, 2: busiest_intervals, 3: level_totals, 4: longest_match_by_level}

RECORDS_TABLE_SCHEMA = (
    "file_id bigint, byte_offset bigint, host string, ts_text string, thread string, level string, "
    "logger string, message string, day date"
)
RECORDS_TABLE_COLUMNS = ("file_id", "byte_offset", "host", "day", "ts_text", "thread", "level", "logger", "message")


def _read_lines(spark: SparkSession, input_path: str, input_format: str) -> DataFrame:
    if input_format == "text":
        return spread_for_parsing(scan_log_lines(spark, input_path))
    if input_format == "parquet":
        lines = spark.read.parquet(input_path)
        keys = [c for c in ("file_id", "byte_offset") if c in lines.columns]
        return spread_for_parsing(lines, *keys)
    raise ValueError(f"input_format must be 'parquet' or 'text', got {input_format!r}")


def run_report_task(
    spark: SparkSession,
    task: int,
    input_path: str,
    output_dir: str,
    input_format: str = "parquet",
    line_pattern: str = LINE_PATTERN,
    pattern: str = SEARCH_PATTERN,
    time_format: str = TIME_FORMAT,
    interval_seconds: int = INTERVAL_SECONDS,
    level: str = REPORT_LEVEL,
) -> DataFrame:
    """Run task 1-4 on the lines at `input_path` and write its report to `output_dir`.

    Each task takes the settings it uses: the line pattern in all, the search
    pattern in 1, 2 and 4, time format and interval width in 1 and 2, and the
    level in 2.

    A bad task number, a missing argument or an existing output folder is
    rejected before any line is read, and nothing is written. Returns the
    written report read back as `line_no, line`.
    """
    if isinstance(task, bool) or task not in TASKS:
        raise ValueError(f"task must be one of 1, 2, 3, 4, got {task!r}")
    if not input_path:
        raise ValueError("an input location is required")
    if not output_dir:
        raise ValueError("an output location is required")
    refuse_existing(spark, output_dir)
    records = parse_log_records(_read_lines(spark, input_path, input_format), line_pattern)
    timing = {"interval_seconds": interval_seconds, "time_format": time_format}
    settings = {1: {"pattern": pattern, **timing}, 2: {"level": level, "pattern": pattern, **timing}, 3: {}, 4: {"pattern": pattern}}
    write_report(TASKS[task](records, **settings[task]), output_dir)
    return read_report_lines(spark, output_dir)


def run_report_task_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 over the landed lines, written to a new folder and read back as text."""
    output = fresh_dir(spark, "task-1")
    return run_report_task(spark, 1, table_path(tables_dir, "log_lines"), output)


def combined_report_table(
    records: DataFrame,
    pattern: str = SEARCH_PATTERN,
    interval_seconds: int = INTERVAL_SECONDS,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """One small table from which all four reports follow.

    One row per (level, interval start): all records, pattern-bearing
    records and the longest match. The search runs once per record: the
    match list gives both whether the record is a hit and its longest match.
    """
    lengths = F.transform(all_matches(F.col("message"), pattern), lambda m: F.length(m))
    per_record = records.select(
        "level",
        interval_start(clock_seconds(F.col("ts_text"), time_format), interval_seconds).alias("_start"),
        lengths.alias("_lens"),
    )
    return per_record.groupBy("level", "_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.size("_lens") > 0).cast("int")).cast("bigint").alias("hits"),
        F.max(F.array_max("_lens")).cast("bigint").alias("max_len"),
    )


def reports_from_combined(
    combined: DataFrame, level: str = REPORT_LEVEL, interval_seconds: int = INTERVAL_SECONDS
) -> dict[int, DataFrame]:
    """The four task reports derived from `combined_report_table`."""
    label = interval_label(F.col("_start"), interval_seconds).alias("time_interval")
    hits = combined.where(F.col("hits") > 0)
    task1 = hits.select(label, "level", F.col("hits").alias("n")).orderBy("time_interval", "level")
    task2 = hits.where(F.col("level") == level).select(label, F.col("hits").alias("n")).orderBy(*busiest_first())
    task3 = combined.groupBy("level").agg(F.sum("records").cast("bigint").alias("n")).orderBy("level")
    task4 = (
        combined.where(F.col("max_len").isNotNull())
        .groupBy("level")
        .agg(F.max("max_len").cast("bigint").alias("max_len"))
        .orderBy("level")
    )
    return {1: task1, 2: task2, 3: task3, 4: task4}


def all_reports_single_pass(
    spark: SparkSession, tables_dir: str, output_dirs: dict[int, str] | None = None
) -> DataFrame:
    """Parse the landed lines once and write the four task reports to four new folders."""
    dirs = output_dirs or {t: fresh_dir(spark, f"task-{t}") for t in TASKS}
    for path in dirs.values():
        refuse_existing(spark, path)
    return write_all_reports(load_records(spark, tables_dir), dirs)


def write_all_reports(
    records: DataFrame,
    output_dirs: dict[int, str],
    pattern: str = SEARCH_PATTERN,
    time_format: str = TIME_FORMAT,
    interval_seconds: int = INTERVAL_SECONDS,
    level: str = REPORT_LEVEL,
) -> DataFrame:
    """Write the four task reports of `records` to their new folders, from one pass.

    The combined table is checkpointed to the shared folder, so the four
    writes read it instead of the records, and a lost executor does not send
    them back to the raw logs. Fails before writing when any folder exists.
    Returns `task, line_no, line` for every written line.
    """
    spark = records.sparkSession
    for path in output_dirs.values():
        refuse_existing(spark, path)
    combined = cut_lineage(combined_report_table(records, pattern, interval_seconds, time_format))
    reports = reports_from_combined(combined, level, interval_seconds)
    # The four writes only read the small checkpointed table; they are
    # submitted together so their short jobs share the cluster.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        for done in [pool.submit(write_report, report, output_dirs[task]) for task, report in reports.items()]:
            done.result()
    out = None
    for task in reports:
        lines = read_report_lines(spark, output_dirs[task]).select(
            F.lit(task).cast("int").alias("task"), "line_no", "line"
        )
        out = lines if out is None else out.unionByName(lines)
    return out


def all_reports_single_pass_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four task reports from one parse, written to four new folders."""
    return all_reports_single_pass(spark, tables_dir)


def write_parsed_records_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Parse once and save the records with host and day, partitioned by day.

    Records of unlisted files or files without a day keep them null. Refuses
    an existing table location. Returns the table as read back.
    """
    path = table_dir or fresh_dir(spark, "parsed-records")
    if path_exists(spark, path):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] table location already exists: {path}")
    records = load_records(spark, tables_dir)
    enriched = attach_file_attributes(records, read_log_files(spark, tables_dir), ["host", "day"])
    # One task per day, and more where adaptive execution splits a large day, so
    # a day's partition gets few files.
    by_day = enriched.select(*RECORDS_TABLE_COLUMNS).hint("rebalance", F.col("day"))
    by_day.write.mode("errorifexists").partitionBy("day").parquet(path)
    return read_parsed_records_table(spark, path)


def read_parsed_records_table(spark: SparkSession, path: str) -> DataFrame:
    """A saved records table, with columns in their documented order."""
    return spark.read.schema(RECORDS_TABLE_SCHEMA).parquet(path).select(*RECORDS_TABLE_COLUMNS)


def write_parsed_records_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records table written to a new location and read back."""
    return write_parsed_records_table(spark, tables_dir)


def level_counts_for_day(spark: SparkSession, table_dir: str, day: date | None = None) -> DataFrame:
    """Task 1 over one file day of a saved records table, by default its latest day.

    Only that day's partition is read. A day that the table lacks gives no rows.
    """
    records = read_parsed_records_table(spark, table_dir)
    day = day or records.agg(F.max("day")).first()[0]
    return level_counts_by_interval(records.where(F.col("day") == F.lit(day)))


def level_counts_for_day_from_records_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 for the latest file day, read from a new records table."""
    path = fresh_dir(spark, "parsed-records")
    write_parsed_records_table(spark, tables_dir, path)
    return level_counts_for_day(spark, path)


# ---------------------------------------------------------------- reference SQL

_TASK1_LINES = """SELECT row_number() OVER (ORDER BY time_interval, level) AS line_no,
  time_interval || ',' || level || ',' || CAST(n AS VARCHAR) AS line FROM task1"""
_TASK2_LINES = """SELECT row_number() OVER (ORDER BY n DESC, time_interval DESC) AS line_no,
  time_interval || ',' || CAST(n AS VARCHAR) AS line FROM task2"""
_TASK3_LINES = "SELECT row_number() OVER (ORDER BY level) AS line_no, level || ',' || CAST(n AS VARCHAR) AS line FROM task3"
_TASK4_LINES = (
    "SELECT row_number() OVER (ORDER BY level) AS line_no, level || ',' || CAST(max_len AS VARCHAR) AS line FROM task4"
)


def _reports_cte(records: str | None = None) -> str:
    """CTEs task1-task4 (the four reports) over a `records` CTE, by default the landed lines."""
    from logsift.jobs.sql import SEARCH_PATTERN_RE2, interval_sql, records_cte

    hit = f"regexp_matches(message, '{SEARCH_PATTERN_RE2}')"
    return f"""WITH {records or records_cte()},
task1 AS (SELECT {interval_sql(300)} AS time_interval, level, count(*) AS n FROM records WHERE {hit} GROUP BY ALL),
task2 AS (SELECT {interval_sql(300)} AS time_interval, count(*) AS n FROM records WHERE level = 'ERROR' AND {hit} GROUP BY ALL),
task3 AS (SELECT level, count(*) AS n FROM records GROUP BY level),
task4 AS (SELECT level, max(length(m)) AS max_len
       FROM (SELECT level, unnest(regexp_extract_all(message, '{SEARCH_PATTERN_RE2}', 0)) AS m FROM records) GROUP BY level)"""


RUN_REPORT_TASK_SQL = _reports_cte() + f"\nSELECT CAST(line_no AS BIGINT) AS line_no, line FROM ({_TASK1_LINES})"

def all_reports_sql(records: str | None = None) -> str:
    """The four written reports as `task, line_no, line`, over a `records` CTE."""
    return (
        _reports_cte(records)
        + "\n"
        + "\nUNION ALL\n".join(
            f"SELECT CAST({t} AS INT) AS task, CAST(line_no AS BIGINT) AS line_no, line FROM ({q})"
            for t, q in ((1, _TASK1_LINES), (2, _TASK2_LINES), (3, _TASK3_LINES), (4, _TASK4_LINES))
        )
    )


ALL_REPORTS_SINGLE_PASS_SQL = all_reports_sql()


def _records_table_sql() -> str:
    from logsift.jobs.sql import records_cte

    return f"""WITH {records_cte()}
SELECT r.file_id, r.byte_offset, f.host, f.day, r.ts_text, r.thread, r.level, r.logger, r.message
FROM records r LEFT JOIN log_files f USING (file_id)"""


WRITE_PARSED_RECORDS_TABLE_SQL = _records_table_sql()


def _latest_day_sql() -> str:
    from logsift.jobs.sql import SEARCH_PATTERN_RE2, interval_sql, records_cte

    return f"""WITH {records_cte()},
dated AS (SELECT r.*, f.day FROM records r JOIN log_files f USING (file_id))
SELECT {interval_sql(300)} AS time_interval, level, count(*) AS n FROM dated
WHERE day = (SELECT max(day) FROM dated) AND regexp_matches(message, '{SEARCH_PATTERN_RE2}') GROUP BY ALL"""


LEVEL_COUNTS_FOR_DAY_FROM_RECORDS_TABLE_SQL = _latest_day_sql()
