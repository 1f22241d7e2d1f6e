"""Jobs about how lines landed: files, hosts, days, repeats and lateness.

Counts per file are aggregated before they meet the file listing, so the
join sees one row per (file, key) however many lines a file holds. Jobs that
need a listing attribute on every record (event times) join the listing by
`attach_file_attributes`, broadcast within a checked size and sharded beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.clock import valid_clock
from logsift.functions.patterns import LINE_PATTERN
from logsift.jobs.reports import load_lines, load_records
from logsift.jobs.sql import LINE_PATTERN_RE2, clock_interval_sql, records_cte, valid_clock_sql
from logsift.operators.dedup import dedup_log_lines
from logsift.operators.eventtime import delay_seconds, floor_window, gap_sessions, with_event_time
from logsift.operators.files import attach_file_attributes, skipped_by_folder_read
from logsift.operators.records import malformed_lines, parse_log_records, well_formed
from logsift.plans.reports import level_totals
from logsift.session import bounded_broadcast, fresh_dir
from logsift.sources.tables import read_log_files, read_log_lines


def _per_file_level_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("file_id", "level").agg(F.count(F.lit(1)).alias("n"))


def level_totals_by_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per host and level; unlisted files count under a null host."""
    per_file = _per_file_level_counts(load_records(spark, tables_dir))
    joined = attach_file_attributes(per_file, read_log_files(spark, tables_dir), ["host"])
    totals = joined.groupBy("host", "level").agg(F.sum("n").cast("bigint").alias("n"))
    return totals.orderBy(F.col("host").asc_nulls_first(), "level")


def level_totals_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per day folder and level; files without a day count under null."""
    per_file = _per_file_level_counts(load_records(spark, tables_dir))
    joined = attach_file_attributes(per_file, read_log_files(spark, tables_dir), ["day"])
    totals = joined.groupBy("day", "level").agg(F.sum("n").cast("bigint").alias("n"))
    return totals.orderBy(F.col("day").asc_nulls_first(), "level")


def malformed_lines_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows parsing drops, written to a quarantine folder and read back."""
    bad = malformed_lines(load_lines(spark, tables_dir))
    path = quarantine_dir or fresh_dir(spark, "malformed-lines")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parse_quality_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, parsed, malformed, null lines and distinct offsets."""
    lines = load_lines(spark, tables_dir)
    flags = lines.select(
        "file_id",
        "byte_offset",
        well_formed(F.col("line"), LINE_PATTERN).cast("int").alias("_ok"),
        F.col("line").isNull().cast("int").alias("_null"),
    )
    per_file = flags.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_ok").cast("bigint").alias("parsed"),
        F.sum("_null").cast("bigint").alias("null_lines"),
        F.countDistinct("byte_offset").alias("distinct_offsets"),
    )
    joined = attach_file_attributes(per_file, read_log_files(spark, tables_dir), ["path"])
    return joined.select(
        "file_id",
        "path",
        "rows",
        "parsed",
        (F.col("rows") - F.col("parsed")).alias("malformed"),
        "null_lines",
        "distinct_offsets",
    )


def skipped_file_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files a folder read would miss, with their landed and parsed rows."""
    skipped = read_log_files(spark, tables_dir).where(skipped_by_folder_read(F.col("path"))).select("file_id", "path")
    # Only lines of these files are matched against the line pattern.
    ids, _ = bounded_broadcast(skipped.select("file_id"))
    lines = load_lines(spark, tables_dir).join(ids, "file_id", "left_semi")
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(well_formed(F.col("line")).cast("int")).cast("bigint").alias("parsed"),
    )
    return per_file.join(skipped, "file_id").select("file_id", "path", "rows", "parsed")


def orphan_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file ids missing from the listing; empty when every line is accounted for."""
    per_file = read_log_lines(spark, tables_dir).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    listed = read_log_files(spark, tables_dir).select("file_id")
    return per_file.join(listed, "file_id", "left_anti")


def dedup_log_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file line, the copy that landed first."""
    return dedup_log_lines(read_log_lines(spark, tables_dir))


def level_totals_deduplicated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 3 over file lines counted once each."""
    return level_totals(parse_log_records(dedup_log_lines(read_log_lines(spark, tables_dir))))


def _timed_records(spark: SparkSession, tables_dir: str, records: DataFrame | None = None) -> DataFrame:
    records = load_records(spark, tables_dir) if records is None else records
    with_files = attach_file_attributes(records, read_log_files(spark, tables_dir), ["host", "day"])
    return with_event_time(with_files)


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and level: records, those landing over an hour late, and the largest delay."""
    timed = _timed_records(spark, tables_dir)
    delay = delay_seconds(F.col("received_at"), F.col("event_ms"))
    return (
        timed.select("host", "level", delay.alias("_delay"))
        .groupBy("host", "level")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum((F.col("_delay") > 3600).cast("int")).cast("bigint").alias("late"),
            F.max("_delay").alias("max_delay_seconds"),
        )
        .orderBy(F.col("host").asc_nulls_first(), "level")
    )


def on_time_event_window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 15-minute event-time window and level: records landing within 10 minutes, and the rest."""
    timed = _timed_records(spark, tables_dir)
    on_time = F.unix_micros("received_at") <= (F.col("event_ms") + 600_000) * 1000
    return (
        timed.select(floor_window(F.col("event_ms"), 900_000).alias("window_start"), "level", on_time.alias("_ok"))
        .groupBy("window_start", "level")
        .agg(
            F.sum(F.col("_ok").cast("int")).cast("bigint").alias("on_time"),
            F.sum((~F.col("_ok")).cast("int")).cast("bigint").alias("late"),
        )
        .orderBy("window_start", "level")
    )


def arrival_window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per level in five-minute windows of landing time."""
    records = load_records(spark, tables_dir)
    start = floor_window(F.unix_millis("received_at"), 300_000)
    return (
        records.select(start.alias("window_start"), "level")
        .groupBy("window_start", "level")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"), "level", "n")
        .orderBy("window_start", "level")
    )


def thread_activity_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each thread in a file, split by quiet gaps of more than 60 seconds.

    Repeated deliveries are removed last, so a first copy of a line that is damaged
    or carries no valid time does not hide a later good one.
    """
    records = load_records(spark, tables_dir).where(valid_clock(F.col("ts_text")))
    timed = _timed_records(spark, tables_dir, dedup_log_lines(records))
    errors = (F.col("level") == "ERROR").cast("int")
    sessions = gap_sessions(timed.withColumn("errors", errors), ["file_id", "thread"], "event_ms", 60_000, ["errors"])
    return sessions.select(
        "file_id",
        "thread",
        F.timestamp_millis("first_ms").alias("session_start"),
        F.timestamp_millis("last_ms").alias("session_end"),
        F.col("n").alias("records"),
        "errors",
    )


# ---------------------------------------------------------------- reference SQL

_RECORDS = "WITH " + records_cte()

LEVEL_TOTALS_BY_HOST_SQL = (
    _RECORDS
    + """
SELECT f.host, r.level, CAST(count(*) AS BIGINT) AS n
FROM records r LEFT JOIN log_files f USING (file_id)
GROUP BY ALL ORDER BY f.host NULLS FIRST, r.level"""
)

LEVEL_TOTALS_BY_DAY_SQL = (
    _RECORDS
    + """
SELECT f.day, r.level, CAST(count(*) AS BIGINT) AS n
FROM records r LEFT JOIN log_files f USING (file_id)
GROUP BY ALL ORDER BY f.day NULLS FIRST, r.level"""
)

MALFORMED_LINES_SQL = (
    _RECORDS
    + """
SELECT file_id, byte_offset, line, received_at FROM log_lines
WHERE line IS NULL OR NOT regexp_full_match(line, '""" + LINE_PATTERN_RE2 + """')"""
)

PARSE_QUALITY_BY_FILE_SQL = f"""
SELECT l.file_id, f.path, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE regexp_full_match(l.line, '{LINE_PATTERN_RE2}')) AS BIGINT) AS parsed,
  CAST(count(*) - count(*) FILTER (WHERE regexp_full_match(l.line, '{LINE_PATTERN_RE2}')) AS BIGINT) AS malformed,
  CAST(count(*) FILTER (WHERE l.line IS NULL) AS BIGINT) AS null_lines,
  CAST(count(DISTINCT l.byte_offset) AS BIGINT) AS distinct_offsets
FROM log_lines l LEFT JOIN log_files f USING (file_id)
GROUP BY l.file_id, f.path"""

SKIPPED_FILE_LINES_SQL = f"""
SELECT l.file_id, f.path, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE regexp_full_match(l.line, '{LINE_PATTERN_RE2}')) AS BIGINT) AS parsed
FROM log_lines l JOIN log_files f USING (file_id)
WHERE starts_with(regexp_extract(f.path, '[^/]*$', 0), '.') OR starts_with(regexp_extract(f.path, '[^/]*$', 0), '_')
   OR contains(f.path, '/archive/') OR NOT starts_with(f.path, '/data/logs/day=')
GROUP BY l.file_id, f.path"""

ORPHAN_LINES_SQL = """
SELECT file_id, CAST(count(*) AS BIGINT) AS rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM log_lines WHERE file_id NOT IN (SELECT file_id FROM log_files)
GROUP BY file_id"""

DEDUP_LOG_LINES_SQL = """
SELECT file_id, byte_offset, line, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset
                               ORDER BY received_at, line ASC NULLS LAST) AS rn
  FROM log_lines)
WHERE rn = 1"""

LEVEL_TOTALS_DEDUPLICATED_SQL = (
    "WITH dedup AS (" + DEDUP_LOG_LINES_SQL + "),\n"
    + records_cte(source="dedup")
    + "\nSELECT level, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY level ORDER BY level"
)

def _timed_sql(records: str = _RECORDS) -> str:
    return (
        records
        + f""",
timed AS (
  SELECT r.*, f.host, f.day,
    CAST(coalesce(CAST(f.day AS TIMESTAMP), date_trunc('day', timezone('UTC', r.received_at))) + {clock_interval_sql()} AS TIMESTAMP) AS event_time
  FROM records r LEFT JOIN log_files f USING (file_id)
  WHERE {valid_clock_sql()}
)"""
    )


_TIMED = _timed_sql()

LATE_ARRIVAL_REPORT_SQL = (
    _TIMED
    + """
SELECT host, level, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE epoch_us(timezone('UTC', received_at)) - epoch_us(event_time) > 3600000000) AS BIGINT) AS late,
  max((epoch_us(timezone('UTC', received_at)) - epoch_us(event_time)) / 1000000.0) AS max_delay_seconds
FROM timed GROUP BY ALL ORDER BY host NULLS FIRST, level"""
)

ON_TIME_EVENT_WINDOW_COUNTS_SQL = (
    _TIMED
    + """
SELECT time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start, level,
  CAST(count(*) FILTER (WHERE timezone('UTC', received_at) <= event_time + INTERVAL 10 MINUTES) AS BIGINT) AS on_time,
  CAST(count(*) FILTER (WHERE timezone('UTC', received_at) > event_time + INTERVAL 10 MINUTES) AS BIGINT) AS late
FROM timed GROUP BY ALL ORDER BY window_start, level"""
)

ARRIVAL_WINDOW_COUNTS_SQL = (
    _RECORDS
    + """
SELECT time_bucket(INTERVAL 5 MINUTES, timezone('UTC', received_at)) AS window_start,
  time_bucket(INTERVAL 5 MINUTES, timezone('UTC', received_at)) + INTERVAL 5 MINUTES AS window_end,
  level, CAST(count(*) AS BIGINT) AS n
FROM records GROUP BY ALL ORDER BY window_start, level"""
)

# Records with a valid time first, then the copy of each file line that landed first.
THREAD_ACTIVITY_SESSIONS_SQL = (
    _timed_sql(
        "WITH "
        + records_cte(name="all_records")
        + """,
records AS (
  SELECT * FROM all_records WHERE """
        + valid_clock_sql()
        + """
  QUALIFY row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY received_at, line ASC NULLS LAST) = 1
)"""
    )
    + """,
gaps AS (
  SELECT file_id, thread, level, event_time,
    lag(event_time) OVER (PARTITION BY file_id, thread ORDER BY event_time) AS prev
  FROM timed
),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 60 SECONDS THEN 1 ELSE 0 END)
    OVER (PARTITION BY file_id, thread ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM gaps
)
SELECT file_id, thread, min(event_time) AS session_start, max(event_time) AS session_end,
  CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS errors
FROM numbered GROUP BY file_id, thread, session_no"""
)
