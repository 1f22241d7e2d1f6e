"""Jobs over the unified event log and its file lines: the log itself, recurring stack traces,
forerunners of errors, clocks that are off, and content that never landed.

The log is written in one pass as two tables side by side in one folder, the
events and the lines set aside; the other jobs read it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.clock import valid_clock
from logsift.jobs import landing
from logsift.jobs.sql import records_cte, valid_clock_sql
from logsift.operators.dedup import dedup_log_lines
from logsift.operators.events import EVENT_COLUMNS, REJECT_COLUMNS, resolve_events
from logsift.plans import events as plans
from logsift.plans.coverage import clock_offsets, coverage_gaps
from logsift.session import fresh_dir, path_exists, spread_for_parsing
from logsift.sources.tables import read_log_files, read_log_lines

RESOLVED_SCHEMA = (
    "file_id bigint, byte_offset bigint, line string, received_at timestamp, host string, ts_text string, "
    "thread string, level string, logger string, message string, event_time timestamp, date_from string, reason string"
)


def write_event_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> str:
    """Write events and lines set aside to the subfolders of a new folder, and return the folder.

    Refuses an existing folder.
    """
    path = log_dir or fresh_dir(spark, "event-log")
    if path_exists(spark, path):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] log location already exists: {path}")
    lines = spread_for_parsing(read_log_lines(spark, tables_dir), "file_id", "byte_offset")
    resolved = resolve_events(lines, read_log_files(spark, tables_dir))
    kind = F.when(F.col("reason").isNull(), "event").otherwise("set_aside")
    resolved.withColumn("kind", kind).write.partitionBy("kind").parquet(path)
    return path


def read_resolved(spark: SparkSession, log_dir: str) -> DataFrame:
    """All file lines of an event log, events and others."""
    return spark.read.schema(RESOLVED_SCHEMA).parquet(log_dir)


def read_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """The events of an event log."""
    resolved = spark.read.schema(f"{RESOLVED_SCHEMA}, kind string").parquet(log_dir)
    return resolved.where("kind = 'event'").select(*EVENT_COLUMNS)


def read_rejects(spark: SparkSession, log_dir: str) -> DataFrame:
    """The lines that an event log set aside, each with its reason."""
    resolved = spark.read.schema(f"{RESOLVED_SCHEMA}, kind string").parquet(log_dir)
    return resolved.where("kind = 'set_aside'").select(*REJECT_COLUMNS)


def unified_event_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file line that is a record in any of the hosts' layouts, as a dated event."""
    return read_events(spark, write_event_log(spark, tables_dir))


def recurring_stack_traces_job(spark: SparkSession, tables_dir: str, traced_dir: str | None = None) -> DataFrame:
    """How often each stack trace recurs after records of each logger.

    The events that have a trace are written to `traced_dir`, by default a new
    folder, with the trace attached.
    """
    log_dir = write_event_log(spark, tables_dir)
    path = fresh_dir(spark, "stack-traces")
    plans.stack_traces(read_resolved(spark, log_dir)).write.parquet(path)
    traces = spark.read.parquet(path)
    of_event = traces.where("event_offset is not null").select("file_id", F.col("event_offset").alias("byte_offset"), "trace")
    traced = read_events(spark, log_dir).join(of_event, ["file_id", "byte_offset"]).select(*EVENT_COLUMNS, "trace")
    traced.write.parquet(traced_dir or fresh_dir(spark, "traced-events"))
    return plans.recurring_traces(traces)


def error_precursors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loggers whose warnings precede errors of a logger, with the shares of its errors and of all its events."""
    return plans.error_precursors(read_events(spark, write_event_log(spark, tables_dir)))


def file_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte ranges of each file that never landed, or landed under several positions."""
    return coverage_gaps(dedup_log_lines(read_log_lines(spark, tables_dir)), read_log_files(spark, tables_dir))


def host_clock_offsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each host's clock runs ahead of the others, per date.

    Only events with a valid time and a date written by the host itself count.
    """
    resolved = read_resolved(spark, write_event_log(spark, tables_dir))
    dated = resolved.where("reason is null and host is not null and date_from <> 'landing'")
    return clock_offsets(dated.where(valid_clock(F.col("ts_text"))))


# ---------------------------------------------------------------- reference SQL

_HEAD_RE2 = r"\A(?:(\d{4}-\d{2}-\d{2})T[^\t\n\x0B\f\r ]+ (?:stdout|stderr) F )?(?:(\d{4}-\d{2}-\d{2}) )?"

EVENTS_CTE = f"""deduplicated AS ({landing.DEDUP_LOG_LINES_SQL}),
heads AS (
  SELECT l.file_id, l.byte_offset, l.received_at, f.host, f.day,
    nullif(regexp_extract(l.line, '{_HEAD_RE2}', 1), '') AS prefix_date,
    nullif(regexp_extract(l.line, '{_HEAD_RE2}', 2), '') AS line_date,
    regexp_replace(substr(l.line, length(regexp_extract(l.line, '{_HEAD_RE2}', 0)) + 1), '\\r\\z', '') AS line
  FROM deduplicated l LEFT JOIN log_files f USING (file_id)
),
{records_cte(source="heads", keep="file_id, byte_offset, received_at, host, day, prefix_date, line_date")},
dated AS (
  SELECT *, CASE WHEN coalesce(line_date, prefix_date) IS NOT NULL THEN try_cast(coalesce(line_date, prefix_date) AS DATE)
    ELSE coalesce(day, CAST(timezone('UTC', received_at) AS DATE)) END AS event_date
  FROM records
),
events AS (
  SELECT file_id, byte_offset, host, CAST(event_date AS TIMESTAMP) + to_milliseconds(
      CAST(substr(ts_text, 1, 2) AS BIGINT) * 3600000 + CAST(substr(ts_text, 4, 2) AS BIGINT) * 60000
      + CAST(substr(ts_text, 7, 2) AS BIGINT) * 1000 + CAST(substr(ts_text, 10, 3) AS BIGINT)) AS event_time,
    thread, level, logger, message
  FROM dated WHERE event_date IS NOT NULL
)"""

UNIFIED_EVENT_LOG_SQL = f"WITH {EVENTS_CTE}\nSELECT * FROM events"

RECURRING_STACK_TRACES_SQL = f"""WITH {EVENTS_CTE},
lines AS (
  SELECT d.file_id, d.byte_offset, d.received_at, regexp_replace(d.line, '\\r\\z', '') AS text, e.logger
  FROM deduplicated d LEFT JOIN events e USING (file_id, byte_offset)
),
marked AS (
  SELECT *, coalesce(regexp_full_match(text,
      '[\\t\\n\\x0B\\f\\r ]+at [^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]+|[\\t\\n\\x0B\\f\\r ]+\\.\\.\\. \\d+ more'
      '|Caused by: [^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]+|[\\w$.]+(Exception|Error)(: [^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*)?'),
    false) AS is_trace,
    row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS place,
    lag(logger) OVER (PARTITION BY file_id ORDER BY byte_offset) AS logger_before
  FROM lines
),
numbered AS (SELECT *, place - row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS run FROM marked WHERE is_trace),
traces AS (
  SELECT file_id, string_agg(text, chr(10) ORDER BY byte_offset) AS trace,
    arg_min(struct_pack(logger := logger_before), byte_offset).logger AS logger, arg_min(received_at, byte_offset) AS seen
  FROM numbered GROUP BY file_id, run
)
SELECT trace, logger, count(*) AS n, count(DISTINCT file_id) AS files, timezone('UTC', min(seen)) AS first_seen,
  timezone('UTC', max(seen)) AS last_seen
FROM traces GROUP BY trace, logger"""

ERROR_PRECURSORS_SQL = f"""WITH {EVENTS_CTE},
numbered AS (SELECT *, row_number() OVER () AS id FROM events),
warnings AS (SELECT DISTINCT file_id, logger AS warn_logger, event_time AS warned FROM events WHERE level = 'WARN'),
followers AS (
  SELECT DISTINCT w.warn_logger, e.logger AS error_logger, e.level, e.id
  FROM numbered e JOIN warnings w
    ON e.file_id = w.file_id AND w.warned < e.event_time AND w.warned >= e.event_time - INTERVAL 300 SECONDS
),
pairs AS (
  SELECT warn_logger, error_logger, count(*) AS after, count(*) FILTER (WHERE level = 'ERROR') AS errors_after
  FROM followers GROUP BY ALL
),
totals AS (
  SELECT logger AS error_logger, count(*) AS n, count(*) FILTER (WHERE level = 'ERROR') AS errors FROM events GROUP BY ALL
)
SELECT warn_logger, error_logger, errors, errors_after, errors_after / errors AS error_share, after / n AS usual_share
FROM pairs JOIN totals USING (error_logger) WHERE errors_after > 0"""


FILE_COVERAGE_GAPS_SQL = f"""WITH deduplicated AS ({landing.DEDUP_LOG_LINES_SQL}),
spans AS (SELECT file_id, byte_offset AS first, byte_offset + coalesce(strlen(line), 0) + 1 AS last FROM deduplicated),
sizes AS (SELECT *, regexp_matches(path, '\\.(gz|bz2)$') AS packed FROM log_files),
ends AS (
  SELECT file_id, 0 AS place, 0 AS change FROM spans UNION ALL SELECT file_id, first, 1 FROM spans
  UNION ALL SELECT file_id, last, -1 FROM spans
  UNION ALL SELECT file_id, 0, 0 FROM sizes WHERE NOT packed UNION ALL SELECT file_id, size_bytes, 0 FROM sizes WHERE NOT packed
),
edges AS (SELECT file_id, place, sum(change) AS change FROM ends GROUP BY ALL),
pieces AS (
  SELECT file_id, place, lead(place) OVER w AS until, sum(change) OVER w AS depth FROM edges WINDOW w AS (PARTITION BY file_id ORDER BY place)
),
kinds AS (
  SELECT *, CASE WHEN depth = 0 THEN 'missing' WHEN depth > 1 THEN 'overlap' ELSE 'once' END AS kind FROM pieces WHERE until IS NOT NULL
),
opened AS (SELECT *, CASE WHEN lag(kind) OVER (PARTITION BY file_id ORDER BY place) = kind THEN 0 ELSE 1 END AS opens FROM kinds),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY file_id ORDER BY place) AS part FROM opened),
found AS (
  SELECT file_id, kind, min(place) AS range_start, max(until) AS range_end FROM numbered WHERE kind <> 'once' GROUP BY file_id, kind, part
  UNION ALL SELECT file_id, 'missing', 0, NULL FROM sizes WHERE packed AND file_id NOT IN (SELECT file_id FROM spans)
)
SELECT file_id, path, kind, range_start, range_end FROM found LEFT JOIN log_files USING (file_id)"""

HOST_CLOCK_OFFSETS_SQL = f"""WITH {EVENTS_CTE},
delays AS (
  SELECT e.host, CAST(e.event_time AS DATE) AS date, epoch_us(timezone('UTC', d.received_at)) - epoch_us(e.event_time) AS delay
  FROM events e JOIN dated d USING (file_id, byte_offset)
  WHERE e.host IS NOT NULL AND coalesce(d.line_date, d.prefix_date, CAST(d.day AS VARCHAR)) IS NOT NULL AND {valid_clock_sql("d.ts_text")}
),
hosts AS (SELECT host, date, count(*) AS records, quantile_disc(delay, 0.5) AS delay_us FROM delays GROUP BY ALL),
dates AS (SELECT date, quantile_disc(delay_us, 0.5) AS usual FROM hosts GROUP BY ALL)
SELECT host, date, records, delay_us, usual - delay_us AS ahead_us FROM hosts JOIN dates USING (date)"""
