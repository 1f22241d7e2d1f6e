"""Analysis jobs over a tables folder; see `logsift.plans.analysis`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.jobs.reports import RECORD_COLUMNS, load_records
from logsift.jobs.sql import SEARCH_PATTERN_RE2, interval_sql, records_cte
from logsift.operators.records import parse_log_records
from logsift.plans import analysis as plans
from logsift.session import spread_for_parsing
from logsift.sources.tables import read_log_files, read_log_lines


def thread_counts_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per thread and level, most active first."""
    return plans.counts_by_level_and(load_records(spark, tables_dir), "thread").select("thread", "level", "n")


def logger_counts_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per logger and level, most active first."""
    return plans.counts_by_level_and(load_records(spark, tables_dir), "logger").select("logger", "level", "n")


def top_busiest_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest intervals of pattern-bearing ERROR records."""
    return plans.top_busiest_intervals(load_records(spark, tables_dir), 10)


def busiest_intervals_all_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 for all levels at once, ranked within each level."""
    return plans.busiest_intervals_all_levels(load_records(spark, tables_dir))


def busiest_interval_per_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level, its busiest interval of pattern-bearing records."""
    return plans.busiest_interval_per_level(load_records(spark, tables_dir))


def match_length_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and records per level and match length."""
    return plans.match_length_histogram(load_records(spark, tables_dir))


def longest_match_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest matched strings per level."""
    return plans.longest_match_examples(load_records(spark, tables_dir))


def error_share_by_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ERROR records per five-minute interval."""
    return plans.error_share_by_interval(load_records(spark, tables_dir))


def interval_level_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 as one row per interval with a column per level."""
    return plans.interval_level_pivot(load_records(spark, tables_dir))


def level_counts_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 counts with interval subtotals and a grand total."""
    return plans.level_counts_rollup(load_records(spark, tables_dir))


def cumulative_counts_through_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 counts with running totals per level."""
    return plans.cumulative_counts_through_day(load_records(spark, tables_dir))


def error_burst_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals with an ERROR count more than three deviations above the mean."""
    return plans.error_burst_intervals(load_records(spark, tables_dir))


def distinct_threads_per_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct threads per five-minute interval."""
    return plans.distinct_threads_per_interval(load_records(spark, tables_dir))


def interval_width_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 at widths of 1, 5, 15 and 60 minutes."""
    return plans.interval_width_sweep(load_records(spark, tables_dir))


def busiest_intervals_by_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 per host, ranked within each host."""
    return plans.busiest_intervals_by_host(load_records(spark, tables_dir), read_log_files(spark, tables_dir))


def approx_distinct_threads_per_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct threads per interval and level."""
    return plans.approx_distinct_threads_per_interval(load_records(spark, tables_dir))


def approx_match_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile match length per level."""
    return plans.approx_match_length_quantiles(load_records(spark, tables_dir))


def approx_top_loggers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loggers producing at least one percent of all records."""
    return plans.frequent_loggers(load_records(spark, tables_dir), 0.01)


def sample_records_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the records, independent per record."""
    sampled = plans.sample_lines(read_log_lines(spark, tables_dir), 0.01)
    return parse_log_records(spread_for_parsing(sampled, "file_id", "byte_offset")).select(*RECORD_COLUMNS)


# ---------------------------------------------------------------- reference SQL

_RECORDS = "WITH " + records_cte()
_HITS = f"regexp_matches(message, '{SEARCH_PATTERN_RE2}')"
_I300 = interval_sql(300)
_TASK1 = (
    _RECORDS
    + f""",
task1 AS (SELECT {_I300} AS time_interval, level, CAST(count(*) AS BIGINT) AS n FROM records WHERE {_HITS} GROUP BY ALL)"""
)

THREAD_COUNTS_BY_LEVEL_SQL = (
    _RECORDS + "\nSELECT thread, level, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY ALL ORDER BY n DESC, thread, level"
)

LOGGER_COUNTS_BY_LEVEL_SQL = (
    _RECORDS + "\nSELECT logger, level, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY ALL ORDER BY n DESC, logger, level"
)

TOP_BUSIEST_INTERVALS_SQL = (
    _RECORDS
    + f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, time_interval DESC) AS BIGINT) AS position, time_interval, n
FROM (SELECT {_I300} AS time_interval, CAST(count(*) AS BIGINT) AS n FROM records
      WHERE level = 'ERROR' AND {_HITS} GROUP BY ALL)
ORDER BY position LIMIT 10"""
)

BUSIEST_INTERVALS_ALL_LEVELS_SQL = (
    _TASK1
    + """
SELECT level, time_interval, n,
  CAST(row_number() OVER (PARTITION BY level ORDER BY n DESC, time_interval DESC) AS BIGINT) AS position
FROM task1 ORDER BY level, position"""
)

BUSIEST_INTERVAL_PER_LEVEL_SQL = (
    _TASK1
    + """
SELECT level, arg_max(time_interval, (n, time_interval)) AS time_interval, max(n) AS n, CAST(count(*) AS BIGINT) AS intervals
FROM task1 GROUP BY level ORDER BY level"""
)

MATCH_LENGTH_HISTOGRAM_SQL = (
    _RECORDS
    + f""",
m AS (SELECT row_number() OVER () AS rid, level, unnest(regexp_extract_all(message, '{SEARCH_PATTERN_RE2}', 0)) AS t FROM records)
SELECT level, CAST(length(t) AS BIGINT) AS match_len, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(DISTINCT rid) AS BIGINT) AS records
FROM m GROUP BY ALL ORDER BY level, match_len"""
)

LONGEST_MATCH_EXAMPLES_SQL = (
    _RECORDS
    + f""",
m AS (SELECT level, unnest(regexp_extract_all(message, '{SEARCH_PATTERN_RE2}', 0)) AS t FROM records),
mx AS (SELECT level, max(length(t)) AS max_len FROM m GROUP BY level)
SELECT m.level, t AS match_text, CAST(length(t) AS BIGINT) AS match_len, CAST(count(*) AS BIGINT) AS occurrences
FROM m JOIN mx ON m.level = mx.level AND length(m.t) = mx.max_len
GROUP BY ALL ORDER BY m.level, occurrences DESC, match_text"""
)

ERROR_SHARE_BY_INTERVAL_SQL = (
    _RECORDS
    + f"""
SELECT {_I300} AS time_interval, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE level = 'ERROR') AS DOUBLE) / count(*) AS share
FROM records GROUP BY ALL ORDER BY time_interval"""
)

INTERVAL_LEVEL_PIVOT_SQL = (
    _TASK1
    + """
SELECT time_interval,
  CAST(coalesce(sum(n) FILTER (WHERE level = 'DEBUG'), 0) AS BIGINT) AS debug,
  CAST(coalesce(sum(n) FILTER (WHERE level = 'ERROR'), 0) AS BIGINT) AS error,
  CAST(coalesce(sum(n) FILTER (WHERE level = 'INFO'), 0) AS BIGINT) AS info,
  CAST(coalesce(sum(n) FILTER (WHERE level = 'WARN'), 0) AS BIGINT) AS warn,
  CAST(sum(n) AS BIGINT) AS total
FROM task1 GROUP BY time_interval ORDER BY time_interval"""
)

LEVEL_COUNTS_ROLLUP_SQL = (
    _TASK1
    + """
SELECT time_interval, level, CAST(sum(n) AS BIGINT) AS n FROM task1
GROUP BY ROLLUP (time_interval, level) ORDER BY time_interval NULLS LAST, level NULLS LAST"""
)

CUMULATIVE_COUNTS_THROUGH_DAY_SQL = (
    _TASK1
    + """
SELECT time_interval, level, n,
  CAST(sum(n) OVER (PARTITION BY level ORDER BY time_interval ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_n
FROM task1 ORDER BY time_interval, level"""
)

ERROR_BURST_INTERVALS_SQL = (
    _RECORDS
    + f""",
c AS (SELECT {_I300} AS time_interval, CAST(count(*) AS BIGINT) AS n FROM records WHERE level = 'ERROR' GROUP BY ALL),
t AS (SELECT CAST(count(*) AS DOUBLE) AS k, CAST(sum(n) AS DOUBLE) AS total, CAST(sum(n * n) AS DOUBLE) AS squares FROM c),
s AS (SELECT total / k AS m, sqrt(greatest(squares / k - (total / k) * (total / k), 0.0)) AS sd FROM t)
SELECT time_interval, n, (n - m) / sd AS z FROM c, s
WHERE sd > 0 AND n > m + 3 * sd ORDER BY z DESC, time_interval DESC"""
)

DISTINCT_THREADS_PER_INTERVAL_SQL = (
    _RECORDS
    + f"""
SELECT {_I300} AS time_interval, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT thread) AS BIGINT) AS threads
FROM records GROUP BY ALL ORDER BY time_interval"""
)

INTERVAL_WIDTH_SWEEP_SQL = (
    _RECORDS
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT CAST({w} AS INT) AS interval_seconds, {interval_sql(w)} AS time_interval, level, "
        f"CAST(count(*) AS BIGINT) AS n FROM records WHERE {_HITS} GROUP BY ALL"
        for w in (60, 300, 900, 3600)
    )
    + "\nORDER BY interval_seconds, time_interval, level"
)

BUSIEST_INTERVALS_BY_HOST_SQL = (
    _RECORDS
    + f""",
c AS (SELECT f.host, {_I300} AS time_interval, CAST(count(*) AS BIGINT) AS n
      FROM records r LEFT JOIN log_files f USING (file_id)
      WHERE r.level = 'ERROR' AND {_HITS} GROUP BY ALL)
SELECT host, time_interval, n,
  CAST(row_number() OVER (PARTITION BY host ORDER BY n DESC, time_interval DESC) AS BIGINT) AS position
FROM c ORDER BY host NULLS FIRST, position"""
)

# Exact counterparts of the estimating jobs, for checking their error bounds.
EXACT_DISTINCT_THREADS_SQL = (
    _RECORDS
    + f"""
SELECT {_I300} AS time_interval, level, CAST(count(DISTINCT thread) AS BIGINT) AS threads
FROM records GROUP BY ALL"""
)

EXACT_LOGGER_COUNTS_SQL = _RECORDS + "\nSELECT logger, CAST(count(*) AS BIGINT) AS n FROM records GROUP BY logger"

MATCH_LENGTHS_SQL = (
    _RECORDS
    + f"""
SELECT level, CAST(length(t) AS BIGINT) AS match_len
FROM (SELECT level, unnest(regexp_extract_all(message, '{SEARCH_PATTERN_RE2}', 0)) AS t FROM records)"""
)

