"""The four log reports, each one lazy DataFrame over parsed records.

Every report takes the output of `parse_log_records`, so one parsed table can
feed all of them. Groups without records are absent, never zero.

Interval reports group on the integer second at which the interval starts and
format the label only after aggregation, so the per-record work is integer
arithmetic and the string formatting runs once per output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.clock import check_width, clock_seconds, interval_label, interval_start
from logsift.functions.patterns import (
    INTERVAL_SECONDS,
    REPORT_LEVEL,
    SEARCH_PATTERN,
    TIME_FORMAT,
)
from logsift.functions.text import longest_match_length
from logsift.operators.aggregates import busiest_first, count_by_key, max_by_key, sort_report
from logsift.operators.records import filter_level, filter_message_pattern


def interval_counts(
    records: DataFrame,
    keys: Sequence[str] = ("level",),
    pattern: str | None = SEARCH_PATTERN,
    interval_seconds: int = INTERVAL_SECONDS,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Records per (time_interval, *keys), optionally only pattern-bearing ones.

    Unordered; the callers add the order their report defines.
    """
    width = check_width(interval_seconds)
    hits = records if pattern is None else filter_message_pattern(records, pattern)
    starts = hits.select(
        *keys, interval_start(clock_seconds(F.col("ts_text"), time_format), width).alias("_start")
    )
    counts = count_by_key(starts, ["_start", *keys])
    return counts.select(interval_label(F.col("_start"), width).alias("time_interval"), *keys, "n")


def level_counts_by_interval(
    records: DataFrame,
    pattern: str = SEARCH_PATTERN,
    interval_seconds: int = INTERVAL_SECONDS,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Task 1: pattern-bearing records per time-of-day interval and level.

    Columns `time_interval, level, n`, ordered by interval then level.
    """
    counts = interval_counts(records, ("level",), pattern, interval_seconds, time_format)
    return sort_report(counts, "time_interval", "level")


def busiest_intervals(
    records: DataFrame,
    level: str = REPORT_LEVEL,
    pattern: str = SEARCH_PATTERN,
    interval_seconds: int = INTERVAL_SECONDS,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Task 2: pattern-bearing records of one level per interval, busiest first.

    The level test runs before the search so the costlier regex sees fewer
    rows. Ties put the later interval first. Columns `time_interval, n`.
    """
    counts = interval_counts(filter_level(records, level), (), pattern, interval_seconds, time_format)
    return sort_report(counts, *busiest_first())


def level_totals(records: DataFrame) -> DataFrame:
    """Task 3: all records per level, with no search. Columns `level, n`."""
    return sort_report(count_by_key(records, "level"), "level")


def longest_match_by_level(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Task 4: per level, the length of the longest match (not of the message).

    Each record contributes its longest match, computed inside one expression,
    so no row is generated per match. Levels without any match are absent.
    Columns `level, max_len`.
    """
    lengths = records.select("level", longest_match_length(F.col("message"), pattern).alias("_len"))
    maxima = max_by_key(lengths.where(F.col("_len").isNotNull()), "level", "_len", alias="max_len")
    return sort_report(maxima, "level")
