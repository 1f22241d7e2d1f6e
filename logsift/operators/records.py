"""Table operators over log lines and parsed log records.

A record is a line that matches the line pattern as a whole. The five capture
groups of that pattern become the columns `ts_text, thread, level, logger,
message`; every other input column is carried along unchanged, so ids and
user columns reach the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.clock import check_width, time_interval
from logsift.functions.patterns import LINE_PATTERN, REPORT_LEVEL, SEARCH_PATTERN, TIME_FORMAT
from logsift.functions.text import all_matches, contains_match, whole_line

RECORD_FIELDS = ("ts_text", "thread", "level", "logger", "message")

# Joins the five captures into one string so the line pattern runs once per
# line. NUL cannot start a default line; lines that contain it take a slower,
# exact path.
_SEP = "\u0000"
_PACKED = "__packed"
_PARTS = "__parts"


def _pack(line: Column, anchored: str) -> Column:
    replacement = _SEP + _SEP.join(f"${i}" for i in range(1, len(RECORD_FIELDS) + 1))
    return F.regexp_replace(line, F.lit(anchored), F.lit(replacement))


def _parts(line: Column, packed: Column, anchored: str) -> Column:
    """The captures as an array (index 1..5), or null when the line does not match.

    A replaced line starts with NUL; an unmatched line comes back unchanged,
    so only a line that itself starts with NUL needs a second look, and only
    a line containing NUL needs the captures extracted one by one.
    """
    matched = F.when(line.startswith(_SEP), line.rlike(anchored)).otherwise(packed.startswith(_SEP))
    exact = F.array(*[F.regexp_extract(line, anchored, i) for i in range(len(RECORD_FIELDS) + 1)])
    return F.when(matched, F.when(F.instr(line, _SEP) > 0, exact).otherwise(F.split(packed, _SEP)))


def _check_groups(line_pattern: str) -> None:
    import re

    try:
        groups = re.compile(line_pattern).groups
    except re.error:
        return  # Java syntax Python cannot read; Spark reports missing groups itself.
    if groups < len(RECORD_FIELDS):
        raise ValueError(f"line pattern needs {len(RECORD_FIELDS)} capture groups, found {groups}")


def parse_log_records(
    lines: DataFrame, line_pattern: str = LINE_PATTERN, text_col: str = "line", keep_malformed: bool = False
) -> DataFrame:
    """Turn lines into records, dropping every line that is not well-formed.

    A line is well-formed when `line_pattern` matches all of it (Java rules,
    case-sensitive, greedy captures). Null lines, stack traces, blank lines,
    unknown or lower-case levels and lines with a trailing carriage return are
    dropped. One output row per well-formed input row, repeats kept. With
    `keep_malformed` the dropped rows stay, their captures being null.

    The pattern is evaluated once per line inside a generator, which also
    keeps later filters on the captures from being pushed below it and
    evaluating the pattern again.
    """
    _check_groups(line_pattern)
    anchored = whole_line(line_pattern)
    line = F.col(text_col)
    cols = [F.col(c) for c in lines.columns]
    packed = lines.select(*cols, _pack(line, anchored).alias(_PACKED))
    split = packed.select(*cols, _parts(line, F.col(_PACKED), anchored).alias(_PARTS))
    parts = F.col(_PARTS)
    record = F.struct(*[parts[i + 1].alias(name) for i, name in enumerate(RECORD_FIELDS)])
    expand = F.inline_outer if keep_malformed else F.inline
    return split.select(*cols, expand(F.when(parts.isNotNull(), F.array(record))))


def malformed_lines(lines: DataFrame, line_pattern: str = LINE_PATTERN, text_col: str = "line") -> DataFrame:
    """Rows that `parse_log_records` drops: null lines and lines that do not match.

    Input columns are returned unchanged; repeats are kept.
    """
    anchored = whole_line(line_pattern)
    line = F.col(text_col)
    return lines.where(F.coalesce(~line.rlike(anchored), F.lit(True)))


def well_formed(line: Column, line_pattern: str = LINE_PATTERN) -> Column:
    """Boolean column: the line is a record (false for null)."""
    return F.coalesce(line.rlike(whole_line(line_pattern)), F.lit(False))


def filter_level(records: DataFrame, level: str = REPORT_LEVEL) -> DataFrame:
    """Keep records of exactly `level`: case-sensitive equality, not a threshold."""
    return records.where(F.col("level") == F.lit(level))


def filter_message_pattern(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Keep records whose message contains `pattern` anywhere.

    Only the message is searched, never the logger or text before the last
    ` - `. A record is kept once however many matches it holds.
    """
    return records.where(contains_match(F.col("message"), pattern))


def assign_time_interval(
    records: DataFrame, interval_seconds: int = 300, time_format: str = TIME_FORMAT
) -> DataFrame:
    """Add `time_interval`, the record's fixed-width time-of-day bucket label.

    Days fold together, the end is inclusive and no time zone applies; see
    `logsift.functions.clock`.
    """
    check_width(interval_seconds)
    return records.withColumn("time_interval", time_interval(F.col("ts_text"), interval_seconds, time_format))


def extract_pattern_matches(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """One row per match of `pattern` in the message, with its position and length.

    Matches are leftmost, as long as possible and non-overlapping. `match_pos`
    is the 0-based ordinal of the match within its record; records without a
    match give no row.
    """
    cols = [F.col(c) for c in records.columns]
    exploded = records.select(*cols, F.posexplode(all_matches(F.col("message"), pattern)).alias("match_pos", "match_text"))
    return exploded.select(
        *cols,
        F.col("match_pos").cast("bigint").alias("match_pos"),
        F.col("match_text"),
        F.length("match_text").cast("bigint").alias("match_len"),
    )
