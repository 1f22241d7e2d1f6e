"""Dated events from the lines of every layout that the hosts write.

Besides the plain layout a line may start with a container runtime's prefix
(`2024-03-04T10:00:00.000Z stdout F `), with a date in front of the time, or with
both, and it may end with a carriage return. All are read in one pass. A line that
gives no event keeps its text and gets a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.clock import clock_millis
from logsift.operators.dedup import dedup_log_lines
from logsift.operators.eventtime import MILLIS_PER_DAY
from logsift.operators.files import attach_file_attributes
from logsift.operators.records import parse_log_records

# What may stand before the time of day: a container prefix (its date captured) and a date.
LINE_HEAD = r"\A(?:(\d{4}-\d{2}-\d{2})T\S+ (?:stdout|stderr) F )?(?:(\d{4}-\d{2}-\d{2}) )?"

EVENT_COLUMNS = ("file_id", "byte_offset", "host", "event_time", "thread", "level", "logger", "message")
REJECT_COLUMNS = ("file_id", "byte_offset", "host", "line", "received_at", "reason")


def without_line_end(text: Column) -> Column:
    """`text` less one carriage return at its end."""
    return F.regexp_replace(text, F.lit(r"\r\z"), F.lit(""))


def resolve_events(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file line: an event, or a line set aside with a `reason`.

    Repeated deliveries of a file line count once, the one that landed first
    deciding. An event's date is the line's own, else that of the container prefix,
    else the file's day, else the UTC date of landing (`date_from`: 'line', 'prefix',
    'file' or 'landing'). Clock fields above their range roll over. Events have a
    null reason; others are 'null line', 'blank line', 'no record' or 'no such date'
    and keep null captures or time.
    """
    given = attach_file_attributes(dedup_log_lines(lines), files, ("host", "day"))
    head = F.regexp_extract("line", LINE_HEAD, 0)
    split = given.withColumns(
        {
            "_prefix_date": F.nullif(F.regexp_extract("line", LINE_HEAD, 1), F.lit("")),
            "_line_date": F.nullif(F.regexp_extract("line", LINE_HEAD, 2), F.lit("")),
            "_rest": without_line_end(F.substring("line", F.length(head) + 1, F.length("line"))),
        }
    )
    parsed = parse_log_records(split, text_col="_rest", keep_malformed=True)
    written = F.coalesce("_line_date", "_prefix_date")
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    date = F.when(written.isNotNull(), written.try_cast("date")).otherwise(F.coalesce("day", landed))
    source = (
        F.when(F.col("_line_date").isNotNull(), "line")
        .when(F.col("_prefix_date").isNotNull(), "prefix")
        .when(F.col("day").isNotNull(), "file")
        .otherwise("landing")
    )
    reason = (
        F.when(F.col("line").isNull(), "null line")
        .when(F.col("line").rlike(r"\A\s*\z"), "blank line")
        .when(F.col("level").isNull(), "no record")
        .when(date.isNull(), "no such date")
    )
    time = F.timestamp_millis(F.unix_date(date).cast("long") * MILLIS_PER_DAY + clock_millis(F.col("ts_text")))
    resolved = parsed.withColumns({"event_time": time, "date_from": source, "reason": reason})
    return resolved.drop("_prefix_date", "_line_date", "_rest", "day")
