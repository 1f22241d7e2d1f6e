"""Analyses over the unified event log: recurring stack traces and forerunners of errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.text import whole_line
from logsift.operators.eventtime import gap_sessions
from logsift.operators.events import without_line_end

# A line of a stack trace: a frame, a count of frames left out, a cause, or an exception's name and text.
TRACE_LINE = r"\s+at .+|\s+\.\.\. \d+ more|Caused by: .+|[\w$.]+(Exception|Error)(: .*)?"

# Lines of a file are put in order by ranges of this many bytes, so a large file is spread over tasks.
RANGE_BYTES = 1 << 20


def stack_traces(resolved: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every run of stack-trace lines: file_id, trace, lines, first_received, event_offset and logger.

    `resolved` comes from `resolve_events`. A run ends at any other row of the file.
    It belongs to the row just before it if that is an event; otherwise event_offset
    and logger are null. Rows are put in order within byte ranges of a file; a run
    that crosses ranges takes its start from the last earlier range that has one, so
    no task orders a whole file.
    """
    text = without_line_end(F.col("line"))
    is_trace = F.coalesce(text.rlike(whole_line(TRACE_LINE)), F.lit(False))
    event = F.when(F.col("reason").isNull(), F.struct(F.col("byte_offset").alias("event_offset"), "logger"))
    rows = resolved.select(
        "file_id",
        "byte_offset",
        F.floor(F.col("byte_offset") / range_bytes).alias("range"),
        is_trace.alias("is_trace"),
        F.when(is_trace, text).alias("text"),
        F.when(is_trace, F.col("received_at")).alias("received_at"),
        F.when(~is_trace, event).alias("event"),
    )
    in_range = Window.partitionBy("file_id", "range").orderBy("byte_offset")
    before = F.lag(F.struct("is_trace", "event")).over(in_range)
    rows = rows.withColumn("before", before)

    # One row per range: its last row, for the first row of the next one.
    tails = rows.groupBy("file_id", "range").agg(F.max_by(F.struct("is_trace", "event"), "byte_offset").alias("tail"))
    in_file = Window.partitionBy("file_id").orderBy("range")
    heads = tails.select("file_id", "range", F.lag("tail").over(in_file).alias("tail"))
    rows = rows.where("is_trace").join(heads, ["file_id", "range"])
    rows = rows.withColumn("before", F.coalesce("before", "tail")).drop("tail")
    opens = ~F.coalesce(F.col("before.is_trace"), F.lit(False))
    rows = rows.withColumn("start", F.when(opens, F.col("byte_offset")))

    # A trace line without a start in its range continues the last one started before it.
    starts = rows.groupBy("file_id", "range").agg(F.max("start").alias("last_start"))
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("file_id", "range", F.max("last_start").over(earlier).alias("carried"))
    so_far = in_range.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("run", F.max("start").over(so_far)).join(starts, ["file_id", "range"])
    runs = rows.withColumn("run", F.coalesce("run", "carried")).groupBy("file_id", "run")
    first = F.min_by(F.struct("received_at", "before.event"), "byte_offset").alias("first")
    ordered = F.sort_array(F.collect_list(F.struct("byte_offset", "text")))["text"]
    traces = runs.agg(F.array_join(ordered, "\n").alias("trace"), F.count("*").alias("lines"), first)
    return traces.select("file_id", "trace", "lines", F.col("first.received_at").alias("first_received"), "first.event.*")


def recurring_traces(traces: DataFrame) -> DataFrame:
    """How often each trace follows records of each logger, in how many files, and when it landed first and last."""
    per_file = traces.groupBy("trace", "logger", "file_id").agg(
        F.count("*").alias("n"), F.min("first_received").alias("first_seen"), F.max("first_received").alias("last_seen")
    )
    return per_file.groupBy("trace", "logger").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count("*").alias("files"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def error_precursors(events: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Which loggers' warnings come before which loggers' errors, and how much more often than before their other events.

    An event follows a warning if the same file holds one that is earlier by more
    than 0 and at most `within_seconds`. Per pair with at least one such error: the
    logger's errors, those after a warning, and that share over its errors and over
    all its events.

    The time after warnings of one logger in a file is kept as spans that don't
    overlap, so an event meets each warning logger at most once, however dense a burst
    of warnings is. Spans and events meet within slices of `within_seconds`.
    """
    width = within_seconds * 1000
    timed = events.select("file_id", "logger", "level", F.unix_millis("event_time").alias("ms"))
    warned = timed.where("level = 'WARN'").groupBy("file_id", F.col("logger").alias("warn_logger"), "ms").agg(F.count("*"))
    spans = gap_sessions(warned, ["file_id", "warn_logger"], "ms", width)

    def part(ms: Column) -> Column:
        return F.floor(ms / width)

    last = F.col("last_ms") + width
    spans = spans.select(
        "file_id", "warn_logger", "first_ms", last.alias("until_ms"), F.explode(F.sequence(part(F.col("first_ms")), part(last))).alias("part")
    )
    # Equal events of one moment count together.
    moments = timed.groupBy("file_id", "logger", "ms").agg(
        F.count("*").alias("n"), F.count_if(F.col("level") == "ERROR").alias("errors")
    )
    moments = moments.withColumn("part", part(F.col("ms")))
    after = moments.join(spans, ["file_id", "part"]).where("ms > first_ms and ms <= until_ms")
    after = after.groupBy("warn_logger", F.col("logger").alias("error_logger")).agg(
        F.sum("errors").alias("errors_after"), F.sum("n").alias("events_after")
    )
    totals = moments.groupBy(F.col("logger").alias("error_logger")).agg(F.sum("errors").alias("errors"), F.sum("n").alias("events"))
    return after.where("errors_after > 0").join(totals, "error_logger").select(
        "warn_logger",
        "error_logger",
        "errors",
        "errors_after",
        (F.col("errors_after") / F.col("errors")).alias("error_share"),
        (F.col("events_after") / F.col("events")).alias("usual_share"),
    )
