"""Event time of records and the windows, delays and sessions built on it.

A line carries only a time of day. Its date is the day folder of its file,
or, for files outside day folders, the UTC date on which the line landed.
All arithmetic is on epoch milliseconds, so no session time zone applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.clock import clock_millis, valid_clock

MILLIS_PER_DAY = 86_400_000


def received_millis(received_at: Column) -> Column:
    return F.unix_millis(received_at)


def event_millis(day: Column, received_at: Column, ts_text: Column) -> Column:
    """Epoch milliseconds of a record: its date at the captured time, in UTC."""
    day_number = F.coalesce(F.unix_date(day).cast("bigint"), F.floor(received_millis(received_at) / MILLIS_PER_DAY))
    return day_number * MILLIS_PER_DAY + clock_millis(ts_text)


def with_event_time(records: DataFrame) -> DataFrame:
    """Keep records with a real time of day and add `event_ms` and `event_time`.

    Needs the `day` column of the file listing (null when unknown).
    """
    timed = records.where(valid_clock(F.col("ts_text")))
    ms = event_millis(F.col("day"), F.col("received_at"), F.col("ts_text"))
    return timed.withColumn("event_ms", ms).withColumn("event_time", F.timestamp_millis(F.col("event_ms")))


def floor_window(millis: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned window of `width_ms` holding `millis`, as a timestamp."""
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(width_ms)))


def delay_seconds(received_at: Column, event_ms: Column) -> Column:
    """Seconds from the event time to the landing time, as a double."""
    return (F.unix_micros(received_at) - event_ms * 1000) / F.lit(1_000_000.0)


def join_sessions(parts: DataFrame, keys: list[str], gap_ms: int, sums: Sequence[str] = ()) -> DataFrame:
    """Join pieces of sessions (`first_ms`, `last_ms`, `n` and `sums`) that lie at most `gap_ms` apart.

    Pieces of a key may overlap; each row must be counted in one piece only.
    """
    in_order = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    before = F.max("last_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_ms") - before > gap_ms, F.lit(True))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = [F.sum(name).cast("bigint").alias(name) for name in ("n", *sums)]
    joined = numbered.groupBy(*keys, "_session").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), *totals
    )
    return joined.drop("_session")


def gap_sessions(
    rows: DataFrame,
    keys: list[str],
    time_ms: str,
    gap_ms: int,
    sums: Sequence[str] = (),
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """Sessions of each key: `first_ms`, `last_ms`, `n` rows and the sum of each column of `sums`.

    A session starts at a time whose gap to the previous one of the same key
    exceeds `gap_ms`. Rows are first joined into sessions within a bucket of
    `bucket_ms`, so a key with a large share of all rows is spread over as many
    tasks as it has buckets. These pieces are then joined across buckets in the
    same way. Two pieces of a key lie more than `gap_ms` apart or in different
    buckets, so their number is bounded by the time a key covers, not by its rows.
    """
    start = rows.select(
        *keys,
        F.floor(F.col(time_ms) / F.lit(bucket_ms)).alias("_bucket"),
        F.col(time_ms).alias("first_ms"),
        F.col(time_ms).alias("last_ms"),
        F.lit(1).cast("bigint").alias("n"),
        *(F.col(name).cast("bigint").alias(name) for name in sums),
    )

    in_buckets = join_sessions(start, [*keys, "_bucket"], gap_ms, sums)
    return join_sessions(in_buckets, keys, gap_ms, sums)
