"""Which bytes of the log files have landed, and how far the hosts' clocks are off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.eventtime import join_sessions
from logsift.session import bounded_broadcast

# Lines of a file are put in order by ranges of this many bytes, so a large file is spread over tasks.
RANGE_BYTES = 1 << 20


def coverage_gaps(lines: DataFrame, files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Byte ranges of each file that no line covers ('missing') or that several do ('overlap').

    `lines` holds each file line once. A line covers its UTF-8 bytes and one for its
    ending. A file ends with its last covered byte or, if larger, at its listed size,
    unless it is compressed; a compressed file without lines is missing from 0 to null.
    """
    end = F.col("byte_offset") + F.coalesce(F.octet_length("line"), F.lit(0)) + 1
    spans = lines.select("file_id", F.col("byte_offset").alias("start"), end.alias("end"))
    spans = spans.withColumn("range", F.floor(F.col("start") / range_bytes))
    ranges = spans.groupBy("file_id", "range").agg(F.max("end").alias("reach"))
    earlier = Window.partitionBy("file_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("file_id", "range", F.coalesce(F.max("reach").over(earlier), F.lit(0)).alias("carried"))
    before = Window.partitionBy("file_id", "range").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # `covered` is where the lines before this one end, at the latest.
    placed = spans.withColumn("reach", F.max("end").over(before)).join(carried, ["file_id", "range"])
    placed = placed.withColumn("covered", F.greatest("reach", "carried"))

    missing = placed.where("start > covered").select("file_id", F.col("covered").alias("range_start"), F.col("start").alias("range_end"))
    twice = placed.where("covered > start").select(
        "file_id", "range", F.col("start").alias("first_ms"), F.least("end", "covered").alias("last_ms"), F.lit(1).alias("n")
    )
    twice = join_sessions(join_sessions(twice, ["file_id", "range"], 0), ["file_id"], 0)
    overlap = twice.select("file_id", F.col("first_ms").alias("range_start"), F.col("last_ms").alias("range_end"))

    listed = files.select("file_id", "path", "size_bytes", F.col("path").rlike(r"\.(gz|bz2)\z").alias("packed"))
    landed = ranges.groupBy("file_id").agg(F.max("reach").alias("reach"))
    tails = listed.join(landed, "file_id", "left").where(
        F.when(F.col("packed"), F.col("reach").isNull()).otherwise(F.col("size_bytes") > F.coalesce("reach", F.lit(0)))
    )
    tails = tails.select(
        "file_id", F.coalesce("reach", F.lit(0)).alias("range_start"), F.when(~F.col("packed"), F.col("size_bytes")).alias("range_end")
    )
    found = missing.unionByName(tails).withColumn("kind", F.lit("missing"))
    found = found.unionByName(overlap.withColumn("kind", F.lit("overlap")))
    named = found.join(bounded_broadcast(listed.select("file_id", "path"))[0], "file_id", "left")
    return named.select("file_id", "path", "kind", "range_start", "range_end")


def lower_median(rows: DataFrame, keys: list[str], value: str, widths: tuple[int, ...] = (1_000_000, 1_000, 1)) -> DataFrame:
    """The exact median of a whole-number column per group: `n` and `median`, of two middle values the smaller.

    Values are counted in steps of the first of `widths`, then only those of the step
    that holds the middle one in finer steps, down to 1. So no task holds or sorts
    all values of a group.
    """

    def step(width: int) -> Column:
        return F.floor(F.col(value) / width)

    chosen = rows.groupBy(*keys).agg(F.count(value).alias("n")).withColumn("place", F.expr("(n + 1) div 2"))
    left = rows
    for i, width in enumerate(widths):
        if i:
            inside = chosen.select(*keys, F.col("step").alias("_step"))
            left = left.join(inside, keys).where(step(widths[i - 1]) == F.col("_step")).drop("_step")
            chosen = chosen.drop("step")
        counts = left.groupBy(*keys, step(width).alias("step")).agg(F.count(value).alias("in_step"))
        up_to = F.sum("in_step").over(Window.partitionBy(*keys).orderBy("step"))
        reached = counts.withColumn("up_to", up_to).join(chosen, keys).where("place <= up_to and place > up_to - in_step")
        chosen = reached.select(*keys, "n", (F.col("place") - F.col("up_to") + F.col("in_step")).alias("place"), "step")
    return chosen.select(*keys, "n", F.col("step").alias("median"))


def clock_offsets(events: DataFrame) -> DataFrame:
    """How far each host's clock ran ahead of the other hosts' on each date, in microseconds.

    `events` has host, event_time and received_at. A clock that runs ahead makes lines
    seem to land early. The host's median delay is set against the median over all
    hosts of the date, so a minority of wrong times on a host or of wrong hosts on a
    date moves nothing.
    """
    micros = F.unix_micros("event_time")
    date = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    delays = events.select("host", date.alias("date"), (F.unix_micros("received_at") - micros).alias("delay"))
    of_host = lower_median(delays, ["host", "date"], "delay")
    # One value per host and date.
    usual = of_host.groupBy("date").agg(F.expr("percentile_disc(0.5) within group (order by median)").cast("bigint").alias("usual"))
    return of_host.join(usual, "date").select(
        "host", "date", F.col("n").alias("records"), F.col("median").alias("delay_us"), (F.col("usual") - F.col("median")).alias("ahead_us")
    )
