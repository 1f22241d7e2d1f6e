"""How hosts' logging changes over time: shifts in what they log, and distinct values over ranges of days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketches of 2 ** 14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
RANGES = (1, 7, 30)


def change_points(hits: np.ndarray, totals: np.ndarray) -> list[int]:
    """Where the share of `hits` in `totals` changes: the first places of all runs but the first.

    The runs maximise the sum of s * ln(s / t), the log likelihood of a steady share
    within each run, less 2 * ln(N) for every change. Among equals the fewest changes
    win, then the earliest.
    """
    n = len(hits)
    s, t = (np.concatenate(([0], np.cumsum(values))) for values in (hits, totals))
    cost = np.full(n + 1, 2 * np.log(n))
    cost[n] = 0
    # Best value and number of changes from each place on, and where its first run ends.
    best, changes, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        part, of = s[i + 1 :] - s[i], t[i + 1 :] - t[i]
        value = part * np.log(np.maximum(part, 1) / of) + best[i + 1 :] - cost[i + 1 :]
        top = value.max()
        equal = np.flatnonzero(value >= top - 1e-9 * max(1.0, abs(top))) + i + 1
        count = changes[equal] + (equal < n)
        end = equal[count.argmin()]
        best[i], changes[i], ends[i] = top, count.min(), end
    found, at = [], int(ends[0])
    while at < n:
        found.append(at)
        at = int(ends[at])
    return found


def _host_changes(counts: pd.DataFrame) -> pd.DataFrame:
    """Changes of all levels of one host, from its counts per hour and level."""
    table = counts.pivot_table(index="hour", columns="level", values="n", aggfunc="sum", fill_value=0).sort_index()
    totals, rows = table.sum(axis=1).to_numpy(), []
    for level in table.columns:
        hits = table[level].to_numpy()
        cuts = [0, *change_points(hits, totals), len(hits)]
        shares = [hits[a:b].sum() / totals[a:b].sum() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        rows += [(level, int(table.index[at]), *shares[i : i + 2]) for i, at in enumerate(cuts[1:-1])]
    found = pd.DataFrame(rows, columns=["level", "hour", "share_before", "share_after"])
    found.insert(0, "host", counts["host"].iloc[0])
    return found


def count_change_points(events: DataFrame) -> DataFrame:
    """Hours from which a host logs a level at another share of all it logs, with the shares before and after.

    A host's series has the UTC hours in which it logged anything; a null host is one
    too. Events are counted first, so a host's group holds one row per hour and level.
    """
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    counts = events.groupBy("host", hour, "level").agg(F.count(F.lit(1)).alias("n"))
    schema = "host string, level string, hour long, share_before double, share_after double"
    found = counts.groupBy("host").applyInPandas(_host_changes, schema)
    return found.select("host", "level", F.timestamp_seconds(F.col("hour") * 3600).alias("change_hour"), "share_before", "share_after")


def daily_summaries(events: DataFrame) -> DataFrame:
    """Sketches of the different threads and messages of each host and UTC date.

    Sketches of the same host and date can be merged, and repeated events change nothing.
    """

    def sketch(name: str):
        # Sketches skip empty strings, so each value gets a character in front.
        return F.hll_sketch_agg(F.concat(F.lit("="), name), SKETCH_BITS).alias(name)

    date = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
    return events.groupBy("host", date.alias("date")).agg(sketch("thread"), sketch("message"))


def distinct_by_day_range(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Estimated numbers of different threads and messages in the last days up to each date, per host."""
    merged = summaries.groupBy("host", "date").agg(*(F.hll_union_agg(name).alias(name) for name in ("thread", "message")))
    in_order = Window.partitionBy("host").orderBy(F.unix_date("date"))

    def estimate(name: str, days: int):
        return F.hll_sketch_estimate(F.hll_union_agg(name).over(in_order.rangeBetween(1 - days, 0)))

    counts = [
        F.struct(
            F.lit(days).alias("days"),
            estimate("thread", days).alias("approx_threads"),
            estimate("message", days).alias("approx_messages"),
        )
        for days in ranges
    ]
    return merged.select("host", F.col("date").alias("last_day"), F.array(*counts).alias("ranges")).selectExpr(
        "host", "last_day", "inline(ranges)"
    )
