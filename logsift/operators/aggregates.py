"""Keyed aggregations and report orderings.

All of them are hash aggregations with a map-side partial step, so a hot key
(one busy level or interval) is combined inside each task before the shuffle
and never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, keys: str | Sequence[str], weight: str | None = None) -> DataFrame:
    """Rows per key as `n`, or the sum of an already aggregated `weight` column."""
    ks = _keys(keys)
    measure = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    return df.groupBy(*ks).agg(measure.cast("bigint").alias("n"))


def max_by_key(df: DataFrame, keys: str | Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Largest `value` per key; rows whose value is null are ignored."""
    ks = _keys(keys)
    return df.groupBy(*ks).agg(F.max(F.col(value)).cast("bigint").alias(alias or f"max_{value}"))


def sort_by_count_desc(counts: DataFrame, key: str = "time_interval", count: str = "n") -> DataFrame:
    """Total order by count, largest first; ties put the larger key first."""
    return counts.orderBy(F.col(count).desc(), F.col(key).desc())


def busiest_first(count: str = "n", key: str = "time_interval") -> list[Column]:
    """Sort expressions of the busiest-first order."""
    return [F.col(count).desc(), F.col(key).desc()]


def with_position(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """Add `position`, the 1-based place of each row in `order` (per partition).

    Without `partition_by` the ranking runs in one task, so it is meant for
    report-sized inputs (interval counts), never for raw records.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(window).cast("bigint"))


def sort_report(df: DataFrame, *order) -> DataFrame:
    """Order a report whose size is bounded by construction, in one sorted partition.

    Meant for results of at most one row per interval of a day and level (or
    per level): the final aggregation stays parallel, and only its few rows
    are moved to one task and sorted, which skips the sampling pass a global
    sort would spend on them. Unbounded results use `orderBy`.
    """
    return df.repartition(1).sortWithinPartitions(*order)
