"""Further views of the records: rankings, shares, histograms and estimates.

Plans that rank or accumulate work on aggregated interval counts, whose size
is bounded by the number of intervals in a day times the number of levels,
never on raw records. Plans over raw records are hash aggregations with
map-side partial aggregation, so a dominant level or thread is combined
inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.clock import check_width, clock_seconds, interval_label, interval_start
from logsift.functions.patterns import (
    ANY_MESSAGE_PATTERN,
    INTERVAL_SECONDS,
    LEVELS,
    REPORT_LEVEL,
    SEARCH_PATTERN,
    SECONDS_PER_DAY,
    TIME_FORMAT,
)
from logsift.functions.text import all_matches
from logsift.operators.aggregates import busiest_first, count_by_key, sort_report, with_position
from logsift.operators.files import attach_file_attributes
from logsift.operators.records import filter_level, filter_message_pattern
from logsift.plans.reports import interval_counts
from logsift.session import bounded_broadcast, cut_lineage


def counts_by_level_and(records: DataFrame, column: str) -> DataFrame:
    """Records per (column, level), most frequent first, then by column and level."""
    counts = records.groupBy(column, "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(column), F.col("level"))


def top_busiest_intervals(
    records: DataFrame, k: int = 10, level: str = REPORT_LEVEL, pattern: str = SEARCH_PATTERN
) -> DataFrame:
    """The `k` busiest intervals of task 2 with their 1-based `position`."""
    counts = interval_counts(filter_level(records, level), (), pattern)
    ranked = with_position(counts, busiest_first())
    return ranked.where(F.col("position") <= k).select("position", "time_interval", "n").orderBy("position")


def busiest_intervals_all_levels(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Task 2 for every level in one pass: each level's intervals busiest first, with positions.

    The ranking window is partitioned by level over the interval counts, at
    most one row per interval of a day per level.
    """
    counts = interval_counts(records, ("level",), pattern)
    ranked = with_position(counts, busiest_first(), partition_by=["level"])
    return sort_report(ranked.select("level", "time_interval", "n", "position"), "level", "position")


def busiest_interval_per_level(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Per level, the interval with the most pattern-bearing records (later label wins ties)."""
    counts = interval_counts(records, ("level",), pattern)
    best = counts.groupBy("level").agg(
        F.max(F.struct("n", "time_interval")).alias("_best"),
        F.count(F.lit(1)).alias("intervals"),
    )
    out = best.select(
        "level", F.col("_best.time_interval").alias("time_interval"), F.col("_best.n").alias("n"), "intervals"
    )
    return sort_report(out, "level")


def match_length_histogram(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Matches per (level, match_len), and how many records hold such a match.

    Each record contributes one row per distinct match length, carrying how
    many of its matches have that length; no row per match is generated.
    """
    lengths = F.transform(all_matches(F.col("message"), pattern), lambda m: F.length(m))
    per_record = records.select("level", lengths.alias("_lens"))
    per_length = per_record.select(
        "level",
        "_lens",
        F.explode(F.array_distinct("_lens")).alias("match_len"),
    ).select(
        "level",
        F.col("match_len").cast("bigint").alias("match_len"),
        F.size(F.filter("_lens", lambda x: x == F.col("match_len"))).alias("_k"),
    )
    return (
        per_length.groupBy("level", "match_len")
        .agg(F.sum("_k").cast("bigint").alias("matches"), F.count(F.lit(1)).alias("records"))
        .orderBy("level", "match_len")
    )


def longest_match_examples(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """The matched strings of each level's maximal length, with how often each occurs.

    A level's longest matches are among the longest of their own records, so
    one pass keeps only those per record and counts them per (level, text).
    That table is checkpointed, its per-level maximum (one row per level,
    broadcast after a row count confirms it) picks the rows to keep; a
    shuffle join on the level alone would send a dominant level to one task.
    """
    matches = all_matches(F.col("message"), pattern)
    per_record = records.select("level", matches.alias("_m")).withColumn(
        "_longest", F.array_max(F.transform("_m", lambda m: F.length(m)))
    )
    longest = per_record.where(F.col("_longest").isNotNull()).select(
        "level",
        F.col("_longest").cast("bigint").alias("match_len"),
        F.explode(F.filter("_m", lambda m: F.length(m) == F.col("_longest"))).alias("match_text"),
    )
    candidates = cut_lineage(
        longest.groupBy("level", "match_text").agg(
            F.first("match_len").alias("match_len"), F.count(F.lit(1)).alias("occurrences")
        )
    )
    maxima, _ = bounded_broadcast(candidates.groupBy("level").agg(F.max("match_len").alias("_max")))
    kept = candidates.join(maxima, "level").where(F.col("match_len") == F.col("_max"))
    return kept.select("level", "match_text", "match_len", "occurrences").orderBy(
        "level", F.col("occurrences").desc(), "match_text"
    )


def _starts(records: DataFrame, width: int, time_format: str = TIME_FORMAT) -> DataFrame:
    return records.withColumn("_start", interval_start(clock_seconds(F.col("ts_text"), time_format), width))


def error_share_by_interval(records: DataFrame, interval_seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Per interval: records, ERROR records and their share."""
    width = check_width(interval_seconds)
    per = _starts(records, width).groupBy("_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("level") == "ERROR").cast("int")).cast("bigint").alias("errors"),
    )
    out = per.select(
        interval_label(F.col("_start"), width).alias("time_interval"),
        "records",
        "errors",
        (F.col("errors") / F.col("records")).cast("double").alias("share"),
    )
    return sort_report(out, "time_interval")


def interval_level_pivot(records: DataFrame, pattern: str = SEARCH_PATTERN, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Task 1 as one row per interval with a count column per level and a total.

    The level values are given, so the pivot needs no extra pass to find them.
    """
    counts = interval_counts(records, ("level",), pattern)
    wide = counts.groupBy("time_interval").pivot("level", list(levels)).agg(F.first("n"))
    cols = [F.coalesce(F.col(lv), F.lit(0)).cast("bigint").alias(lv.lower()) for lv in levels]
    total = sum((F.coalesce(F.col(lv), F.lit(0)) for lv in levels), F.lit(0)).cast("bigint")
    return sort_report(wide.select("time_interval", *cols, total.alias("total")), "time_interval")


def level_counts_rollup(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Task 1 counts plus a subtotal per interval (null level) and a grand total."""
    counts = interval_counts(records, ("level",), pattern)
    rolled = counts.rollup("time_interval", "level").agg(F.sum("n").cast("bigint").alias("n"))
    return sort_report(rolled, F.col("time_interval").asc_nulls_last(), F.col("level").asc_nulls_last())


def cumulative_counts_through_day(records: DataFrame, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Task 1 counts with each level's running total through the day."""
    counts = interval_counts(records, ("level",), pattern)
    through = Window.partitionBy("level").orderBy("time_interval").rowsBetween(Window.unboundedPreceding, 0)
    return sort_report(counts.withColumn("running_n", F.sum("n").over(through).cast("bigint")), "time_interval", "level")


def error_burst_intervals(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Intervals whose ERROR count exceeds the mean by more than `sigmas` deviations.

    Mean and population deviation are taken over the intervals with at least
    one ERROR record; the statistics window spans one row per interval.
    """
    counts = interval_counts(filter_level(records, "ERROR"), (), ANY_MESSAGE_PATTERN)
    everywhere = Window.partitionBy()
    # Mean and deviation from exact integer sums, so the figures do not depend
    # on the order in which partial sums are combined.
    k = F.count(F.lit(1)).over(everywhere).cast("double")
    total = F.sum("n").over(everywhere).cast("double")
    n = F.col("n").cast("decimal(19,0)")
    squares = F.sum((n * n).cast("decimal(38,0)")).over(everywhere).cast("double")
    stats = counts.withColumn("_m", total / k).withColumn(
        "_s", F.sqrt(F.greatest(squares / k - (total / k) * (total / k), F.lit(0.0)))
    )
    z = ((F.col("n") - F.col("_m")) / F.col("_s")).cast("double")
    return (
        stats.where((F.col("_s") > 0) & (F.col("n") > F.col("_m") + sigmas * F.col("_s")))
        .select("time_interval", "n", z.alias("z"))
        .orderBy(F.col("z").desc(), F.col("time_interval").desc())
    )


def distinct_threads_per_interval(records: DataFrame, interval_seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Per interval: records and distinct thread names."""
    width = check_width(interval_seconds)
    per = _starts(records, width).groupBy("_start").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("thread").alias("threads")
    )
    out = per.select(interval_label(F.col("_start"), width).alias("time_interval"), "records", "threads")
    return sort_report(out, "time_interval")


def interval_width_sweep(
    records: DataFrame, widths: Sequence[int] = (60, 300, 900, 3600), pattern: str = SEARCH_PATTERN
) -> DataFrame:
    """Task 1 at several widths, from one pass over the records.

    The records are counted once at the greatest common divisor of the widths,
    and each width is rolled up from that small table. Days are folded together
    only after the roll-up, as a width that does not divide a day requires.
    """
    import math

    ws = [check_width(w) for w in widths]
    base = math.gcd(*ws)
    seconds = clock_seconds(F.col("ts_text"), TIME_FORMAT)
    hits = filter_message_pattern(records, pattern)
    fine = hits.select("level", (seconds - F.pmod(seconds, F.lit(base))).alias("_second"))
    fine = fine.groupBy("_second", "level").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        fine.groupBy(interval_start(F.col("_second"), w).alias("_w_start"), "level")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .select(
            F.lit(w).cast("int").alias("interval_seconds"),
            interval_label(F.col("_w_start"), w).alias("time_interval"),
            "level",
            "n",
        )
        for w in ws
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return sort_report(out, "interval_seconds", "time_interval", "level")


def busiest_intervals_by_host(
    records: DataFrame, files: DataFrame, level: str = REPORT_LEVEL, pattern: str = SEARCH_PATTERN
) -> DataFrame:
    """Task 2 per host, with each interval's position within its host.

    Records are counted per file before the listing `files` gives the files their
    hosts, so the join sees one row per file and interval. Records of unlisted
    files count under a null host.
    """
    per_file = interval_counts(filter_level(records, level), ("file_id",), pattern)
    counts = count_by_key(attach_file_attributes(per_file, files, ["host"]), ["host", "time_interval"], weight="n")
    ranked = with_position(counts, busiest_first(), partition_by=["host"])
    return ranked.select("host", "time_interval", "n", "position").orderBy(F.col("host").asc_nulls_first(), "position")


def approx_distinct_threads_per_interval(
    records: DataFrame, interval_seconds: int = INTERVAL_SECONDS, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct threads per (interval, level), from mergeable HLL sketches.

    With `lg_config_k` 14 the relative standard error is about 0.8% for large
    groups; small groups stay in the sketch's exact list mode. Partial
    sketches are merged after the shuffle, so a busy interval never sends its
    thread names to one task.
    """
    width = check_width(interval_seconds)
    per = _starts(records, width).groupBy("_start", "level").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("thread", lg_config_k)).alias("_est")
    )
    out = per.select(
        interval_label(F.col("_start"), width).alias("time_interval"),
        "level",
        F.greatest(F.col("_est"), F.lit(1)).cast("bigint").alias("approx_threads"),
    )
    return sort_report(out, "time_interval", "level")


def approx_match_length_quantiles(records: DataFrame, pattern: str = SEARCH_PATTERN, accuracy: int = 10_000) -> DataFrame:
    """Per level: number of matches and estimated median and 95th percentile length."""
    lengths = F.transform(all_matches(F.col("message"), pattern), lambda m: F.length(m))
    per_match = records.select("level", F.explode(lengths).alias("_len"))
    q = F.percentile_approx("_len", [0.5, 0.95], accuracy)
    return (
        per_match.groupBy("level")
        .agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
        .select(
            "level",
            "matches",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p95"),
        )
        .orderBy("level")
    )


def frequent_loggers(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Loggers producing at least `share` of all records, with their counts.

    Counts are combined map-side per task, so the shuffle carries one row per
    logger and task. The per-logger table is checkpointed to the shared
    folder, and the total is read from it as a single number, so the records
    are parsed once.
    """
    counts = cut_lineage(records.groupBy("logger").agg(F.count(F.lit(1)).alias("approx_n")))
    total = counts.agg(F.sum("approx_n")).first()[0] or 0
    return counts.where(F.col("approx_n") >= F.lit(share * total)).orderBy(F.col("approx_n").desc(), "logger")


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 20240304) -> DataFrame:
    """Keep each row of a file scan independently with probability `fraction`.

    The draw is a hash of the seed and the row's place in its file, so it is the
    same however the scan is split, and repeated rows are drawn separately.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 40))
    return lines.where(draw < int(fraction * (1 << 40)))
