"""Laws the reports obey on the landed tables, independent of any one value."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck, duck_rows, tables_dir
from logsift.jobs import analysis as analysis_jobs
from logsift.jobs.reports import load_records
from logsift.operators.records import malformed_lines, parse_log_records
from logsift.plans import analysis
from logsift.plans.reports import busiest_intervals, level_counts_by_interval, level_totals, longest_match_by_level
from logsift.sources.tables import read_log_lines

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def records(spark):
    return load_records(spark, tables_dir(SCALE)).cache()


def total(df, col="n"):
    return df.agg(F.sum(col)).first()[0]


def test_totals_sum_to_record_count(records):
    assert total(level_totals(records)) == records.count()


def test_parsed_plus_malformed_is_everything(spark):
    lines = read_log_lines(spark, tables_dir(SCALE))
    assert parse_log_records(lines).count() + malformed_lines(lines).count() == lines.count()


def test_busiest_equals_task_one_for_that_level(records):
    for level in ("ERROR", "WARN"):
        task1 = level_counts_by_interval(records).where(F.col("level") == level).select("time_interval", "n")
        task2 = busiest_intervals(records, level=level)
        assert sorted(task1.collect()) == sorted(task2.collect())


def test_task_one_total_does_not_depend_on_width(records):
    totals = {w: total(level_counts_by_interval(records, interval_seconds=w)) for w in (1, 60, 300, 420, 3600, 86400)}
    assert len(set(totals.values())) == 1


def test_width_sweep_totals_agree(records):
    sweep = analysis.interval_width_sweep(records).groupBy("interval_seconds").agg(F.sum("n").alias("t"))
    assert len({r.t for r in sweep.collect()}) == 1


def test_results_do_not_depend_on_partitioning(spark):
    lines = read_log_lines(spark, tables_dir(SCALE))
    one = parse_log_records(lines.coalesce(1))
    many = parse_log_records(lines.repartition(7))
    for report in (level_counts_by_interval, busiest_intervals, level_totals, longest_match_by_level):
        assert report(one).collect() == report(many).collect()


def test_empty_input_gives_empty_reports(spark):
    empty = parse_log_records(spark.createDataFrame([], "line string"))
    for report in (level_counts_by_interval, busiest_intervals, level_totals, longest_match_by_level):
        assert report(empty).count() == 0


def test_reports_come_out_in_their_order(records):
    task2 = [(r.n, r.time_interval) for r in busiest_intervals(records).collect()]
    assert task2 == sorted(task2, key=lambda x: (-x[0], tuple(-ord(c) for c in x[1])))
    task1 = [(r.time_interval, r.level) for r in level_counts_by_interval(records).collect()]
    assert task1 == sorted(task1)


def test_histogram_maximum_is_the_longest_match(records):
    hist = analysis.match_length_histogram(records).groupBy("level").agg(F.max("match_len").alias("m"))
    assert sorted(hist.collect()) == sorted(longest_match_by_level(records).collect())


def test_running_total_ends_at_level_total(records):
    cum = analysis.cumulative_counts_through_day(records)
    last = cum.groupBy("level").agg(F.max("running_n").alias("t"))
    per_level = level_counts_by_interval(records).groupBy("level").agg(F.sum("n").alias("t"))
    assert sorted(last.collect()) == sorted(per_level.collect())


def test_pivot_rows_are_never_empty(records):
    assert analysis.interval_level_pivot(records).where("total < 1").count() == 0


def test_approx_distinct_threads_within_five_percent(spark):
    got = {(r.time_interval, r.level): r.approx_threads for r in analysis_jobs.approx_distinct_threads_per_interval_job(spark, tables_dir(SCALE)).collect()}
    exact = {(t, lv): n for t, lv, n in duck_rows(duck(SCALE), analysis_jobs.EXACT_DISTINCT_THREADS_SQL)}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] >= 1
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    rows = analysis_jobs.approx_match_length_quantiles_job(spark, tables_dir(SCALE)).collect()
    lengths: dict[str, list[int]] = {}
    for level, length in duck_rows(duck(SCALE), analysis_jobs.MATCH_LENGTHS_SQL):
        lengths.setdefault(level, []).append(length)
    assert {r.level for r in rows} == set(lengths)
    for r in rows:
        xs = sorted(lengths[r.level])
        m = len(xs)
        assert r.matches == m
        for value, q in ((r.p50, 0.5), (r.p95, 0.95)):
            lo = sum(1 for x in xs if x < value)
            hi = sum(1 for x in xs if x <= value)
            # Some rank of `value` lies within 0.01 * m of the exact rank.
            assert lo - 0.01 * m <= q * m <= hi + 0.01 * m


def test_frequent_loggers_bounds(spark):
    got = {r.logger: r.approx_n for r in analysis_jobs.approx_top_loggers_job(spark, tables_dir(SCALE)).collect()}
    exact = dict(duck_rows(duck(SCALE), analysis_jobs.EXACT_LOGGER_COUNTS_SQL))
    n = sum(exact.values())
    for logger, count in exact.items():
        if count >= 0.01 * n:
            assert logger in got
        if count < 0.005 * n:
            assert logger not in got
    for logger, approx in got.items():
        assert abs(approx - exact[logger]) <= 0.001 * n


def test_sample_is_reproducible_and_within_bounds(spark):
    first = analysis_jobs.sample_records_by_level_job(spark, tables_dir(SCALE))
    second = analysis_jobs.sample_records_by_level_job(spark, tables_dir(SCALE))
    a, b = sorted(first.collect()), sorted(second.collect())
    assert a == b
    per_level = dict(level_totals(load_records(spark, tables_dir(SCALE))).collect())
    kept: dict[str, int] = {}
    for row in a:
        kept[row.level] = kept.get(row.level, 0) + 1
    for level, n in per_level.items():
        assert abs(kept.get(level, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_all_levels_ranking_equals_task_two_per_level(records):
    ranked = analysis.busiest_intervals_all_levels(records)
    for level in ("DEBUG", "ERROR", "INFO", "WARN"):
        mine = [(r.time_interval, r.n) for r in ranked.where(F.col("level") == level).orderBy("position").collect()]
        assert mine == [tuple(r) for r in busiest_intervals(records, level=level).collect()]
