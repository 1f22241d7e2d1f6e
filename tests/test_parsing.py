"""Parsing, labels and the four reports on a small hand-made corpus.

The corpus lines are made up for these tests: each exercises one rule of the
line layout (anchoring, greedy captures, padded levels, empty loggers,
out-of-range clock fields, stack traces, blank lines).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.functions.clock import check_width, time_interval
from logsift.functions.patterns import LINE_PATTERN
from logsift.operators.records import extract_pattern_matches, malformed_lines, parse_log_records
from logsift.plans.reports import busiest_intervals, level_counts_by_interval, level_totals, longest_match_by_level


def corpus() -> list[str]:
    a, k = "ae0", "K7m"
    return [
        f"10:00:00.000 [main] ERROR app.A - {a * 5}",
        f"10:04:59.999 [main] ERROR app.A - x{a * 12}y",
        f"10:05:00.000 [main] ERROR app.A - {k * 5}",
        f"10:10:00.000 [main] ERROR app.A - {a * 4}",
        f"10:00:01.000 [main] INFO  app.A - {a * 20}",
        f"10:00:02.000 [main] INFO  app.A - {a * 19}",
        f"23:59:59.999 [pool 1] WARN  app.A - {a * 5} {k * 6}",
        f"10:00:03.000 [main] DEBUG app.A - {a * 5} - tail",
        f"10:15:00.000 [main] INFO  app.A - saw [x] ERROR app.B - {a * 5}",
        f"25:61:61.000 [main] WARN  app.A - {a * 5}",
        "10:00:04.000 [main] INFO  - no logger",
        "10:00:05.000 [main] ERROR - no logger",
        f">> 10:00:06.000 [main] ERROR app.A - {a * 5}",
        "10:00:07.000 [main] TRACE app.A - x",
        "10:00:08.000 [main] error app.A - x",
        "10:00:09.000 [main] INFO  app.A - ",
        "\tat app.A.run(A.java:1)",
        "",
        f"10:00:10.000 [main] INFO  app.A - {a * 5}\r",
        None,
    ]


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def lines_df(spark, lines):
    rows = [(i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "byte_offset bigint, line string").repartition(3)


def test_captures_of_one_line(spark):
    # A made-up line.
    line = "17:45:03.020 [pool-2] WARN  shop.Basket - cart of 3 items kept"
    rec = parse_log_records(lines_df(spark, [line])).collect()
    assert [(r.ts_text, r.thread, r.level, r.logger, r.message) for r in rec] == [
        ("17:45:03.020", "[pool-2]", "WARN", "shop.Basket", "cart of 3 items kept")
    ]


def test_single_search_match(spark):
    # Six tokens of the search pattern between made-up words.
    df = spark.createDataFrame([("x", "ERROR", "see ce2Q7kag1be0M8tcf3 end")], "line string, level string, message string")
    got = [(r.match_text, r.match_len) for r in extract_pattern_matches(df).collect()]
    assert got == [("ce2Q7kag1be0M8tcf3", 18)]


@pytest.mark.parametrize(
    "ts, width, label",
    [
        ("04:28:31.154", 300, "04:25:00 - 04:29:59"),
        ("04:28:31.154", 3600, "04:00:00 - 04:59:59"),
        ("09:01:14.477", 5, "09:01:10 - 09:01:14"),
        ("09:01:14.477", 1, "09:01:14 - 09:01:14"),
        ("00:00:00.000", 300, "00:00:00 - 00:04:59"),
        ("23:59:59.999", 420, "23:55:00 - 00:01:59"),
        ("12:00:00.000", 86400, "00:00:00 - 23:59:59"),
        ("25:61:61.000", 300, "02:00:00 - 02:04:59"),
        ("25:61:61.000", 420, "02:01:00 - 02:07:59"),
    ],
)
def test_interval_labels(zoned, ts, width, label):
    df = zoned.createDataFrame([(ts,)], "ts_text string")
    assert df.select(time_interval(F.col("ts_text"), width)).first()[0] == label


def test_dated_label_ignores_session_zone(zoned):
    df = zoned.createDataFrame([("2024-03-10 04:28:31",)], "ts_text string")
    got = df.select(time_interval(F.col("ts_text"), 3600, "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == "04:00:00 - 04:59:59"


def test_unreadable_dated_time_fails(spark):
    df = spark.createDataFrame([("2024-02-30 04:28:31",)], "ts_text string")
    with pytest.raises(Exception, match="unreadable time"):
        df.select(time_interval(F.col("ts_text"), 3600, "yyyy-MM-dd HH:mm:ss")).collect()


@pytest.mark.parametrize("width", [0, -5])
def test_width_below_one_is_rejected(width):
    with pytest.raises(ValueError):
        check_width(width)


def test_parsed_levels(spark):
    records = parse_log_records(lines_df(spark, corpus()))
    got = {r.byte_offset: r.level for r in records.collect()}
    assert got == {0: "ERROR", 1: "ERROR", 2: "ERROR", 3: "ERROR", 4: "INFO", 5: "INFO", 6: "WARN", 7: "DEBUG", 8: "ERROR", 9: "WARN", 10: "INFO"}
    by_offset = {r.byte_offset: r for r in records.collect()}
    assert by_offset[7].message == "tail"
    assert by_offset[10].logger == ""
    assert by_offset[6].thread == "[pool 1]"


def test_malformed_is_the_complement(spark):
    lines = lines_df(spark, corpus())
    bad = {r.byte_offset for r in malformed_lines(lines).collect()}
    good = {r.byte_offset for r in parse_log_records(lines).collect()}
    assert bad.isdisjoint(good)
    assert bad | good == set(range(len(corpus())))


def test_reports_in_order(zoned):
    records = parse_log_records(lines_df(zoned, corpus()))
    task1 = [tuple(r) for r in level_counts_by_interval(records).collect()]
    assert task1 == [
        ("02:00:00 - 02:04:59", "WARN", 1),
        ("10:00:00 - 10:04:59", "ERROR", 2),
        ("10:00:00 - 10:04:59", "INFO", 2),
        ("10:05:00 - 10:09:59", "ERROR", 1),
        ("10:15:00 - 10:19:59", "ERROR", 1),
        ("23:55:00 - 23:59:59", "WARN", 1),
    ]
    task2 = [tuple(r) for r in busiest_intervals(records).collect()]
    assert task2 == [("10:00:00 - 10:04:59", 2), ("10:15:00 - 10:19:59", 1), ("10:05:00 - 10:09:59", 1)]
    task3 = [tuple(r) for r in level_totals(records).collect()]
    assert task3 == [("DEBUG", 1), ("ERROR", 5), ("INFO", 3), ("WARN", 2)]
    task4 = [tuple(r) for r in longest_match_by_level(records).collect()]
    assert task4 == [("ERROR", 36), ("INFO", 45), ("WARN", 18)]


def test_match_lengths_are_leftmost_greedy(spark):
    df = spark.createDataFrame(
        [("ae0" * 20,), ("ae0" * 19,), ("ae0" * 4,)], "message string"
    ).withColumn("level", F.lit("INFO"))
    got = sorted((str(len(r.message) // 3), r.match_len) for r in extract_pattern_matches(df).collect())
    assert got == [("19", 45), ("20", 15), ("20", 45)]


def test_line_pattern_needs_five_groups(spark):
    with pytest.raises(ValueError):
        parse_log_records(lines_df(spark, ["a b"]), r"(\w) (\w)")


def test_plain_search_text_finds_matches(spark):
    lines = [
        "10:00:00.000 [main] WARN  app.A - slow query on x",
        "10:00:01.000 [main] WARN  app.A - Slow Query on x",
        "10:00:02.000 [main] WARN  slow query - elsewhere",
    ]
    records = parse_log_records(lines_df(spark, lines))
    got = [tuple(r) for r in level_counts_by_interval(records, pattern="slow query").collect()]
    assert got == [("10:00:00 - 10:04:59", "WARN", 1)]


def test_default_pattern_constant_is_unanchored():
    assert not LINE_PATTERN.startswith("^") and not LINE_PATTERN.endswith("$")
