"""Brute-force checks on random input: Spark's results against plain Python.

Lines are random strings over an alphabet chosen to stress the layout:
brackets, dashes, spaces, tabs, digits, colons, level words and injected
tokens. With ASCII text and no line terminators Python's `re` follows the
same rules as Java's regex engine for these patterns, so its full match and
`finditer` give the expected captures and matches.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from logsift.functions.clock import time_interval
from logsift.functions.patterns import LINE_PATTERN, SEARCH_PATTERN
from logsift.operators.records import extract_pattern_matches, parse_log_records

PIECES = ["[", "]", " ", "  ", "\t", "-", " - ", ":", ".", "0", "7", "12", "INFO", "WARN", "ERROR", "DEBUG",
          "TRACE", "x", "ae0", "K7m", "bg3", "Z9w", "[main]", "[pool 1]", "app.A", "12:34:56.789 "]


def random_line(rng: random.Random) -> str:
    head = rng.choice(["", "10:00:00.000 ", "23:59:59.999 ", "25:61:61.000 ", "1:00:00.000 "])
    return head + "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14)))


def test_parse_matches_python_full_match(spark):
    rng = random.Random(17)
    lines = [random_line(rng) for _ in range(3000)]
    # Well-formed shapes too, so both outcomes are exercised.
    lines += [f"{rng.choice(['10:00:00.000', '25:61:61.000'])} [{random_line(rng)}] {rng.choice(['INFO ', 'ERROR', 'WARN '])} {random_line(rng)} - {random_line(rng)}x"
              for _ in range(1000)]
    df = spark.createDataFrame(list(enumerate(lines)), "byte_offset bigint, line string")
    got = {(r.byte_offset, r.ts_text, r.thread, r.level, r.logger, r.message) for r in parse_log_records(df).collect()}
    pattern = re.compile(LINE_PATTERN)
    want = set()
    for i, line in enumerate(lines):
        m = pattern.fullmatch(line)
        if m:
            want.add((i, *m.groups()))
    assert len(want) > 500
    assert got == want


def test_matches_are_python_finditer(spark):
    rng = random.Random(23)
    alphabet = ["a", "b", "c", "e", "f", "g", "0", "1", "3", "4", "A", "K", "Z", "5", "7", "9", "f", "m", "w", "x", " "]
    messages = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 120))) for _ in range(2000)]
    messages += ["".join(rng.choice(["ae0", "K7m", "bg3", "Z9w", "x"]) for _ in range(rng.randint(0, 40))) for _ in range(1000)]
    df = spark.createDataFrame([(i, "INFO", m) for i, m in enumerate(messages)], "byte_offset bigint, level string, message string")
    got = sorted((r.byte_offset, r.match_pos, r.match_text, r.match_len) for r in extract_pattern_matches(df).collect())
    pattern = re.compile(SEARCH_PATTERN)
    want = sorted(
        (i, k, m.group(0), len(m.group(0))) for i, text in enumerate(messages) for k, m in enumerate(pattern.finditer(text))
    )
    assert len(want) > 500
    assert got == want


def clock(second: int) -> str:
    return f"{second // 3600:02d}:{second % 3600 // 60:02d}:{second % 60:02d}"


def label(seconds: int, width: int) -> str:
    start = seconds - seconds % width
    return f"{clock(start % 86400)} - {clock((start + width - 1) % 86400)}"


def test_labels_match_brute_force(spark):
    rng = random.Random(29)
    rows = []
    for _ in range(3000):
        h, m, s = rng.randint(0, 99), rng.randint(0, 99), rng.randint(0, 99)
        width = rng.choice([1, 7, 60, 300, 420, 900, 3600, 5000, 86400])
        rows.append((f"{h:02d}:{m:02d}:{s:02d}.{rng.randint(0, 999):03d}", width))
    df = spark.createDataFrame(rows, "ts_text string, width int")
    widths = sorted({w for _, w in rows})
    out = df.select(
        "ts_text", "width",
        F.coalesce(*[F.when(F.col("width") == w, time_interval(F.col("ts_text"), w)) for w in widths]).alias("label"),
    ).collect()
    for r in out:
        h, m, s = int(r.ts_text[:2]), int(r.ts_text[3:5]), int(r.ts_text[6:8])
        assert r.label == label(h * 3600 + m * 60 + s, r.width), r
