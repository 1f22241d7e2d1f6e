"""Archives written, read back and merged; all pages are made up."""

from __future__ import annotations

import base64
import glob
import hashlib
import random

from pyspark.sql import functions as F

from logsift.llm.warc import merge_captures, merge_runs, parse_archive, read_captures, write_archives

PAGES = [
    (1, "http://www.b.example/x?q=1#top", "<p>é 日本\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n</p>"),
    (2, "https://a.b.example:80/", "same"),
    (3, "https://a.b.example:80/", "same"),
    (4, None, None),
    (5, "not a url", ""),
    (6, "http://c.example/\r\nX: y", "x" * 200_000),
    (7, "http://c.example/a", "same"),
    (None, "http://c.example/b", "same"),
    (8, "http://c.example/a", "\n\n"),
]


def captures(spark, rows, path, least=0):
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(table, path, F.timestamp_seconds(F.col("page_id") % 3), least)
    return merge_captures(read_captures(spark, path))


def test_records_come_back(spark, scratch):
    rows = {row.page_id: row for row in captures(spark, PAGES, f"{scratch}/a").collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: row.refers_to for i, row in rows.items() if row.record_type == "revisit"} == {3: 2, 7: 2, 5: 4}
    assert rows[4].url is None and rows[6].url == "http://c.example/X: y"


def test_small_payloads_are_never_revisits(spark, scratch):
    rows = captures(spark, PAGES, f"{scratch}/a", least=5).collect()
    assert {row.record_type for row in rows} == {"response"}


def test_captures_are_in_global_order(spark, scratch):
    rng = random.Random(2)
    rows = [(i, f"http://h{rng.randrange(9)}.example/{rng.randrange(4)}", f"<p>{i % 50}</p>") for i in range(700)]
    found = captures(spark, rows, f"{scratch}/a").collect()
    keys = [(row.key, row.captured_at, row.page_id) for row in found]
    assert keys == sorted(keys) and sorted(key[2] for key in keys) == list(range(700))
    assert keys[0][0].startswith("example,h0)/")


def test_archives_are_plain_warc_files(spark, scratch):
    captures(spark, PAGES, f"{scratch}/a")
    data = b"".join(open(name, "rb").read() for name in sorted(glob.glob(f"{scratch}/a/part-*")))
    assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
    assert len(list(parse_archive(data))) == len(PAGES)


def test_merging_runs():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 7, 20):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randrange(8))) for _ in range(k)]
        merged = merge_runs(runs)
        assert merged == sorted(merged, key=lambda item: (runs[item[0]][item[1]], item))


def test_empty_table(spark, scratch):
    assert captures(spark, [], f"{scratch}/a").count() == 0
