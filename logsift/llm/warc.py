"""WARC archives of web pages, and their captures in one global order.

Pages are written as WARC 1.1 records. A page whose content equals that of an
earlier page becomes a revisit record that names it instead of repeating the
content. Each archive file holds its records in order of URL key and time, so its
index is a sorted run of captures. The runs are then merged into one index, cut by
key ranges: the task of a range merges the runs' parts with a loser tree.

Records are plain text in UTF-8, and Spark's text writer stores them with the last
line feed of a record as its line separator. So the archives can lie in any store
Spark writes to, and a repeated task leaves no second copy.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.tables import map_arrow, shuffle_partitions, stored

CAPTURES = (
    "run string, place long, url string, captured_at string, page_id long, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string"
)
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
_HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a string in upper-case base 32: its 40 hex digits, ten at a time."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX_32, _BASE_32)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top domain down, then path and query."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    labels = F.concat_ws(",", F.reverse(F.split(F.regexp_replace(host, r"^www\.", ""), r"\.")))
    return F.coalesce(F.when(host == "", url).otherwise(F.concat(labels, F.lit(")"), path)), F.lit(""))


def _record(page_id: Column, first: Column) -> Column:
    """One WARC record as text, without its last line feed."""
    revisit = F.coalesce(first != page_id, F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload"),
        F.lit("\r\n\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("none")), F.lit(">\r\n"))

    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        name(page_id),
        F.lit("WARC-Date: "),
        F.col("captured_at"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: "),
                F.regexp_replace(name(first), "\r\n", ""),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http),
        F.lit("\r\n\r\n"),
        http,
        F.lit("\r\n\r"),
    )


def write_archives(pages: DataFrame, path: str, captured_at: Column, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of `pages` (page_id, url, html) to the new folder `path`.

    Of equal payloads of at least `min_revisit_bytes` bytes, the one with the
    smallest page_id is stored in full and the others refer to it. A null html is an
    empty payload. A null url gives a record without one; line breaks in a url are
    left out. Rows without a page_id are always stored in full. `captured_at` is a
    timestamp; null counts as the start of 1970.
    """
    rows = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("payload"),
        F.coalesce(F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_TIME)).alias("captured_at"),
    ).withColumn("digest", sha1_base32(F.col("payload")))
    enough = rows.where(F.octet_length("payload") >= min_revisit_bytes)
    # Only payloads found again, so the table is small where content rarely repeats.
    firsts = enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    archived = rows.join(stored(firsts.drop("n"), "payloads"), "digest", "left")
    archived = archived.select(_record(F.col("page_id"), F.col("first")).alias("record"), url_key(F.col("url")).alias("key"), "captured_at", "page_id")
    archived.sortWithinPartitions("key", "captured_at", "page_id").select("record").write.text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of an archive file, their payloads checked against the stored digests."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
        body = data[head_end + 4 : head_end + 4 + int(head["Content-Length"])]
        http_end = body.index(b"\r\n\r\n")
        payload = body[http_end + 4 :]
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")

        def number(field: str) -> int | None:
            found = re.fullmatch(r"<urn:page:(-?\d+)>", head.get(field, ""))
            return int(found[1]) if found else None

        yield {
            "place": at,
            "url": head.get("WARC-Target-URI"),
            "captured_at": head["WARC-Date"],
            "page_id": number("WARC-Record-ID"),
            "record_type": head["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", body[:http_end])[1]),
            "payload_digest": digest,
        }
        at = head_end + 4 + len(body) + 4


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in `path`: `run` is its file, `place` its position there."""
    schema = pa.schema(
        [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in CAPTURES.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                records = [{"run": name.as_py(), **record} for record in parse_archive(content.as_py())]
                yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return map_arrow(files.select("path", "content"), run, CAPTURES)


def merge_runs(runs: Sequence[Sequence]) -> list[tuple[int, int]]:
    """(run, position) of all items of sorted runs in one order; equal items in order of their runs.

    A loser tree: each inner node keeps the run that lost there, so the next item
    costs one comparison per level on the way from the last winner to the root.
    """
    k = len(runs)
    at = [0] * k

    def head(run: int) -> tuple:
        over = at[run] >= len(runs[run])
        return over, () if over else runs[run][at[run]], run

    heads = [head(run) for run in range(k)]
    losers = [0] * max(k, 1)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if heads[left] < heads[right] else (right, left)
        return winner

    order = []
    winner = play(1) if k else 0
    while k and not heads[winner][0]:
        order.append((winner, at[winner]))
        at[winner] += 1
        heads[winner] = head(winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
    return order


def merge_captures(captures: DataFrame) -> DataFrame:
    """The runs of `captures` merged into one table in order of URL key, time and page_id.

    Key ranges follow each other in the table's partitions. A URL captured very
    often is spread over several ranges by time and page_id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        pages = [(i is not None, i or 0) for i in table["page_id"].to_pylist()]
        keys = list(zip(table["key"].to_pylist(), table["captured_at"].to_pylist(), pages, strict=True))
        names = table["run"].combine_chunks().dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1])).tolist()
        runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]
        order = [starts[run] + at for run, at in merge_runs(runs)]
        yield from table.take(pa.array(order)).combine_chunks().to_batches()

    keyed = stored(captures.withColumn("key", url_key(F.col("url"))), "runs")
    ranges = keyed.repartitionByRange(shuffle_partitions(captures.sparkSession), "key", "captured_at", "page_id")
    return map_arrow(ranges.sortWithinPartitions("run", "place"), run, f"{CAPTURES}, key string")
