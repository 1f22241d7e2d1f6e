"""Streamed results that are corrected when an earlier copy of a file line, or a late line, arrives.

Of the copies of a file line the one that landed first decides, whatever order the
stream brings them in. Its choice is kept in the stream's state, one key per file
line (use the RocksDB state store at scale). Each micro-batch appends only the choices
it changed to a log of `epoch=<id>` folders, and corrects the result by them. A batch
repeated after a failure reads only the epochs before its own and overwrites its own,
so nothing is lost or counted twice. Micro-batches are told apart by their start times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.jobs import landing as batch_landing
from logsift.operators.dedup import LINE_KEY
from logsift.operators.eventtime import gap_sessions, join_sessions, with_event_time
from logsift.operators.files import attach_file_attributes
from logsift.operators.records import parse_log_records
from logsift.session import fresh_dir
from logsift.sources.tables import read_log_files, table_path
from logsift.streaming.reports import stream_log_lines
from logsift.streaming.sinks import EPOCH_PREFIX, committed_epochs

LEVEL_CHOICES = "file_id bigint, byte_offset bigint, level string"
LEVEL_TOTALS = "level string, n bigint"
RECORD_CHOICES = "file_id bigint, byte_offset bigint, thread string, event_ms bigint, errors bigint"
SESSIONS = "file_id bigint, thread string, first_ms bigint, last_ms bigint, n bigint, errors bigint, closed boolean"
SESSION_GAP_MS = 60_000


def deciding_copies(lines: DataFrame, *values: str) -> DataFrame:
    """A stream of file lines whose deciding copy changed, with `values` of that copy.

    `is_new` tells that no earlier micro-batch brought the file line.
    """
    seen = lines.withColumn("_seen", F.current_timestamp())
    order = [F.col("received_at"), F.col("line").isNull().alias("no_line"), F.col("line"), F.col("_seen").alias("seen")]
    kept = seen.groupBy(*LINE_KEY).agg(F.min(F.struct(*order, *values)).alias("copy"), F.min("_seen").alias("first_seen"))
    changed = kept.where(F.col("copy.seen") == F.current_timestamp())
    return changed.select(*LINE_KEY, *(F.col(f"copy.{v}") for v in values), (F.col("first_seen") == F.current_timestamp()).alias("is_new"))


class EpochLog:
    """A table to which each micro-batch appends rows in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, rows: DataFrame, epoch_id: int) -> DataFrame:
        """Write the epoch, replacing what an interrupted attempt left, and read it back."""
        path = f"{self.path}/{EPOCH_PREFIX}{epoch_id:020d}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, before: int | None = None, last: int | None = None) -> DataFrame:
        """Rows of the committed epochs before `before` (the `last` of them) with their `epoch`."""
        epochs = committed_epochs(self.spark, self.path)
        if before is not None:
            epochs = [path for path in epochs if int(path.rsplit("=", 1)[1]) < before]
        epochs = epochs[-last:] if last else epochs
        schema = f"{self.schema}, epoch bigint"
        if not epochs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*epochs)

    def latest(self, keys: list[str], before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The newest row of each key, of the keys in `only` if given."""
        rows = self.read(before)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        values = [name for name in rows.columns if name not in (*keys, "epoch")]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_row"))
        return newest.select(*keys, "_row.*")


def _run(changes: DataFrame, work_dir: str, write: Callable[[DataFrame, int], None]) -> None:
    query = changes.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint")
    query.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def run_dedup_level_totals(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Records per level over the streamed `lines`, each file line counted once by its deciding copy.

    A file line whose deciding copy is no record counts for no level. Goes on where
    an earlier run with the same `work_dir` stopped.
    """
    choices = EpochLog(spark, f"{work_dir}/choices", LEVEL_CHOICES)
    totals = EpochLog(spark, f"{work_dir}/totals", LEVEL_TOTALS)

    def write(batch: DataFrame, epoch_id: int) -> None:
        changed = choices.write(batch, epoch_id)
        replaced = changed.where("not is_new").select(*LINE_KEY)
        counts = [totals.read(epoch_id, last=1).select("level", "n"), changed.select("level", F.lit(1).alias("n"))]
        if not replaced.isEmpty():
            former = choices.latest(list(LINE_KEY), epoch_id, replaced)
            counts.append(former.select("level", F.lit(-1).alias("n")))
        merged = counts[0]
        for part in counts[1:]:
            merged = merged.unionByName(part)
        merged = merged.where("level is not null").groupBy("level").agg(F.sum("n").cast("bigint").alias("n"))
        totals.write(merged.coalesce(1), epoch_id)

    _run(deciding_copies(parse_log_records(lines, keep_malformed=True), "level"), work_dir, write)
    return totals.read(last=1).where("n > 0").select("level", "n").orderBy("level")


def run_thread_sessions(spark: SparkSession, lines: DataFrame, files: DataFrame, work_dir: str) -> DataFrame:
    """Sessions of each thread in a file over the streamed `lines`, open ones included.

    A session ends with a gap of more than a minute. It is written as closed once the
    stream has passed its end by that gap, and written anew when a late record extends
    it or joins it to another. New records meet the sessions already known, not the
    records behind them; only where an earlier copy of a line takes over are the
    sessions of its thread formed again from the kept choices. `written_sessions`
    reads the closed ones. Goes on where an earlier run with the same `work_dir` stopped.
    """
    choices = EpochLog(spark, f"{work_dir}/choices", RECORD_CHOICES)
    log = EpochLog(spark, f"{work_dir}/sessions", SESSIONS)
    thread, key = ["file_id", "thread"], ["file_id", "thread", "first_ms"]
    counts = ["first_ms", "last_ms", "n", "errors"]

    def write(batch: DataFrame, epoch_id: int) -> None:
        changed = choices.write(batch, epoch_id)
        replaced = changed.where("not is_new").select(*LINE_KEY)
        known = log.latest(key, epoch_id).where("n > 0")
        fresh, pieces = changed, known
        if not replaced.isEmpty():
            former = choices.latest(list(LINE_KEY), epoch_id, replaced).select(*thread).distinct()
            records = choices.latest(list(LINE_KEY), epoch_id + 1).join(former, thread, "left_semi")
            fresh = changed.join(former, thread, "left_anti").select(records.columns).unionByName(records)
            pieces = known.join(former, thread, "left_anti")
        touched = fresh.select(*thread)
        if not replaced.isEmpty():
            touched = touched.unionByName(former)
        touched = touched.distinct()
        new = gap_sessions(fresh, thread, "event_ms", SESSION_GAP_MS, ["errors"])
        met = pieces.join(touched, thread, "left_semi").select(*thread, *counts).unionByName(new.select(*thread, *counts))
        joined = join_sessions(met, thread, SESSION_GAP_MS, ["errors"])
        now = known.select("last_ms").unionByName(new.select("last_ms")).agg(F.max("last_ms").alias("now"))
        waiting = known.where("not closed").join(touched, thread, "left_anti")
        current = joined.select(*thread, *counts).unionByName(waiting.select(*thread, *counts)).crossJoin(F.broadcast(now))
        current = current.withColumn("closed", F.col("last_ms") + SESSION_GAP_MS < F.col("now")).drop("now")
        gone = known.join(touched, thread, "left_semi").join(joined.select(*key), key, "left_anti")
        unchanged = known.select(*thread, *counts, "closed")
        current = current.join(unchanged, unchanged.columns, "left_anti")
        log.write(current.unionByName(gone.withColumn("n", F.lit(0).cast("bigint"))), epoch_id)

    records = attach_file_attributes(parse_log_records(lines), files, ["day"])
    timed = with_event_time(records).withColumn("errors", (F.col("level") == "ERROR").cast("bigint"))
    _run(deciding_copies(timed, "thread", "event_ms", "errors"), work_dir, write)
    return _sessions(log.latest(key).where("n > 0"))


def written_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The sessions that had closed by the last micro-batch, as corrected since."""
    log = EpochLog(spark, f"{work_dir}/sessions", SESSIONS)
    return _sessions(log.latest(["file_id", "thread", "first_ms"]).where("n > 0 and closed"))


def _sessions(rows: DataFrame) -> DataFrame:
    start, end = F.timestamp_millis("first_ms").alias("session_start"), F.timestamp_millis("last_ms").alias("session_end")
    return rows.select("file_id", "thread", start, end, F.col("n").alias("records"), "errors")


def streaming_dedup_level_totals_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Level totals over the landed lines read as a stream, each file line counted once."""
    lines = stream_log_lines(spark, table_path(tables_dir, "log_lines"))
    return run_dedup_level_totals(spark, lines, work_dir or fresh_dir(spark, "dedup-level-totals"))


def streaming_thread_sessions_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Thread sessions over the landed lines read as a stream."""
    lines = stream_log_lines(spark, table_path(tables_dir, "log_lines"))
    return run_thread_sessions(spark, lines, read_log_files(spark, tables_dir), work_dir or fresh_dir(spark, "thread-sessions"))


# ------------------------------------------------ reference SQL (batch results)

STREAMING_DEDUP_LEVEL_TOTALS_SQL = batch_landing.LEVEL_TOTALS_DEDUPLICATED_SQL
STREAMING_THREAD_SESSIONS_SQL = batch_landing.THREAD_ACTIVITY_SESSIONS_SQL
