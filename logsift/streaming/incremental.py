"""Keeping totals current as new lines land, across stops and restarts.

`run_incremental_level_totals` processes only the files that landed since
its last run: the streaming file source records processed files in the
checkpoint, and the running totals live in the aggregation state. Each run
commits a complete totals table per micro-batch (see `logsift.streaming.sinks`),
so a run stopped before its commit leaves the previous totals in place and a
restart neither loses nor repeats rows.

`upsert_daily_level_totals` keeps counts per file day and level. The table also
records what each landing day contributed, so a day that has grown since it was
merged replaces its earlier contribution, and an unchanged one is not read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.jobs import landing as batch_landing
from logsift.operators.files import attach_file_attributes
from logsift.operators.records import parse_log_records
from logsift.session import cut_lineage, fresh_dir, spread_for_parsing
from logsift.sources.tables import read_log_files, read_log_lines
from logsift.streaming.reports import LEVEL_COUNTS_SCHEMA, level_totals_stream, stream_log_lines
from logsift.streaming.sinks import epoch_writer, latest_result, run_until_caught_up

# What each batch (a landing day) contributed: `landed` is its number of lines, and a
# row with a null level and n = 0 stands for the batch itself.
CONTRIBUTIONS_SCHEMA = "batch date, landed bigint, day date, level string, n bigint"
VERSION_PREFIX = "version="


def run_incremental_level_totals(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Fold every newly landed file under `landing_dir` into the totals kept in `work_dir`."""
    report = level_totals_stream(stream_log_lines(spark, landing_dir))
    run_until_caught_up(report, f"{work_dir}/totals", f"{work_dir}/checkpoint", "complete", [F.col("level")])
    return current_level_totals(spark, work_dir)


def start_incremental_level_totals(spark: SparkSession, landing_dir: str, work_dir: str) -> StreamingQuery:
    """Start the same run without waiting for it, so a caller can stop it at any point."""
    report = level_totals_stream(stream_log_lines(spark, landing_dir))
    return (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(epoch_writer(f"{work_dir}/totals", [F.col("level")]))
        .trigger(availableNow=True)
        .start()
    )


def current_level_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The totals as of the last committed micro-batch."""
    return latest_result(spark, f"{work_dir}/totals", LEVEL_COUNTS_SCHEMA).orderBy("level")


# ------------------------------------------------------------------ upserts


def _versions(spark: SparkSession, target_dir: str) -> list[str]:
    """Paths of the committed versions of the table, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    versions = [path for path in paths if path.getName().startswith(VERSION_PREFIX)]
    return sorted(path.toString() for path in versions if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def read_contributions(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest committed version, with the batch behind each count."""
    versions = _versions(spark, target_dir)
    if not versions:
        return spark.createDataFrame([], CONTRIBUTIONS_SCHEMA)
    return spark.read.schema(CONTRIBUTIONS_SCHEMA).parquet(versions[-1])


def read_upserted_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """Records per file day and level, over all merged batches."""
    rows = read_contributions(spark, target_dir).where("level is not null")
    return rows.groupBy("day", "level").agg(F.sum("n").cast("bigint").alias("n"))


def utc_day(ts: str = "received_at"):
    """UTC calendar day of a timestamp column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def merge_landed_lines(spark: SparkSession, target_dir: str, lines: DataFrame, files: DataFrame) -> list[date]:
    """Merge `lines` into the table at `target_dir`, by UTC day of landing; returns the days merged.

    Only days whose number of lines differs from what the table records are
    parsed. They are merged in one new version of the table, which counts once
    its write is complete, so an interrupted run changes nothing.
    """
    known = read_contributions(spark, target_dir)
    merged = known.where("level is null").select("batch", F.col("landed").alias("known"))
    # One row per landing day.
    landed = cut_lineage(lines.groupBy(utc_day().alias("batch")).agg(F.count(F.lit(1)).alias("landed")))
    changed = landed.join(merged, "batch", "left").where("known is null or known <> landed").drop("known")
    days = [row.batch for row in changed.orderBy("batch").collect()]
    if not days:
        return []
    batch = utc_day().alias("batch")
    records = parse_log_records(spread_for_parsing(lines.where(utc_day().isin(days)), "file_id", "byte_offset"))
    per_file = records.groupBy(batch, "file_id", "level").agg(F.count(F.lit(1)).alias("n"))
    counts = attach_file_attributes(per_file, files, ["day"]).groupBy("batch", "day", "level").agg(F.sum("n").alias("n"))
    markers = landed.where(F.col("batch").isin(days))
    marks = markers.selectExpr("batch", "landed", "cast(null as date) day", "cast(null as string) level", "0L n")
    new = counts.join(markers, "batch").select("batch", "landed", "day", "level", F.col("n").cast("bigint").alias("n"))
    version = known.where(~F.col("batch").isin(days)).unionByName(new).unionByName(marks)
    number = len(_versions(spark, target_dir))
    version.coalesce(1).write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/{VERSION_PREFIX}{number:06d}")
    return days


def upsert_daily_level_totals(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Bring the (day, level) table at `target_dir` up to date with the landed lines."""
    target = target_dir or fresh_dir(spark, "daily-level-totals")
    merge_landed_lines(spark, target, read_log_lines(spark, tables_dir), read_log_files(spark, tables_dir))
    return read_upserted_table(spark, target).orderBy(F.col("day").asc_nulls_first(), "level")


def upsert_daily_level_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily level totals table built by upserting the landed lines by landing day."""
    return upsert_daily_level_totals(spark, tables_dir)


# The upserted table ends equal to the per-day totals over the whole table.
UPSERT_DAILY_LEVEL_TOTALS_SQL = batch_landing.LEVEL_TOTALS_BY_DAY_SQL
