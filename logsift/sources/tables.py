"""Readers for the landed log tables.

A tables folder holds one Parquet dataset per table, named `<table>.parquet`:

- `log_lines`: one row per line read from a log file
  (`file_id, byte_offset, line, received_at`).
- `log_files`: the listing of the log folders
  (`file_id, path, host, day, size_bytes, modified_at`).
- `saved_reports`: reports earlier runs wrote
  (`report_id, task, level, interval_seconds, output_path, written_at, written_by`).
- `saved_report_lines`: the text lines of those reports' part files
  (`report_id, part_name, line_no, line`).
- `collected_records`: records a collector forwards, already split into fields
  (`record_id, logged_at, logger, level, message`); some have lost their level.

Readers return lazy scans; Catalyst prunes unused columns and pushes filters
into the Parquet reader. The documented schemas are passed to the reader, so
no file footer is opened to infer them before the query runs; pass
`schema=None` to infer instead (for tables with extra columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Column names and types of the landed tables.
SCHEMAS = {
    "log_lines": "file_id bigint, byte_offset bigint, line string, received_at timestamp",
    "log_files": "file_id bigint, path string, host string, day date, size_bytes bigint, modified_at timestamp",
    "saved_reports": (
        "report_id bigint, task int, level string, interval_seconds int, output_path string, "
        "written_at timestamp, written_by string"
    ),
    "saved_report_lines": "report_id bigint, part_name string, line_no bigint, line string",
    "collected_records": "record_id bigint, logged_at timestamp, logger string, level string, message string",
}
_INFER = object()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=_INFER) -> DataFrame:
    """A landed table; its documented schema is used unless `schema` says otherwise."""
    declared = SCHEMAS.get(name) if schema is _INFER else schema
    reader = spark.read.schema(declared) if declared else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def read_saved_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_reports")


def read_saved_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_report_lines")


def read_collected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collected_records")
