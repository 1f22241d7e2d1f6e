"""Reading input tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsift.session import fresh_dir, remove_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


# Has Spark remove a query's shuffle files when the query ends, not when its plan is collected as garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that `stored` wrote, in order, for each thread.
_WRITTEN = threading.local()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared one and read it back.

    Cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of computing `df` again. What `df` shuffled is
    therefore not needed any more and goes at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)
    _written().append(path)
    return spark.read.schema(df.schema).parquet(path)


def _written() -> list[str]:
    if not hasattr(_WRITTEN, "paths"):
        _WRITTEN.paths = []
    return _WRITTEN.paths


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what `make` returns, then remove the tables that were stored to get there.

    `make` must not hand out any of these tables in another way.
    """
    paths = _written()
    first = len(paths)
    result = stored(make(), name)
    for path in paths[first:-1]:
        remove_dir(result.sparkSession, path)
    del paths[first:-1]
    return result


# Bits of the filter that `with_maybe` broadcasts: at most a million rows of 64 bits.
FILTER_BITS = 1 << 26


def with_maybe(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """`rows` with a boolean `maybe`: false only where column `name` is not in that of `keys`.

    The keys set bits of a filter whose size is fixed, so it can be broadcast however
    many keys there are; more keys only let more other rows pass. Rows ruled out here
    need not be shuffled to find out that they have no partner.
    """

    def place(frame: DataFrame) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(frame[name]), F.lit(FILTER_BITS))
        return F.shiftright(at, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))

    cell, bit = place(keys)
    cells = keys.groupBy(cell.alias("_cell")).agg(F.bit_or(bit).alias("_bits"))
    cell, bit = place(rows)
    found = rows.withColumn("_cell", cell).withColumn("_bit", bit).join(F.broadcast(cells), "_cell", "left")
    maybe = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return found.withColumn("maybe", maybe).drop("_cell", "_bit", "_bits")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_SHIPPED: set[str] = set()


def map_arrow(df: DataFrame, work: Callable, schema: str | StructType) -> DataFrame:
    """`df.mapInArrow`, with this library made importable on the executors.

    The package's files are handed to Spark once per application, so executors
    need no installation of it. Python workers outlive their tasks, so memory that a
    task no longer uses is given back at its end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    context = df.sparkSession.sparkContext
    if context.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        name = os.path.join(tempfile.mkdtemp(prefix="logsift-package-"), "logsift")
        root, folder = os.path.split(package)
        context.addPyFile(shutil.make_archive(name, "zip", root, folder))
        _SHIPPED.add(context.applicationId)
    return df.mapInArrow(run, schema)
