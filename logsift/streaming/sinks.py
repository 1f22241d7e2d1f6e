"""Durable results of streaming reports.

Each micro-batch writes its result to its own folder `epoch=<id>` under the
result folder, through `foreachBatch`. Spark replays an uncommitted batch
with the same id after a restart, and the replay overwrites that folder, so
every epoch is written exactly once in effect. A folder counts only once its
`_SUCCESS` marker exists, so a batch interrupted while writing leaves the
previous result in place.

Every epoch holds the whole current table, so the latest one is the result. A
run removes the epochs it has written itself but for the last two, so the folder
grows with the number of runs, not of micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsift.operators.aggregates import sort_report

EPOCH_PREFIX = "epoch="
KEPT_EPOCHS = 2


def epoch_writer(result_dir: str, order: Sequence[Column | str] | None = None) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function writing each batch to `result_dir/epoch=<id>`."""
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        # One sort holds the memory of one; sorted ranges merged into one task would each take their own.
        out = sort_report(batch, *order) if order else batch
        path = f"{result_dir}/{EPOCH_PREFIX}{epoch_id:020d}"
        out.write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > KEPT_EPOCHS:
            context = batch.sparkSession.sparkContext
            old = context._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)

    return write


def committed_epochs(spark: SparkSession, result_dir: str) -> list[str]:
    """Paths of the epoch folders whose write finished, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(result_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(EPOCH_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(status.getPath().toString())
    return sorted(done)


def latest_result(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    """The newest complete result, or an empty table before the first batch."""
    epochs = committed_epochs(spark, result_dir)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epochs[-1])


def run_until_caught_up(
    frame: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    output_mode: str = "complete",
    order: Sequence[Column] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; progress lives in `checkpoint_dir`.

    Running it again later with the same folders picks up only what arrived
    since, with the aggregation state restored from the checkpoint.
    """
    writer = (
        frame.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(epoch_writer(result_dir, order))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
