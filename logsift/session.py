"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension table (such as the file listing) that is
# broadcast to every task. Beyond it the join is shuffled instead.
MAX_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """Folder for job outputs, stream checkpoints and lineage cuts.

    It is the cluster's `spark.checkpoint.dir`, a folder every executor can
    reach. Only a local-mode session without that setting gets a fresh local
    folder, which is then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="logsift-")
    sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` into the shared folder (eager), so later steps read it back.

    Used where one intermediate feeds several steps or rounds: it is computed
    once, and a lost executor recovers it from the shared folder instead of
    recomputing it from the raw logs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _with_file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that owns `path`, and its form of the path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the Hadoop file system that owns it."""
    files, hpath = _with_file_system(spark, path)
    return files.exists(hpath)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder from `fresh_dir` that is no longer needed."""
    files, hpath = _with_file_system(spark, path)
    files.delete(hpath, True)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark `df` for broadcast when its row count is at most `max_rows`.

    The count is an action over the (narrow, projected) table, so the decision
    rests on a measured size rather than on a file-size estimate. Returns the
    frame and whether it will be broadcast.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df), True
    return df, False


# Scan split counts already planned in this application, by plan; the count
# only steers whether to spread, so a stale entry costs speed, not results.
_SCAN_SPLITS: dict[tuple[str, int], int] = {}


def spread_for_parsing(lines: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy parsing, when needed.

    A few large Parquet row groups give fewer scan splits than there are
    cores, and then one task would run every regular expression. Only then
    are rows redistributed: hash-partitioned on `keys` when the rows carry a
    unique key (such as file and byte offset), else round-robin, since one
    repeated line (blank lines, say) must not land in one task. Both are
    deterministic, so a lost task is recomputed with the same rows. Large
    inputs already have enough splits and skip the exchange.
    """
    spark = lines.sparkSession
    cores = spark.sparkContext.defaultParallelism
    try:
        key = (spark.sparkContext.applicationId, lines.semanticHash())
        if key not in _SCAN_SPLITS:
            _SCAN_SPLITS[key] = lines.rdd.getNumPartitions()
        splits = _SCAN_SPLITS[key]
    except Exception:
        return lines
    if splits >= cores:
        return lines
    if keys:
        return lines.repartition(cores, *[F.col(k) for k in keys])
    return lines.repartition(cores)
