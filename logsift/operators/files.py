"""Operators that relate landed lines to the listing of the log folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.session import MAX_BROADCAST_ROWS, bounded_broadcast

# Number of shards a file's rows are spread over when the listing is too
# large to broadcast; one file (a never-rotated console log) may hold a large
# share of all rows.
SALT_SHARDS = 32


def attach_file_attributes(
    df: DataFrame,
    files: DataFrame,
    columns: Sequence[str] = ("host", "day"),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salt_shards: int = SALT_SHARDS,
) -> DataFrame:
    """Left-join listing attributes onto rows by `file_id`.

    Rows whose file is not listed keep null attributes. The listing is
    broadcast when its measured row count is within `max_broadcast_rows`.
    Beyond that the join is shuffled with the rows of each file spread over
    `salt_shards` shards (and the listing copied to each shard), so a file
    holding a large share of the rows does not end up in one task.
    """
    dim = files.select("file_id", *columns)
    small, broadcast = bounded_broadcast(dim, max_broadcast_rows)
    if broadcast:
        return df.join(small, "file_id", "left")
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_shards))
    salted = df.withColumn("_shard", shard)
    copies = dim.withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(salt_shards - 1))))
    return salted.join(copies, ["file_id", "_shard"], "left").drop("_shard")


def file_name(path: Column) -> Column:
    """Last component of a path."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def skipped_by_folder_read(path: Column, day_root: str = "/data/logs/day=") -> Column:
    """True for listed files a read of the day folders would not return.

    Hidden (`.`) and unfinished (`_`) names are skipped by the text reader,
    `archive/` subfolders are not descended, and files outside the day
    folders (legacy, console) are outside the glob.
    """
    name = file_name(path)
    return (
        name.startswith(".")
        | name.startswith("_")
        | path.contains("/archive/")
        | ~path.startswith(day_root)
    )
