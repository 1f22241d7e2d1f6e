"""Mixing sources to target weights.

Every source gets a share of the words to take. Documents of a source are put in
a random but repeatable order by a hash, running sums of their sizes are formed
along that order, and the source's budget cuts the order at one place; a budget
above the source's size repeats it. The random keys are uniform, so equal ranges
of the key hold about equally many documents, also of a source that owns a third
of all rows: each range is summed and sorted by its own task, and only one row per
source and range is needed to place the ranges one after the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import shuffle_partitions, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE_OF_ALL = 1.5
MAX_EPOCHS = 2


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    marks = F.regexp_replace(text, WORD, "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """One row per source: `source_size` and the words to take from it, `target`.

    Sources take the weights in turn, in code point order with null last. A
    source's target is its weight times one common level, but at most
    `max_epochs` times its size; the level is the one at which the targets add
    up to `share` of all sizes. Sources that reach their limit are those with
    the smallest ratio of limit to weight, so the level follows from running
    sums over the sources in that order. The work here is one row per source.
    """
    by_name = Window.orderBy("unnamed", "source_key")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    per_source = (
        sizes.groupBy("unnamed", "source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    upward = Window.orderBy("ratio", "place")
    earlier = upward.rowsBetween(Window.unboundedPreceding, -1)
    onward = upward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if all sources before this one are at their limit and no other is.
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    return (
        per_source.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("unnamed", "source_key", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE_OF_ALL,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes from each document, as doc_id, source, size, source_size, target, taken.

    Documents are taken whole: one is in the last, partial epoch when more than
    half of it lies before the cut, so a source misses its target by at most half
    a document. `taken` is a multiple of `size`, never above `max_epochs` times
    it (rounded up). A null source is a source of its own, null and wordless
    texts have size 0 and take 0, and repeated rows count each. The order depends
    on doc_id and `seed` alone, so reruns agree.
    """
    ranges = 4 * shuffle_partitions(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), "doc_id")
    sizes = stored(
        docs.select(
            docs["doc_id"],
            docs["source"].isNull().alias("unnamed"),
            F.coalesce(docs["source"], F.lit("")).alias("source_key"),
            word_count(docs["text"]).alias("size"),
        )
        .withColumn("key", key)
        # The range of the key, 0 .. ranges - 1, from its upper 32 bits.
        .withColumn("range", (F.shiftright("key", 32) + F.lit(1 << 31)) * F.lit(ranges))
        .withColumn("range", F.shiftright("range", 32).cast("int")),
        "mix-sizes",
    )
    source = ["unnamed", "source_key"]
    before = Window.partitionBy(*source).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sizes.groupBy(*source, "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .join(source_targets(sizes, weights, share, max_epochs), source)
        .drop("range_size")
    )
    so_far = Window.partitionBy(*source, "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("range_start") + F.sum("size").over(so_far) - F.col("size") / 2
    epochs = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - epochs * F.col("source_size")
    times = F.when(F.col("source_size") > 0, epochs + (middle < rest).cast("long")).otherwise(0)
    return sizes.join(placed, [*source, "range"]).select(
        "doc_id",
        F.when(~F.col("unnamed"), F.col("source_key")).alias("source"),
        "size",
        "source_size",
        "target",
        (F.col("size") * times).cast("long").alias("taken"),
    )
