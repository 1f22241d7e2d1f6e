"""Working tables and shuffle files go as soon as nothing reads them any more."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from logsift.llm.line_templates import drop_recurring_lines
from logsift.llm.tables import CLEAN_SHUFFLES, stored, stored_alone
from logsift.session import shared_dir

from .texts import documents


def folders(spark) -> set[str]:
    path = shared_dir(spark).removeprefix("file:")
    return set(os.listdir(path)) if os.path.isdir(path) else set()


def shuffle_files(spark) -> set[str]:
    found = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {path for path in found.split("\n") if os.path.basename(path).startswith("shuffle_")}


def test_shuffle_files_go_with_the_query_that_wrote_them(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEAN_SHUFFLES, None)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    got = stored(counts, "counts")
    end = time.time() + 20
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(CLEAN_SHUFFLES, None) == setting
    assert got.count() == counts.count() == 10


def test_tables_stored_on_the_way_are_removed(spark):
    kept = stored(spark.range(5), "kept")
    before = folders(spark)

    def doubled():
        inner = stored_alone(lambda: stored(kept, "first").union(kept), "inner")
        return inner.groupBy("id").count()

    got = stored_alone(doubled, "doubled")
    assert {name.split("-")[0] for name in folders(spark) - before} == {"doubled"}
    assert sorted(got.collect()) == [(i, 2) for i in range(5)]
    assert kept.count() == 5


def test_only_the_dropped_words_stay_stored(spark):
    before = folders(spark)
    texts = [f"one line that comes again\nthe word {word} alone" for word in ("red", "green", "blue", "black")]
    got = drop_recurring_lines(documents(spark, texts))
    assert {name.split("-")[0] for name in folders(spark) - before} == {"dropped"}
    assert got.count() == len(texts)
