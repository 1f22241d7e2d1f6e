"""Sketched near duplicates against all pairs, and how sketches fill and agree."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logsift.llm import jobs, minhash
from logsift.llm.minhash import minhash_classes

from .test_jaccard import corpus, plain_components, plain_sets
from .texts import documents, words


@pytest.mark.parametrize(("length", "percent", "block"), [(4, 80, 4096), (4, 80, 3), (5, 85, 3)])
def test_components_equal_all_pairs(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block)
    texts = corpus(length + block)
    sets = list(plain_sets(texts, length))
    rows = minhash_classes(documents(spark, texts), length, percent).orderBy("doc_id").collect()
    assert [row.n_shingles for row in rows] == [len(s) for s in sets]
    assert [row.component_id for row in rows] == plain_components(sets, percent)


def test_every_coordinate_fills_and_agreement_follows_similarity():
    rng = np.random.default_rng(3)
    for union in (1, 2, 5, 40, 200, 3000):
        pool = np.unique(rng.integers(0, 1 << 63, union, dtype=np.uint64))
        rng.shuffle(pool)
        common = -(-4 * union // 5)
        rest = (union - common) // 2
        pairs = [(pool[: common + rest], np.concatenate((pool[:common], pool[common + rest :])))] * 2
        rows = minhash.sketches([s for pair in pairs for s in pair])
        assert (rows != minhash._EMPTY).all()
        assert (rows[0] == rows[2]).all()
        agree = (rows[0] == rows[1]).sum()
        assert abs(agree / minhash.SIZE - common / union) < 0.2
        assert agree >= minhash.least_agreement(80)


def test_bands_cut_by_batches(spark):
    """Rows of one band that lie in several batches still meet."""
    import pyarrow as pa

    bands, classes = [1, 2, 2, 2, 3, 4, 4, 5], list(range(8))
    for cut in range(9):
        parts = [pa.record_batch({"band": bands[a:b], "class": classes[a:b]}, pa.schema([("band", pa.int64()), ("class", pa.int64())])) for a, b in ((0, cut), (cut, 8))]
        got = [row["class"] for batch in minhash._shared_bands(iter(parts)) for row in batch.to_pylist()]
        assert got == [1, 2, 3, 5, 6]


def test_repeated_ids_nulls_and_empty_table(spark, tmp_path):
    text = " ".join(words(random.Random(1), 60))
    rows = [(1, text, "x", b"x"), (1, "other words here", "x", b"x"), (2, text, "x", b"x"), (None, text, "x", b"x"), (3, None, "x", b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string, sketch binary")
    got = minhash_classes(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id) for row in got) == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 3)]
    assert minhash_classes(documents(spark, [])).count() == 0

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = jobs.sketched_duplicates_job(spark, str(tmp_path)).where("kept").select("doc_id").collect()
    # A document without a doc_id is never the one to go.
    assert sorted(row.doc_id or 0 for row in kept) == [0, 1, 1, 3]
