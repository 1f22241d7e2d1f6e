"""Top-k answers against all inner products."""

from __future__ import annotations

import random

import pytest

from logsift.llm import voronoi
from logsift.llm.voronoi import top_by_inner_product


def plain_top(vectors, queries, k):
    out = []
    for query_id, q in queries:
        scored = [(-sum(a * b for a, b in zip(q, v, strict=False)), i) for i, v in vectors if i != query_id]
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 256])
def test_answers_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(voronoi, "MIN_BLOCK_ROWS", block)
    rng = random.Random(block)
    centres = [[rng.randrange(-99, 99) for _ in range(6)] for _ in range(5)]
    vectors = [(i, [c + rng.randrange(-9, 9) for c in rng.choice(centres)]) for i in range(600)]
    vectors += [(i, centres[0]) for i in range(600, 800)] + [(800, []), (801, [5]), (802, [0] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, v array<long>")
    odd = spark.createDataFrame([(None, [1]), (900, None)], table.schema)
    queries = table.where("vec_id % 50 = 0 or vec_id > 799")
    got = top_by_inner_product(table.unionByName(odd), queries.unionByName(odd), k=5)
    asked = [(i, v) for i, v in vectors if i % 50 == 0 or i > 799]
    assert sorted(map(tuple, got.collect())) == plain_top(vectors, asked, 5)


def test_large_components_few_rows_and_empty_tables(spark):
    vectors = [(1, [1 << 30, 1]), (2, [1 << 30, 2]), (3, [-(1 << 30), 3])]
    table = spark.createDataFrame(vectors, "vec_id long, v array<long>")
    assert sorted(map(tuple, top_by_inner_product(table, table, k=5).collect())) == plain_top(vectors, vectors, 5)
    assert top_by_inner_product(table.limit(0), table, k=5).count() == 0
    assert top_by_inner_product(table, table.limit(0), k=5).count() == 0
