"""Exact top-k search by inner product over Voronoi cells.

Vectors are grouped around pivots, each group in the cell of its nearest pivot. A
cell is summed up by its largest distance to the pivot: no vector in it can score
more with a query q than q.pivot + |q| * radius. Any k pivots are vectors of the
table themselves, so a query's k-th best score among the pivots is a score that
its answers must reach, and the query is sent only to the cells whose bound reaches
it. Cells are cut into blocks of bounded size; each block answers the queries sent
to it with one matrix product, and the blocks' answers are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import map_arrow, shuffle_partitions, stored

MAX_PIVOTS = 1024
MIN_BLOCK_ROWS = 256


def _matrix(vectors: pa.Array | pd.Series, dims: int) -> np.ndarray:
    """Rows of integers as a matrix of doubles, shorter ones filled up with zeros."""
    rows = vectors.to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else vectors.to_numpy()
    out = np.zeros((len(rows), dims))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows.

    Doubles are exact below 2^53; larger products are formed in 64-bit integers.
    """
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5, max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """The `k` rows of `vectors` with the highest inner product for every query.

    Both tables have vec_id (long) and v (array of longs). Returns query_id, rank
    (from 1), vec_id, score; a query never finds its own vec_id, ties go to the
    smaller vec_id, and fewer rows return when there are fewer candidates. Rows
    with a null id or vector take no part; a shorter vector counts as filled up
    with zeros. Repeated candidate rows are found once each; a repeated query is
    answered once. The pivots are a bounded random sample (`max_pivots`), which
    affects speed only.
    """
    spark = vectors.sparkSession
    partitions = shuffle_partitions(spark)
    vectors = vectors.where("vec_id is not null and v is not null").select("vec_id", "v")
    queries = queries.where("vec_id is not null and v is not null").select("vec_id", "v").dropDuplicates(["vec_id"])
    n, dims = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    dims = max(dims, queries.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0], 1)
    n_pivots = min(max_pivots, max(1, int(n**0.5) // 4))
    pivots = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toPandas()
    pivot_ids, centres = pivots["vec_id"].to_numpy(), _matrix(pivots["v"], dims)
    squares = (centres**2).sum(1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), dims)
            away = squares - 2 * (rows @ centres.T)
            cell = away.argmin(1) if len(rows) else np.zeros(0, int)
            reach = np.sqrt(((rows - centres[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(reach)], ["vec_id", "v", "cell", "reach"]
            )

    grouped = stored(map_arrow(vectors, assign, "vec_id long, v array<long>, cell int, reach double"), "cells")
    block_rows = max(MIN_BLOCK_ROWS, n // (4 * partitions))
    # One row per cell, at most `max_pivots`.
    cells = grouped.groupBy("cell").agg(F.max("reach").alias("radius"), F.count("*").alias("n")).toPandas()
    places = cells["cell"].to_numpy(int)
    radius, blocks = cells["radius"].to_numpy(float), (cells["n"].to_numpy(int) + block_rows - 1) // block_rows
    blocks_of = {int(c): int(b) for c, b in zip(places, blocks, strict=True)}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = _matrix(batch.column(1), dims), batch.column(0).to_numpy()
            scores = rows @ centres.T
            lengths = np.sqrt((rows**2).sum(1))
            at, cell, block = [], [], []
            for i in range(len(rows)):
                others = scores[i][pivot_ids != ids[i]]
                least = np.partition(others, len(others) - k)[len(others) - k] if len(others) >= k else -np.inf
                most = scores[i][places] + lengths[i] * radius
                # The slack covers the rounding of square roots.
                reached = most + 1e-9 * (1 + np.abs(most)) >= least
                for c, b in zip(places[reached], blocks[reached], strict=True):
                    at += [i] * b
                    cell += [c] * b
                    block += range(b)
            taken = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell, pa.int32()), pa.array(block, pa.int32())],
                ["vec_id", "v", "cell", "block"],
            )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([blocks_of[c] for c in batch.column(2).to_pylist()], np.uint64)
            ids = batch.column(0).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            block = (ids >> np.uint64(32)) % np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(block.astype(np.int32))], ["vec_id", "v", "cell", "block"]
            )

    def answer(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            ids, data = held["vec_id"].to_numpy(), _matrix(held["v"], dims)
            for at in range(0, len(asked), 1024):
                part = asked.iloc[at : at + 1024]
                for query_id, scores in zip(part["vec_id"], _products(_matrix(part["v"], dims), data), strict=True):
                    others = np.flatnonzero(ids != query_id)
                    best = others[_best(scores[others], ids[others], k)]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores[best]}))
        columns = ["query_id", "vec_id", "score"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    schema = "vec_id long, v array<long>, cell int, block int"
    sent = map_arrow(queries, route, schema).groupBy("cell", "block")
    held = map_arrow(grouped, deal, schema).groupBy("cell", "block")
    answers = sent.cogroup(held).applyInPandas(answer, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        answers.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
