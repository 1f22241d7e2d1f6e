"""Mined negatives against all pairs scored one by one."""

from __future__ import annotations

import numpy as np
import pytest

from logsift.llm import hard_negatives
from logsift.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, v array<long>, score long, cluster int"


def plain_negatives(rows, anchor_ids, n_positives, n_negatives, low, high):
    rows = [row for row in rows if None not in row]
    width = max(len(v) for *_, v in rows)
    ids, labels = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    table = np.array([v + [0] * (width - len(v)) for *_, v in rows])
    out = []
    for i in np.flatnonzero(np.isin(ids, anchor_ids)):
        scores = table @ table[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:n_positives]:
            fits = [
                j
                for j in order
                if labels[j] != labels[i] and low * scores[p] <= 100 * scores[j] <= high * scores[p]
            ]
            for rank, j in enumerate(fits[:n_negatives], 1):
                out.append(tuple(map(int, (ids[i], ids[p], rank, ids[j], scores[p], scores[j]))))
    return sorted(out)


@pytest.mark.parametrize(("block", "spread"), [(8192, 40), (40, 40), (40, 2)])
def test_negatives_equal_all_pairs(spark, monkeypatch, block, spread):
    """Small values make many equal scores; gathered directions let lists end early."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "_STRIDE", 16)
    rng = np.random.default_rng(block + spread)
    centres = rng.integers(-60, 60, (6, 8))
    rows = [
        (i, int(rng.integers(4)), (centres[i % 6] + rng.integers(-spread, spread + 1, 8)).tolist()) for i in range(500)
    ]
    rows += [(500, 1, [0] * 8), (501, 1, [5, 5]), (502, None, [1] * 8), (503, 2, None), (504, 9, [3] * 8), (None, 1, [1] * 8)]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows], SCHEMA)
    anchors = [*range(0, 500, 9), 500, 501, 502, 503, 504]
    got = mine_hard_negatives(table, table.where(table.vec_id.isin(anchors)), 4, 3, 50, 95)
    assert sorted(tuple(row) for row in got.collect()) == plain_negatives(rows, anchors, 4, 3, 50, 95)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).collect() == []
    one = spark.createDataFrame([(1, 1, [2, 3], 0, 0)], SCHEMA)
    assert mine_hard_negatives(one, one).collect() == []


def test_lists_end_early():
    """A cluster that points one way doesn't score candidates that point another."""
    rng = np.random.default_rng(1)
    near, far = np.eye(4)[0] * 100 + rng.normal(size=(600, 4)), np.eye(4)[1] * 100 + rng.normal(size=(6000, 4))
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, item):
            out = super().__getitem__(item)
            if isinstance(item, np.ndarray) and out.ndim == 2:
                scored.append(len(out))
            return out

    held = {"id": np.arange(6600), "label": np.zeros(6600), "v": np.concatenate((near, far)).view(Counted)}
    asked = {"id": np.array([-1]), "label": np.zeros(1), "v": near[:1], "low": np.full((1, 1), -np.inf), "high": np.full((1, 1), np.inf)}
    scores, _ = hard_negatives.walk(asked, held, np.eye(4)[0], True, 5)
    assert np.array_equal(scores[0, 0], np.sort(near @ near[0])[::-1][:5])
    assert sum(scored) <= 1200
