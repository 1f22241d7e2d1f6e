"""Targets against water filling by bisection; taken words against the targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from logsift.llm.mixture import mix_sources

from .texts import ODD_TEXTS, documents, plain_words, words


def filled_targets(sizes: dict) -> dict:
    """Raise one common level until the limited targets reach their sum."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    low, high = 0.0, 4.0 * sum(sizes.values()) + 1
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(2 * sizes[n], weights[n] * level) for n in names)
        low, high = (level, high) if total < 1.5 * sum(sizes.values()) else (low, level)
    return {n: min(2 * sizes[n], weights[n] * high) for n in names}


def test_targets_and_taken_words(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, rng.randrange(60))) for _ in range(900)] + ODD_TEXTS[:8]
    sources = [rng.choice(["web", "web", "web", "web", "books", "Äther", "code", "zoo", "", None]) for _ in texts]
    docs = documents(spark, texts, sources=sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes = Counter()
    for text, source in zip(texts, sources, strict=True):
        sizes[source] += len(plain_words(text))
    expected, taken = filled_targets(sizes), defaultdict(int)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source], rel=1e-9)
        assert row.taken in (0, row.size, 2 * row.size)
        taken[row.source] += row.taken
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 60
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_empty_and_wordless_tables(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    rows = mix_sources(documents(spark, [None, " "])).collect()
    assert [(row.size, row.taken, row.target) for row in rows] == [(0, 0, 0.0)] * 2
