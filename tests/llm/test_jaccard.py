"""Linked groups against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from logsift.llm import jaccard
from logsift.llm.components import connected_components
from logsift.llm.jaccard import near_duplicate_classes

from .texts import ODD_TEXTS, documents, plain_words, words


def plain_sets(texts, length):
    for text in texts:
        found = plain_words("".join(c.lower() if c.isascii() else c for c in text or ""))
        size = min(length, len(found))
        yield {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def plain_components(sets, percent):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def edited(rng, base, edits):
    out = list(base)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + rng.choice((0, 1, 1))] = words(rng, 1)
    return " ".join(out)


def corpus(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = list(ODD_TEXTS[:7]) + ["one", "ONE", "two words", "Two Words", "a b c d", "a b c"]
    for size in (8, 15, 30, 60, 120, 300, 700):
        for _ in range(4):
            base = words(rng, size)
            texts += [edited(rng, base, rng.randrange(1 + size // 25)) for _ in range(rng.randrange(1, 7))]
            texts.append(edited(rng, base, 0).upper())
    shared = words(rng, 40)
    texts += [" ".join(words(rng, 30) + shared + words(rng, 30)) for _ in range(20)]
    hot = words(rng, 90)
    texts += [edited(rng, hot, rng.randrange(5)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "percent", "block"), [(4, 85, 128), (4, 85, 6), (5, 80, 6)])
def test_components_equal_all_pairs(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block)
    monkeypatch.setattr(jaccard, "COMMON_TEXTS", block)
    monkeypatch.setattr(jaccard, "BLOCK_POINTS", block * 4)
    texts = corpus(length + block)
    sets = list(plain_sets(texts, length))
    rows = near_duplicate_classes(documents(spark, texts), length, percent).orderBy("doc_id").collect()
    assert [row.n_shingles for row in rows] == [len(s) for s in sets]
    assert [row.component_id for row in rows] == plain_components(sets, percent)


def test_every_link_meets(spark):
    """Sets at the edge of the threshold share a signature, at every size."""
    rng = np.random.default_rng(2)
    for percent in (80, 85):
        threshold = jaccard.Threshold(percent)
        for size in [*range(1, 40), 100, 333, 1000]:
            other = int(rng.integers(size, threshold.largest(size) + 1))
            common = threshold.needed(size + other)
            if common > size:
                continue
            pool = np.unique(rng.integers(0, 1 << 63, 2 * (size + other), dtype=np.uint64) * np.uint64(2))
            rng.shuffle(pool)
            a = np.sort(pool[:size])
            b = np.sort(np.concatenate((a[rng.permutation(size)[:common]], pool[size : size + other - common])))
            for common in (a[:0], a[::3], np.union1d(a, b)[::2], a):
                assert np.intersect1d(threshold.signatures(a, common), threshold.signatures(b, common)).size


def test_repeated_ids_and_empty_table(spark):
    text = " ".join(words(random.Random(1), 60))
    rows = [(1, text, None, None, 0), (1, "other words here", None, None, 0), (2, text, None, None, 0), (None, text, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string, cluster string, n_shingles long")
    got = near_duplicate_classes(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id) for row in got) == [(0, 1), (1, 1), (1, 1), (2, 1)]
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 400)] + [(500, 500)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in rows} == (
        dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 400), 100) | {500: 500}
    )


def test_common_grams_are_counted_over_all_texts(spark):
    """Of two passages, the one in just enough of 12,000 texts is common and the other, in one text less, is not."""
    rng = random.Random(3)
    common, rare = words(rng, 20, 10**6), words(rng, 20, 10**6)
    texts = [words(rng, 6, 10**6) + (common if i % 1000 == 0 else rare if i % 1000 == 1 and i > 1 else []) for i in range(12_000)]
    ((_, block),) = jaccard.text_blocks(pa.array([" ".join(common)]))
    (expected,) = jaccard.gram_sets(block, 4)
    for parts in (1, 5):
        docs = documents(spark, [" ".join(text) for text in texts]).select("doc_id", "text").repartition(parts)
        assert np.array_equal(jaccard.common_grams(docs, 4), expected)
