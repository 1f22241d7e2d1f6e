"""The forward pass against listed segmentations, fitting, and held-out accuracy."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.llm.language import LanguageModel, Pieces, expected_counts, fit_languages, forward, predict_languages

from .texts import ODD_TEXTS, documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
RANKS = [base64.b64encode(t) for t in (b" a", b"ab", b"ba", b" ab", b"abab", "é".encode())]


def segmentations(word: bytes, pieces: dict[bytes, float]):
    if not word:
        yield [], 1.0
    for n in range(1, len(word) + 1):
        if word[:n] in pieces:
            for rest, p in segmentations(word[n:], pieces):
                yield [word[:n], *rest], p * pieces[word[:n]]


def test_forward_pass_and_counts_sum_all_segmentations():
    pieces, rng = Pieces(RANKS), np.random.default_rng(1)
    probabilities = rng.random(pieces.n)
    table = {}
    for text in [bytes([b]) for b in range(256)] + [base64.b64decode(t) for t in RANKS]:
        sizes, found = pieces.find([text])
        table[text] = probabilities[found[len(text)][0, 0]]
    words = [b" abab", b" b", " aéba".encode(), b" ababababa"]
    sizes, found = pieces.find(words)
    total = forward(found, np.append(probabilities, 0)[:, None])[sizes, range(len(words)), 0]
    counts = expected_counts(pieces, words, np.ones(len(words)), probabilities)
    expected = dict.fromkeys(table, 0.0)
    for word, sum_of_all in zip(words, total, strict=True):
        ways = list(segmentations(word, table))
        assert sum(p for _, p in ways) == pytest.approx(sum_of_all)
        for parts, p in ways:
            for part in parts:
                expected[part] += p / sum_of_all
    assert sorted(v for v in expected.values() if v) == pytest.approx(sorted(counts[counts > 0]))


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_languages(docs.where(~held_out), VOCABULARY, texts_per_language=100)
    found = predict_languages(docs.where(held_out), model).join(docs, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_odd_texts_and_missing_languages(spark):
    texts = [*ODD_TEXTS, "123 ---", "x" * 50_000, "the house"]
    rng = random.Random(1)
    fitting = [(" ".join(rng.choices(["the", "house", "and"], k=20)), "a"), (" ".join(rng.choices(["das", "haus", "und"], k=20)), "b")]
    table = spark.createDataFrame([*fitting, (None, "a"), ("text", None)], "text string, lang string")
    model = fit_languages(table, VOCABULARY)
    assert model.languages == ["a", "b"]
    rows = predict_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= row.score <= 1
    assert rows[-1].lang_pred == "a"
    nothing = fit_languages(table.limit(0), VOCABULARY)
    assert isinstance(nothing, LanguageModel)
    assert {row.lang_pred for row in predict_languages(documents(spark, texts), nothing).collect()} == {"und"}
    assert predict_languages(documents(spark, []), model).count() == 0
