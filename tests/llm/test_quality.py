"""Quality measures against a plain restatement, and verdicts on clear cases."""

from __future__ import annotations

import random
import re
from collections import Counter

from logsift.llm.quality import judge_documents, keep_good_documents

from .texts import ODD_TEXTS, documents, plain_words, words


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    found = plain_words(text)
    runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    inside = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if plain_words(line)]
    failed = len(found) < 50 or 100 * len(inside) > 50 * len(found)
    return (
        len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)), len(inside), failed,
    )


def test_measures_equal_the_plain_ones(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(150):
        lines = [" ".join(words(rng, rng.randrange(12), rng.choice((4, 300)))) for _ in range(rng.randrange(1, 20))]
        texts.append("\n".join(lines + rng.sample(lines, len(lines) // 3)) + rng.choice(("", "\n", " #|é")))
    got = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts, strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain_measures(text)
        assert not (row.base_failed and row.kept)


def test_verdicts(spark):
    rng = random.Random(6)
    prose = " ".join(words(rng, 300, 5000))
    cases = {
        prose: True,
        prose + "\nSee the terms of use.\nSee the terms of use.": True,
        "\n".join([prose[:700], *["Click here to read more of this page"] * 12]): False,
        re.sub(" ", " ### ", prose): False,
        "too short": False,
    }
    kept = keep_good_documents(documents(spark, list(cases)))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {row.text for row in kept.collect()} == {text for text, good in cases.items() if good}


def test_empty_table(spark):
    assert judge_documents(documents(spark, [])).count() == 0
    assert keep_good_documents(documents(spark, [])).count() == 0
