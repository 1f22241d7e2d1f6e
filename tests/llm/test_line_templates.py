"""Recurring lines are dropped, everything else stays; all texts are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from logsift.llm import line_templates
from logsift.llm.line_templates import drop_recurring_lines, find_templates

from .texts import ODD_TEXTS, documents, words


def prose(rng, lines: int) -> list[str]:
    """Lines of words without digits."""
    letters = str.maketrans("0123456789", "aeiourstnl")
    return [" ".join(words(rng, rng.randrange(8, 30), 5000)).translate(letters) for _ in range(lines)]


@pytest.mark.parametrize("block", [2, 200])
def test_recurring_templates_go_and_the_rest_stays(spark, monkeypatch, block):
    monkeypatch.setattr(line_templates, "BLOCK_LINES", block)
    rng = random.Random(4)
    passage = " ".join(prose(rng, 4))
    own = [prose(rng, 12) for _ in range(12)]
    texts = []
    for i, lines in enumerate(own):
        extra = [passage] if i < 5 else []
        extra += [f"Posted on 2024-03-{i + 10} by user{i * 7} in the archive"] if i % 2 else []
        extra += ["said in two texts only"] if i in (2, 3) else []
        at = rng.randrange(12)
        texts.append("\n".join(lines[:at] + extra + lines[at:]) + "\n" * (i % 3))
    got = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    for i, (row, text) in enumerate(zip(got, texts, strict=True)):
        kept = [line for line in text.split("\n") if line != passage and not line.startswith("Posted on")]
        assert row.text == "\n".join(kept)
        assert row.n_dropped == (i < 5) + i % 2
        assert row.n_lines == text.count("\n") + 1


def test_copies_are_left_whole(spark):
    rng = random.Random(5)
    text = "\n".join(prose(rng, 10))
    near = [text.replace(text.split()[i * 9], "changed", 1) for i in range(5)]
    texts = [text] * 6 + near + ["\n".join(prose(rng, 10))]
    docs = documents(spark, texts)
    got = drop_recurring_lines(docs).orderBy("doc_id")
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert [row.text for row in got.collect()] == texts


def test_near_copies_lose_the_same_boilerplate_and_nothing_else(spark):
    rng = random.Random(6)
    footer = "\n".join(prose(rng, 3))
    body = "\n".join(prose(rng, 12))
    near = [body.replace(body.split()[i * 9], "changed", 1) for i in range(4)]
    others = ["\n".join(prose(rng, 9)) for _ in range(3)]
    got = drop_recurring_lines(documents(spark, [f"{text}\n{footer}" for text in near + others])).orderBy("doc_id")
    assert [row.text for row in got.collect()] == near + others


def test_two_texts_are_enough_for_long_lines(spark):
    rng = random.Random(7)
    long, short = " ".join(prose(rng, 9)), prose(rng, 1)[0]
    own = ["\n".join(prose(rng, 20)) for _ in range(2)]
    got = drop_recurring_lines(documents(spark, [f"{long}\n{text}\n{short}" for text in own] * 3)).orderBy("doc_id")
    assert [row.text for row in got.collect()] == [f"{text}\n{short}" for text in own] * 3


def test_passages_go_wherever_they_stand(spark):
    rng = random.Random(9)
    passage, sentence = " ".join(prose(rng, 9)), prose(rng, 1)[0] + "."
    texts, left = [], []
    for i in range(3):
        own = prose(rng, 20)
        shared = [f"{own[1]} {passage} {own[2]}"] if i < 2 else []
        texts.append("\n".join([own[0], *shared, f"{own[3]}. {sentence} {own[4]}", *own[5:]]))
        left.append("\n".join([own[0], *([f"{own[1]} {own[2]}"] if i < 2 else []), f"{own[3]}. {own[4]}", *own[5:]]))
    got = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in got] == left
    assert [row.n_dropped for row in got] == [2, 2, 1]


def test_templates_generalise_places_that_differ():
    lines = [np.array(line, np.uint32) for line in ([1, 2, 3, 4, 5], [1, 2, 9, 4, 5], [1, 2, 7, 4, 6], [8, 8, 8, 8, 8])]
    chosen, templates = find_templates(lines)
    assert chosen == [0, 0, 1, 2]
    assert templates[0].tolist() == [1, 2, line_templates._VARIABLE, 4, 5]


def test_templates_do_not_loosen_with_each_line():
    lines = [np.array(line, np.uint32) for line in ([2, 3, 4, 5, 6], [2, 3, 4, 9, 6], [2, 3, 4, 8, 7])]
    for order in itertools.permutations(range(3)):
        chosen = dict(zip(order, find_templates([lines[i] for i in order])[0], strict=True))
        assert chosen[0] != chosen[2]


def test_results_do_not_depend_on_partitions(spark):
    rng = random.Random(11)
    footer, passage = prose(rng, 1)[0], " ".join(prose(rng, 4))
    texts = []
    for i in range(12):
        # A chain of edits, in which neighbours are near copies and the ends are not.
        body = prose(rng, 14) if i % 6 == 0 else [*texts[-1].split("\n")[:14]]
        body[i % 6 * 2] = prose(rng, 1)[0]
        body[i % 6 * 2 + 1] = prose(rng, 1)[0]
        texts.append("\n".join([*body, *([footer] if i % 3 else []), *([passage] if i in (2, 8) else [])]))
    docs = documents(spark, texts * 3)
    results = [drop_recurring_lines(docs.repartition(n)).orderBy("doc_id").collect() for n in (1, 7, 50)]
    assert results[0] == results[1] == results[2]
    assert all(passage not in row.text for row in results[0])


def test_odd_and_empty_tables(spark):
    got = drop_recurring_lines(documents(spark, ODD_TEXTS)).orderBy("doc_id").collect()
    assert [row.text for row in got] == ODD_TEXTS
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_small_leaves_share_a_batch():
    words = [np.array([leaf, 1, 2, 3], "<u4").tobytes() for leaf in range(100)]
    columns = [pa.array(range(100)), pa.array([0] * 100), pa.array(range(100)), pa.array(words)]
    rows = pa.RecordBatch.from_arrays(columns, ["leaf", "part", "line", "words"])
    got = list(line_templates._parse_leaves(iter([rows])))
    assert len(got) <= 2
    lines = [(leaf, leaf, leaf, code) for leaf, code in enumerate(words)]
    assert [tuple(row.values()) for batch in got for row in batch.to_pylist()] == lines
