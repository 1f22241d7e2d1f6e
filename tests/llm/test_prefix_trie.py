"""Openings shared by conversations, against every opening counted one by one.

The turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from logsift.llm import prefix_trie as trie

ROWS = "conv_id long, turn long, role string, text string, id long, chars long, n long"


def plain_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, found in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(found) - 1) * len(opening[-1][1]) if opening else 0
    return [
        (
            found[0],
            len(opening),
            members[opening[:-1]][0] if opening else -1,
            len(found),
            children[opening],
            leaves[opening],
            saved[opening],
            hashlib.sha256(",".join(map(str, ends[opening])).encode()).hexdigest(),
        )
        for opening, found in members.items()
    ]


def grown(seed: int, n: int = 150) -> dict[int, tuple]:
    """Conversations that copy an opening of an earlier one and go on by themselves."""
    rng, out = random.Random(seed), {7: (), 3: (("", ""),)}
    for conv_id in rng.sample(range(10, 5000), n):
        opening = rng.choice(list(out.values()))
        opening = opening[: rng.randrange(len(opening) + 1)]
        more = tuple((rng.choice(("user", "assistant")), rng.choice(("hi", "é🙂", "", "x" * 50))) for _ in range(rng.randrange(6)))
        out[conv_id] = opening + more
    out |= dict.fromkeys(range(5000, 5060), out[3] * 30)
    return out


@pytest.mark.parametrize("tree_turns", [1 << 19, 12])
def test_nodes_equal_plain_counts(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(trie, "TREE_TURNS", tree_turns)
    conversations = grown(tree_turns)
    table = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role: string, text: string>>")
    got = [tuple(-1 if value is None else value for value in row) for row in trie.prefix_trie(table).collect()]
    assert sorted(got) == sorted(plain_nodes(conversations))


def test_rows_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "c"), (None, 0, "user", "x")]
    table = spark.createDataFrame([(*row, 0, 0, 0) for row in rows], ROWS)
    ordered = trie.ordered_turns(table).collect()
    assert [(row.conv_id, [tuple(turn) for turn in row.turns]) for row in ordered] == [
        (1, [("", "a"), ("user", ""), ("user", "c"), ("user", "c")])
    ]
    assert trie.prefix_trie(trie.ordered_turns(table)).count() == 5


def test_no_conversations(spark):
    assert trie.prefix_trie(trie.ordered_turns(spark.createDataFrame([], ROWS))).collect() == []


def test_search_tree_stays_shallow():
    """Sorted siblings inserted from the median need few comparisons each."""
    tree, n = trie.SearchTree(), 1000
    for i in trie.median_order(n):
        tree.insert([i])
    deepest, level = 0, [tree.below[0]]
    while level:
        deepest += 1
        level = [at for node in level for at in (tree.low[node], tree.high[node]) if at >= 0]
    assert deepest == 10
