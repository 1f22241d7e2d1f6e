"""Trie of the openings that conversations share.

Turns are numbered by a dictionary table, so a conversation is a sequence of
integers. Distinct sequences are sorted and cut into range shards. Each shard is
held in a ternary search tree, filled from the median outwards so that it stays
balanced. One pass over its nodes, last created first, adds up members, leaves and
savings. Only openings on the path of a shard's first or last sequence can go on in
another shard; these few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import map_arrow, stored
from logsift.session import bounded_broadcast

# Turns, about, that one search tree holds at a time.
TREE_TURNS = 1 << 19
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, chars long, ends_sha256 string"
)
_NODE_NAMES = [part.split()[0] for part in NODES.split(", ")]


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of (conv_id, turn, role, text): `turns` has role and text, in order of turn.

    A null turn comes first, equal turns follow role and text, and a null role or
    text counts as empty. Rows without a conv_id are left out.
    """
    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct("turn", *filled)))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class SearchTree:
    """Ternary search tree over sequences of integers; node 0 is the empty sequence.

    A node's `low` and `high` lead to its siblings with smaller and larger last
    elements, `below` to its children. Children are created after their parent.
    """

    def __init__(self) -> None:
        self.element, self.parent, self.depth = [0], [-1], [0]
        self.low, self.high, self.below = [-1], [-1], [-1]

    def _add(self, element: int, parent: int) -> int:
        self.element.append(element)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.low, self.high, self.below):
            links.append(-1)
        return len(self.element) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """Nodes of the sequence's openings, from the empty one to the whole sequence."""
        path = [0]
        for element in sequence:
            links, at = self.below, path[-1]
            while links[at] >= 0:
                at = links[at]
                if self.element[at] == element:
                    break
                links = self.low if element < self.element[at] else self.high
            else:
                links[at] = self._add(element, path[-1])
                at = links[at]
            path.append(at)
        return path


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before the rest of it."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def opening_keys(sequence: list[int]) -> list[bytes]:
    """A 128-bit digest of every opening of the sequence, the empty one first."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for element in [None, *sequence]:
        if element is not None:
            digest.update(element.to_bytes(8, "little", signed=True))
        keys.append(digest.copy().digest())
    return keys


def shard_nodes(rows: list[dict]) -> list[tuple]:
    """Nodes of one shard; `rows` are distinct sequences in ascending order.

    Nodes on the shard's edges carry a key and count only what lies below them
    outside other edge nodes.
    """
    tree, ends = SearchTree(), {}
    chars = [0]
    for i in median_order(len(rows)):
        path = tree.insert(rows[i]["ids"])
        chars += [0] * (len(tree.element) - len(chars))
        for node, n in zip(path[1:], rows[i]["chars"], strict=True):
            chars[node] = n
        ends[path[-1]] = rows[i]
    size = len(tree.element)
    keys: list[bytes | None] = [None] * size
    for row in (rows[0], rows[-1]):
        for node, key in zip(tree.insert(row["ids"]), opening_keys(row["ids"]), strict=True):
            keys[node] = key

    first, members, children, leaves, saved = [None] * size, [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if node in ends:
            own = ends[node]
            members[node] += own["n"]
            first[node] = own["first"] if first[node] is None else min(first[node], own["first"])
        if keys[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * chars[node]
        up = tree.parent[node]
        if up >= 0:
            members[up] += members[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            if keys[node] is None:
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
    out = []
    for node, up in enumerate(tree.parent):
        parent_key = keys[up] if up >= 0 else None
        parent = first[up] if up >= 0 and parent_key is None else None
        digest = ends[node]["ends"] if node in ends else None
        counts = (members[node], children[node], leaves[node], saved[node], chars[node])
        out.append((keys[node], parent_key, tree.depth[node], first[node], parent, *counts, digest))
    return out


def merge_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Whole nodes from the edge nodes of all shards."""
    merged: dict[bytes, dict] = {}
    for row in edges.to_dict("records"):
        node = merged.get(row["key"])
        if node is None:
            merged[row["key"]] = row
            continue
        node["conv_id"] = min(node["conv_id"], row["conv_id"])
        node["ends_sha256"] = node["ends_sha256"] or row["ends_sha256"]
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[name] += row[name]
    for node in sorted(merged.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if node["depth"]:
            parent = merged[node["parent_key"]]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            for name in ("n_leaves", "saved_tokens"):
                parent[name] += node[name]
    out = pd.DataFrame(list(merged.values()), columns=_NODE_NAMES)
    return out.astype({"parent_conv_id": "Int64"})


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (k1, k2, conv_id) in order: per key the digest of its ids, joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key == (k1, k2):
                digest.update(b",%d" % conv_id)
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (k1, k2), hashlib.sha256(b"%d" % conv_id)
        yield _rows(done, "k1 long, k2 long, ends string")
    if key:
        yield _rows([(*key, digest.hexdigest())], "k1 long, k2 long, ends string")


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    arrays = [pa.array(column, kind) for column, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            turns += len(row["ids"])
            if turns >= TREE_TURNS:
                yield _rows(shard_nodes(held), NODES)
                held, turns = [], 0
    if held:
        yield _rows(shard_nodes(held), NODES)


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, ids, chars): the number of every turn in a dictionary of (role, text), and its length."""
    turns = conversations.select("conv_id", F.posexplode("turns").alias("at", "turn")).select("conv_id", "at", "turn.*")
    dictionary = turns.select("role", "text").distinct().withColumn("id", F.monotonically_increasing_id())
    numbered = turns.join(stored(dictionary, "turns"), ["role", "text"])
    grouped = numbered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "id", F.length("text").cast("long").alias("chars")))).alias("turns")
    )
    silent = conversations.where("size(turns) = 0").select(
        "conv_id", F.expr("cast(array() as array<bigint>)").alias("ids"), F.expr("cast(array() as array<bigint>)").alias("chars")
    )
    return grouped.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").alias("chars")).unionByName(silent)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    `conversations` has conv_id (one row each) and turns, an array of (role, text)
    without nulls, as `ordered_turns` makes them. Members of a node are the
    conversations that start with it. Returns conv_id (smallest member), depth (turns
    of the opening), parent_conv_id (the parent's conv_id, null at the root), n_convs
    (members), n_children, n_leaves (childless nodes in the subtree, the node
    included), saved_tokens (characters not stored again when openings are shared: over
    the subtree, members but one times the length of the node's last text) and
    ends_sha256 (digest of the ascending, comma-joined ids of the members that end
    here). No conversations give no rows. A conversation's turns are held as integers
    in one row.
    """
    numbered = stored(number_turns(conversations.select("conv_id", "turns")), "conversations")
    keys = {"k1": F.xxhash64("ids"), "k2": F.xxhash64(F.lit(1), "ids")}
    ends = numbered.select(*(key.alias(name) for name, key in keys.items()), "conv_id")
    ends = map_arrow(
        ends.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "conv_id"), _digest_ends, "k1 long, k2 long, ends string"
    )
    sequences = numbered.groupBy("ids").agg(
        F.first("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("first")
    )
    sequences = sequences.withColumns(keys).join(ends, ["k1", "k2"]).select("ids", "chars", "n", "first", "ends")
    # Stored, since a range exchange reads its input twice.
    in_order = stored(sequences, "sequences").repartitionByRange("ids").sortWithinPartitions("ids")
    nodes = stored(map_arrow(in_order, _build, NODES), "trie-nodes")

    # Two paths a shard, so one task can merge them.
    edges = nodes.where("key is not null").groupBy().applyInPandas(merge_edges, NODES)
    edges = stored(edges, "edge-nodes")
    parents = bounded_broadcast(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))[0]
    inner = nodes.where("key is null").join(parents, "parent_key", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    digest = F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    return inner.select(*columns, digest).unionByName(edges.select(*columns, digest))
