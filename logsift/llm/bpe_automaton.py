"""Byte-level BPE encoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that BPE produces. It
starts with one state per byte and an arc for every byte in each of them, and each
merge (u, v) -> t, in order, changes it by the same small gadget:

1. state t is a copy of state v: what may follow v may follow t;
2. the arc v leaves state u: the two now merge;
3. every state that still has the arc u gets the arc t.

A state is named by the last token read. Steps 1 and 3 touch up to every state, so
only the steps themselves are recorded, and an arc is looked up in them the first
time a text asks for it and kept in a transition table from then on.

A word has exactly one accepted token sequence, and so has each of its prefixes.
Encoding follows the arcs whose labels match the word's bytes, longest first. Where
none is left it goes one arc back and never enters that place again, so each place
in a word is tried once. Decoding emits the arcs' labels, the bytes of the tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.pretokens import WordEncoder
from logsift.llm.tables import map_arrow

# Entries a process keeps in its transition table; the table starts anew when full.
MAX_ARCS = 500_000

_START = 1 << 31
SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def label_lengths(labels: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
    """Per first four bytes of the longer labels, the lengths of all labels that may start there, longest first."""
    found: dict[bytes, set[int]] = {}
    for label in labels:
        if len(label) > 3:
            found.setdefault(label[:4], {1, 2, 3}).add(len(label))
    return {key: tuple(sorted(sizes, reverse=True)) for key, sizes in found.items()}


class MergeAutomaton(WordEncoder):
    """The automaton of a tokenizer file's merges, encoding words and decoding ids."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        spec = json.loads(tokenizer_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        to_byte = byte_characters()
        number = dict(to_byte)
        self.first_parts, self.last_parts, self.removed = [0] * 256, [0] * 256, {}
        for step, pair in enumerate(merges):
            u, v = pair if isinstance(pair, list) else pair.split(" ")
            if u + v in number:
                raise ValueError(f"two merges make the token {u + v}")
            self.first_parts.append(number[u])
            self.last_parts.append(number[v])
            self.removed[number[u], number[v]] = step
            number[u + v] = 256 + step
        self.ids, self.arcs = [0] * len(number), {}
        # Labels: the bytes of a state's token.
        self.tokens: dict[bytes, int] = {}
        labels: dict[int, bytes] = {}
        for text, state in number.items():
            label = bytes(to_byte[c] for c in text)
            self.ids[state] = vocab[text]
            self.tokens[label] = state
            labels[vocab[text]] = label
        self.sizes = label_lengths(self.tokens)
        self.id_bytes = [i.to_bytes(4, "little") for i in self.ids]
        labels |= {i: content.encode() for content, i in self.special.items()}
        in_order = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self.label_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.label_ends = np.cumsum([len(label) for label in in_order])
        self.label_sizes = np.array([len(label) for label in in_order])

    def has_arc(self, state: int, token: int) -> bool:
        """Whether `token` may follow in `state`, from the recorded merge steps."""
        before = len(self.ids)
        while self.removed.get((state, token), before) >= before:
            if state < 256 and token < 256:
                return True
            if token >= state:
                before = token - 255
                token = self.first_parts[token]
            else:
                before = state - 256
                state = self.last_parts[state]
        return False

    def forget_words(self) -> None:
        """Give back the memory of the encoded words and of the transitions they asked for."""
        super().forget_words()
        self.arcs = {}

    def __missing__(self, word: str) -> bytes:
        """Ids of a pre-split word as little-endian 32-bit integers."""
        if word in self.older:
            return self.keep(word, self.older[word])
        data = word.encode()
        n, arcs, tokens, sizes = len(data), self.arcs, self.tokens, self.sizes
        if len(arcs) > MAX_ARCS:
            arcs.clear()
        state, at, path, dead = _START, 0, [], set()
        while at < n:
            for size in sizes.get(data[at : at + 4]) or (3, 2, 1):
                end = at + size
                if end > n:
                    continue
                token = tokens.get(data[at:end])
                if token is None or end in dead:
                    continue
                arc = state << 32 | token
                allowed = arcs.get(arc)
                if allowed is None:
                    allowed = arcs[arc] = state == _START or self.has_arc(state, token)
                if allowed:
                    path.append((state, at))
                    state, at = token, end
                    break
            else:
                dead.add(at)
                state, at = path.pop()
        id_bytes = self.id_bytes
        ids = [id_bytes[token] for token, _ in path[1:]]
        if n:
            ids.append(id_bytes[state])
        return self.keep(word, b"".join(ids))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.label_sizes[tokens]
        ends = np.cumsum(sizes)
        at = np.repeat(self.label_ends[tokens] - ends, sizes) + np.arange(sizes.sum())
        return self.label_bytes[at].tobytes().decode(errors="replace")


@lru_cache(maxsize=1)
def automaton(tokenizer_json: str) -> MergeAutomaton:
    """The automaton, compiled once per process."""
    return MergeAutomaton(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, `n_tokens` and `ids`, the token ids of each whole text as little-endian 32-bit integers."""

    def encode(machine: MergeAutomaton, text: str) -> tuple:
        ids = machine.encode(text)
        return len(ids) // 4, ids

    return _per_text(docs, tokenizer_file, id_col, text_col, "n_tokens long, ids binary", encode)


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode each whole text; return token counts and digests.

    `ids_sha256` is over the ids as little-endian 32-bit integers, `decoded_sha256`
    over the decoded text in UTF-8. A null text counts as empty: no ids. Strings of
    the vocabulary's special tokens become those tokens. Repeated rows give equal
    rows; other columns play no part.
    """

    def digests(machine: MergeAutomaton, text: str) -> tuple:
        ids = machine.encode(text)
        decoded = machine.decode(ids).encode()
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _per_text(docs, tokenizer_file, id_col, text_col, SCHEMA, digests)


def _per_text(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, schema: str, work) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [work(machine, text.as_py() or "") for text in part.column(1)]
                columns = [pa.array(values) for values in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [id_col, *names])
        # The process goes on to other tasks, which need the memory.
        machine.forget_words()

    rows = docs.select(docs[id_col], docs[text_col])
    return map_arrow(rows, run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {schema}")
