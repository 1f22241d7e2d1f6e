"""Encoding, decoding, section counts and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from logsift.llm import elias_fano, pretokens
from logsift.llm.bpe_automaton import MergeAutomaton, encode_documents, label_lengths, round_trip_digests
from logsift.llm.pretokens import LibraryEncoder
from logsift.llm.token_counts import count_by_section, tokens_per_line, tokens_per_section
from logsift.llm.token_files import document_spans, write_token_files

from .texts import ODD_TEXTS, documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(VOCABULARY, encoding="utf-8") as f:
        return f.read()


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    letters = [*map(chr, range(0x250)), *"　 ​日\U0001f642́�᠎ "]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(n)]
    return texts + ["".join(rng.choices("aaabbeethhrinn  s\n'.", k=rng.randrange(60))) for _ in range(n)]


def test_both_encoders_equal_the_library(library, tokenizer_json):
    machine, cached = MergeAutomaton(tokenizer_json), LibraryEncoder(tokenizer_json)
    for text in random_texts(1500) + [t or "" for t in ODD_TEXTS]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(machine.encode(text), "<u4").tolist() == ids
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == ids
        assert machine.decode(machine.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_a_full_cache_changes_nothing(library, tokenizer_json, monkeypatch):
    monkeypatch.setattr(pretokens, "MAX_WORDS", 40)
    cached = LibraryEncoder(tokenizer_json)
    for text in [" ".join(random_texts(8)), *random_texts(300), "a\0\0b", "\0"]:
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(cached.older) <= 40


def test_the_automaton_keeps_few_words(library, tokenizer_json, monkeypatch):
    monkeypatch.setattr(pretokens, "MAX_WORDS", 40)
    machine = MergeAutomaton(tokenizer_json)
    for text in random_texts(300):
        assert np.frombuffer(machine.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(machine) + len(machine.older) <= 16
    machine.forget_words()
    assert not machine and not machine.older and not machine.arcs


def test_decoding_ids_that_are_no_text(library, tokenizer_json):
    machine, rng = MergeAutomaton(tokenizer_json), random.Random(4)
    for _ in range(500):
        ids = [rng.randrange(50257) for _ in range(rng.randrange(12))] + [rng.randrange(94, 256)]
        assert machine.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_digests(spark, library):
    texts = ODD_TEXTS + random_texts(20)
    rows = round_trip_digests(documents(spark, texts), VOCABULARY).orderBy("doc_id").collect()
    encoded = encode_documents(documents(spark, texts), VOCABULARY).orderBy("doc_id").collect()
    for row, full, text in zip(rows, encoded, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        data = np.array(ids, "<u4").tobytes()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(data).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert full.ids == data


def test_tokens_that_cross_sections():
    ends = np.array([3, 5, 10])
    assert count_by_section(ends, np.array([1, 10])).tolist() == [0, 3]  # 1 of 3 bytes, then 2 of 3
    assert count_by_section(ends, np.array([4, 4, 10])).tolist() == [2, 0, 1]  # a tie goes to the earlier one
    assert count_by_section(ends, np.array([0, 6, 7, 10])).tolist() == [0, 2, 0, 1]
    assert count_by_section(np.array([], int), np.array([0])).tolist() == [0]


def test_line_and_field_counts_add_up(spark, library):
    texts = ODD_TEXTS + random_texts(40)
    rows = tokens_per_line(documents(spark, texts), VOCABULARY).collect()
    for i, text in enumerate(texts):
        own = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.section)
        assert [row.section for row in own] == list(range(1, (text or "").count("\n") + 2))
        assert sum(row.n_chars for row in own) == len(text or "")
        assert sum(row.n_tokens for row in own) == len(library.encode(text or "", add_special_tokens=False).ids)
    pair = spark.createDataFrame([(1, "Title", " of the text"), (2, None, "x")], "doc_id long, title string, body string")
    counts = tokens_per_section(pair, VOCABULARY, ["title", "body"]).orderBy("doc_id", "section").collect()
    assert [row.n_tokens for row in counts] == [1, 3, 0, 1]


def test_tokens_per_line_equal_a_count_byte_by_byte(spark, library):
    texts = random_texts(40) + ["a\n\n\nb\n\n", "x \n y\r\n\r\n"]
    rows = tokens_per_line(documents(spark, texts), VOCABULARY).orderBy("doc_id", "section").collect()
    for i, text in enumerate(texts):
        line_of_byte = [line for line, part in enumerate(text.split("\n")) for _ in (part + "\n").encode()][:-1]
        expected, at = [0] * (text.count("\n") + 1), 0
        for token in library.encode(text, add_special_tokens=False).tokens:
            held = Counter(line_of_byte[at : at + len(token)])
            expected[max(sorted(held), key=held.get)] += 1
            at += len(token)
        assert [row.n_tokens for row in rows if row.doc_id == i] == expected


def test_elias_fano():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (1, 1 << 40), (5, 2), (3000, 10), (3000, 1 << 33), (700, 701)):
        values = np.sort(rng.integers(0, top, n))
        coded = elias_fano.EliasFano(elias_fano.encode(values))
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(0, n, 7)] == values[::7].tolist()
    values = np.arange(100_000) * 1000
    assert len(elias_fano.encode(values)) < 100_000 * (10 + 2) / 8 + 32


def test_token_files(spark, scratch, library, monkeypatch):
    texts = ODD_TEXTS + random_texts(50)
    table = documents(spark, texts, first_id=-5).repartition(5)
    table = table.unionByName(table.where("doc_id = 4").selectExpr("null doc_id", "text", "lang", "source", "n_chars"))
    write_token_files(table, VOCABULARY, f"{scratch}/ids")
    rows = document_spans(spark, f"{scratch}/ids").orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, [(None, texts[9]), *enumerate(texts, -5)], strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables(spark, scratch):
    empty = documents(spark, [])
    assert round_trip_digests(empty, VOCABULARY).count() == 0
    assert tokens_per_line(empty, VOCABULARY).count() == 0
    write_token_files(empty, VOCABULARY, f"{scratch}/none")
    assert document_spans(spark, f"{scratch}/none").count() == 0


def test_only_lengths_of_labels_that_may_start_there_are_tried():
    labels = [b"a", b"ab", b"xyz", b"abcd", b"abcdefg", b"abxyz"]
    assert label_lengths(labels) == {b"abcd": (7, 4, 3, 2, 1), b"abxy": (5, 3, 2, 1)}
