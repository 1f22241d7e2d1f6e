"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random
import re

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, first_id: int = 0, sources=None):
    """A documents table; `texts` are strings or None."""
    sources = sources or [None] * len(texts)
    rows = [
        (first_id + i, text, None, source, None if text is None else len(text))
        for i, (text, source) in enumerate(zip(texts, sources, strict=True))
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "\n\nline\n\nline\n",
    "Größe naïve 日本語 🙂 é     end",
    "<|endoftext|> in the middle <|endoftext|>",
    "x" * 30_000,
    "long text " * 5_000,
    "equal rows",
    "equal rows",
]
