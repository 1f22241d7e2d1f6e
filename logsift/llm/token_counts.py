"""Token counts of the sections of documents.

A text is encoded once, as a whole, so the counts add up to the length of the
sequence a model sees; encoding each section alone would not. Byte-level tokens
stand for consecutive bytes, so running sums of their sizes are the tokens' spans,
and these are joined by position to the sections' spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.pretokens import library_encoder, token_sizes
from logsift.llm.tables import map_arrow

SCHEMA = "section long, n_chars long, n_tokens long"


def count_by_section(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens per section, both given by the ends of consecutive spans.

    A token that crosses a boundary belongs to the section that holds most of its
    bytes, the earliest such section on a tie.
    """
    starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    section = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    for at in np.flatnonzero(last > section):
        cuts = section_ends[section[at] : last[at]]
        parts = np.diff(np.concatenate(([starts[at]], cuts, [token_ends[at]])))
        section[at] += int(parts.argmax())
    return np.bincount(section, minlength=len(section_ends))


def tokens_per_line(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per line of every text: the id column, `section` (from 1), `n_chars` and `n_tokens`.

    Lines end at line feeds, which belong to the line they end. A null or empty
    text has one line without tokens. Repeated rows give repeated rows; other
    columns play no part.
    """
    return tokens_per_section(docs, tokenizer_file, [text_col], id_col, by_line=True)


def tokens_per_section(
    docs: DataFrame, tokenizer_file: str, fields: list[str], id_col: str = "doc_id", by_line: bool = False
) -> DataFrame:
    """Tokens of the text columns `fields`, joined without a separator and encoded once.

    Sections are the fields in order, or their lines with `by_line`. A null field
    counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = library_encoder(tokenizer_json), token_sizes(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                repeat, number, chars, counts = [], [], [], []
                for row, values in enumerate(zip(*(c.to_pylist() for c in part.columns[1:]), strict=True)):
                    sections = [value or "" for value in values]
                    if by_line:
                        sections = [line for value in sections for line in _lines(value)]
                    ids = np.frombuffer(encoder.encode("".join(sections)), "<u4")
                    ends = np.cumsum([len(section.encode()) for section in sections])
                    counts.append(count_by_section(np.cumsum(sizes[ids]), ends))
                    repeat += [row] * len(sections)
                    number += range(1, len(sections) + 1)
                    chars += map(len, sections)
                columns = [pa.array(number), pa.array(chars), pa.array(np.concatenate(counts))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(repeat)), *columns], [id_col, "section", "n_chars", "n_tokens"]
                )

    rows = docs.select(docs[id_col], *(docs[name] for name in fields))
    return map_arrow(rows, run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {SCHEMA}")


def _lines(text: str) -> list[str]:
    """Lines of a text, each with its line feed."""
    parts = text.split("\n")
    return [part + "\n" for part in parts[:-1]] + parts[-1:]
