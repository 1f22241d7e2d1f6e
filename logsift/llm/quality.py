"""Quality rules for documents: size, symbols, and how much of a text repeats itself.

Repetition is measured in characters: every run of 2 to 10 words gets a rolling
hash, and a word counts as repeated text when some run over it stood earlier in
its document. Each document is judged alone, so the work is one pass
over the table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.words import IS_WORD_BYTE, TextBlock, mix, text_blocks, window_hashes
from logsift.llm.tables import map_arrow

MIN_WORDS = 50
MAX_REPEAT_WORD_PCT = 50

# Largest share of a document's word characters that its most frequent run of
# n words may take, and that runs of n words seen earlier in the text may cover.
MAX_TOP_RUN_SHARE = {2: 0.20, 3: 0.18, 4: 0.16}
MAX_REPEATED_RUN_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Lines equal to an earlier one; a single repeated line is never held against a text.
MAX_DUP_LINE_SHARE = 0.30
MAX_DUP_LINE_CHAR_SHARE = 0.20
# Fewer repeated words than this (one short line said twice) are not held against a text.
MIN_REPEATED_WORDS = 20
MAX_SYMBOLS_PER_WORD = 0.10

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_line_char_share double, top_run_share double, repeated_run_share double, "
    "base_failed boolean, kept boolean"
)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of `keys` that brings equal ones together; start and size of each run of equals."""
    order = np.argsort(keys)
    in_order = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], in_order[1:] != in_order[:-1]))) if len(keys) else np.zeros(0, int)
    return order, starts, np.diff(np.append(starts, len(keys)))


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of `n` words lie in a run of `length` words that begins at one of `starts`."""
    depth = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(depth[:-1]) > 0


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The measures of each text in a block, and the verdicts that follow from them."""
    n, row, hashes = block.n_rows, block.row, block.hasher()
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    chars = block.totals((block.data & 0xC0) != 0x80)
    word_chars = chars[block.end] - chars[block.start]
    before = np.concatenate(([0], np.cumsum(word_chars)))
    total_chars = before[block.first[1:]] - before[block.first[:-1]]
    n_words = np.diff(block.first)
    symbols = block.totals(_IS_SYMBOL[block.data])[block.bounds]

    # Lines: every text starts one, and so does the byte after each line feed.
    feeds = np.flatnonzero(block.data == 10)
    line_row = np.concatenate((np.arange(n), np.searchsorted(block.bounds, feeds, "right") - 1))
    line_start = np.concatenate((block.bounds[:-1], feeds + 1))
    order = np.lexsort((line_start, line_row))
    line_row, line_start = line_row[order], line_start[order]
    line_end = np.append(line_start[1:] - 1, block.bounds[-1])
    last = np.append(line_row[1:] != line_row[:-1], True)
    line_end[last] = block.bounds[line_row[last] + 1]
    worded = block.totals(IS_WORD_BYTE[block.data])
    has_word = worded[line_end] > worded[line_start]
    line_row, line_start, line_end = line_row[has_word], line_start[has_word], line_end[has_word]
    order, starts, sizes = _repeats(hashes(line_start, line_end) ^ salt[line_row])
    extra = np.bincount(line_row[order[starts]], sizes - 1, n)
    line_chars = chars[line_end] - chars[line_start]
    extra_chars = np.bincount(line_row[order[starts]], (sizes - 1) * line_chars[order[starts]], n)
    all_chars = np.bincount(line_row, line_chars, n)

    word_hashes = hashes(block.start, block.end)
    repeat_words, top_run, repeated_run = np.zeros(n), np.zeros(n), np.zeros(n)
    failed_runs = np.zeros(n, bool)
    at = np.arange(len(row))
    for length in range(2, 11):
        # A run can only repeat where the run one word shorter repeats.
        at = at[at + length <= len(row)]
        at = at[row[at] == row[at + length - 1]]
        if not len(at):
            break
        runs = window_hashes(word_hashes, length)[at]
        order, starts, sizes = _repeats(runs ^ salt[row[at]])
        twice = sizes > 1
        first, count = np.minimum.reduceat(at[order], starts)[twice], sizes[twice]
        at = np.sort(at[order[np.repeat(twice, sizes)]])
        if length == 3:
            repeat_words = np.bincount(row[_covered(at, length, len(row))], minlength=n)
        if length in MAX_TOP_RUN_SHARE:
            most = np.zeros(n)
            np.maximum.at(most, row[first], count * (before[first + length] - before[first]))
            share = most / np.maximum(total_chars, 1)
            failed_runs |= share > MAX_TOP_RUN_SHARE[length]
            top_run = np.maximum(top_run, share)
        else:
            again = _covered(np.setdiff1d(at, first, assume_unique=True), length, len(row))
            share = np.bincount(row[again], word_chars[again], n) / np.maximum(total_chars, 1)
            enough = np.bincount(row[again], minlength=n) >= MIN_REPEATED_WORDS
            failed_runs |= enough & (share > MAX_REPEATED_RUN_SHARE[length])
            repeated_run = np.maximum(repeated_run, share)

    n_symbols = np.diff(symbols)
    line_share = extra / np.maximum(np.bincount(line_row, minlength=n), 1)
    line_char_share = extra_chars / np.maximum(all_chars, 1)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_WORD_PCT * n_words)
    many_lines = (line_share > MAX_DUP_LINE_SHARE) | (line_char_share > MAX_DUP_LINE_CHAR_SHARE)
    failed = failed_runs | (many_lines & (extra > 1))
    failed |= n_symbols > MAX_SYMBOLS_PER_WORD * n_words
    return {
        "n_words": n_words,
        "word_chars": total_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": extra.astype(np.int64),
        "n_repeat_words": repeat_words.astype(np.int64),
        "dup_line_share": line_share,
        "dup_line_char_share": line_char_share,
        "top_run_share": np.minimum(top_run, 1.0),
        "repeated_run_share": repeated_run,
        "base_failed": base_failed,
        "kept": ~(base_failed | failed),
    }


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every row: the id column and the columns of `SCHEMA`.

    `n_repeat_words` counts the words inside three-word runs found twice or more.
    A null, empty or white-space-only text measures zero everywhere and is not
    kept. Repeated rows are judged alike; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in text_blocks(batch.column(1)):
                columns = measure(block)
                ids = batch.column(0).slice(at, block.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(v) for v in columns.values())], [id_col, *columns]
                )

    rows = docs.select(docs[id_col], docs[text_col])
    return map_arrow(rows, run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {SCHEMA}")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """`docs` without the rows that the quality rules reject, columns unchanged."""
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure(block)["kept"] for _, block in text_blocks(batch.column(text_at))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return map_arrow(docs, run, docs.schema)
