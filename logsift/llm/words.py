"""Words of whole texts as numpy arrays, many documents at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so words
are found on the bytes of an Arrow string column without decoding it. Hashes are
64-bit polynomials of the bytes, taken from one running sum per block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240304)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (an invertible scrambling)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(_BASE), series(_BASE_INVERSE)


class TextBlock:
    """The bytes of some texts and the words in them.

    `start` and `end` are the words' byte positions, `row` their text's
    position in the block, `first` the position of each text's first word (with
    one more entry at the end).
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n_rows = data, bounds, len(bounds) - 1
        inside = IS_WORD_BYTE[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.row = np.repeat(np.arange(self.n_rows), np.diff(self.first))

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Running sum of a per-byte quantity, with a leading zero."""
        out = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=out[1:])
        return out

    def hasher(self):
        """A function giving the hashes of the byte spans [start, end)."""
        size = max(len(self.data), BLOCK_BYTES)
        powers, inverses = _powers(1 << (size - 1).bit_length())
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=sums[1:])
        return lambda start, end: mix((sums[end] - sums[start]) * inverses[start])


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, TextBlock]]:
    """Blocks of an Arrow string column, each with the position of its first text.

    A null text counts as empty. `lower` turns A-Z into a-z first.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        part = data[bounds[at] : bounds[to]]
        yield at, TextBlock(_LOWER[part] if lower else part, bounds[at : to + 1] - bounds[at])
        at = to


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words, by rolling over the words."""
    n = max(0, len(word_hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + word_hashes[i : i + n]
    return mix(out)
