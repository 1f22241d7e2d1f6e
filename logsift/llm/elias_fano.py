"""Elias-Fano coding of non-decreasing integers, with select.

Each value is split into low bits, stored as they are, and a high part, stored as
a bit string with one set bit per value: bit `high + i` for value i. That takes
about two bits a value more than the theoretical least. `select` finds the i-th
set bit from counts of set bits per 64 bytes.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<IBQ")
_CHUNK = 64
_ONES = np.array([i.bit_count() for i in range(256)], np.uint16)


def encode(values: np.ndarray) -> bytes:
    """Coded form of non-negative, non-decreasing integers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    high = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    marks = np.zeros(int(high[-1]) + 1 if n else 0, np.uint8)
    marks[high] = 1
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    low_bits = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
    return _HEAD.pack(n, width, len(low_bits)) + low_bits.tobytes() + np.packbits(marks, bitorder="little").tobytes()


class EliasFano:
    """Reads a coded sequence; `len`, `select(i)` and `values()`."""

    def __init__(self, data: bytes):
        self.n, self.width, low_bytes = _HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        self.low, self.high = body[:low_bytes], body[low_bytes:]
        ones = np.add.reduceat(_ONES[self.high], np.arange(0, len(self.high), _CHUNK), dtype=np.int64) if self.n else []
        self.before = np.concatenate(([0], np.cumsum(ones))).astype(np.uint32)

    def __len__(self) -> int:
        return self.n

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low parts of the values first .. last - 1."""
        if not self.width:
            return np.zeros(last - first, np.uint64)
        start, end = first * self.width, last * self.width
        bits = np.unpackbits(self.low[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start]
        weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return (bits.reshape(-1, self.width) * weights).sum(1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The i-th value, without decoding the others."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        chunk = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[chunk * _CHUNK : (chunk + 1) * _CHUNK], bitorder="little")
        place = chunk * _CHUNK * 8 + int(np.flatnonzero(bits)[i - int(self.before[chunk])])
        return (place - i) << self.width | int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        return (high.astype(np.uint64) << np.uint64(self.width)) | self._low(0, self.n)
