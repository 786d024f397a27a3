"""Words of many texts at once: positions and 64-bit hashes, by array arithmetic.

A batch's texts lie end to end in one byte array.  Hashes come from running
sums of ``value * base**position`` (arithmetic modulo 2**64), so the hash of
any stretch of bytes, or of any run of words, is one subtraction and one
multiplication, as in Karp-Rabin string search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once, unless one text is longer.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Which bytes separate words: white space only, or everything in ASCII but letters and digits.
SEPARATORS = {"space": _SPACE, "alnum": _NOT_ALNUM}

_BASE = {0: 0x9E3779B97F4A7C15, 1: 0xD6E8FEB86659FD93, 2: 0xC2B2AE3D27D4EB4F}  # odd, so invertible


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32


class _Powers:
    """``base**i`` and ``base**-i`` for i below a length that grows on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            step = np.uint64(pow(self.base, k, 1 << 64)), np.uint64(pow(self.inverse, k, 1 << 64))
            self.up = np.concatenate([self.up, self.up * step[0]])
            self.down = np.concatenate([self.down, self.down * step[1]])
        return self.up[:n], self.down[:n]


_POWERS = {k: _Powers(b) for k, b in _BASE.items()}


class RunningHash:
    """Hashes of stretches ``[start, stop)`` of one value array."""

    def __init__(self, values: np.ndarray, base: int = 0):
        up, self._down = _POWERS[base].get(len(values) + 1)
        self._sum = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sum[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sum[stop] - self._sum[start]) * self._down[start] + (stop - start).astype(np.uint64))


@dataclass
class Words:
    """The words of rows ``first_row ..`` of a batch, in order."""

    first_row: int
    n_rows: int
    hashes: np.ndarray  # one per word
    row_start: np.ndarray  # index of each row's first word, and the number of words at the end

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), np.diff(self.row_start))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of runs of rows of about ``BLOCK_BYTES``; no null rows."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def words_of(column: pa.Array, separators: str = "space", fold_case: bool = False) -> Iterator[Words]:
    """Hash every word of every text; ``fold_case`` makes A-Z equal a-z."""
    is_separator = SEPARATORS[separators]
    for first, data, offsets in text_blocks(column):
        if fold_case:
            data = _ASCII_LOWER[data]
        inside = ~is_separator[data]
        edge = np.zeros(len(data) + 1, bool)  # a word also starts or ends where a row does
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        starts = np.flatnonzero(inside & (~before | edge[:-1])) if len(data) else np.zeros(0, np.int64)
        stops = np.flatnonzero(inside & (~after | edge[1:])) + 1 if len(data) else starts
        hashes = RunningHash(_BYTE_VALUE[data]).of(starts, stops)
        yield Words(first, len(offsets) - 1, hashes, np.searchsorted(starts, offsets))
