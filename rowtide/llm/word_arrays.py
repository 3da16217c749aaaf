"""Words, lines and word windows of a text column as flat numpy arrays.

Python workers get text in Arrow batches.  Going through it word by word costs more than
most operators here do with the words, so this module finds the words of many documents at
once from the bytes of the column and gives each a 64-bit hash.  A word is a run of
characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, others differ."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


@dataclass
class TextBlock:
    """Some rows' texts: ``data`` holds their bytes, row i from ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_sums(self, of_byte: np.ndarray) -> np.ndarray:
        """Per row, the sum of a value given for each byte of ``data``."""
        total = np.concatenate([[0], np.cumsum(of_byte, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def text_blocks(column: pa.Array, block_bytes: int = 1 << 20) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts of about ``block_bytes``; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield TextBlock(row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row])
        row = last


@dataclass
class Runs:
    """Pieces of text in order: the row of each, where it lies in the block, and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def per_row(self, rows: int, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.row, weights, rows).astype(np.int64)


class Hasher:
    """Hashes of any byte ranges of a block, from one pass over its bytes."""

    def __init__(self, block: TextBlock, lower: bool = False):
        n = len(block.data)
        self.block = block
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[block.data] * _power(_BASE, n),
                  dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _power(_INVERSE, len(self.sums))
        return mixed((self.sums[end] - self.sums[start]) * back[start])

    def words(self) -> Runs:
        return self._runs(SPACES[self.block.data])

    def lines(self) -> Runs:
        """Lines, cut at line feeds, that are not empty."""
        return self._runs(self.block.data == 10)

    def _runs(self, gap: np.ndarray) -> Runs:
        inside = ~gap
        starts, ends = inside.copy(), inside.copy()
        if len(inside):
            starts[1:] &= gap[:-1]
            ends[:-1] &= gap[1:]
            edges = self.block.bounds[1:-1]
            edges = edges[(edges > 0) & (edges < len(inside))]
            starts[edges] |= inside[edges]
            ends[edges - 1] |= inside[edges - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        row = np.searchsorted(self.block.bounds, start, "right") - 1
        return Runs(row, start, end, self.of(start, end))


def window_hashes(words: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row within one text, and each window's first word."""
    n = len(words.hash) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hash[:n].copy()
    for k in range(1, size):
        h = h * _STEP + words.hash[k:n + k]
    first = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mixed(h[first]), first


def repeated(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once in their row, and which occurred there before."""
    key = h ^ mixed(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(h), bool)
    again[order[1:][same]] = True
    any_twice = again.copy()
    any_twice[order[:-1][same]] = True
    return any_twice, again
