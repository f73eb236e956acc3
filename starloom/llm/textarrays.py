"""Words, lines and shingles of many texts at once, as numpy arrays.

The operators that read words work on the UTF-8 bytes of an Arrow column
instead of Python strings: one pass finds every word of a block of texts, and
64-bit hashes stand for words, lines and word n-grams. Equal strings have equal
hashes; with 64 bits, different strings of one text practically never share one.

A word is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken in blocks of about this many bytes, so that memory follows
# the block (or a single longer text), not the Arrow batch.
BLOCK_BYTES = 1 << 18

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        factors[0] = 1
        table = np.cumprod(factors)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Block:
    """The bytes of consecutive texts, ``bounds[i]:bounds[i + 1]`` for text i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool):
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds
        self._sums = None

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range, equal for equal bytes."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * _power_table(_BASE, len(self.data)), out=self._sums[1:])
        inverse = _power_table(_BASE_INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every word, in order."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        # A text's last word may touch the first word of the next text.
        cuts = self.bounds[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.data))])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            starts = np.sort(np.concatenate([starts, cuts]))
            ends = np.sort(np.concatenate([ends, cuts]))
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1


def blocks(column: pa.Array, lower: bool = False) -> Iterator[Block]:
    """The texts of a string column in blocks; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lower)
        first = last


def windows(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word and hash of every n-word window that lies
    in one text."""
    if len(hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(owner[n - 1:] == owner[:len(owner) - n + 1])
    h = hashes[at]
    for k in range(1, n):
        h = mix(h * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[at + k])
    return at, h


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct n-word shingles, A-Z
    lower-cased. A text of fewer words has one shingle, its whole word
    sequence; a text without words has none."""
    for block in blocks(column, lower=True):
        starts, ends, owner = block.words()
        hashes = block.hashes(starts, ends)
        at, shingles = windows(hashes, owner, n)
        word_bounds = np.searchsorted(owner, np.arange(block.rows + 1))
        bounds = np.searchsorted(owner[at], np.arange(block.rows + 1)) if len(at) else np.zeros(block.rows + 1, int)
        for i in range(block.rows):
            if bounds[i] < bounds[i + 1]:
                own = np.sort(shingles[bounds[i]:bounds[i + 1]])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                own = hashes[word_bounds[i]:word_bounds[i + 1]]
                k = len(own)
                yield windows(own, np.zeros(k, int), k)[1] ^ np.uint64(k) if k else own
