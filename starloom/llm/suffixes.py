"""Repeated strings of a shard of text, found by external induced sorting.

All suffixes are sorted with the length of the prefix that each shares with the one
before. Only suffixes that start lower than the byte before them (a third at most)
are compared: each stretch up to the next such start gets a number, and the sequence of
numbers is sorted in turn. The order of all others is induced: a sorted suffix, taken
from the queue of its first byte, gives the place of the suffix one byte longer. The
queues are served in order of their byte and carry shared prefix lengths along; what
exceeds their share of memory lies on disk until its turn comes.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Ends every text of a shard; UTF-8 never holds it.
END = 0xFF
QUEUED_IN_MEMORY = 1 << 23
_AT_ONCE = 1 << 21


class SuffixQueue:
    """Suffixes (start and prefix shared with the one before) in the order of arrival.
    Beyond ``memory`` of them, they go to a file that vanishes with the queue."""

    def __init__(self, memory: int):
        self._memory, self._held, self._file = memory, 0, None
        self._parts: list = []

    def add(self, start: np.ndarray, shared: np.ndarray) -> None:
        if self._held + len(start) <= self._memory:
            self._held += len(start)
            self._parts.append((start, shared))
            return
        self._file = self._file or tempfile.TemporaryFile()
        for at in range(0, len(start), _AT_ONCE):
            part = start[at:at + _AT_ONCE], shared[at:at + _AT_ONCE]
            self._parts.append((self._file.seek(0, 2), len(part[0])))
            self._file.write(part[0].tobytes() + part[1].tobytes())

    def _load(self, part) -> tuple[np.ndarray, np.ndarray]:
        if isinstance(part[0], np.ndarray):
            self._held -= len(part[0])
            return part
        self._file.seek(part[0])
        data = self._file.read(8 * part[1])
        return np.frombuffer(data, np.int32, part[1]), np.frombuffer(data, np.int32, part[1], 4 * part[1])

    def _next(self, parts) -> list[tuple[np.ndarray, np.ndarray]]:
        """The next parts, up to a good size: small portions take long."""
        got, size = [], 0
        for part in parts:
            got.append(self._load(part))
            size += len(got[-1][0])
            if size >= _AT_ONCE:
                break
        return got

    def serve(self):
        """All suffixes in portions, those that are added meanwhile included, first come first."""
        at = 0
        while at < len(self._parts):
            got = self._next(self._parts[i] for i in range(at, len(self._parts)))
            self._parts[at:at + len(got)] = [None] * len(got)
            at += len(got)
            yield tuple(map(np.concatenate, zip(*got)))

    def serve_backwards(self):
        """All suffixes in portions, last one first."""
        while self._parts:
            got = self._next(reversed(self._parts))
            del self._parts[-len(got):]
            start, shared = map(np.concatenate, zip(*got[::-1]))
            yield start[::-1], shared[::-1]


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number that sorts as they do."""
    padded = np.r_[text, np.zeros(8, np.uint8)]
    return np.ndarray((len(text) + 1,), ">u8", padded.data, strides=(1,))


def _refine(rank: np.ndarray, rows: np.ndarray, key: np.ndarray) -> None:
    """Tell rows of equal rank apart by ``key``. A rank is the number of smaller rows."""
    old = rank[rows]
    if key.dtype == np.uint64:
        order = np.lexsort((key, old)) if old.any() else np.argsort(key)
    else:   # Ranks fit in half a number: sorting one is faster than sorting two.
        order = np.argsort((old.astype(np.int64) << 32) + key + 1)
    old, key = old[order], key[order]
    place = np.arange(len(rows))
    group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
    same = np.maximum.accumulate(np.where(np.r_[True, (old[1:] != old[:-1]) | (key[1:] != key[:-1])], place, 0))
    rank[rows[order]] = old + same - group


def _tied(rank: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return rows[np.bincount(rank[rows], minlength=len(rank))[rank[rows]] > 1]


def _sort_low_starts(words: np.ndarray, low: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that start at ``low`` in order of their first ``length`` bytes at
    least, and the prefix that each shares with the one before, up to ``length`` or more."""
    stretch = np.diff(np.r_[low, size - 1]) + 1
    rank, rows, done = np.zeros(len(low), np.int32), np.arange(len(low)), 0
    while len(rows):
        left = 8 * np.minimum(stretch[rows] - done, 8).astype(np.uint64)
        # A stretch that ends sorts after a longer one that begins alike: its last byte rises next.
        pad = np.where(left < 64, np.uint64(2**64 - 1) >> np.minimum(left, 63), np.uint64(0))
        _refine(rank, rows, words[low[rows] + done].astype(np.uint64) | pad)
        done += 8
        rows = rows[stretch[rows] > done]
        rows = _tied(rank, rows)
    # Names of stretches: sort their sequences by 1, 2, 4, ... names ahead.
    ahead, rows = 1, _tied(rank, np.arange(len(low)))
    while len(rows) and ahead <= length:
        key = np.where(rows + ahead < len(low), rank[np.minimum(rows + ahead, len(low) - 1)], -1)
        _refine(rank, rows, key)
        ahead, rows = ahead * 2, _tied(rank, rows)
    start = low[np.argsort(rank, kind="stable")]
    shared, rows, done = np.zeros(len(low), np.int32), np.arange(1, len(low)), 0
    while len(rows) and done < length:
        left, right = start[rows - 1] + done, start[rows] + done
        inside = np.maximum(left, right) < size
        differ = words[np.minimum(left, size)].astype(np.uint64) ^ words[np.minimum(right, size)].astype(np.uint64)
        equal = sum((differ < np.uint64(1 << bit)).astype(np.int32) for bit in range(56, -1, -8))
        shared[rows] += np.where(inside, equal, 0)
        rows, done = rows[inside & (differ == 0)], done + 8
    return start.astype(np.int32), shared


class _Induction:
    """One pass over the sorted suffixes that queues the ones a byte longer."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, memory: int):
        self.text, self.wanted = text, wanted
        self.queues = [SuffixQueue(memory // 256) for _ in range(256)]
        # The shortest shared prefix since the last suffix that a queue got; -1: none yet.
        self.since = np.full(256, -1, np.int64)

    def take(self, start: np.ndarray, shared: np.ndarray) -> None:
        before = np.maximum(start - 1, 0)
        from_here = np.flatnonzero((start > 0) & self.wanted[before])
        first = self.text[before[from_here]]
        order = np.argsort(first, kind="stable")
        bounds = np.searchsorted(first[order], np.arange(257))
        rest = np.minimum(self.since, shared.min())
        for byte in np.flatnonzero(np.diff(bounds)):
            at = from_here[order[bounds[byte]:bounds[byte + 1]]]
            # Shared prefixes from one of these up to the next, and after the last.
            least = np.minimum.reduceat(shared, np.r_[0, at + 1][:len(at) + (at[-1] + 1 < len(shared))])
            since = self.since[byte]
            got = least[:len(at)].astype(np.int32) + 1
            got[0] = min(since + 1, got[0])
            self.queues[byte].add(before[at].astype(np.int32), got)
            rest[byte] = least[-1] if len(least) > len(at) else np.iinfo(np.int32).max - 1
        self.since = rest


def repeated(text: np.ndarray, length: int, memory: int = QUEUED_IN_MEMORY) -> np.ndarray:
    """For each place of ``text`` (bytes, each text ended by :data:`END`) whether the
    ``length`` bytes from there on, none of them an end, also start elsewhere."""
    size = len(text)
    last = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    runs = np.diff(np.r_[-1, last])
    # Equal bytes from each place on, and whether a higher byte follows them.
    run = (np.repeat(last, runs) - np.arange(size) + 1).astype(np.int32)
    rises = np.repeat(np.r_[text[last[:-1] + 1] > text[last[:-1]], False], runs)
    low = np.flatnonzero(rises & np.r_[False, ~rises[:-1]])
    found = np.zeros(size, bool)
    falling = _Induction(text, ~rises, memory)
    # The last suffix is smaller than all others that begin with its byte.
    falling.queues[text[-1]].add(np.array([size - 1], np.int32), np.zeros(1, np.int32))
    if len(low):
        low, low_shared = _sort_low_starts(_words(text), low, size, length)
    bounds = np.searchsorted(text[low], np.arange(257))
    sorted_falling = [SuffixQueue(memory // 256) for _ in range(256)]

    def seam(one, other):
        return 0 if one is None else min(run[one], run[other])

    for byte in range(256):
        end = None
        for start, shared in falling.queues[byte].serve():
            if end is None:
                shared = np.r_[np.int32(0), shared[1:]]
            sorted_falling[byte].add(start, shared)
            falling.take(start, shared)
            end = start[-1]
        if bounds[byte] < bounds[byte + 1]:
            shared = low_shared[bounds[byte]:bounds[byte + 1]].copy()
            shared[0] = seam(end, low[bounds[byte]])
            falling.take(low[bounds[byte]:bounds[byte + 1]], shared)
    rising = _Induction(text, rises, memory)
    end = -1

    def visit(start, shared):
        nonlocal end
        alike = np.flatnonzero(shared >= length)
        found[start[alike]] = True
        found[np.r_[end, start][alike]] = True
        rising.take(start, shared)
        end = start[-1]

    for byte in range(255, -1, -1):
        top = None
        for start, shared in rising.queues[byte].serve():
            visit(start, np.r_[np.int32(0), shared[1:]] if top is None else shared)
            top = start[-1]
        ahead = None
        for start, shared in sorted_falling[byte].serve_backwards():
            # What a suffix shares with the one before it is now the next one's.
            visit(start, np.r_[np.int32(seam(top, start[0]) if ahead is None else ahead), shared[:-1]])
            ahead = shared[-1]
    ends = np.flatnonzero(text == END)
    to_end = np.r_[ends, size][np.searchsorted(ends, np.arange(size))] - np.arange(size)
    return found & (to_end >= length)
