"""SentencePiece encoding and decoding over batches of words.

The vocabulary comes from a model file. Words of equal length advance together:
hashes of their substrings are looked up among the sorted hashes of the pieces.
Characters without a piece are spelled in bytes, so decoding gives the text back.

The ids are those of the model's own encoder. Unigram models score their pieces, and
a Viterbi search finds the best way through each word. Merge-rank models hold the
order of merges instead: in each word the neighbours whose union has the lowest rank
are joined, the first of equals, until no union is a piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.textarrays import mix

_SPACE = "▁"
# Stands for a real ▁ in a text; no piece holds it, so it is spelled in bytes.
_OWN = "\U0010ffff"
# Words begin with their spaces or a line feed; pieces don't reach over that.
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+|\n[^{_SPACE}\n]*")
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_KEPT_WORDS = 1 << 18
_PORTION = 1 << 21  # characters whose words are searched together
_CELLS = 1 << 20
_NEVER = np.iinfo(np.int32).max  # rank of a union that is no piece
_LONG = 100  # characters from which a word is merged by itself, with a heap


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hashes along the rows."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * _BASE + codes[:, j]
    return out


class PieceModel:
    """The pieces of a SentencePiece model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        names = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = {int(names[i][3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        # What each id adds to a text; control pieces add nothing.
        self.spelling = [b"" if model.is_control(i) else names[i].replace(_SPACE, " ").encode() for i in range(len(model))]
        for byte, i in self.bytes.items():
            self.spelling[i] = bytes([byte])
        self.unknown = model.unk_id()
        scores = np.array([model.get_score(i) for i in normal])
        # Only ranks are whole numbers.
        self.merges = bool((scores == np.round(scores)).all())
        self.longest = max(len(names[i]) for i in normal)
        hashes = np.array([self._hash(names[i]) for i in normal], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids, self.scores = hashes[order], np.array(normal)[order], scores[order]
        self.spelled = float(self.scores.min() - 10)
        if self.merges:
            self.ranks = (-self.scores).astype(np.int32)
            self.rank_of = {names[i]: int(-s) for i, s in zip(normal, scores)}
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _hash(piece: str) -> int:
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)[None]
        return int(mix(_prefix_hashes(mix(codes))[:, -1] + np.uint64(len(piece)))[0])

    def _find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of hashes among the pieces, and which of them are pieces."""
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, self.keys[at] == key

    def _best(self, prefix: np.ndarray, power: np.ndarray) -> np.ndarray:
        """Where pieces begin on the best way through each word."""
        count, size = prefix.shape[0], prefix.shape[1] - 1
        longest = min(self.longest, size)
        score = np.full((longest, count, size + 1), -np.inf)
        for n in range(1, longest + 1):
            at, hit = self._find(mix(prefix[:, n:] - prefix[:, :-n] * power[n] + np.uint64(n)))
            score[n - 1, :, n:] = np.where(hit, self.scores[at], self.spelled if n == 1 else -np.inf)
        best, back = np.zeros((size + 1, count)), np.zeros((size + 1, count), np.int64)
        for j in range(1, size + 1):
            reach = min(longest, j)
            way = score[:reach, :, j] + best[j - reach:j][::-1]
            back[j] = way.argmax(axis=0)
            best[j] = way.max(axis=0)
        begins = np.zeros((count, size), bool)
        row, j = np.arange(count), np.full(count, size)
        while len(row):
            j = j - back[j, row] - 1
            begins[row, j] = True
            row, j = row[j > 0], j[j > 0]
        return begins

    def _merged(self, prefix: np.ndarray, power: np.ndarray) -> np.ndarray:
        """Where pieces begin after all merges; each round makes one in every word."""
        count, size = prefix.shape[0], prefix.shape[1] - 1

        def ranks(row, first, end):
            n = end - first
            at, hit = self._find(mix(prefix[row, end] - prefix[row, first] * power[n] + n.astype(np.uint64)))
            return np.where(hit, self.ranks[at], _NEVER)

        begins = np.ones((count, size), bool)
        # By a piece's begin: its end, the begin of the one before, and the rank of
        # its union with the next.
        end, before = np.tile(np.arange(1, size + 2), (count, 1)), np.tile(np.arange(-1, size), (count, 1))
        rank = np.full((count, size), _NEVER, np.int32)
        if size > 1:
            at, hit = self._find(mix(prefix[:, 2:] - prefix[:, :-2] * power[2] + np.uint64(2)))
            rank[:, :-1] = np.where(hit, self.ranks[at], _NEVER)
        row = np.arange(count)
        while len(row):
            first = rank[row].argmin(axis=1)
            more = rank[row, first] < _NEVER
            row, first = row[more], first[more]
            second = end[row, first]
            last = end[row, second]
            begins[row, second], rank[row, second], rank[row, first] = False, _NEVER, _NEVER
            end[row, first], before[row, last] = last, first
            r = last < size
            rank[row[r], first[r]] = ranks(row[r], first[r], end[row[r], last[r]])
            left = before[row, first]
            r = left >= 0
            rank[row[r], left[r]] = ranks(row[r], left[r], last[r])
        return begins

    def _merged_long(self, word: str) -> np.ndarray:
        """The same for one word, in time that hardly grows faster than its length."""
        size, rank_of = len(word), self.rank_of
        end, before, begins = list(range(1, size + 2)), list(range(-1, size)), np.ones((1, size), bool)
        heap = [(rank_of[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in rank_of]
        heapify(heap)
        while heap:
            _, first, last = heappop(heap)
            second = end[first]
            # Either piece may have been merged with another one since.
            if not begins[0, first] or second >= size or end[second] != last:
                continue
            begins[0, second] = False
            end[first], before[last] = last, first
            for a, b in ((before[first], last), (first, end[last])):
                if a >= 0 and b <= size and b - a <= self.longest and word[a:b] in rank_of:
                    heappush(heap, (rank_of[word[a:b]], a, b))
        return begins

    def _search(self, words: list[str]) -> list[bytes]:
        """Ids of words of one length."""
        size = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), size)
        prefix = _prefix_hashes(mix(codes.astype(np.uint64)))
        power = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE)), dtype=np.uint64)
        if not self.merges:
            begins = self._best(prefix, power)
        elif size < _LONG:
            begins = self._merged(prefix, power)
        else:
            begins = np.concatenate([self._merged_long(w) for w in words])
        row, first = np.nonzero(begins)
        end = np.where(np.append(row[1:] != row[:-1], True), size, np.append(first[1:], 0))
        n = end - first
        at, hit = self._find(mix(prefix[row, end] - prefix[row, first] * power[n] + n.astype(np.uint64)))
        # A character without a piece leaves its place, as a negative number.
        ids = np.where(hit, self.ids[at], -1 - first).astype(np.int32)
        data, ends = ids.tobytes(), np.cumsum(begins.sum(axis=1)).tolist()
        out = [data[a * 4:b * 4] for a, b in zip([0, *ends], ends)]
        for w in np.unique(row[~hit]).tolist():
            spelled = []
            for i in np.frombuffer(out[w], np.int32).tolist():
                char = words[w][-1 - i].replace(_OWN, _SPACE).encode() if i < 0 else b""
                spelled += [self.bytes.get(b, self.unknown) for b in char] if i < 0 else [i]
            out[w] = np.array(spelled, np.int32).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [_WORD.findall(_SPACE + t.replace(_SPACE, _OWN).replace(" ", _SPACE)) if t else [] for t in texts]
        if len(self.known) > _KEPT_WORDS:
            self.known = {}
        by_size: dict[int, list[str]] = {}
        for w in set().union(*split).difference(self.known):
            by_size.setdefault(len(w), []).append(w)
        for size, words in by_size.items():
            step = max(1, _CELLS // (size * min(size, self.longest)))
            for at in range(0, len(words), step):
                self.known.update(zip(words[at:at + step], self._search(words[at:at + step])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text whose ids these are."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once in each Python process."""
    return PieceModel(path)


def encode(text: Column, path: str) -> Column:
    """Piece ids of a text column as an array; null for null, empty for empty."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(path)
        for column in columns:
            texts, ids, first, size = column.to_pylist(), [], 0, 0
            for i, t in enumerate(texts, 1):
                size += len(t or "")
                if size > _PORTION or i == len(texts):
                    ids += model.encode(texts[first:i])
                    first, size = i, 0
            bounds = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
            empty = pa.array([t is None for t in texts], pa.bool_())
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), np.int32)), mask=empty)
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, path: str) -> Column:
    """The texts whose piece ids an array column holds; null for null."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(path)
        for column in columns:
            yield pa.array([None if x.as_py() is None else model.decode(x.values.to_numpy().tolist()) for x in column], pa.string())
    return F.arrow_udf(run, "string")(ids)
