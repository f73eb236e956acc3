"""Token ids of many texts with a public tokenizer."""

from __future__ import annotations

import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A run of other characters with the space before it; white space that is left.
# Pre-tokenizers that split at white space never join characters over such a cut.
_CHUNK = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Characters that Python takes for white space and tokenizers don't.
_UNLIKE = re.compile("[\x1c-\x1f]")
_KEPT_CHUNKS = 1 << 19
_LONGEST_KEPT = 64
# Marks that always form a piece of their own after a word.
_MARKS = ".,;:!?|"


class _Spelling(dict):
    """By code point: how a tokenizer normalises and spells a letter of a word."""

    def __init__(self, prepare, split):
        super().__init__()
        self._prepare, self._split = prepare, split

    def __missing__(self, point: int) -> str:
        self[point] = "".join(piece for piece, _ in self._split(self._prepare(chr(point))))
        return self[point]


class TextEncoder(dict):
    """Ids of a text exactly as ``encode(text, add_special_tokens=False)`` gives
    them, but each distinct chunk of text between white space is tokenized once
    while it is kept here; corpora repeat most of theirs.

    For tokenizers that first split at white space and between letters and
    marks, as byte-level and word-end BPE do. ``dtype`` is the smallest unsigned type that holds all ids."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._prepare = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = _Spelling(self._prepare, self._split)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("=u2") if size <= 1 << 16 else np.dtype("=u4")

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(_MARKS)
        if word and word != chunk and word[-1].isalpha():
            ids = self[word] + self[chunk[len(word):]]
        else:
            # A word of composed letters is one piece, and each letter is normalised by
            # itself; all else is left to the tokenizer.
            plain = chunk.lower().lstrip(" ").isalpha() and unicodedata.is_normalized("NFC", chunk)
            pieces = [chunk.translate(self._spelling)] if plain else [p for p, _ in self._split(self._prepare(chunk))]
            ids = array(self.dtype.char, [t.id for piece in pieces for t in self._model.tokenize(piece)]).tobytes()
        if len(self) < _KEPT_CHUNKS and len(chunk) <= _LONGEST_KEPT:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as the bytes of an array of ``dtype``."""
        if any(s in text for s in self._special) or _UNLIKE.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The tokenizer of a file, loaded once in each Python process."""
    return TextEncoder(path)
