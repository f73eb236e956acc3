"""Language identification by rank-order n-gram profiles.

A profile is a language's most frequent letter n-grams (one to three characters,
words bounded by a space) in order of frequency. A text gets the language whose
profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import in_small_batches
from starloom.llm.textarrays import BLOCK_BYTES, mix

UNDETERMINED = "und"
_GRAM_BITS = 36
_MOST = (1 << 16) - 1
_TEXTS = 1 << 11  # texts counted together


@dataclass(frozen=True)
class Profiles:
    """``ranks[i, j]``: place of n-gram ``grams[i]`` (sorted) in the profile of
    ``languages[j]``, or ``length`` where it has none."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for all that isn't a letter."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0
    chars = points.view("<U1")
    lower = np.char.lower(chars).astype("<U1").view(np.uint32)
    return np.where(np.char.isalpha(chars), lower, 0).astype(np.uint64)


def _portions(texts: list[str]) -> Iterator[list[str]]:
    first, size = 0, 0
    for i, t in enumerate(texts):
        if i > first and (size + len(t) > BLOCK_BYTES or i - first == _TEXTS):
            yield texts[first:i]
            first, size = i, 0
        size += len(t)
    if texts:
        yield texts[first:]


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Owner and 36-bit hash of every n-gram, packed in one number and sorted;
    and how often each occurs."""
    joined = " ".join(["", *texts, ""])
    c = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) + 1 for t in texts])
    owner = np.append(owner, np.uint64(max(0, len(texts) - 1)))
    letter = c > 0
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:] & ~letter[:-1]
    c, owner = c[keep], owner[keep]
    one, two = c, (c[:-1] << np.uint64(21)) | c[1:]
    three = (two[:-1] << np.uint64(21)) | c[2:]
    packed = []
    for n, (grams, centre) in enumerate(((one, 0), (two, 0), (three, 1))):
        # A single space, or two in a row, is no n-gram.
        good = c[centre:centre + len(grams)] > 0 if n != 1 else (c[:-1] > 0) | (c[1:] > 0)
        h = mix(grams[good] + np.uint64(n)) >> np.uint64(64 - _GRAM_BITS)
        packed.append(owner[centre:centre + len(grams)][good] << np.uint64(_GRAM_BITS) | h)
    packed = np.sort(np.concatenate(packed))
    firsts = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])) if len(packed) else np.zeros(0, int)
    return packed[firsts], np.diff(np.append(firsts, len(packed)))


def _count_by_language(batches):
    for batch in batches:
        texts, languages = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
        for language in set(languages):
            own = [texts[i] for i in np.flatnonzero(languages == language)]
            for portion in _portions(own):
                packed, count = _grams(portion)
                grams, at = np.unique(packed & np.uint64((1 << _GRAM_BITS) - 1), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                     pa.array(np.bincount(at, count, len(grams)).astype(np.int64))], ["language", "gram", "n"])


def fit_profiles(docs: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
                 per_language: int = 1000, length: int = 400) -> Profiles:
    """Profiles of ``length`` n-grams for each language of ``docs``. About
    ``per_language`` texts of each are read, chosen by a hash of their id (all, if
    there are fewer); rows without text or language teach nothing. The languages
    and their profiles are all that reaches the driver."""
    labelled = in_small_batches(docs).where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(doc_id).alias("at"))
    rows = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not rows:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int64), length)
    share = F.create_map(*[x for k, n in rows.items() for x in (F.lit(k), F.lit(min(1.0, per_language / n)))])
    chosen = labelled.where(F.pmod("at", F.lit(1 << 20)) < share[F.col("language")] * (1 << 20))
    counts = chosen.select("text", "language").mapInArrow(_count_by_language, "language string, gram bigint, n bigint")
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = (counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
                 .withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < length).collect())
    languages = sorted({r["language"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], np.uint64))
    ranks = np.full((len(grams), len(languages)), length, np.int64)
    for r in top:
        ranks[np.searchsorted(grams, np.uint64(r["gram"])), languages.index(r["language"])] = r["place"]
    return Profiles(languages, grams, ranks, length)


def _distances(texts: list[str], p: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Out-of-place distance of each text to each language, and how many n-grams
    it was summed over."""
    packed, count = _grams(texts)
    owner, gram = packed >> np.uint64(_GRAM_BITS), packed & np.uint64((1 << _GRAM_BITS) - 1)
    # Frequent first within a text, then by hash: one sort of packed numbers.
    rare = (_MOST - np.minimum(count, _MOST)).astype(np.uint64)
    packed = np.sort(owner << np.uint64(16 + _GRAM_BITS) | rare << np.uint64(_GRAM_BITS) | gram)
    owner = (packed >> np.uint64(16 + _GRAM_BITS)).astype(np.int64)
    place = np.arange(len(packed)) - np.searchsorted(owner, np.arange(len(texts)))[owner]
    top = place < p.length
    owner, place, gram = owner[top], place[top], packed[top] & np.uint64((1 << _GRAM_BITS) - 1)
    size = np.bincount(owner, minlength=len(texts))
    at = np.minimum(np.searchsorted(p.grams, gram), len(p.grams) - 1)
    known = p.grams[at] == gram
    owner, place, ranks = owner[known], place[known], p.ranks[at[known]]
    away = np.where(ranks < p.length, np.abs(ranks - place[:, None]), p.length) - p.length
    found = np.stack([np.bincount(owner, away[:, j], len(texts)) for j in range(len(p.languages))], axis=1)
    return found + (size * p.length)[:, None], size


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1: the profile's own order, 0:
    no n-gram in common); columns of those names are replaced, all others kept.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if no profile was learned. Equal distances go to the first language by
    name. Repeated rows stay; an empty table gives an empty result."""
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores = [], []
            for portion in _portions(column.fill_null("").to_pylist()):
                if not profiles.languages:
                    names += [UNDETERMINED] * len(portion)
                    scores += [0.0] * len(portion)
                    continue
                away, size = _distances(portion, profiles)
                names += [profiles.languages[b] if n else UNDETERMINED for b, n in zip(away.argmin(axis=1), size)]
                near = 1 - away.min(axis=1) / np.maximum(size * profiles.length, 1)
                scores += np.where(size > 0, near, 0).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])
    predicted = F.arrow_udf(predict, "struct<lang_pred:string,score:double>")
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return in_small_batches(docs).select(*others, predicted(F.col(text)).alias("_found")).select(
        *others, F.col("_found.lang_pred").alias("lang_pred"), F.col("_found.score").alias("score"))

