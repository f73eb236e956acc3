"""Quality rules as a ledger of bitmasks.

:func:`ledger` reads every text once and stores its measurements and one failure
bit per rule. Policies are versioned selections of rules; applying one, or asking
what each rule of a policy costs, is bit arithmetic over the ledger, without the
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import in_small_batches
from starloom.llm.textarrays import Block, blocks, mix, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals",
            "n_letters")

# Each rule's number is its bit in ``failed``; numbers are never given anew.
# A rule is a condition on the measurements under which a text fails.
RULES = {
    "few_words": (0, "n_words < 10"),
    "repeated_words": (1, "100 * n_repeat_words > 20 * n_words"),
    "symbols": (2, "100 * n_symbols > 30 * n_words"),
    "repeated_lines": (3, "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines"),
    "long_words": (4, "word_chars > 25 * n_words"),
    "capitals": (5, "n_letters >= 50 and 100 * n_capitals > 60 * n_letters"),
    "exclamations": (6, "n_words >= 10 and 100 * n_marks > 40 * n_words"),
}


@dataclass(frozen=True)
class Policy:
    """The rules that a version of the corpus applies."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[r][0] for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
WEB_TEXT = Policy("web-1", tuple(RULES))

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_WORD_CHAR = _WORD.copy()
_WORD_CHAR[128:192] = False  # later bytes of a character


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once in their text; which aren't the first such."""
    key = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    any_, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def _measure(block: Block) -> list[np.ndarray]:
    data, bounds = block.data, block.bounds
    starts, ends, owner = block.words()
    at, window = windows(block.hashes(starts, ends), owner, 5)
    again, _ = _repeated(window, owner[at])
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + 5, -1)
    text_words = np.searchsorted(owner, np.arange(block.rows + 1))
    # Lines end at a line feed or with their text; only those with a word count.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_owner = np.searchsorted(bounds, line_starts, side="right") - 1
    next_feed = np.append(feeds, len(data))[np.searchsorted(feeds, line_starts)]
    line_ends = np.minimum(next_feed, bounds[line_owner + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[worded], line_ends[worded], line_owner[worded]
    _, later = _repeated(block.hashes(line_starts, line_ends), line_owner)
    count = lambda owners: np.bincount(owners, minlength=block.rows)
    return [np.diff(text_words), _per_text(_WORD_CHAR[data], bounds), _per_text(_SYMBOL[data], bounds),
            count(line_owner[later]), _per_text(np.cumsum(cover[:-1]) > 0, text_words), count(line_owner),
            _per_text(data == 33, bounds), _per_text(_CAPITAL[data], bounds), _per_text(_LETTER[data], bounds)]


def _measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        parts = [_measure(b) for b in blocks(column)]
        whole = [np.concatenate(p) if p else np.zeros(0, np.int64) for p in (zip(*parts) if parts else [()] * len(MEASURES))]
        yield pa.StructArray.from_arrays([pa.array(w, pa.int64()) for w in whole], list(MEASURES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measurements (:data:`MEASURES`) and ``failed``, the bits
    of the rules that the text fails. Columns of those names are replaced, all
    others kept. A null text counts as empty: it has no words and fails
    ``few_words``. Repeated rows stay; an empty table gives an empty ledger.

    ``n_repeat_words`` counts words inside 5-word windows that occur twice or
    more in the text, ``n_dup_lines`` lines equal to an earlier one."""
    others = [c for c in docs.columns if c not in (*MEASURES, "failed")]
    measure = F.arrow_udf(_measures, "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")
    measured = in_small_batches(docs).select(*others, measure(F.col(text)).alias("_measures"))
    measured = measured.select(*others, *[F.col(f"_measures.{m}").alias(m) for m in MEASURES])
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in RULES.values()]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measured.withColumn("failed", failed.cast("bigint"))


def fails(policy: Policy):
    """Whether a ledger row breaks a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failing`` texts, and ``only``,
    those that no other rule of the policy rejects and that would stay without
    it. The texts are first counted by bitmask, so a handful of rows is left."""
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.create_map(*[x for r in policy.rules for x in (F.lit(r), F.lit(1 << RULES[r][0]))]))
    return (masks.select("mask", "n", rules.alias("rule", "bit")).groupBy("rule").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("only")))
