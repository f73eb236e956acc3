"""Removed repeats against a count of all strings of all texts, made up here."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from starloom.llm import repeats, suffixes


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if often[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


def made_up(length):
    draw = random.Random(length)

    def prose(size):
        return "".join(draw.choices("abcde é\n", k=size))
    passage, other = prose(3 * length), prose(length)
    texts = [prose(draw.choice([0, length // 2, length, 4 * length])) for _ in range(60)]
    texts += [prose(draw.randint(0, length)) + passage[draw.randint(0, length):] + prose(length) for _ in range(20)]
    texts += [passage[:length + 1] + "x" + passage[length + 1:], other, other, other + "!", "?" + other, passage + passage]
    return texts + [None, "", "-" * (5 * length), "ab" * (2 * length), "ab" * (2 * length), "long " * 20_000]


@pytest.mark.parametrize("length", [12, 60])
def test_what_is_left_equals_a_count(spark, length):
    texts = made_up(length)
    ids = [None, 3, 3, *range(10, 7 + len(texts))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], "doc_id bigint, text string, leader string")
    found = repeats.remove_repeats(docs.repartition(5), length).collect()
    expected = [(i, len((t or "").encode()), k) for i, t, k in zip(ids, texts, brute_force(texts, length))]
    assert sorted(((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found), key=str) == sorted(expected, key=str)
    for r in found:
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"])
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


def test_an_empty_table_gives_nothing(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_text_that_is_sorted_at_once_fits_a_small_worker():
    # Made-up bytes, as many as one portion holds.
    text = np.random.default_rng(1).integers(97, 123, repeats.SORTED_BYTES, np.uint8)
    text[-1] = suffixes.END
    tracemalloc.start()
    suffixes.repeated(text, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 350 << 20
