"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from starloom.llm import ranked

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    size = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            if c:
                m = 10 + 90 * sum(c.values()) * size // length
                score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                            for t in set(words(text)) if c[t])
                if score > 0:
                    scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_up():
    draw = random.Random(5)
    some = ["Ab", "ab", "é", "É", "x1", "wo_rd", "zz", "日本", "q", "tail"] + [f"w{i}" for i in range(60)]
    docs = [(i * 7 % 1009, " ".join(draw.choices(some, range(len(some), 0, -1), k=draw.choice([1, 2, 2, 9, 40, 300]))))
            for i in range(700)]
    docs += [(2000, None), (2001, ""), (2002, "-_-"), (2003, "ab " * 50_000), (None, "zz tail"), (None, "zz tail")]
    docs += [(3000 + i, "the same copy of zz") for i in range(30)] + [(5, "zz tail")] * 3
    items = [(i, " ".join(draw.choices(some, k=draw.choice([1, 3, 12])))) for i in range(40)]
    return docs, items + [(50, None), (51, ""), (52, "unheard"), (53, "copy zz ZZ"), (53, "tail"), (None, "ab")]


@pytest.mark.parametrize("k, postings, queries", [(10, 4_000_000, 5000), (3, 200, 20)])
def test_results_equal_scoring_every_document(spark, monkeypatch, k, postings, queries):
    docs, items = made_up()
    monkeypatch.setattr(ranked, "QUERIES_AT_ONCE", queries)
    monkeypatch.setattr(ranked, "BLOCK_POSTINGS", postings)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, number int")
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranked.search(table, asked, k)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, k)


def test_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked.search(docs.limit(0), items).count() == ranked.search(docs, items.limit(0)).count() == 0
