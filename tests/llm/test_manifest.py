"""The manifest against a plain Merkle tree, on rows made up here."""

import hashlib
import random

import pytest

from starloom.llm.manifest import digest, verify
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(hashes):
    """The root over some hashes, and each one's siblings, level by level."""
    level, paths, of = list(hashes), [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for member in of[i]:
                    paths[member].append(("".join(level[j] for j in run if j < i), "".join(level[j] for j in run if j > i)))
        level, of = [sha(*[level[i] for i in run]) for run in runs], [[m for i in run for m in of[i]] for run in runs]
    return level[0] if level else None, paths


def expected(rows):
    by_source = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(r[1], []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in by_source[s]]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    out = []
    for s, up in zip(order, above):
        for r, path in zip(by_source[s], trees[s][1]):
            changed = r if r[2] is None or (r[0] or 0) % 2 else (r[0], r[1], r[2].replace("\n", ""))
            folded = leaf(changed)
            for before, after in path + up:
                folded = sha(before, folded, after)
            proof = sha(*[b + a for b, a in path + up])
            out.append((r[0], leaf(r), trees[s][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


def made_up(sizes):
    draw = random.Random(len(sizes))
    ids = iter(draw.sample(range(10_000), sum(sizes.values())))
    return [(next(ids), s, draw.choice([None, "", "a\nb", "é\n", "plain"])) for s, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("rows", [
    made_up({None: 4, "a": 100, "é": 1, "b": 9, "z": 3, "": 28}),
    made_up({"only": 7}), made_up({"x": 1, "y": 1}), made_up({"single": 1}),
    [(1, "s", "t\n"), (1, "s", "t\n"), (None, "s", "u"), (2, None, None)], []])
def test_every_row_is_proved_as_by_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("tree", F.lit("clash"))
    even = F.coalesce("doc_id", F.lit(0)) % 2 == 0
    text = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = verify(docs.withColumn("leaf", digest(COLUMNS)).withColumn("found", digest(COLUMNS, text=text)),
                   "source", "doc_id")
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_only_one_row_for_each_band_of_leaves_climbs(spark, monkeypatch):
    sql, climbing = type(spark).sql, []

    def counted(self, query, *args, **tables):
        climbing.append(tables["starts"].count())
        return sql(self, query, *args, **tables)

    monkeypatch.setattr(type(spark), "sql", counted)
    docs = spark.createDataFrame(made_up({"a": 100, "b": 9}), "doc_id bigint, source string, text string")
    rows = docs.withColumn("leaf", digest(COLUMNS)).withColumn("found", F.col("leaf"))
    assert verify(rows, "source", "doc_id").where("verified").count() == 109
    assert climbing == [5]
