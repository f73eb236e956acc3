"""Near-duplicate classes against all pairs by brute force."""

import random

import pytest

from starloom.llm.ngramjoin import Similarity, near_duplicates


def shingles(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def expected(rows, like):
    sets = [shingles(t, like.words) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= like.percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (k, _), x in zip(rows, label):
        least[x] = min(k, least.get(x, k))
    return sorted((k, len(s), least[x]) for (k, _), s, x in zip(rows, sets, label))


def invented_texts(seed):
    """Made-up texts: originals, near copies at many distances, a passage that
    many share, short ones and odd ones."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 12, 60, 150]))]
        texts.append(words)
        for _ in range(rng.choice([0, 1, 6])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(copy)
        if rng.random() < 0.5:
            texts.append(passage + words[:rng.randrange(1, 9)])
    out = [" ".join(t) for t in texts] + [None, "", " \n\t", "one", "ONE", "one two", "É é", "é é", " ".join(texts[0])]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("like", [Similarity(3, 90), Similarity(5, 80)])
@pytest.mark.parametrize("block", [1 << 21, 300])
def test_equals_all_pairs(spark, like, block):
    rows = invented_texts(like.words)
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component string")
    got = sorted(tuple(r) for r in near_duplicates(docs.repartition(3), like, block_shingles=block).collect())
    assert got == expected(rows, like)


def test_repeated_ids_and_empty_table(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(7, text), (7, text), (7, "q r s t u v"), (3, text), (None, "z z")],
                                 "doc_id long, text string")
    got = sorted(((r[0] or 0, r[1], r[2]) for r in near_duplicates(docs, Similarity(3, 90)).collect()), key=str)
    assert got == sorted([(7, 8, 3), (7, 8, 3), (7, 4, 7), (3, 8, 3), (0, 1, None)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_missing_id_keeps_no_text_apart(spark):
    # Invented texts: the second lacks the last word of the first.
    words = [f"w{i}" for i in range(61)]
    rows = [(4, " ".join(words)), (None, " ".join(words[:-1])), (None, "quite another text of some words"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs, Similarity(3, 90)).collect()), key=str)
    assert got == sorted([(4, 59, 4), (None, 58, 4), (None, 4, None), (9, 0, 9)], key=str)
