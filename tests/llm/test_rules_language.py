"""Quality measurements against plain Python; language identification on
held-out and odd texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import language, rules

WORD = re.compile("[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n", "one", "a b c d e a b c d e", "x\nx\n x\nx", "ä ö ü 日本 #tag <b>", "same line\nsame line\n\nsame line",
         "A" * 300_000, "w " * 5000, "tail \n", "\na\n", "GREAT!! BUY!! NOW!! " * 9]


def measured(text):
    words = WORD.findall(text or "")
    wins = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if wins[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_measurements_and_policies(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(["a", "b", " ", " ", "\n", "é", "#"]) for _ in range(rng.randrange(90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, failed int")
    rows = rules.ledger(docs).orderBy("doc_id").collect()
    for t, r in zip(texts, rows):
        assert tuple(r[m] for m in rules.MEASURES[:5]) == measured(t), repr(t)
        n, repeats = r["n_words"], r["n_repeat_words"]
        assert bool(r["failed"] & rules.BASE.mask) == (n < 10 or 100 * repeats > 20 * n)
    effect = {r["rule"]: r for r in rules.ablation(rules.ledger(docs), rules.WEB_TEXT).collect()}
    masks = [r["failed"] for r in rows]
    for name, (bit, _) in rules.RULES.items():
        assert effect[name]["failing"] == sum(m >> bit & 1 for m in masks)
        assert effect[name]["only"] == sum(m == 1 << bit for m in masks)
    assert rules.ledger(docs.limit(0)).count() == 0


# Invented sentences, a few words each.
SAMPLES = {"en": "the cat and the dog went to the house with their friends because of weather",
           "de": "der hund und die katze gingen mit ihren freunden nach hause weil es regnete",
           "el": "ο σκύλος και η γάτα πήγαν στο σπίτι με τους φίλους τους"}


def test_languages(spark):
    rng = random.Random(5)
    rows = []
    for i in range(240):
        lang = rng.choice(list(SAMPLES))
        words = SAMPLES[lang].split()
        rows.append((i, " ".join(rng.choice(words) for _ in range(25)), lang if i % 5 else None, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    profiles = language.fit_profiles(docs)
    assert profiles.languages == sorted(SAMPLES)
    got = language.identify(docs, profiles).collect()
    assert all(r["lang_pred"] == rows[r["doc_id"]][3] and 0 < r["score"] <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !!"), (4, "x"), (5, "der und " * 100_000)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(odd, profiles).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3 and got[5]["lang_pred"] == "de"
    none = language.fit_profiles(docs.where(F.col("lang") == "xx"))
    assert {r["lang_pred"] for r in language.identify(odd, none).collect()} == {"und"}
