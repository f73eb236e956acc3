"""Personal data against plain regular expressions; terms that give it away."""

import random
import re

from starloom.llm.disclosure import disclosing_terms, find, sanitise


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m)


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def spans(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in KINDS for m in re.finditer(p, text or "") if ok(m[0]))


def test_spans_equal_plain_patterns(spark):
    # Invented addresses and numbers.
    parts = ["a.b@c.de", "x@y.z_w@q.r", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.002.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (743) 555-3824", "+49.30.1234567", "+1", "🙂é", " ", " ", "\n", "12", "5500005555555559", "a", ".", "-"]
    rng = random.Random(4)
    texts = [None, "", "9" * 50_000, "a" * 5_000, "1 " * 20_000, "x@a" + ".b" * 20_000, "+1" + "(" * 20_000, *parts]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_ip int")
    none = disclosing_terms(docs.limit(0))
    rows = find(docs, none).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(got) == len(texts)
    for i, t in enumerate(texts):
        want = spans(t)
        assert (got[i]["base"], got[i]["spans"]) == (want, want), repr(t)[:200]
        assert got[i]["n_ip"] == want.count("ip:")
    clean = sanitise(docs, none).collect()
    assert clean[0].asDict().keys() == set(docs.columns) and len(clean) == len(texts)
    # What stands around one number may form another, so look at texts with one.
    left = [(texts[r["doc_id"]], r["text"]) for r in clean if got[r["doc_id"]]["base"].count(":") == 2 and spans(r["text"])]
    assert left == []
    assert find(docs.limit(0), none).count() == 0


def test_terms_that_give_an_entity_away(spark):
    # Invented names, numbers and sentences.
    filler = [f"{a}{b}" for a in ("lor", "ips", "dol", "amet", "con") for b in ("em", "um", "or", "is", "ta", "no")]
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice(filler) for _ in range(30))
    texts = [f"{line()} Zaphira called +1 (743) 555-3824 {line()}" for _ in range(8)] + [line() for _ in range(300)]
    texts += ["Later zaphira, came home"] + [f"{line()} Quorin 10.2.3.4"] * 20
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    terms = disclosing_terms(docs)
    assert {r["term"]: r["action"] for r in terms.collect()} == {"zaphira": "remove", "called": "remove"}
    got = {r["doc_id"]: r["spans"] for r in find(docs, terms).collect()}
    assert got[308] == "term:6:13" and got[20] == ""
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, terms).collect()}
    assert clean[308] == "Later , came home" and "[PHONE]" in clean[0] and "aphira" not in clean[0] and clean[20] == texts[20]


def test_two_independent_texts_give_an_entity_away(spark):
    # Invented names, numbers and sentences.
    filler = [f"{a}{b}" for a in ("lor", "ips", "dol", "amet", "con") for b in ("em", "um", "or", "is", "ta", "no")]
    rng = random.Random(8)
    line = lambda: " ".join(rng.choice(filler) for _ in range(30))
    texts = [f"{line()} Vexolin +1 (743) 555-3824 {line()}" for _ in range(2)]
    texts += [f"{line()} Marbriet m.b@example.org {line()}" for _ in range(3)]
    # One text in four versions, each with another word beside the address.
    before, after = line(), line()
    texts += [f"{before} {word} Tolquen 10.2.3.4 {after}" for word in filler[:4]]
    texts += [f"{line()} 10.9.8.7 {line()} Sarquil 10.9.8.7 {line()}"]
    texts += [line() for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    terms = disclosing_terms(docs)
    assert {r["term"]: r["action"] for r in terms.collect()} == {"vexolin": "remove", "marbriet": "remove"}
    clean = {r["doc_id"]: r["text"] for r in sanitise(docs, terms).collect()}
    assert not any("Vexolin" in t or "Marbriet" in t for t in clean.values()) and "Tolquen" in clean[5]


def test_placeholders_and_clashing_columns_stay(spark):
    # Invented address and terms.
    docs = spark.createDataFrame([("Phone me: +1 (743) 555-3824, or a@b.org by email", 1, "x"), (None, 2, None)],
                                 "text string, _terms int, _key string")
    terms = spark.createDataFrame([("phone", 1.0, "remove"), ("email", 0.8, "generalise")], "term string, disclosure double, action string")
    got = sanitise(docs, terms)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(" me: [PHONE], or [EMAIL] by [TERM]", 1, "x"), (None, 2, None)}
