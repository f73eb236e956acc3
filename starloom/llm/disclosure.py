"""Personal data, and terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A term can
still reveal such an entity when it is gone: a name that stands beside one phone
number again and again. How much it reveals is estimated from the corpus as the
pointwise mutual information of term and entity, as a share of the entity's own
information content: 1 means that the term occurs with this entity only. Two texts
that were written independently are enough to act on; as few texts can agree by
chance, the estimate is smoothed by their number, which weighs less the more
information the corpus gives an entity. Terms over the upper threshold are removed,
those over the lower one replaced by what they are.

All of it is DataFrame code without Python functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import sized, stored

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_LOCAL = "[A-Za-z0-9._%+-]"
# What each kind looks like. Possessive repeats (++) never go back, which keeps very
# long runs linear; a match starts where a run or the last match does.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
_TERM = r"\p{L}{3,}+"
# The word in what replaces personal data; it is no term of the text.
_PLACEHOLDER = rf"(?<=\[)(?-i:{'|'.join(KINDS).upper()}|TERM)\]"
_CONTEXT = 80  # characters on each side of an entity in which terms count as near
# Surroundings that agree in all hashes of a band are copies of each other: of those
# with 85 % of their word triples in common nearly all do, of those with 10 % hardly any.
_BANDS, _HASHES = 6, 3


@dataclass(frozen=True)
class Thresholds:
    """``remove`` and ``generalise``: least share of an entity's information that a
    term must reveal."""

    remove: float = 0.9
    generalise: float = 0.75


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _present(text: Column, kind: str) -> Column:
    """A cheap test that spares most texts the pattern."""
    return text.contains({"email": "@", "phone": "+"}[kind]) if kind in ("email", "phone") else text.rlike("[0-9]")


def _parts(text: Column, pattern: str) -> Column:
    """Every match with the text before it; last, the rest with a null match."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))


def _with_matches(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``_found``: for each match of each kind its place among them,
    the length of the text before it, the match, and what surrounds it."""
    parts = {k: F.when(_present(F.col(text), k), _parts(F.col(text), PATTERNS[k])).alias(f"_{k}") for k in KINDS}

    def matches(kind: str) -> Column:
        whole = F.col(f"_{kind}")
        return F.transform(whole, lambda x, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("at"), F.length(x["before"]).alias("gap"), x["value"].alias("value"),
            F.right(x["before"], F.lit(_CONTEXT)).alias("left"),
            F.left(F.get(whole, i + 1)["before"], F.lit(_CONTEXT)).alias("right")))

    # The parts are columns of their own, so that patterns run once for each text.
    found = F.flatten(F.array_compact(F.array(*[matches(k) for k in KINDS])))
    return (rows.select("*", *parts.values()).withColumn("_found", F.filter(found, lambda m: m["value"].isNotNull()))
                .drop(*[f"_{k}" for k in KINDS]))


def _is_valid() -> Column:
    valid = F.lit(False)
    for i, kind in enumerate(KINDS):
        valid = F.when(F.col("m.kind") == i, _valid(kind, F.col("m.value"))).otherwise(valid)
    return valid


def _terms_in(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _independent(near: DataFrame) -> DataFrame:
    """``entity`` and ``around``, one for all surroundings of an entity that are
    copies of each other but for a few words."""
    words = F.regexp_extract_all(F.lower("around"), F.lit(r"\p{L}++"), F.lit(0))
    triples = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
                          lambda i: F.xxhash64(F.array_join(F.slice("words", i + 1, 3), " ")))
    bands = [F.xxhash64(*[F.array_min(F.transform("triples", lambda x, k=k: F.xxhash64(x, F.lit(k))))
                          for k in range(b * _HASHES, (b + 1) * _HASHES)]).alias(f"band{b}") for b in range(_BANDS)]
    rows = near.withColumn("words", words).withColumn("triples", triples).select("entity", "around", *bands)
    for b in range(_BANDS):
        rows = rows.groupBy("entity", f"band{b}").agg(F.min(F.struct("around", *[f"band{k}" for k in range(b + 1, _BANDS)])).alias("first")
                                                      ).select("entity", "first.*")
    return rows


def disclosing_terms(docs: DataFrame, text: str = "text", limits: Thresholds = Thresholds()) -> DataFrame:
    """``term`` (lower case), ``disclosure`` (the most that it reveals of an entity)
    and ``action`` (``remove`` or ``generalise``) over all of ``docs``. Copies of a
    text count once. A term must stand beside an entity in two texts whose surroundings
    are no near copies of each other."""
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    near = (_with_matches(texts, "text").select("key", F.explode("_found").alias("m")).where(_is_valid())
                 .select("key", F.concat_ws(":", "m.kind", F.lower("m.value")).alias("entity"),
                         F.concat_ws("\n", "m.left", "m.right").alias("around"))
                 # All that surrounds an entity in one text is one surrounding.
                 .groupBy("entity", "key").agg(F.array_join(F.sort_array(F.collect_set("around")), "\n").alias("around"))
                 .groupBy("entity", "around").agg(F.count(F.lit(1)).alias("texts")))
    near = stored(near, "surroundings")
    apart = (_independent(near).select("entity", F.explode(_terms_in(F.col("around"))).alias("term"))
                               .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("apart")).where("apart > 1"))
    together = (near.select("entity", "texts", F.explode(_terms_in(F.col("around"))).alias("term"))
                    .groupBy("entity", "term").agg(F.sum("texts").alias("together")))
    pairs = stored(apart.join(together, ["entity", "term"]), "pairs")
    schema = "term string, disclosure double, action string"
    if pairs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    copies = stored(texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies")), "copies")
    total = copies.count()
    # Each copy of a text counts as its part of one.
    part = F.coalesce(1 / F.col("copies"), F.lit(1.0))
    words = (texts.join(sized(copies.where("copies > 1")), "key", "left")
                  .select(part.alias("part"), F.explode(_terms_in(F.col("text"))).alias("term")))
    terms = stored(pairs.select("term").distinct(), "near-terms")
    held = words.join(sized(terms), "term").groupBy("term").agg(F.round(F.sum("part")).alias("texts"))
    entities = near.groupBy("entity").agg(F.sum("texts").alias("contexts"))
    # An entity that stands nearly everywhere has no information to reveal.
    content = F.log2(F.lit(float(total)) / F.col("contexts"))
    sure = F.col("apart") / (F.col("apart") + 1)
    shared = F.log2(sure * F.col("together") * F.lit(float(total)) / (F.col("contexts") * F.greatest("texts", "together")))
    most = (pairs.join(entities, "entity").join(held, "term").where(content > 1)
                 .groupBy("term").agg(F.max(shared / content).alias("disclosure")))
    return stored(most.where(F.col("disclosure") >= limits.generalise).select(
        "term", "disclosure", F.when(F.col("disclosure") >= limits.remove, "remove").otherwise("generalise").alias("action")),
        "terms")


def _with_terms(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """``docs`` with ``_terms``, the disclosing terms in each text (null: none)."""
    if terms.isEmpty():
        return docs.withColumn("_terms", F.expr("cast(null as array<struct<term:string,action:string>>)"))
    keyed = docs.withColumn("_key", F.xxhash64(text))
    found = (keyed.select("_key", F.explode(_terms_in(F.col(text))).alias("term"))
                  .join(sized(terms), "term").groupBy("_key").agg(F.sort_array(F.collect_set(F.struct("term", "action"))).alias("_terms")))
    return keyed.join(sized(stored(found, "found")), "_key", "left").drop("_key")


def find(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``; ``base``, the spans of these kinds as
    ``kind:start:end`` (code points, end exclusive), by kind and start, joined by
    commas; and ``spans``, the same followed by those of ``terms``, the result of
    :func:`disclosing_terms`.

    Null and empty texts have no spans. Repeated rows stay, other columns are not
    read, an empty table gives an empty result."""
    rows = _with_terms(docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")), "_text", terms)
    own = F.transform(F.when(F.col("_terms").isNotNull(), _parts(F.col("_text"), _TERM)), lambda x, i: F.struct(
        F.lit(len(KINDS)).alias("kind"), i.alias("at"), F.length(x["before"]).alias("gap"), x["value"].alias("value")))
    base = F.transform("_found", lambda m: F.struct(*[m[c].alias(c) for c in ("kind", "at", "gap", "value")]))
    matches = F.flatten(F.array_compact(F.array(base, F.filter(own, lambda m: m["value"].isNotNull()))))
    each = (_with_matches(rows, "_text").select(F.monotonically_increasing_id().alias("_row"), "_doc", "_terms", matches.alias("m"))
                .withColumn("m", F.explode_outer("m")))
    so_far = Window.partitionBy("_row", "m.kind").orderBy("m.at")
    end = F.sum(F.col("m.gap") + F.length("m.value")).over(so_far)
    known = F.exists("_terms", lambda t: t["term"] == F.lower(F.col("m.value")))
    valid = F.when(F.col("m.kind") == len(KINDS), known).otherwise(_is_valid())
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    span = F.struct(F.col("m.kind").alias("kind"), (F.col("_end") - F.length("m.value")).alias("start"), F.col("_end").alias("end"))
    grouped = (each.withColumn("_end", end).withColumn("_valid", F.coalesce(valid, F.lit(False)))
                   .groupBy("_row").agg(F.first("_doc").alias("_doc"), F.sort_array(F.collect_list(F.when(F.col("_valid"), span))).alias("s")))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return grouped.select(F.col("_doc").alias(doc_id), *map(count, KINDS), joined(F.filter("s", lambda s: s["kind"] < len(KINDS))).alias("base"),
                          joined(F.col("s")).alias("spans"))


def sanitise(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as
    ``[EMAIL]``, and ``terms`` by ``[TERM]`` or nothing, as their action says.
    Other columns, their order, null texts and repeated rows stay as they are."""
    # Numbered names, so that no column can clash with those of the steps below.
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows, text = docs.toDF(*names), names[docs.columns.index(text)]
    rows = _with_terms(rows, text, terms)

    def without(kind: str) -> Column:
        return F.array_join(F.transform(_parts(F.col(text), PATTERNS[kind]), lambda x: F.concat(
            x["before"], F.when(x["value"].isNull(), "").when(_valid(kind, x["value"]), f"[{kind.upper()}]").otherwise(x["value"]))), "")

    # What is left around a replaced number can itself read as a phone or card number.
    for kind in ("email", "phone", "card", "ip", "phone", "card"):
        rows = rows.withColumn(text, F.when(_present(F.col(text), kind), without(kind)).otherwise(F.col(text)))
    clean = F.aggregate("_terms", F.col(text), lambda t, x: F.regexp_replace(
        t, F.concat(F.lit(rf"(?iu)(?<!\p{{L}})(?!{_PLACEHOLDER})"), x["term"], F.lit(r"(?!\p{L})")),
        F.when(x["action"] == "remove", "").otherwise("[TERM]")))
    return rows.withColumn(text, F.coalesce(clean, F.col(text))).select(*names).toDF(*docs.columns)
