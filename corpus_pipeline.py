"""From raw documents to packed training windows.

Each stage takes what its predecessor kept and is stored before the next one starts,
so a lost run goes on from the last table written. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import disclosure, language, packing, rules
from starloom.llm.ngramjoin import Similarity, near_duplicates
from starloom.llm.storage import sized, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no rule of the web text policy."""
    return rules.ledger(docs).where(~rules.fails(rules.WEB_TEXT)).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters, and texts
    that hardly share an n-gram with any language, go. If no document names its language,
    there is none to compare with, and all texts with a letter stay."""
    profiles = language.fit_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, profiles)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.2)).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id; one
    without an id only if no other has one. Rows count by their id and text: different
    texts stay, also if they share an id or have none, and a repeated row stays once."""
    row = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("print"))
    rows = docs.withColumn("_row", row)
    classes = near_duplicates(rows, Similarity(words=5, percent=80), doc_id="_row")
    kept = stored(classes.where(F.col("_row") == F.col("component_id")).groupBy("_row")
                         .agg(F.count(F.lit(1)).alias("_copies")), "kept")
    once, more = kept.where("_copies = 1").select("_row"), kept.where("_copies > 1").select("_row")
    found = rows.join(sized(once), "_row", "left_semi")
    if not more.isEmpty():
        found = found.unionByName(rows.join(sized(more), "_row", "left_semi").dropDuplicates(["_row"]))
    return found.select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without personal data and the terms that give it away."""
    clean = disclosure.sanitise(docs, disclosure.disclosing_terms(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with their ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", remove_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
