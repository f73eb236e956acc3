"""The text operators over the tables of a data folder: each query applies one
operator with production settings to a whole table and returns its full result,
texts and ids as digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (disclosure, idplanes, language, licences, manifest, neighbours, packing, pieces, ranked, repeats, rules,
                          warc)
from starloom.llm.ngramjoin import Similarity, near_duplicates
from starloom.llm.storage import in_small_batches
from starloom.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{folder}/{name}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; a third,
    chosen by their ids, is held out to measure accuracy."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1)
    profiles = language.fit_profiles(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the web text
    policy keeps it."""
    rows = rules.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = rules.fails(rules.BASE)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"), (~rules.fails(rules.WEB_TEXT)).alias("kept"), "failed")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document in planes, read the files back and give
    each document's place and the checksum of its ids."""
    path = scratch_path(spark, "token-ids")
    idplanes.write_ids(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return idplanes.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose three-word shingle sets are 90 % alike."""
    return near_duplicates(_table(spark, folder, "documents"), Similarity(words=3, percent=90))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each with the mixture of
    sources of the whole table."""
    found = packing.pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                        "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads as revisits, and read
    the archives back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data, and of terms that reveal it, in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = disclosure.find(docs, disclosure.disclosing_terms(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def recognised_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences under which every document says it stands."""
    return licences.recognise(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document in pieces and decode it again: how many pieces it
    takes, their checksum, and whether the text came back."""
    model = _tokenizer("piece_bpe_32k.model")
    rows = (_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("ids", pieces.encode(F.col("text"), model)))
    return rows.select("doc_id", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"),
                       (pieces.decode(F.col("ids"), model) == F.col("text")).alias("same"))


def proved_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents by source, against which each document is
    checked; those with an even checksum of their id have lost their line breaks since."""
    docs = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.withColumn("leaf", manifest.digest(columns)).withColumn("found", manifest.digest(columns, text=text))
    return manifest.verify(rows, "source", "doc_id")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its terms."""
    return ranked.search(_table(spark, folder, "documents"), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that the corpus
    holds in more than one place."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=400)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
