"""Stages of the corpus pipeline on rows with missing and shared ids."""

import corpus_pipeline


def test_one_of_each_class_whatever_the_ids(spark):
    # Invented texts.
    one, two, three, four = (" ".join(f"{k}{i}" for i in range(40)) for k in ("one", "two", "three", "four"))
    rows = [(None, one), (None, two), (7, three), (7, four), (9, three), (None, three), (8, four + " more"), (5, None), (5, ""), (7, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(None, one), (None, two), (7, three), (7, four), (5, None), (5, "")], key=str)


def test_texts_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "42", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]
