"""Staging of the feeds against a plain-Python reading of the same rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.functions.time import seconds_between
from starloom.plans import staging
from starloom.sources.feeds import Feeds
from starloom.sources.json import parse
from tests.replay import cart_lines, read


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cart_lines_match_python(spark, data_dir, scale):
    feed_dir = f"{data_dir}/{scale}"
    got = Counter((r["cart_id"], r["user_id"], r["date"], r["product_id"], r["quantity"])
                  for r in staging.stage_carts(spark, feed_dir).collect())
    rows = read(feed_dir, "cart_feed")
    want = Counter()
    for s in sorted({r["snapshot_ts"] for r in rows}):
        for ln in cart_lines([r for r in rows if r["snapshot_ts"] == s]):
            want[(ln["cart_id"], ln["user_id"], ln["date"], ln["product_id"], ln["quantity"])] += 1
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_cart_row_is_staged_rejected_or_empty(spark, data_dir, scale):
    feeds = Feeds.read(spark, f"{data_dir}/{scale}")
    distinct = feeds.carts.distinct()
    lines = staging.stage_cart_lines(feeds.carts).select("snapshot_ts", F.col("cart_id").alias("id")).distinct()
    rejects = staging.reject_cart_rows(feeds.carts)
    record_rejects = rejects.where(F.col("reason") != "bad_line").count()
    empty = (staging.accepted_cart_rows(feeds.carts)
             .where(F.size(F.expr("try_variant_get(_body, '$', 'array<variant>')")) == 0).count())
    staged_rows = (staging.accepted_cart_rows(feeds.carts)
                   .where(F.size(F.expr("try_variant_get(_body, '$', 'array<variant>')")) > 0).count())
    assert distinct.count() == record_rejects + empty + staged_rows
    assert lines.count() <= staged_rows
    reasons = {r[0] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"null_id", "not_array", "bad_line"}


def test_staged_counts_add_up(spark, data_dir):
    feed_dir = f"{data_dir}/odd"
    counts = {(r["snapshot_ts"], r["feed"]): r for r in staging.staged_row_counts(spark, feed_dir).collect()}
    lines = staging.stage_carts(spark, feed_dir).groupBy("snapshot_ts").count().collect()
    for r in lines:
        assert counts[(r["snapshot_ts"], "cart")]["staged_rows"] == r["count"]
    raw = Feeds.read(spark, feed_dir).products.groupBy("snapshot_ts").count().collect()
    for r in raw:
        assert counts[(r["snapshot_ts"], "product")]["raw_rows"] == r["count"]


def test_category_bodies(spark):
    # Made-up category list responses, including broken ones.
    df = spark.createDataFrame([
        (1, '["Books", " books ", "Home D\\u00e9cor", null, "Books"]'),
        (2, '{"categories": ["x"]}'), (3, '["truncated"'), (4, None),
    ], "n int, body string").withColumn("snapshot_ts", F.make_timestamp_ntz(
        F.lit(2026), F.lit(1), F.col("n"), F.lit(0), F.lit(0), F.lit(0))).drop("n")
    staged = [r["category_name"] for r in staging.stage_category_rows(df).collect()]
    assert Counter(staged) == Counter(["Books", " books ", "Home Décor", None, "Books"])
    failed = {r["reason"] for r in staging.failed_category_polls(df).collect()}
    assert failed == {"not_array", "invalid_json", "null_body"}


def test_only_whole_json_texts_are_valid(spark):
    # Made up; the first of each pair of brackets is valid by itself.
    valid = ['[1]', ' [ {"a": 1, "a": 2} ]\n', '{"b": "] ["}', '"x"', 'null', '[]']
    invalid = ['[1] [2]', '[1], [2]', '[1]]', '[1]], [[2]', '[1], "": [2]', '{"a": 1}}', '[1', '1, 2', '', '[1]}', '[1] x']
    texts = spark.createDataFrame([(t,) for t in [*valid, *invalid, None]], "body string")
    got = {r[0] for r in texts.where(parse("body").isNotNull()).collect()}
    assert got == set(valid)


def test_time_between_carts_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:   # The clock there went forward in between.
        row = spark.sql("select timestamp_ntz'2026-03-08 01:00:00' a, timestamp_ntz'2026-03-08 04:00:00.5' b")
        assert float(row.select(seconds_between(F.col("a"), F.col("b"))).first()[0]) == 10_800.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_good_carts_are_left_out_before_repeated_ones_are_dropped(spark):
    carts = spark.createDataFrame([], "id bigint, userId bigint, date string, products string, snapshot_ts timestamp_ntz")
    plan = staging.reject_cart_rows(carts)._jdf.queryExecution().optimizedPlan().toString()
    assert all("exists(" in below for below in plan.split("Aggregate")[1:])
