"""Generic operators on small hand-built inputs, against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions import exact_number, number_text, parse_feed_time
from starloom.operators.dimensions import date_spine, load_calendar
from starloom.operators.facts import cart_totals, first_header, load_headers
from starloom.operators.keys import assign_keys, first_per_key
from starloom.operators.sequence import previous_in_group, top_k_with_ties
from starloom.operators.shape import flatten


def test_assign_keys_equals_global_row_number(spark):
    rows = [(f"k{random.Random(i).randint(0, 500)}", i % 7) for i in range(400)]
    df = spark.createDataFrame(rows, "name string, grp int").distinct()
    for parts in (1, 3, 8):
        keyed = assign_keys(df.repartition(5), "sk", ["grp", "name"], offset=10, partitions=parts)
        got = {(r["grp"], r["name"]): r["sk"] for r in keyed.collect()}
        want = {(g, n): 10 + i + 1 for i, (g, n) in enumerate(sorted((r["grp"], r["name"]) for r in df.collect()))}
        assert got == want


def test_first_per_key_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (1, 3, None), (1, 3, 2), (2, None, None), (2, None, 1)],
        "k int, a int, b int")
    got = {r["k"]: (r["a"], r["b"]) for r in first_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: (3, 2), 2: (None, 1)}
    top = {r["k"]: (r["a"], r["b"]) for r in first_per_key(df, ["k"], ["a", "b"], descending=True).collect()}
    assert top == {1: (3, 2), 2: (None, 1)}


def test_previous_in_group_equals_lag(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, base + dt.timedelta(minutes=rnd.randint(0, 3000)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "user_id int, cart_id int, t timestamp_ntz")
    got = previous_in_group(df, "user_id", ["t", "cart_id"], F.date_trunc("hour", "t"), [])
    w = Window.partitionBy("user_id").orderBy("t", "cart_id")
    want = df.withColumn("p", F.lag("cart_id").over(w))
    a = {(r["user_id"], r["cart_id"]): r["previous_cart_id"] for r in got.collect()}
    b = {(r["user_id"], r["cart_id"]): r["p"] for r in want.collect()}
    assert a == b


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", None)], "p string, v int")
    got = {r["p"]: r["rank"] for r in top_k_with_ties(df, "v", 2).collect()}
    assert got == {"a": 1, "b": 2, "c": 2}


def test_flatten_paths_and_clash(spark):
    df = spark.createDataFrame([(1, (2, (3, None))), (4, None)], "id int, a struct<b:int, c:struct<d:int, e:string>>")
    flat = flatten(df)
    assert flat.columns == ["id", "a_b", "a_c_d", "a_c_e"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [(1, 2, 3, None), (4, None, None, None)]
    clash = spark.createDataFrame([(1, (2,))], "a_b int, a struct<b:int>")
    with pytest.raises(ValueError):
        flatten(clash)


def test_feed_time_parsing(spark):
    # Made-up cart time texts in the shapes the service sends, plus junk.
    cases = {
        "2026-01-05T10:15:00.123Z": dt.datetime(2026, 1, 5, 10, 15, 0, 123000),
        "2026-01-05T10:15:00+05:00": dt.datetime(2026, 1, 5, 10, 15),
        "2026-01-05T10:15:00-03:30": dt.datetime(2026, 1, 5, 10, 15),
        "2026-01-05 10:15:00": dt.datetime(2026, 1, 5, 10, 15),
        "2026-01-05": dt.datetime(2026, 1, 5),
        "": None, "yesterday": None, "2026-02-30": None, "2026-01-05T10:15": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string")
    got = {r["d"]: r["t"] for r in df.select("d", parse_feed_time("d").alias("t")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_number_text(spark):
    df = spark.createDataFrame([(100.5,), (110.0,), (1.0e7,), (9.99,), (2.00005,), (None,)], "p double")
    got = [r[0] for r in df.select(number_text("p")).collect()]
    assert got == ["100.5", "110", "10000000", "9.99", "2.0001", None]


def test_calendar(spark):
    first = load_calendar(None, spark, dt.date(2024, 2, 28), dt.date(2024, 3, 3))
    rows = {r["date_id"]: r for r in first.collect()}
    assert len(rows) == 5 and all(r["quarter"] == 1 for r in rows.values())
    assert rows[dt.date(2024, 3, 2)]["is_weekend"] and rows[dt.date(2024, 3, 3)]["is_weekend"]
    assert not rows[dt.date(2024, 2, 29)]["is_weekend"]
    second = load_calendar(first, spark, dt.date(2024, 3, 1), dt.date(2024, 3, 5))
    assert second.count() == 7
    assert date_spine(spark, dt.date(2024, 3, 5), dt.date(2024, 3, 1)).count() == 0


def test_salted_join_equals_plain_join(spark):
    from starloom.operators.keys import salted_join
    # Made-up owners: key 1 holds most rows, key 9 has no match.
    big = spark.createDataFrame([(i, 1 if i % 10 else (i % 7) + 2) for i in range(500)] + [(999, 9)],
                                "row int, k int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (1, "a2")], "kk int, v string")
    got = salted_join(big, small, "k", "kk", "left", share=0.05, salts=8)
    want = big.join(small, big.k == small.kk, "left")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_cart_groups_are_computed_once_for_the_header_load(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        seen.add(1)
        return value
    groups = spark.range(50).select(
        F.lit("2026-01-05").cast("timestamp_ntz").alias("run"), F.col("id").alias("cart_id"), (F.col("id") % 3).alias("user_id"),
        F.lit(None).cast("date").alias("cart_date"), counted("id").alias("total_items"), F.lit(1).alias("total_value"))
    customers = spark.createDataFrame([], "customer_id string, customer_sk bigint, start_date timestamp_ntz, end_date timestamp_ntz")
    assert load_headers(groups, None, customers).count() == 50
    assert seen.value == 50


def test_exact_numbers_are_texts_as_spark_writes_them(spark):
    texts = ["7", "-7", "0", "007", " 7", "7.0", "+7", "-0", "", "x", None, "9223372036854775807", "9223372036854775808"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", exact_number("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in found if r["n"] is not None} == {"7": 7, "-7": -7, "0": 0, "9223372036854775807": 2**63 - 1}


def test_header_groups_are_moved_to_their_cart_once(spark):
    lines = spark.createDataFrame([], "run timestamp_ntz, cart_id bigint, user_id bigint, date timestamp_ntz, product_id bigint, quantity bigint")
    products = spark.createDataFrame([], "run timestamp_ntz, id string, price double")
    firsts = first_per_key(first_header(cart_totals(lines, products)), ["cart_id"], ["run"])
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(cart_id" in step for step in plan.splitlines()) == 1
    assert "Exchange hashpartitioning(run" not in plan.split("Join")[0]
