"""Fact loads: header totals, one header per cart, and line items.

Like the dimensions, the loads take staged rows of one or more runs (column
``run``) and append what each run would have appended, in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import exact_number
from starloom.operators.keys import assign_keys, first_per_key, keep_keys, max_key, salted_join, valid_at
from starloom.session import pin

RUN = "run"
PRICE = "decimal(18,4)"
AMOUNT = "decimal(38,4)"


def cart_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and value per run and cart group (cart id, user id, cart time).

    Lines are priced from the products staged in the same run, matching the
    line's product id written as decimal text against the product id text
    exactly ('007' never matches 7). Unmatched lines count nowhere, and a
    group with no matched line gets no row. Prices are rounded half-up to 4
    decimals before multiplying, so sums are exact and independent of
    partitioning. Grouping treats nulls as one group. The result is partitioned by
    cart, so that what groups it by cart again moves nothing."""
    priced = products.select(RUN, exact_number("id").alias("product_id"), F.col("price").cast(PRICE).alias("_price"))
    matched = lines.join(priced.where(F.col("product_id").isNotNull()), [RUN, "product_id"]).select(
        RUN, "cart_id", "user_id", "date", "quantity", "_price").repartition("cart_id")
    amount = F.col("quantity").cast("decimal(20,0)") * F.col("_price")
    return matched.groupBy(RUN, "cart_id", "user_id", "date").agg(
        F.sum("quantity").cast("bigint").alias("total_items"),
        F.sum(amount).cast(AMOUNT).alias("total_value"),
    ).withColumn("cart_date", F.to_date("date"))


def first_header(totals: DataFrame) -> DataFrame:
    """One header group per run and non-null cart id: the earliest cart
    time, then the smallest user id, nulls last in both."""
    keyed = totals.where(F.col("cart_id").isNotNull())
    # By cart first: rows then stand in the order that a choice for each cart needs.
    return first_per_key(keyed, ["cart_id", RUN], ["date", "user_id"])


def load_headers(headers: DataFrame, existing: DataFrame | None, customers: DataFrame,
                 issued: DataFrame | None = None) -> DataFrame:
    """New header facts: each cart id without a header gets one from the
    first run in which it has a header group. The customer key is the version
    of the cart's user that is current right after that run's customer load,
    found by an as-of join on the validity interval (versions open and close
    at run times). Headers are never revised."""
    if existing is not None:
        headers = headers.join(existing.select(exact_number("cart_id").alias("cart_id")), "cart_id", "left_anti")
    # Read several times below: to find shared accounts, to join and to order.
    firsts = pin(first_per_key(headers, ["cart_id"], [RUN]))
    versions = customers.select(exact_number("customer_id").alias("_uid"), "customer_sk", "start_date", "end_date")
    # One shared account can own a large share of all carts: its headers are
    # salted across tasks instead of landing in one join partition.
    joined = salted_join(firsts, versions, "user_id", "_uid", "left",
                         valid_at(F.col(RUN), F.col("start_date"), F.col("end_date")))
    new = joined.select(
        F.col("cart_id").cast("string").alias("cart_id"), "customer_sk", "cart_date",
        F.col("total_items").cast("int").alias("total_items"),
        F.col("total_value").cast(AMOUNT).alias("total_value"),
        "user_id", F.col(RUN).alias("loaded_at"))
    return keep_keys(new, "cart_sk", ["loaded_at", "cart_id"], existing, issued, ["cart_id"])


def product_state(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Key and price of each product, as it stands after each run, for the
    (run, product) pairs that the lines name. Only the distinct pairs are
    looked up, so a best-selling product costs one lookup per run however
    many lines name it."""
    needed = lines.select(RUN, "product_id").distinct()
    states = history.select(exact_number("product_id").alias("product_id"), "product_sk",
                            F.col("price").cast(PRICE).alias("price"), "valid_from", "valid_to")
    matched = needed.join(states, "product_id").where(valid_at(F.col(RUN), F.col("valid_from"), F.col("valid_to")))
    return matched.select(RUN, "product_id", "product_sk", "price")


def load_items(lines: DataFrame, headers: DataFrame, history: DataFrame,
               existing: DataFrame | None, new_carts_only: bool = False) -> DataFrame:
    """Item facts appended by each run.

    Default: every staged line of the run, so a cart sent in three runs has
    its lines three times; the header is that of the cart from any run so far
    (null if none) and product key and price are the product dimension's as
    it stands after the run (null if unknown). ``new_carts_only``: only lines
    of carts whose header was inserted in the same run, which makes rerunning
    a run add nothing."""
    heads = headers.select(exact_number("cart_id").alias("_cid"), "cart_sk", "loaded_at")
    if new_carts_only:
        joined = lines.join(heads, (F.col("cart_id") == F.col("_cid")) & (F.col("loaded_at") == F.col(RUN)), "inner")
    else:
        joined = lines.join(heads, (F.col("cart_id") == F.col("_cid")) & (F.col("loaded_at") <= F.col(RUN)), "left")
    priced = joined.drop("_cid", "loaded_at").join(product_state(lines, history), [RUN, "product_id"], "left")
    items = priced.select("cart_sk", "product_sk", "cart_id", "product_id", "quantity", "price", F.col(RUN).alias("created_at"))
    keyed = assign_keys(items, "cart_item_sk", ["created_at", "cart_id", "product_id", "quantity"],
                        offset=max_key(existing, "cart_item_sk"))
    # Amounts are computed after the rows were sorted, which moves them all.
    total = (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast(AMOUNT)
    return keyed.withColumn("total", total).withColumn("quantity", F.col("quantity").cast("int"))
