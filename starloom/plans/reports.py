"""Analytical reports over the warehouse and over the raw feeds.

Warehouse reports read the tables of :func:`starloom.plans.warehouse.build`;
feed reports read the feeds directly. Aggregations run before any join with a
dimension, so the joins see one row per group instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import instant, seconds_between
from starloom.functions import calendar_parts, is_weekend
from starloom.operators.keys import first_per_key, salted_join
from starloom.operators.sequence import previous_in_group, top_k_with_ties
from starloom.operators.sketches import distinct_estimate, heavy_hitters, quantile_estimates
from starloom.plans import warehouse as wh
from starloom.plans.loads import _staged, _totals
from starloom.plans.staging import accepted_cart_rows, stage_cart_lines, stage_user_rows
from starloom.sources import json as js
from starloom.sources.feeds import Feeds, read_feed

TS = "snapshot_ts"
AMOUNT = "decimal(38,4)"
GUEST_ID = 1000001


def _sum_amount(c: str) -> Column:
    return F.sum(c).cast(AMOUNT)


def _ratio4(num: Column, den: Column) -> Column:
    return F.round(num.cast("decimal(38,10)") / den, 4).cast(AMOUNT)


# ------------------------------------------------------------- star views

def star_items(applied: wh.Applied) -> DataFrame:
    """Item facts with cart, customer, product, category and date attributes,
    all by left joins, so no item row is lost or repeated."""
    w = applied.warehouse
    # Headers and products get their attributes first: one row each, while items are many,
    # and one shared account can own a large share of them.
    cust = w.dim_customer.select(F.col("customer_sk").alias("_customer_sk"), "customer_id")
    heads = salted_join(w.fact_cart.select("cart_sk", F.col("cart_id").alias("_cart_id"), "cart_date", "customer_sk"),
                        cust, "customer_sk", "_customer_sk").drop("customer_sk", "_customer_sk")
    prod = w.dim_product.select("product_sk", F.col("product_id").alias("_product_id"), "title", "category_sk").join(
        w.dim_category.select("category_sk", "category_name"), "category_sk", "left").drop("category_sk")
    parts = calendar_parts("cart_date")
    joined = w.fact_cart_item.drop("cart_id", "product_id").join(heads, "cart_sk", "left").join(prod, "product_sk", "left")
    return joined.select(
        F.col("_cart_id").alias("cart_id"), "cart_date", "customer_id",
        F.col("_product_id").alias("product_id"), "title", "category_name",
        parts["year"].alias("year"), parts["quarter"].alias("quarter"),
        parts["is_weekend"].alias("is_weekend"), "quantity", "price", F.col("total").alias("line_total"))


def star_item_view(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The item fact (new-carts-only load) flattened with its dimensions."""
    return star_items(wh.build(spark, feed_dir, new_carts_only=True))


def _headers_with_customer(w: wh.CartSales) -> DataFrame:
    cust = w.dim_customer.select("customer_sk", "customer_id", "full_name", "full_address")
    return w.fact_cart.join(cust, "customer_sk", "left")


def star_cart_view(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cart headers with their customer version and calendar attributes."""
    h = _headers_with_customer(wh.build_sales(spark, feed_dir))
    parts = calendar_parts("cart_date")
    return h.select("cart_id", "cart_date", "total_items", "total_value", "customer_id", "full_name",
                    "full_address", parts["month"].alias("month"), parts["quarter"].alias("quarter"),
                    parts["is_weekend"].alias("is_weekend"))


# --------------------------------------------------------- header reports

def _headers(spark, feed_dir) -> DataFrame:
    return wh.build_sales(spark, feed_dir).fact_cart


def daily_revenue_of(headers: DataFrame) -> DataFrame:
    return headers.groupBy("cart_date").agg(
        F.count(F.lit(1)).alias("carts"), F.sum("total_items").cast("bigint").alias("units"),
        _sum_amount("total_value").alias("revenue"),
        F.count_distinct("customer_sk").alias("customers"))


def daily_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue, units, carts and customers per cart date."""
    return daily_revenue_of(_headers(spark, feed_dir))


def running_daily_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily revenue with its running total and 7-day moving sum. The window
    runs over one row per calendar day."""
    daily = daily_revenue_of(_headers(spark, feed_dir)).where(F.col("cart_date").isNotNull())
    day = F.unix_date("cart_date")
    upto = Window.orderBy(day).rangeBetween(Window.unboundedPreceding, 0)
    week = Window.orderBy(day).rangeBetween(-6, 0)
    return daily.select("cart_date", "revenue",
                        F.sum("revenue").over(upto).cast(AMOUNT).alias("running"),
                        F.sum("revenue").over(week).cast(AMOUNT).alias("moving_7d"))


def weekend_vs_weekday_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carts, revenue and average cart value on weekend and weekday dates."""
    h = _headers(spark, feed_dir).where(F.col("cart_date").isNotNull())
    g = h.groupBy(is_weekend("cart_date").alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("carts"), _sum_amount("total_value").alias("revenue"))
    return g.withColumn("avg_value", _ratio4(F.col("revenue"), F.col("carts")))


def quarterly_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per year and quarter with the quarter's share of its year."""
    h = _headers(spark, feed_dir).where(F.col("cart_date").isNotNull())
    q = h.groupBy(F.year("cart_date").alias("year"), F.quarter("cart_date").alias("quarter")).agg(
        _sum_amount("total_value").alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("revenue").cast("double") / year_total.cast("double"))
    return q.withColumn("year_share", share)


def _customer_headers(spark, feed_dir, need_date: bool = False) -> DataFrame:
    h = _headers_with_customer(wh.build_sales(spark, feed_dir)).where(F.col("customer_sk").isNotNull())
    return h.where(F.col("cart_date").isNotNull()) if need_date else h


def sales_by_version(w: wh.CartSales) -> DataFrame:
    """Carts, units, value, first and last cart date per customer version, with the
    version's customer and address; null for carts without a known customer."""
    per = w.fact_cart.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("carts"), F.sum("total_items").cast("bigint").alias("units"),
        _sum_amount("total_value").alias("value"),
        F.min("cart_date").alias("first_cart"), F.max("cart_date").alias("last_cart"))
    return per.join(w.dim_customer.select("customer_sk", "customer_id", "full_address"), "customer_sk", "left")


def _customer_sales(spark, feed_dir) -> DataFrame:
    versions = sales_by_version(wh.build_sales(spark, feed_dir)).where(F.col("customer_sk").isNotNull())
    return versions.groupBy("customer_id").agg(
        F.sum("carts").alias("carts"), F.sum("units").alias("units"), _sum_amount("value").alias("value"),
        F.min("first_cart").alias("first_cart"), F.max("last_cart").alias("last_cart"))


def top_customers_by_value(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the largest total cart value, ties kept."""
    return top_k_with_ties(_customer_sales(spark, feed_dir).select("customer_id", "carts", "value"), "value", k)


def customer_lifetime_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer: carts, units, value, average value, first and last cart."""
    per = _customer_sales(spark, feed_dir)
    return per.select("customer_id", "carts", "units", "value",
                      _ratio4(F.col("value"), F.col("carts")).alias("avg_value"), "first_cart", "last_cart")


def repeat_customer_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of customers with two or more loaded carts."""
    agg = _customer_sales(spark, feed_dir).agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("carts") >= 2, 1)).alias("repeat_customers"))
    return agg.withColumn("rate", F.when(F.col("customers") > 0,
                                         F.col("repeat_customers") / F.col("customers")))


def cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers per first-cart month and months since, who bought again."""
    h = _customer_headers(spark, feed_dir, need_date=True).select("customer_id", "cart_date")
    month = F.trunc("cart_date", "month")
    per_month = h.select("customer_id", month.alias("m")).distinct()
    firsts = per_month.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    joined = per_month.join(firsts, "customer_id")
    after = (F.year("m") * 12 + F.month("m") - F.year("cohort") * 12 - F.month("cohort")).cast("int")
    return joined.groupBy("cohort", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"))


def new_vs_returning_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per cart date, carts from customers on their first cart and from
    returning customers."""
    h = _customer_headers(spark, feed_dir, need_date=True).select("customer_id", "cart_date", "cart_id")
    firsts = first_per_key(h, ["customer_id"], ["cart_date", "cart_id"]).withColumn("_first", F.lit(True))
    flagged = h.join(firsts, ["customer_id", "cart_date", "cart_id"], "left")
    return flagged.groupBy("cart_date").agg(
        F.count(F.when(F.col("_first"), 1)).alias("new_carts"),
        F.count(F.when(F.col("_first").isNull(), 1)).alias("returning_carts"))


def units_by_city(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carts, units and value per city of the linked customer version."""
    part = F.trim(F.split(F.col("full_address"), ",").getItem(2))
    city = F.when(part != "", part)
    return sales_by_version(wh.build_sales(spark, feed_dir)).groupBy(city.alias("city")).agg(
        F.sum("carts").alias("carts"), F.sum("units").alias("units"), _sum_amount("value").alias("value"))


def customers_without_carts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers none of whose versions owns a loaded header."""
    w = wh.build_sales(spark, feed_dir)
    owners = (w.fact_cart.where(F.col("customer_sk").isNotNull()).select("customer_sk").distinct()
              .join(w.dim_customer.select("customer_sk", "customer_id"), "customer_sk")
              .select("customer_id").distinct())
    firsts = w.dim_customer.groupBy("customer_id").agg(F.min("start_date").alias("first_start"))
    return firsts.join(owners, "customer_id", "left_anti")


def carts_unknown_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headers loaded without a customer key, and whether the customer
    appeared in a later run."""
    w = wh.build_sales(spark, feed_dir)
    lost = w.fact_cart.where(F.col("customer_sk").isNull()).select("cart_id", "user_id", "loaded_at")
    later = (w.dim_customer.groupBy("customer_id").agg(F.max("start_date").alias("_last_start")))
    joined = lost.join(later, F.col("user_id").cast("string") == F.col("customer_id"), "left")
    known = F.coalesce(F.col("_last_start") > F.col("loaded_at"), F.lit(False))
    return joined.select("cart_id", "user_id", "loaded_at", known.alias("known_later"))


def header_item_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each header's units and value against the sums of its item rows."""
    w = wh.build(spark, feed_dir).warehouse
    items = w.fact_cart_item.where(F.col("cart_sk").isNotNull()).groupBy("cart_sk").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("quantity").cast("bigint").alias("item_units"),
        _sum_amount("total").alias("item_value"))
    joined = w.fact_cart.join(items, "cart_sk", "left")
    value = F.coalesce(F.col("item_value"), F.lit(0).cast(AMOUNT)).cast(AMOUNT)
    return joined.select(
        "cart_id", F.col("total_items").alias("header_items"), F.col("total_value").alias("header_value"),
        F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
        F.coalesce("item_units", F.lit(0)).cast("bigint").alias("item_units"), value.alias("item_value"),
        (value - F.col("total_value")).cast(AMOUNT).alias("value_gap"))


# ----------------------------------------------------------- item reports

def sales_by_product(w: wh.Warehouse, items: DataFrame, *by: str) -> DataFrame:
    """Units, revenue and number of item rows per product (and ``by``), with the
    product's id, title and category; null for items without a known product."""
    per = items.groupBy("product_sk", *by).agg(
        F.sum("quantity").cast("bigint").alias("units"), _sum_amount("total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    prod = w.dim_product.select("product_sk", "product_id", "title", "category_sk")
    cats = w.dim_category.select("category_sk", "category_name")
    return per.join(prod, "product_sk", "left").join(cats, "category_sk", "left")


def _product_sales(spark, feed_dir) -> DataFrame:
    w = wh.build(spark, feed_dir, new_carts_only=True).warehouse
    return sales_by_product(w, w.fact_cart_item)


def revenue_by_category_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Item units, revenue and rows per category and cart month."""
    w = wh.build(spark, feed_dir, new_carts_only=True).warehouse
    months = w.fact_cart.select("cart_sk", F.trunc("cart_date", "month").alias("month"))
    s = sales_by_product(w, w.fact_cart_item.join(months, "cart_sk", "left"), "month")
    return s.groupBy("category_name", "month").agg(
        F.sum("units").alias("units"), _sum_amount("revenue").alias("revenue"), F.sum("lines").alias("lines"))


def top_products_by_units(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling products by units, ties kept."""
    per = _product_sales(spark, feed_dir).where(F.col("product_id").isNotNull())
    return top_k_with_ties(per, "units", k).select("product_id", "title", "units", "revenue", "rank")


def product_rank_within_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products ranked by revenue inside their category. The window runs over
    one row per product (the catalogue), not over item rows."""
    per = _product_sales(spark, feed_dir).where(F.col("product_id").isNotNull()).select(
        "category_name", "product_id", F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue"))
    cat = Window.partitionBy("category_name")
    ranked = per.withColumn("rank", F.dense_rank().over(cat.orderBy(F.col("revenue").desc())).cast("int"))
    total = F.sum("revenue").over(cat)
    return ranked.withColumn("share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")))


def category_share_of_units(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each category's share of all units in the item fact."""
    per = _product_sales(spark, feed_dir).groupBy("category_name").agg(F.sum("units").alias("units"))
    total = F.sum("units").over(Window.partitionBy(F.lit(1)))
    return per.withColumn("share", F.col("units") / total)


def products_never_sold(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dimension products with no item row."""
    w = wh.build(spark, feed_dir, new_carts_only=True).warehouse
    sold = w.fact_cart_item.select("product_sk").distinct()
    return w.dim_product.join(sold, "product_sk", "left_anti").select("product_id", "title", "created_at")


def approx_distinct_products_per_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct products sold per category."""
    s = _product_sales(spark, feed_dir).where(F.col("product_id").isNotNull())
    return distinct_estimate(s, ["category_name"], "product_id", "products_estimate")


# ------------------------------------------------------------ feed reports

def guest_checkout_share(spark: SparkSession, feed_dir: str, guest_id: int = GUEST_ID) -> DataFrame:
    """Per snapshot, carts and value owned by the shared guest account."""
    t = _totals(_staged(spark, feed_dir)).withColumnRenamed("run", TS)
    guest = F.coalesce(F.col("user_id") == F.lit(guest_id), F.lit(False))
    # Totals are partitioned by cart: its groups meet without moving, and are counted once.
    per_cart = t.groupBy("cart_id", TS).agg(
        F.max(guest).alias("guest"), _sum_amount("total_value").alias("value"),
        F.sum(F.when(guest, F.col("total_value"))).cast(AMOUNT).alias("guest_value"))
    known = F.col("cart_id").isNotNull()
    g = per_cart.groupBy(TS).agg(
        F.count(F.when(known, 1)).alias("carts"), F.count(F.when(known & F.col("guest"), 1)).alias("guest_carts"),
        _sum_amount("value").alias("value"), _sum_amount("guest_value").alias("guest_value"))
    return g.withColumn("guest_share", F.when(F.col("carts") > 0, F.col("guest_carts") / F.col("carts")))


def approx_cart_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of header-group value per snapshot."""
    from starloom.operators.facts import first_header
    f = first_header(_totals(_staged(spark, feed_dir))).withColumnRenamed("run", TS)
    q = quantile_estimates(f, [TS], "total_value", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select(TS, F.col("n").alias("carts"),
                    *[F.col(c).cast(AMOUNT).alias(c) for c in ("p50", "p90", "p99")])


def approx_distinct_customers_per_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct users with carts per cart date."""
    lines = stage_cart_lines(read_feed(spark, feed_dir, "cart_feed")).where(F.col("date").isNotNull())
    est = distinct_estimate(lines.withColumn("cart_date", F.to_date("date")), ["cart_date"],
                            "user_id", "users_estimate")
    return est.where(F.col("users_estimate") > 0)


def approx_top_products(spark: SparkSession, feed_dir: str, share: float = 0.01) -> DataFrame:
    """Products named by at least ``share`` of all staged lines."""
    lines = stage_cart_lines(read_feed(spark, feed_dir, "cart_feed"))
    return heavy_hitters(lines, "product_id", share, out="lines_estimate")


def _cart_first_dates(spark, feed_dir) -> DataFrame:
    """Per cart id its earliest non-null cart time over accepted rows, with
    the smallest user id among the accepted rows holding that time."""
    acc = accepted_cart_rows(Feeds.read(spark, feed_dir).carts).where(F.col("cart_time").isNotNull())
    picked = first_per_key(acc.select(F.col("id").alias("cart_id"), "cart_time",
                                      F.col("userId").alias("user_id")),
                           ["cart_id"], ["cart_time", "user_id"])
    return picked


def hourly_cart_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carts per hour of day of their earliest cart time."""
    firsts = _cart_first_dates(spark, feed_dir)
    return firsts.groupBy(F.hour("cart_time").alias("hour")).agg(F.count(F.lit(1)).alias("carts"))


def customer_cart_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seconds between consecutive carts of each user. Ordered per user in
    hourly buckets so the guest account's carts do not sort in one task."""
    firsts = _cart_first_dates(spark, feed_dir).where(F.col("user_id").isNotNull())
    bucket = F.date_trunc("hour", F.col("cart_time"))
    seq = previous_in_group(firsts, "user_id", ["cart_time", "cart_id"], bucket, [])
    gaps = seq.where(F.col("previous_cart_id").isNotNull())
    secs = F.floor(seconds_between(F.col("previous_cart_time"), F.col("cart_time")))
    return gaps.select("user_id", "cart_id", "previous_cart_id", secs.cast("bigint").alias("gap_seconds"))


def late_cart_arrivals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carts by whole days between their cart time and first snapshot."""
    acc = accepted_cart_rows(Feeds.read(spark, feed_dir).carts).where(F.col("cart_time").isNotNull())
    firsts = first_per_key(acc.select(F.col("id").alias("cart_id"), TS, "cart_time"),
                           ["cart_id"], [TS, "cart_time"])
    days = F.floor(seconds_between(F.col("cart_time"), F.col(TS)) / 86_400).cast("bigint")
    return firsts.groupBy(days.alias("delay_days")).agg(F.count(F.lit(1)).alias("carts"))


def _first_copies(spark, feed_dir) -> DataFrame:
    """Accepted cart rows of each cart id in its earliest snapshot."""
    acc = accepted_cart_rows(Feeds.read(spark, feed_dir).carts)
    firsts = acc.groupBy("id").agg(F.min(TS).alias(TS))
    return acc.join(firsts, ["id", TS])


def basket_size_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carts by number of non-null lines in their first copy."""
    first = _first_copies(spark, feed_dir)
    n = F.size(F.filter(js.elements("_body"), lambda e: ~F.is_variant_null(e)))
    per = first.groupBy("id").agg(F.sum(n).cast("bigint").alias("lines"))
    return per.groupBy("lines").agg(F.count(F.lit(1)).alias("carts"))


def product_pairs_in_carts(spark: SparkSession, feed_dir: str, min_carts: int = 2) -> DataFrame:
    """Pairs of products bought together in at least ``min_carts`` carts
    (first copy of each cart). Products in fewer than ``min_carts`` carts
    cannot be in a frequent pair, so they are dropped before pairing; pairs
    are then formed inside each cart from its sorted product set and counted
    with a map-side combined aggregate."""
    first = _first_copies(spark, feed_dir)
    elems = first.select("id", F.explode(js.elements("_body")).alias("_e"))
    items = elems.select("id", js.field("_e", "productId", "bigint").alias("pid")).where(
        F.col("pid").isNotNull() & (js.kind("_e") == "OBJECT")).distinct()
    support = items.groupBy("pid").agg(F.count(F.lit(1)).alias("_carts")).where(F.col("_carts") >= min_carts)
    frequent = items.join(support.select("pid"), "pid", "left_semi")
    baskets = frequent.groupBy("id").agg(F.array_sort(F.collect_list("pid")).alias("b")).where(F.size("b") >= 2)
    pairs = baskets.select(F.explode(F.expr(
        "flatten(transform(sequence(0, size(b) - 2), i -> "
        "transform(slice(b, i + 2, size(b) - i - 1), x -> named_struct('a', b[i], 'b', x))))")).alias("p"))
    counted = pairs.groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("carts"))
    return counted.where(F.col("carts") >= min_carts)


def cart_resends(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Carts sent in several snapshots and whether their lines changed."""
    rows = Feeds.read(spark, feed_dir).carts.where(F.col("id").isNotNull()).select(F.col("id").alias("cart_id"), TS, "products")
    # Rows move to their cart once; no set of texts or times is kept for any cart.
    copies = rows.repartition("cart_id").groupBy("cart_id", TS).agg(
        F.min("products").alias("_least"), F.max("products").alias("_most"), F.max(F.col("products").isNull()).alias("_null"))
    per = copies.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"),
        F.min("_least").alias("_least"), F.max("_most").alias("_most"), F.max("_null").alias("_null"))
    changed = F.coalesce((F.col("_least") != F.col("_most")) | F.col("_null"), F.lit(False)) & F.col("_least").isNotNull()
    return per.where(F.col("snapshots") >= 2).select("cart_id", "snapshots", "first_seen", "last_seen",
                                                     changed.alias("body_changed"))


def disappeared_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products last seen before the feed's latest snapshot."""
    feed = Feeds.read(spark, feed_dir).products
    latest = feed.agg(F.max(TS)).first()[0]
    per = feed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(TS).alias("last_seen"), F.count_distinct(TS).alias("snapshots"))
    return per.where(F.col("last_seen") < instant(latest))


def product_price_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Price periods per product: runs of consecutive observations with the
    same price (null equal to null). If one snapshot holds several prices of a
    product, the lowest counts. Windows hold one row per snapshot in which the
    product was observed."""
    feed = Feeds.read(spark, feed_dir).products.where(F.col("id").isNotNull())
    obs = feed.groupBy("id", TS).agg(F.min("price").alias("price"))
    w = Window.partitionBy("id").orderBy(TS)
    starts = ~F.col("price").eqNullSafe(F.lag("price").over(w)) | F.lag(TS).over(w).isNull()
    marked = obs.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("_period", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("id", "_period").agg(
        F.first("price").alias("price"), F.min(TS).alias("valid_from"),
        F.max(TS).alias("last_seen")).drop("_period")


def product_snapshot_diff(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products added, removed or changed between consecutive snapshots."""
    feed = Feeds.read(spark, feed_dir).products
    rows = feed.where(F.col("id").isNotNull()).distinct()
    body = F.md5(F.to_json(F.struct(*[c for c in rows.columns if c != TS])))
    sets = rows.groupBy(TS, "id").agg(F.array_sort(F.collect_set(body)).alias("_set"))
    snaps = feed.select(TS).distinct()
    order = Window.orderBy(TS)
    nexts = snaps.withColumn("_next", F.lead(TS).over(order))
    prev = (sets.join(nexts, TS).where(F.col("_next").isNotNull())
            .select(F.col("_next").alias(TS), "id", F.col("_set").alias("_prev")))
    firsts = snaps.agg(F.min(TS)).first()[0]
    cur = sets.where(F.col(TS) > instant(firsts))
    joined = cur.join(prev, [TS, "id"], "full")
    change = (F.when(F.col("_prev").isNull(), F.lit("added"))
               .when(F.col("_set").isNull(), F.lit("removed"))
               .when(F.col("_set") != F.col("_prev"), F.lit("changed")))
    return joined.select(TS, "id", change.alias("change")).where(F.col("change").isNotNull())


USER_FIELDS = ["email", "username", "password", "name_first", "name_last", "address_city",
               "address_street", "address_number", "address_zipcode", "address_geolocation_lat",
               "address_geolocation_long", "phone"]


def customer_snapshot_diff(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Field-level changes of each staged user against its previous record."""
    users = stage_user_rows(Feeds.read(spark, feed_dir).users)
    single = users.groupBy(TS, "id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    rows = users.join(single, [TS, "id"])
    w = Window.partitionBy("id").orderBy(TS)
    prevs = rows.select(TS, "id", *[F.col(c).cast("string").alias(c) for c in USER_FIELDS],
                        *[F.lag(F.col(c).cast("string")).over(w).alias("_p_" + c) for c in USER_FIELDS],
                        F.lag(TS).over(w).alias("_prev_ts"))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col("_p_" + c).alias("old_value"),
                                F.col(c).alias("new_value")) for c in USER_FIELDS])
    exploded = prevs.where(F.col("_prev_ts").isNotNull()).select(TS, "id", F.explode(fields).alias("f"))
    return exploded.where(~F.col("f.old_value").eqNullSafe(F.col("f.new_value"))).select(
        TS, "id", "f.field", "f.old_value", "f.new_value")


def category_name_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Category spellings grouped by their match key, with counts per source."""
    from starloom.functions import normalize_key
    staged = wh._pinned_staging(spark, feed_dir, ("products",))
    prods = staged.products.where(F.col("category").isNotNull()).select(
        F.col("category").alias("raw"), F.lit(1).alias("_p"), F.lit(0).alias("_l"))
    lists = staged.categories.where(F.col("category_name").isNotNull()).select(
        F.col("category_name").alias("raw"), F.lit(0).alias("_p"), F.lit(1).alias("_l"))
    both = prods.unionByName(lists).withColumn("norm_name", normalize_key("raw"))
    g = both.groupBy("norm_name").agg(
        F.count_distinct("raw").alias("spellings"), F.sum("_p").cast("bigint").alias("product_rows"),
        F.sum("_l").cast("bigint").alias("list_rows"))
    return g.withColumn("in_products", F.col("product_rows") > 0).withColumn("in_lists", F.col("list_rows") > 0)
