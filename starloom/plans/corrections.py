"""Corrections of what the warehouse can't know when it loads a cart: units that change
later, and customers, headers and products that come later."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.facts import AMOUNT, PRICE
from starloom.plans.refresh import ADDED, after_all_runs
from starloom.plans.staging import accepted_cart_rows
from starloom.plans.store import KEY_FORMAT, WarehouseStore, snapshot_key
from starloom.session import pin, scratch_path
from starloom.sources import json as js
from starloom.sources.feeds import read_feed

TS = "snapshot_ts"


# ------------------------------------------------------- carts that change later

def changed_units(carts: DataFrame, products: DataFrame) -> DataFrame:
    """One correcting entry for each snapshot, cart and product whose units differ from
    the cart's copy before: ``units_change``, and ``value_change`` at that snapshot's price
    (null without one).

    ``carts`` and ``products`` are feed records. A cart's first copy is the one its header
    was loaded from, which has a product staged with it; earlier copies, and carts that
    never had one, don't count. An empty copy takes all units back. A null quantity counts
    as none, a line without product id not at all."""
    lines = accepted_cart_rows(carts).select(TS, F.col("id").alias("cart_id"), F.explode_outer(js.elements("_body")).alias("line"))
    units = pin(lines.groupBy(TS, "cart_id", js.field("line", "productId", "bigint").alias("product_id")).agg(
        F.coalesce(F.sum(js.field("line", "quantity", "bigint")), F.lit(0)).alias("units")))
    pid = F.col("product_id").cast("string").alias("pid")
    prices = products.where("id is not null").groupBy(TS, F.col("id").alias("pid")).agg(F.min(F.col("price").cast(PRICE)).alias("price"))

    loaded = units.select(TS, "cart_id", pid).join(prices, [TS, "pid"], "left_semi").groupBy("cart_id").agg(F.min(TS).alias("first"))
    # A row for each cart and snapshot: small windows, however many lines a cart has.
    copies = units.select("cart_id", TS).distinct().join(loaded, "cart_id").where(F.col(TS) >= F.col("first")).withColumn(
        "next", F.lead(TS).over(Window.partitionBy("cart_id").orderBy(TS)))
    # Each copy adds its units at its own snapshot and takes them back at the next one;
    # what is left there is the change.
    both = F.array(F.struct(F.when(F.col(TS) > F.col("first"), F.col(TS)).alias("at"), F.col("units").alias("change")),
                   F.struct(F.col("next").alias("at"), (-F.col("units")).alias("change")))
    changes = (units.where("product_id is not null").join(copies, ["cart_id", TS])
                    .select("cart_id", "product_id", F.inline(both)).where("at is not null")
                    .groupBy(F.col("at").alias(TS), "cart_id", "product_id").agg(F.sum("change").alias("units_change"))
                    .where("units_change != 0"))
    return changes.withColumn("pid", pid).join(prices, [TS, "pid"], "left").select(
        TS, "cart_id", "product_id", "units_change",
        (F.col("units_change").cast("decimal(20,0)") * F.col("price")).cast(AMOUNT).alias("value_change"))


def store_corrections(corrections: DataFrame, path: str) -> DataFrame:
    """Add correcting entries to the table at ``path``, by snapshot, and return the table.
    Entries of a snapshot that are written again replace the old ones."""
    (corrections.withColumn("snapshot", F.date_format(TS, KEY_FORMAT)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(path))
    # An empty first write leaves no file to read the columns from.
    return corrections.sparkSession.read.schema(corrections.schema).parquet(path).select(*corrections.columns)


def cart_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Correcting entries for all carts that changed after their header was loaded."""
    changes = changed_units(read_feed(spark, feed_dir, "cart_feed"), read_feed(spark, feed_dir, "product_feed"))
    return store_corrections(changes, scratch_path(spark, "cart-corrections"))


# --------------------------------------------------- references that come later

def _replace(store: WarehouseStore, name: str, key: str, fixed: DataFrame) -> list[tuple]:
    """Store the runs that ``fixed`` rows of a fact table belong to anew, with these rows
    in place of the old ones, and return the log entries that make them count."""
    run, attempt = ADDED[name], uuid.uuid4().hex[:12]
    touched = {r[0] for r in fixed.select(run).distinct().collect()}   # One value for each run.
    rows = store.rows(name, {s: loads for s, loads in store.runs().items() if s in touched})
    store.add(name, rows.join(fixed.select(key), key, "left_anti").unionByName(fixed.select(*rows.columns)), run, attempt)
    log = store.run_log().where(F.col("table_name") == name).drop("commit").collect()
    return [(*r[:6], f"{snapshot_key(r[TS])}-{attempt}", r["started_at"], dt.datetime.now(), r["message"])
            for r in log if r[TS] in touched]


def repair_references(store: WarehouseStore) -> DataFrame:
    """Fill in the null references of stored facts whose customer, header or product has
    come since, and return how many rows each parent got (``reference``, ``parent_key``,
    ``fact_rows``, ``value_added``).

    A header gets the first version of its customer. An item gets its cart's header, and
    its product with that product's present price. All other values and all keys stay; one
    commit makes both tables count. A second repair finds nothing to do."""
    state = store.state()
    users = state.dim_customer.groupBy("customer_id").agg(F.min_by("customer_sk", "start_date").alias("found"))
    carts = state.fact_cart.where("customer_sk is null and user_id is not null").withColumn("customer_id", F.col("user_id").cast("string"))
    carts = pin(carts.join(users, "customer_id").withColumn("customer_sk", F.col("found")))

    # Only items with a null reference take part; they keep what they have.
    items = state.fact_cart_item.where("cart_sk is null and cart_id is not null or product_sk is null and product_id is not null")
    heads = state.fact_cart.select(F.col("cart_id").alias("cart_key"), F.col("cart_sk").alias("found_cart"))
    goods = state.dim_product.select(F.col("product_id").alias("product_key"), F.col("product_sk").alias("found_product"),
                                     F.col("price").alias("present_price"))
    new_cart = F.col("cart_sk").isNull() & F.col("found_cart").isNotNull()
    new_product = F.col("product_sk").isNull() & F.col("found_product").isNotNull()
    items = (items.join(heads, F.col("cart_id").cast("string") == F.col("cart_key"), "left")
                  .join(goods, F.col("product_id").cast("string") == F.col("product_key"), "left")
                  .withColumns({"new_cart": new_cart, "new_product": new_product}).where("new_cart or new_product"))
    value = (F.col("quantity").cast("decimal(20,0)") * F.col("present_price")).cast(AMOUNT)
    items = pin(items.withColumns({
        "cart_sk": F.coalesce("cart_sk", "found_cart"), "product_sk": F.coalesce("product_sk", "found_product"),
        "price": F.when(F.col("new_product"), F.col("present_price")).otherwise(F.col("price")),
        "total": F.when(F.col("new_product"), value).otherwise(F.col("total"))}))

    entries = _replace(store, "fact_cart", "cart_sk", carts) + _replace(store, "fact_cart_item", "cart_item_sk", items)
    if entries:
        store.commit(entries)

    def report(rows, name, key, added):
        return rows.groupBy(F.col(key).alias("parent_key")).agg(
            F.count(F.lit(1)).alias("fact_rows"), F.coalesce(F.sum(added), F.lit(0)).cast(AMOUNT).alias("value_added")).select(
            F.lit(name).alias("reference"), "parent_key", "fact_rows", "value_added")
    return (report(carts, "fact_cart.customer_sk", "customer_id", F.lit(0))
            .unionByName(report(items.where("new_cart"), "fact_cart_item.cart_sk", "cart_key", F.lit(0)))
            .unionByName(report(items.where("new_product"), "fact_cart_item.product_sk", "product_key", F.col("total"))))


def repair_missing_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The references that are filled in after all runs of the refresh job."""
    return repair_references(after_all_runs(spark, feed_dir))
