"""Stored dimension values against what the shop last sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import normalize_key
from starloom.functions.text import CUSTOMER_TRACKED
from starloom.operators.facts import PRICE
from starloom.plans.refresh import refresh_feeds
from starloom.plans.staging import stage_product_rows, stage_user_rows
from starloom.plans.store import WarehouseStore
from starloom.plans.warehouse import Warehouse, customer_rows
from starloom.session import scratch_path
from starloom.sources.feeds import Feeds

TS = "snapshot_ts"
PRODUCT_VALUES = ["title", "price", "description", "image_url", "rating_rate", "rating_count", "category_name"]


def latest_records(staged: DataFrame, key: str) -> DataFrame:
    """The row of each ``key`` in the last snapshot that has it, as ``sent``; a key with
    several rows there is left out: staged rows repeat an id only where they differ."""
    per_snapshot = staged.groupBy(key, TS).agg(F.count(F.lit(1)).alias("rows"), F.first(F.struct(*staged.columns)).alias("sent"))
    last = per_snapshot.groupBy(key).agg(F.max_by(F.struct("rows", "sent"), TS).alias("last"))
    return last.where("last.rows = 1").select(F.col(key).alias("key_value"), "last.sent")


def _differing(stored: DataFrame, latest: DataFrame, table: str, values: list[str]) -> DataFrame:
    """A row for each value in which a stored member and its latest record differ."""
    names = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"sent.{c}")), F.lit(c)) for c in values]))
    return stored.join(latest, "key_value").select(
        F.lit(table).alias("table_name"), "key_value", F.explode(names).alias("column_name"), F.col(f"sent.{TS}").alias("last_sent"))


def stale_values(state: Warehouse, feeds: Feeds) -> DataFrame:
    """Values of products and current customer versions that are not what ``feeds`` last
    sent, whether that run was applied or not: changes of untracked fields, of members
    whose fingerprint is null, and of failed runs. Categories are compared by their match
    key, prices with four decimals; nulls are equal. Members that no feed has, and
    records that were never loaded, give no row."""
    products = stage_product_rows(feeds.products).select(
        TS, "id", "title", F.col("price").cast(PRICE).alias("price"), "description", F.col("image").alias("image_url"), "rating_rate",
        F.col("rating_count").cast("decimal(18,0)").alias("rating_count"), normalize_key("category").alias("category_name"))
    categories = state.dim_category.select("category_sk", normalize_key("category_name").alias("category_name"))
    held = state.dim_product.join(categories, "category_sk", "left").withColumnRenamed("product_id", "key_value")
    versions = state.dim_customer.where("is_current").withColumnRenamed("customer_id", "key_value")
    customers = latest_records(customer_rows(stage_user_rows(feeds.users)), "customer_id")
    return _differing(held, latest_records(products, "id"), "dim_product", PRODUCT_VALUES).unionByName(
        _differing(versions, customers, "dim_customer", CUSTOMER_TRACKED))


def stale_warehouse_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stale product and customer values after all runs of the refresh job."""
    feeds, warehouse = Feeds.read(spark, feed_dir), scratch_path(spark, "warehouse")
    # Dimensions alone: carts and category lists can't make a run of theirs fail.
    refresh_feeds(spark, Feeds(feeds.products, feeds.users, feeds.carts.limit(0), feeds.categories.limit(0)), warehouse, go_on=True)
    return stale_values(WarehouseStore(spark, warehouse).state(), feeds)
