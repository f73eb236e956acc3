"""Customer accounts: those that belong together, and the removal of personal data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import CUSTOMER_TRACKED
from starloom.functions.time import instant
from starloom.operators.components import linked_groups
from starloom.plans.loads import current_customer_versions
from starloom.plans.refresh import refresh_feeds
from starloom.plans.store import TABLES, WarehouseStore, read_stored
from starloom.session import scratch_path
from starloom.sources.feeds import Feeds

TS = "snapshot_ts"
# Everything about a staged user but its id and snapshot.
STAGED_DETAILS = ["email", "username", "password", "name_first", "name_last", "address_city", "address_street",
                  "address_number", "address_zipcode", "address_geolocation_lat", "address_geolocation_long", "phone"]


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Customers that share an e-mail address or a phone number, ignoring case and outer
    spaces, directly or through others: ``customer_id``, ``group_id`` (the smallest id of
    its group) and ``accounts`` in the group."""
    def of(column):
        text = F.lower(F.trim(column))
        return F.when(text != "", F.concat(F.lit(f"{column}:"), text))
    held = customers.select(F.col("customer_id").cast("bigint").alias("account"), F.explode(F.array(of("email"), of("phone"))).alias("value"))
    groups = linked_groups(held, "account", "value")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "group").select(F.col("account").cast("string").alias("customer_id"),
                                              F.col("group").cast("string").alias("group_id"), "accounts")


def duplicate_customer_accounts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Groups of current customer accounts with a common address or number."""
    return duplicate_accounts(current_customer_versions(spark, feed_dir))


def active_customers(feeds: Feeds, since: dt.datetime) -> DataFrame:
    """``customer_id`` of every user that a feed named from ``since`` on, as text."""
    users = feeds.users.where(F.col(TS) >= instant(since)).select(F.col("id").alias("customer_id"))
    carts = feeds.carts.where(F.col(TS) >= instant(since)).select(F.col("userId").alias("customer_id"))
    return users.unionByName(carts).where("customer_id is not null").select(F.col("customer_id").cast("string")).distinct()


def erase(store: WarehouseStore, active: DataFrame) -> None:
    """Remove the personal data of all customers but the ``active`` ones from the
    warehouse: from every version and every staged user, also from rows that stopped runs
    left and that no reader sees. Rows, ids, keys and dates stay.

    Files that hold such data are replaced, those of one run at a time; if the job stops
    in between, running it again finishes the work. An erased version has no fingerprint,
    so no later run reads a change into it, and nothing brings the data back."""
    for name, key, details in (("dim_customer", "customer_id", [*CUSTOMER_TRACKED, "data_hash"]), ("stg_users", "id", STAGED_DETAILS)):
        path = store.path("tables", name)
        rows = read_stored(store.spark, path, TABLES[name] + ", load string")
        left = active.select(F.col("customer_id").alias("_active"))
        marked = rows.join(left, F.col(key).cast("string") == F.col("_active"), "left")
        personal = F.col("_active").isNull() & F.coalesce(*[F.col(c).cast("string") for c in details]).isNotNull()
        stale = marked.where(personal).select("load").distinct()
        erased = marked.join(F.broadcast(stale), "load", "left_semi").select(
            *[F.when(F.col("_active").isNotNull(), F.col(c)).alias(c) if c in details else F.col(c) for c in rows.columns])
        erased.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def erase_inactive_customers(spark: SparkSession, feed_dir: str, since: dt.datetime = dt.datetime(2026, 1, 15)) -> DataFrame:
    """The customer dimension of a stored warehouse after the personal data of customers
    that no feed has named since ``since`` was erased."""
    feeds, warehouse = Feeds.read(spark, feed_dir), scratch_path(spark, "warehouse")
    # Customers alone: no other feed can make a run of theirs fail.
    refresh_feeds(spark, Feeds(feeds.products.limit(0), feeds.users, feeds.carts.limit(0), feeds.categories.limit(0)),
                  warehouse, go_on=True)
    store = WarehouseStore(spark, warehouse)
    erase(store, active_customers(feeds, since))
    return store.state().dim_customer
