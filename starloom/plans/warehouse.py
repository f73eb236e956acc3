"""The shop warehouse: category, customer and product dimensions, cart header
and item facts, built from staged snapshots.

:func:`apply_runs` applies any number of snapshots (each a run, with run time
= ``snapshot_ts``) to a previous warehouse state in one plan. It serves the
batch refresh job, the streaming refresh, and the reports, which run over a
warehouse built from a whole feed folder (:func:`build`).
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import customer_attributes, customer_hash, normalize_key, product_hash
from starloom.functions.text import CUSTOMER_TRACKED
from starloom.functions.time import instant
from starloom.operators import checks
from starloom.operators.dimensions import RUN, conflicting_runs, insert_only, type1, type2
from starloom.operators.facts import cart_totals, first_header, load_headers, load_items
from starloom.operators.keys import assign_keys, max_key
from starloom.plans.staging import Staged
from starloom.session import pin
from starloom.sources.feeds import FEED_NAMES, Feeds, feed_path

TS = "snapshot_ts"

PRODUCT_ATTRIBUTES = ["title", "price", "description", "image_url", "rating_rate",
                      "rating_count", "category_sk"]


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables."""

    dim_category: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    fact_cart: DataFrame
    fact_cart_item: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_category": self.dim_category,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "fact_cart": self.fact_cart,
            "fact_cart_item": self.fact_cart_item,
        }


@dataclass(frozen=True)
class Applied:
    """A warehouse after some runs, with what the runs did."""

    warehouse: Warehouse
    new_headers: DataFrame
    new_items: DataFrame
    product_changes: DataFrame    # snapshot_ts, id, status
    customer_changes: DataFrame   # snapshot_ts, customer_id, status, null_hash
    product_history: DataFrame    # product states with validity intervals
    failed_runs: DataFrame        # snapshot_ts, table: runs a conflict made fail

    def added(self, since) -> dict[str, DataFrame]:
        """The rows that runs from ``since`` on added to each table; for products, one
        for each insert or overwrite."""
        w, since = self.warehouse, instant(since)
        products = self.product_history.withColumnRenamed("valid_from", "updated_at")
        return {
            "dim_category": w.dim_category.where(F.col("created_at") >= since),
            "dim_customer": w.dim_customer.where(F.col("start_date") >= since),
            "dim_product": products.where(F.col("updated_at") >= since),
            "fact_cart": self.new_headers,
            "fact_cart_item": self.new_items,
        }


# -------------------------------------------------------------- dimensions

def category_dimension(staged_products: DataFrame, existing: DataFrame | None, issued: DataFrame | None = None) -> DataFrame:
    """Insert-only category members from the staged products' categories."""
    source = staged_products.select(F.col(TS).alias(RUN), F.col("category").alias("category_name"))
    return insert_only(source, existing, "category_name", "category_sk", issued=issued)


def product_fingerprint_rows(staged_products: DataFrame) -> DataFrame:
    """Staged products with ``price_text`` and ``data_hash`` added."""
    from starloom.functions import number_text
    return (staged_products.withColumn("price_text", number_text("price"))
                           .withColumn("data_hash", product_hash()))


def product_dimension(staged_products: DataFrame, categories: DataFrame, existing: DataFrame | None,
                      issued: DataFrame | None = None):
    """Type 1 product dimension. Returns (result of :func:`type1`, changes
    including skipped products and those of failed runs, failed runs).

    A run in which one id has two different staged rows fails and changes
    nothing. A product whose category matches no member (in practice: a null
    category) is skipped in that run."""
    rows = staged_products.withColumnRenamed(TS, RUN)
    failed = conflicting_runs(rows, "id")
    members = categories.select(normalize_key("category_name").alias("_norm"), "category_sk",
                                F.col("created_at").alias("_since"))
    obs = (product_fingerprint_rows(rows).join(failed, RUN, "left_anti")
           .withColumn("_norm", normalize_key("category"))
           .join(members, "_norm", "left"))
    matched = F.col("category_sk").isNotNull() & (F.col("_since") <= F.col(RUN))
    loadable = obs.where(matched).select(
        RUN, F.col("id").alias("product_id"), "data_hash", "title",
        F.col("price").cast("decimal(18,4)").alias("price"), "description",
        F.col("image").alias("image_url"), "rating_rate",
        F.col("rating_count").cast("decimal(18,0)").alias("rating_count"), "category_sk")
    skipped = obs.where(~matched | F.col("category_sk").isNull()).select(
        F.col("id").alias("product_id"), RUN, F.lit("skipped").alias("status"))
    result = type1(loadable, existing, "product_id", "product_sk", "data_hash", PRODUCT_ATTRIBUTES, issued=issued)
    lost = rows.join(failed, RUN, "left_semi").select(F.col("id").alias("product_id"), RUN, F.lit("failed").alias("status"))
    changes = result.changes.unionByName(skipped).unionByName(lost).distinct()
    return result, changes, failed


def customer_rows(staged_users: DataFrame, null_safe: bool = False) -> DataFrame:
    """Staged users with the derived customer attributes and fingerprint."""
    derived = staged_users.withColumns(customer_attributes())
    return derived.select(
        TS, F.col("id").cast("string").alias("customer_id"), "full_name", "username", "password",
        "email", "phone", "full_address", "geolocation",
    ).withColumn("data_hash", customer_hash(null_safe))


def customer_dimension(staged_users: DataFrame, existing: DataFrame | None, null_safe: bool = False,
                       issued: DataFrame | None = None):
    """Type 2 customer dimension. Returns (result of :func:`type2`, failed
    runs). A run in which one id has two different staged rows fails."""
    rows = staged_users.withColumnRenamed(TS, RUN)
    failed = conflicting_runs(rows, "id")
    obs = customer_rows(staged_users, null_safe).withColumnRenamed(TS, RUN).join(failed, RUN, "left_anti")
    result = type2(obs, existing, "customer_id", "customer_sk", "data_hash", CUSTOMER_TRACKED, issued=issued)
    return result, failed


# ------------------------------------------------------------------- runs

@dataclass(frozen=True)
class CartSales:
    """Cart headers with the customers they belong to, after some runs. Headers depend on
    no other table, so reports on them need no more than this."""

    dim_customer: DataFrame
    fact_cart: DataFrame
    new_headers: DataFrame
    customer_changes: DataFrame   # as type2 gives them
    failed_runs: DataFrame


def load_sales(staged: Staged, previous: Warehouse | None = None, null_safe: bool = False,
               issued: Warehouse | None = None) -> CartSales:
    """The customer and header loads of :func:`apply_runs`."""
    prev = previous
    customers, failed = customer_dimension(staged.users, prev and prev.dim_customer, null_safe, issued and issued.dim_customer)
    dim_customer = pin(customers.dimension)
    totals = cart_totals(staged.carts.withColumnRenamed(TS, RUN), staged.products.withColumnRenamed(TS, RUN))
    new_headers = pin(load_headers(first_header(totals), prev and prev.fact_cart, dim_customer, issued and issued.fact_cart)
                      .select(*schemas.columns(schemas.FACT_CART)))
    fact_cart = new_headers if prev is None else prev.fact_cart.unionByName(new_headers)
    return CartSales(dim_customer, fact_cart, new_headers, customers.changes, failed)


def apply_runs(staged: Staged, previous: Warehouse | None = None, new_carts_only: bool = False,
               null_safe: bool = False, issued: Warehouse | None = None, sales: CartSales | None = None) -> Applied:
    """Apply the staged snapshots to ``previous`` in snapshot order: category,
    customer and product dimensions, then headers and items. Each dimension
    and fact is pinned once, since later steps and reports read it again. Members,
    versions and headers that ``issued`` has keep their keys. ``sales`` are the customers and
    headers of the same runs, if they are loaded already."""
    prev = previous
    dim_category = pin(category_dimension(staged.products, prev and prev.dim_category, issued and issued.dim_category))
    sales = sales or load_sales(staged, prev, null_safe, issued)
    products, product_changes, failed_p = product_dimension(
        staged.products, dim_category, prev and prev.dim_product, issued and issued.dim_product)
    dim_product = pin(products.dimension.select(*schemas.columns(schemas.DIM_PRODUCT)))
    history = pin(products.history)

    lines = staged.carts.withColumnRenamed(TS, RUN)
    new_items = load_items(lines, sales.fact_cart, history, prev and prev.fact_cart_item, new_carts_only).select(
        *schemas.columns(schemas.FACT_CART_ITEM))
    fact_items = new_items if prev is None else prev.fact_cart_item.unionByName(new_items)

    failed = (sales.failed_runs.select(F.col(RUN).alias(TS), F.lit("dim_customer").alias("table"))
              .unionByName(failed_p.select(F.col(RUN).alias(TS), F.lit("dim_product").alias("table"))))
    return Applied(
        warehouse=Warehouse(dim_category, sales.dim_customer, dim_product, sales.fact_cart, fact_items),
        new_headers=sales.new_headers,
        new_items=new_items,
        product_changes=product_changes.select(F.col(RUN).alias(TS), F.col("product_id").alias("id"), "status"),
        customer_changes=sales.customer_changes.select(
            F.col(RUN).alias(TS), "customer_id", "status", F.col("null_fingerprint").alias("null_hash")),
        product_history=history,
        failed_runs=failed,
    )


def validate(wh: Warehouse) -> DataFrame:
    """All key and reference violations of a warehouse (empty when clean)."""
    return unique_violations(wh).unionByName(
        reference_violations(wh).select(
            F.lit("reference").alias("table_name"), F.col("reference").alias("key_columns"),
            F.col("child_value").cast("string").alias("key_value"), F.col("child_rows").alias("count")))


def unique_violations(wh: Warehouse) -> DataFrame:
    """Primary-key and unique-key violations of the warehouse tables."""
    parts = [
        checks.duplicate_keys(wh.dim_category, "dim_category", ["category_sk"], primary=True),
        checks.duplicate_keys(wh.dim_category, "dim_category", ["category_name"]),
        checks.duplicate_keys(wh.dim_product, "dim_product", ["product_sk"], primary=True),
        checks.duplicate_keys(wh.dim_product, "dim_product", ["product_id"]),
        checks.duplicate_keys(wh.dim_customer, "dim_customer", ["customer_sk"], primary=True),
        checks.duplicate_keys(wh.dim_customer, "dim_customer", ["customer_id", "start_date"]),
        checks.duplicate_keys(wh.fact_cart, "fact_cart", ["cart_sk"], primary=True),
        checks.duplicate_keys(wh.fact_cart, "fact_cart", ["cart_id"]),
        checks.duplicate_keys(wh.fact_cart_item, "fact_cart_item", ["cart_item_sk"], primary=True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_violations(wh: Warehouse) -> DataFrame:
    """Non-null references of the warehouse tables with no parent row."""
    return (checks.orphans(wh.dim_product, "category_sk", wh.dim_category, "category_sk",
                           "dim_product.category_sk")
            .unionByName(checks.orphans(wh.fact_cart, "customer_sk", wh.dim_customer, "customer_sk",
                                        "fact_cart.customer_sk"))
            .unionByName(checks.orphans(wh.fact_cart_item, "cart_sk", wh.fact_cart, "cart_sk",
                                        "fact_cart_item.cart_sk"))
            .unionByName(checks.orphans(wh.fact_cart_item, "product_sk", wh.dim_product, "product_sk",
                                        "fact_cart_item.product_sk")))


def row_counts(wh: Warehouse) -> DataFrame:
    """One row per warehouse table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in wh.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------ whole-feed builds (memoized)

_BUILDS: dict = {}
_LOCK = threading.Lock()


def _stamp(spark: SparkSession, feed_dir: str) -> tuple:
    """The folder with a fingerprint of its feed files' names, sizes and times, so that
    new files are seen. Looks at the files without opening any."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([feed_path(feed_dir, n) for n in FEED_NAMES]))
    return feed_dir, *files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()


def build(spark: SparkSession, feed_dir: str, new_carts_only: bool = False) -> Applied:
    """The warehouse after applying every snapshot of the feeds in
    ``feed_dir``, from an empty start. Pinned tables are reused by later
    calls in the same application while the feed files stay the same."""
    stamp = _stamp(spark, feed_dir)
    key = (spark.sparkContext.applicationId, stamp, new_carts_only)
    with _LOCK:
        if key in _BUILDS:
            return _BUILDS[key]
        other = _BUILDS.get((key[0], stamp, not new_carts_only))
    if other is not None:
        # Dimensions and headers do not depend on the item mode.
        staged = _pinned_staging(spark, feed_dir)
        wh = other.warehouse
        items = load_items(staged.carts.withColumnRenamed(TS, RUN), wh.fact_cart, other.product_history, None,
                           new_carts_only).select(*schemas.columns(schemas.FACT_CART_ITEM))
        applied = replace(other, warehouse=replace(wh, fact_cart_item=items), new_items=items)
    else:
        applied = apply_runs(_pinned_staging(spark, feed_dir), None, new_carts_only, sales=build_sales(spark, feed_dir))
    with _LOCK:
        _BUILDS[key] = applied
    return applied


def build_sales(spark: SparkSession, feed_dir: str) -> CartSales:
    """Headers and customers of :func:`build`, without products and items, reused like it."""
    key = ("sales", spark.sparkContext.applicationId, _stamp(spark, feed_dir))
    with _LOCK:
        if key in _BUILDS:
            return _BUILDS[key]
    sales = load_sales(_pinned_staging(spark, feed_dir))
    with _LOCK:
        _BUILDS[key] = sales
    return sales


def _pinned_staging(spark: SparkSession, feed_dir: str, tables: tuple[str, ...] = ("carts", "products", "users")) -> Staged:
    """Staging of a whole feed folder with ``tables`` pinned, so that JSON is parsed and
    repeated records are dropped once for all loads."""
    stamp = _stamp(spark, feed_dir)
    staged = Staged.from_feeds(Feeds.read(spark, feed_dir))
    for name in tables:
        key = ("staging", spark.sparkContext.applicationId, stamp, name)
        with _LOCK:
            rows = _BUILDS.get(key)
        rows = rows or pin(getattr(staged, name))
        with _LOCK:
            _BUILDS[key] = rows
        staged = replace(staged, **{name: rows})
    return staged


# ---------------------------------------------- surrogate keys on first sight

def issue_keys(source: DataFrame, key: str, existing: DataFrame | None, sk: str = "sk",
               first_seen: str = "first_seen") -> DataFrame:
    """Stable integer keys for natural keys on first sight: keys new in a run
    get ``max(issued) + 1, + 2, ...`` in ascending text order of the key.
    ``source`` has columns ``run`` and ``key``; ``existing`` has ``key``,
    ``sk``, ``first_seen``."""
    firsts = (source.where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.min(RUN).alias(first_seen)))
    if existing is not None:
        firsts = firsts.join(existing.select(key), key, "left_anti")
    fresh = assign_keys(firsts, sk, [first_seen, key], offset=max_key(existing, sk))
    fresh = fresh.select(key, sk, first_seen)
    return fresh if existing is None else existing.select(key, sk, first_seen).unionByName(fresh)
