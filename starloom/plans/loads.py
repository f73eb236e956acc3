"""Warehouse loads as queries over a feed folder: each applies every snapshot
of the feeds in time order (run time = snapshot_ts) and returns the table or
the per-run detail it names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import normalize_key
from starloom.functions.time import calendar_parts, date_key, instant
from starloom.operators.dimensions import RUN
from starloom.operators.facts import cart_totals as totals_of
from starloom.operators.facts import first_header
from starloom.plans import warehouse as wh
from starloom.plans.staging import Staged, stage_product_rows, stage_user_rows
from starloom.session import pin
from starloom.sources.feeds import Feeds, read_feed

TS = "snapshot_ts"


def _staged(spark: SparkSession, feed_dir: str) -> Staged:
    """Staging of the whole feed folder, carts and products pinned once per application."""
    return wh._pinned_staging(spark, feed_dir, ("carts", "products"))


def _products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stage_product_rows(read_feed(spark, feed_dir, "product_feed"))


def _product_load(spark: SparkSession, feed_dir: str):
    """The category dimension, the product load and its changes."""
    staged = _products(spark, feed_dir)
    categories = pin(wh.category_dimension(staged, None))
    result, changes, _ = wh.product_dimension(staged, categories, None)
    return categories, result, changes.select(F.col(RUN).alias(TS), F.col("product_id").alias("id"), "status")


def _customer_load(spark: SparkSession, feed_dir: str, null_safe: bool = False):
    users = stage_user_rows(read_feed(spark, feed_dir, "user_feed"))
    return wh.customer_dimension(users, None, null_safe)[0]


def insert_only_dim_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The category dimension after all runs."""
    return wh.category_dimension(_products(spark, feed_dir), None)


def scd1_dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The type 1 product dimension after all runs."""
    return _product_load(spark, feed_dir)[1].dimension.select(*schemas.columns(schemas.DIM_PRODUCT))


def scd2_dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The type 2 customer dimension after all runs."""
    return _customer_load(spark, feed_dir).dimension


def scd2_dim_customer_null_safe(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The type 2 customer dimension with the null-safe fingerprint, so a
    value turning null or from null also opens a version."""
    return _customer_load(spark, feed_dir, null_safe=True).dimension


def assign_surrogate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product ids with stable integer keys issued on first sight."""
    feed = Feeds.read(spark, feed_dir).products
    source = feed.select(F.col(TS).alias(RUN), F.col("id").alias("product_id"))
    return wh.issue_keys(source, "product_id", None, sk="product_sk")


def product_fingerprints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The tracked-attribute fingerprint of every staged product row."""
    rows = wh.product_fingerprint_rows(stage_product_rows(Feeds.read(spark, feed_dir).products))
    return rows.select(TS, "id", "price_text", "data_hash")


def customer_fingerprints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Derived customer attributes and fingerprint of every staged user row."""
    rows = wh.customer_rows(stage_user_rows(Feeds.read(spark, feed_dir).users))
    return rows.select(TS, "customer_id", "full_name", "full_address", "geolocation", "data_hash")


def _totals(staged: Staged) -> DataFrame:
    return totals_of(staged.carts.withColumnRenamed(TS, RUN), staged.products.withColumnRenamed(TS, RUN))


def cart_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units and value per snapshot and cart group, priced from the same
    snapshot's staged products."""
    t = _totals(_staged(spark, feed_dir))
    return t.select(F.col(RUN).alias(TS), "cart_id", "user_id", "date", "cart_date", "total_items", "total_value")


def first_header_per_cart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One header group per snapshot and cart id."""
    f = first_header(_totals(_staged(spark, feed_dir)))
    return f.select(F.col(RUN).alias(TS), "cart_id", "user_id", "cart_date", "total_items", "total_value")


def load_fact_cart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All header facts after all runs."""
    fact = wh.build_sales(spark, feed_dir).fact_cart
    return fact.select("cart_sk", "cart_id", "customer_sk", "cart_date", "total_items", "total_value")


def load_fact_cart_item(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All item facts after all runs, every staged line appended each run."""
    return wh.build(spark, feed_dir).warehouse.fact_cart_item


def load_fact_cart_item_new_only(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All item facts after all runs with the new-carts-only item load."""
    return wh.build(spark, feed_dir, new_carts_only=True).warehouse.fact_cart_item


def classify_customer_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each staged customer per run: new, changed or unchanged."""
    return _customer_load(spark, feed_dir).changes.select(
        F.col(RUN).alias(TS), "customer_id", "status", F.col("null_fingerprint").alias("null_hash"))


def classify_product_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each staged product per run: inserted, overwritten, unchanged or skipped."""
    return _product_load(spark, feed_dir)[2]


def new_categories_per_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per run and distinct category spelling: its match key, the member it
    maps to, and whether the run created that member."""
    staged = _products(spark, feed_dir)
    dim = wh.category_dimension(staged, None)
    members = dim.select(normalize_key("category_name").alias("norm_name"),
                         F.col("category_name").alias("member_name"), "created_at")
    spellings = (staged.where(F.col("category").isNotNull())
                 .select(TS, "category").distinct()
                 .withColumn("norm_name", normalize_key("category")))
    joined = spellings.join(members, "norm_name", "left")
    return joined.select(TS, "category", "norm_name", "member_name",
                         (F.col("created_at") == F.col(TS)).alias("is_new"))


def unmatched_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged products the product load skipped for a null or unknown category."""
    changes = _product_load(spark, feed_dir)[2].where(F.col("status") == "skipped")
    cats = _products(spark, feed_dir).select(TS, "id", "category").distinct()
    return changes.join(cats, [TS, "id"]).select(TS, "id", "category").distinct()


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Key violations of the refreshed warehouse (none when correct)."""
    return wh.unique_violations(wh.build(spark, feed_dir).warehouse)


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reference violations of the refreshed warehouse (none when correct)."""
    return wh.reference_violations(wh.build(spark, feed_dir).warehouse)


def current_customer_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The current version of every customer."""
    dim = _customer_load(spark, feed_dir).dimension
    return dim.where("is_current").select("customer_id", "customer_sk", "full_name", "email", "phone",
                                          "full_address", "start_date", "data_hash")


def customer_version_as_of(spark: SparkSession, feed_dir: str, at=None) -> DataFrame:
    """Each customer's version valid at instant ``at`` (default: the latest
    snapshot of the user feed)."""
    dim = _customer_load(spark, feed_dir).dimension
    if at is None:
        at = read_feed(spark, feed_dir, "user_feed").agg(F.max(TS)).first()[0]
    t = instant(at)
    valid = (F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date")))
    return dim.where(valid).select("customer_id", "customer_sk", "email", "phone", "full_address",
                                   "start_date", "end_date")


def customer_version_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Versions per customer with the first and last version start."""
    dim = _customer_load(spark, feed_dir).dimension
    return dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"))


def customers_with_null_fingerprint(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current versions with a null fingerprint and the fields that made it null."""
    dim = _customer_load(spark, feed_dir).dimension
    cur = dim.where(F.col("is_current") & F.col("data_hash").isNull())
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c))
                                 for c in ["username", "password", "email", "phone"]])
    return cur.select("customer_id", "start_date", missing.alias("missing"))


def calendar_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The type 0 date dimension over every day from the first to the last
    cart date of the loaded headers (two scalars reach the driver)."""
    from starloom.operators.dimensions import load_calendar
    heads = wh.build_sales(spark, feed_dir).fact_cart
    lo, hi = heads.agg(F.min("cart_date"), F.max("cart_date")).first()
    if lo is None:
        return spark.createDataFrame([], "date_id date, day smallint, month smallint, year smallint, "
                                         "quarter smallint, is_weekend boolean")
    return load_calendar(None, spark, lo, hi)


def calendar_week_and_key(spark: SparkSession, feed_dir: str, start=None, end=None) -> DataFrame:
    """The date dimension with the ISO week and the integer date key, one row per
    day from ``start`` to ``end`` (default: the first and last loaded cart date)."""
    if start is None or end is None:
        first, last = wh.build_sales(spark, feed_dir).fact_cart.agg(F.min("cart_date"), F.max("cart_date")).first()
        start, end = start or first, end or last
    none = start is None or end is None or start > end
    bounds = F.sequence(F.lit(start or end).cast("date"), F.lit(end or start).cast("date"))
    days = spark.range(0 if none else 1).select(F.explode(bounds).alias("date_id"))
    return days.select("date_id", date_key("date_id").alias("date_sk"),
                       *[c.alias(n) for n, c in calendar_parts("date_id").items()], F.weekofyear("date_id").alias("week"))
