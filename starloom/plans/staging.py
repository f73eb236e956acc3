"""Staging: the four raw feeds as flat, typed staging rows per snapshot.

Each staging table is a narrow plan over its feed (deduplication is the only
shuffle). Cart lines are parsed from their JSON text into VARIANT once, and
every cart record or line that cannot be staged goes to a quarantine with its
reason, so a bad cart never disappears silently.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import parse_feed_time
from starloom.operators.shape import flatten
from starloom.sources import json as js
from starloom.sources.feeds import Feeds

TS = "snapshot_ts"


# ------------------------------------------------------------------ products

def stage_product_rows(product_feed: DataFrame) -> DataFrame:
    """Distinct product records with an id, flattened: ``rating`` becomes
    ``rating_rate`` and ``rating_count``. Text is kept exactly as sent."""
    distinct = product_feed.where(F.col("id").isNotNull()).distinct()
    return distinct.select(
        TS, "id", "title", "price", "description", "category", "image",
        F.col("rating.rate").alias("rating_rate"),
        F.col("rating.count").alias("rating_count"),
    )


# --------------------------------------------------------------------- users

USER_RENAMES = {"name_firstname": "name_first", "name_lastname": "name_last"}


def stage_user_rows(user_feed: DataFrame) -> DataFrame:
    """Distinct user records with an id, with name and address flattened."""
    distinct = user_feed.where(F.col("id").isNotNull()).distinct()
    flat = flatten(distinct)
    cols = [F.col(c).alias(USER_RENAMES.get(c, c)) for c in flat.columns if c != TS]
    return flat.select(F.col(TS), *cols)


# --------------------------------------------------------------------- carts

def parse_cart_rows(cart_feed: DataFrame) -> DataFrame:
    """Distinct cart records with their ``products`` text parsed: adds
    ``_body`` (VARIANT) and ``_kind`` (its JSON kind, null if unreadable)."""
    distinct = cart_feed.distinct()
    return distinct.withColumn("_body", js.parse("products")).withColumn("_kind", js.kind("_body"))


def _cart_elements(parsed: DataFrame, *carry: str) -> DataFrame:
    """One row per element of each staged cart's line array, with its kind. A cart
    without elements, or whose text is no array, has one row without a kind: so each
    text is parsed once, and not for a filter too. Columns in ``carry`` go along."""
    return (parsed.where(F.col("id").isNotNull())
                  .select(TS, "id", *carry, F.explode_outer(js.elements("_body")).alias("_e"))
                  .withColumn("_ekind", js.kind("_e")))


def stage_cart_lines(cart_feed: DataFrame) -> DataFrame:
    """One row per JSON object line of each distinct cart record with an id.
    An empty array stages nothing; repeated equal lines stay repeated."""
    # The cart's time is read once for each cart, not for each line.
    carts = parse_cart_rows(cart_feed).withColumn("date", parse_feed_time("date"))
    lines = carts.where(F.col("id").isNotNull()).select(
        TS, F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), "date",
        F.explode_outer(js.records("_body", "productId bigint, quantity bigint")).alias("_line"))
    return lines.where(F.col("_line").isNotNull()).select(
        TS, "cart_id", "user_id", "date",
        F.col("_line.productId").alias("product_id"), F.col("_line.quantity").alias("quantity"))


def reject_cart_rows(cart_feed: DataFrame) -> DataFrame:
    """The cart quarantine: ``null_id`` for a record without id,
    ``not_array`` for a record whose ``products`` is null, unreadable or not a
    JSON array, and ``bad_line`` per array element that is not an object."""
    # Good carts are left out before repeated records are dropped, which moves all rows it gets.
    fine = ~F.exists(js.elements(js.parse("products")), lambda e: js.kind(e) != "OBJECT")
    parsed = parse_cart_rows(cart_feed.where(F.col("id").isNull() | ~F.coalesce(fine, F.lit(False))))
    records = parsed.where(F.col("id").isNull() | (F.coalesce("_kind", F.lit("")) != "ARRAY"))
    record_rejects = records.select(
        TS, F.col("id").alias("cart_id"),
        F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("not_array")).alias("reason"),
        "products",
    )
    line_rejects = _cart_elements(parsed, "products").where(F.col("_ekind") != "OBJECT").select(
        TS, F.col("id").alias("cart_id"), F.lit("bad_line").alias("reason"), "products")
    return record_rejects.unionByName(line_rejects)


def accepted_cart_rows(cart_feed: DataFrame) -> DataFrame:
    """Distinct cart records with an id whose ``products`` is a JSON array
    (possibly empty), with the cart time read as in staging (``cart_time``)."""
    parsed = parse_cart_rows(cart_feed)
    ok = parsed.where(F.col("id").isNotNull() & (F.col("_kind") == "ARRAY"))
    return ok.withColumn("cart_time", parse_feed_time("date"))


# ---------------------------------------------------------------- categories

def _parsed_category_bodies(category_feed: DataFrame) -> DataFrame:
    return category_feed.select(TS, "body", js.parse("body").alias("_v")).withColumn("_kind", js.kind("_v"))


def stage_category_rows(category_feed: DataFrame) -> DataFrame:
    """One row per element of each readable category list, keeping repeats,
    case, spaces and decoded Unicode; a JSON null element gives null."""
    parsed = _parsed_category_bodies(category_feed).where(F.col("_kind") == "ARRAY")
    exploded = parsed.select(TS, F.explode(js.elements("_v")).alias("_e"))
    return exploded.select(TS, F.try_variant_get("_e", "$", "string").alias("category_name"))


def failed_category_polls(category_feed: DataFrame) -> DataFrame:
    """Snapshots whose category body could not be read, with the reason."""
    parsed = _parsed_category_bodies(category_feed)
    bad = parsed.where(F.col("_kind").isNull() | (F.col("_kind") != "ARRAY"))
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
               .when(F.col("_kind").isNull(), F.lit("invalid_json"))
               .otherwise(F.lit("not_array")))
    return bad.select(TS, reason.alias("reason"), "body")


# ------------------------------------------------------------------- bundle

@dataclass(frozen=True)
class Staged:
    """Staging tables of one or more snapshots."""

    products: DataFrame
    users: DataFrame
    carts: DataFrame
    cart_rejects: DataFrame
    categories: DataFrame
    category_failures: DataFrame

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> "Staged":
        return cls(
            products=stage_product_rows(feeds.products),
            users=stage_user_rows(feeds.users),
            carts=stage_cart_lines(feeds.carts),
            cart_rejects=reject_cart_rows(feeds.carts),
            categories=stage_category_rows(feeds.categories),
            category_failures=failed_category_polls(feeds.categories),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "stg_products": self.products,
            "stg_users": self.users,
            "stg_carts": self.carts,
            "stg_cart_rejects": self.cart_rejects,
            "stg_categories": self.categories,
            "stg_category_failures": self.category_failures,
        }


def staged_counts(feeds: Feeds, staged: Staged) -> DataFrame:
    """Run log of staging: per snapshot and feed, raw rows, staged rows and
    rejected rows. Each term is an aggregate that combines map-side."""
    def per_snapshot(df: DataFrame, feed: str, column: str, where=None) -> DataFrame:
        if where is not None:
            df = df.where(where)
        return df.groupBy(TS).agg(F.count(F.lit(1)).alias("n")).select(
            TS, F.lit(feed).alias("feed"), F.lit(column).alias("measure"), "n")

    parts = [
        per_snapshot(feeds.products, "product", "raw_rows"),
        per_snapshot(staged.products, "product", "staged_rows"),
        per_snapshot(feeds.products.where(F.col("id").isNull()).distinct(), "product", "rejected_rows"),
        per_snapshot(feeds.users, "user", "raw_rows"),
        per_snapshot(staged.users, "user", "staged_rows"),
        per_snapshot(feeds.users.where(F.col("id").isNull()).distinct(), "user", "rejected_rows"),
        per_snapshot(feeds.carts, "cart", "raw_rows"),
        per_snapshot(staged.carts, "cart", "staged_rows"),
        per_snapshot(staged.cart_rejects, "cart", "rejected_rows"),
        per_snapshot(feeds.categories, "category", "raw_rows"),
        per_snapshot(staged.categories, "category", "staged_rows"),
        per_snapshot(staged.category_failures, "category", "rejected_rows"),
    ]
    tall = parts[0]
    for p in parts[1:]:
        tall = tall.unionByName(p)

    def measure(name):
        return F.coalesce(F.sum(F.when(F.col("measure") == name, F.col("n"))), F.lit(0)).cast("bigint")

    wide = tall.groupBy(TS, "feed").agg(
        measure("raw_rows").alias("raw_rows"),
        measure("staged_rows").alias("staged_rows"),
        measure("rejected_rows").alias("rejected_rows"),
    )
    return wide.where(F.col("raw_rows") > 0)


# ----------------------------------------------------------- quality reports

_FEED_LABELS = {"products": "product", "users": "user", "carts": "cart"}


def quality_report(feeds: Feeds, staged: Staged) -> DataFrame:
    """Per snapshot and feed: rows, null keys, repeated rows, ids with
    conflicting rows, bad values and (for carts) lines naming unknown
    products."""
    def profile(df: DataFrame, feed: str, bad: Column, per_copy: bool, unknown: DataFrame | None) -> DataFrame:
        # Equal rows meet once, with their number; everything else is counted from there.
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        found = F.sum(F.when(bad, F.col("_copies") if per_copy else F.lit(1)).otherwise(0))
        ids = rows.groupBy(TS, "id").agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"), found.alias("_bad"))
        out = ids.groupBy(TS).agg(
            F.sum("_rows").alias("rows"),
            F.sum(F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)).alias("null_keys"),
            F.sum(F.col("_rows") - F.col("_variants")).alias("repeated_rows"),
            F.count(F.when(F.col("id").isNotNull() & (F.col("_variants") > 1), 1)).alias("conflicting_keys"),
            F.sum("_bad").alias("bad_values"))
        if unknown is not None:
            out = out.join(unknown.groupBy(TS).agg(F.sum("_lines").alias("unknown_refs")), TS, "left")
        else:
            out = out.withColumn("unknown_refs", F.lit(0))
        return out.select(
            TS, F.lit(feed).alias("feed"), "rows", "null_keys", "repeated_rows", "conflicting_keys", "bad_values",
            F.coalesce("unknown_refs", F.lit(0)).cast("bigint").alias("unknown_refs"))

    bad_product = F.col("price").isNull() | F.col("category").isNull()
    bad_user = (F.col("email").isNull() | F.col("username").isNull()
                | F.col("password").isNull() | F.col("phone").isNull())
    bad_cart = F.col("id").isNotNull() & (
        (F.coalesce(js.kind(js.parse("products")), F.lit("")) != "ARRAY")
        | (F.col("date").isNotNull() & parse_feed_time("date").isNull()))
    # Lines are counted by product first, so that only counts are looked up.
    lines = staged.carts.groupBy(TS, "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    unknown = orphan_lines(replace(staged, carts=lines))
    return (profile(feeds.products, "product", bad_product, True, None)
            .unionByName(profile(feeds.users, "user", bad_user, True, None))
            .unionByName(profile(feeds.carts, "cart", bad_cart, False, unknown)))


def orphan_lines(staged: Staged) -> DataFrame:
    """Staged cart lines whose product id, written as decimal text, matches
    no product staged in the same snapshot (a null product id never
    matches)."""
    known = staged.products.select(TS, F.col("id").alias("_pid")).distinct()
    lines = staged.carts.withColumn("_pid", F.col("product_id").cast("string"))
    return lines.join(known, [TS, "_pid"], "left_anti").drop("_pid")


def duplicate_rows(feeds: Feeds) -> DataFrame:
    """Rows sent two or more times within one snapshot, per feed, all columns
    compared with nulls equal."""
    def dupes(df: DataFrame, feed: str) -> DataFrame:
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        return counted.select(F.lit(feed).alias("feed"), TS,
                              F.col("id").cast("string").alias("record_id"),
                              F.col("copies").cast("bigint"))

    return (dupes(feeds.products, "product").unionByName(dupes(feeds.users, "user"))
            .unionByName(dupes(feeds.carts, "cart")))


# ------------------------------------------------ queries over a feed folder

def stage_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flat product rows per snapshot (see :func:`stage_product_rows`)."""
    return stage_product_rows(Feeds.read(spark, feed_dir).products)


def stage_users(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flat user rows per snapshot (see :func:`stage_user_rows`)."""
    return stage_user_rows(Feeds.read(spark, feed_dir).users)


def stage_carts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per cart line per snapshot (see :func:`stage_cart_lines`)."""
    return stage_cart_lines(Feeds.read(spark, feed_dir).carts)


def reject_malformed_carts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The cart quarantine with reasons (see :func:`reject_cart_rows`)."""
    return reject_cart_rows(Feeds.read(spark, feed_dir).carts)


def stage_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per listed category name per snapshot."""
    return stage_category_rows(Feeds.read(spark, feed_dir).categories)


def flatten_user_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every user feed row with its structs flattened to underscore paths."""
    return flatten(Feeds.read(spark, feed_dir).users)


def staged_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged and rejected row counts per snapshot and feed."""
    feeds = Feeds.read(spark, feed_dir)
    return staged_counts(feeds, Staged.from_feeds(feeds))


def snapshot_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Data-quality profile per snapshot and feed."""
    feeds = Feeds.read(spark, feed_dir)
    return quality_report(feeds, Staged.from_feeds(feeds))


def duplicate_feed_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows the service sent more than once within one snapshot."""
    return duplicate_rows(Feeds.read(spark, feed_dir))


def orphan_cart_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per snapshot and product id, staged lines naming no staged product:
    lines, units and distinct carts."""
    feeds = Feeds.read(spark, feed_dir)
    return orphan_line_summary(Staged.from_feeds(feeds))


def orphan_line_summary(staged: Staged) -> DataFrame:
    orphans = orphan_lines(staged)
    return orphans.groupBy(TS, "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("cart_id").alias("carts"),
    )
