"""Stream monitors over the feeds: first copies of carts, units per day,
change events, and per-snapshot totals and orphan alerts.

Each monitor is a checkpointed streaming query with an idempotent sink; its
final result does not depend on how input is split into micro-batches or on
arrival order. State holds one small row for each key and snapshot, on disk where
:func:`starloom.session.configure` was applied. The ``(spark, feed_dir)`` functions run a monitor over all
files present and return its final result; the ``*_stream`` functions build
the streaming query for deployment on a live feed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import customer_attributes, customer_hash
from starloom.operators.facts import cart_totals
from starloom.operators.keys import first_per_key
from starloom.plans.staging import (
    Staged,
    orphan_line_summary,
    stage_cart_lines,
    stage_product_rows,
)
from starloom.session import scratch_path
from starloom.streaming.sources import (
    changelog_sink,
    latest_per_key,
    run_available,
    sf_feed_stream,
)

TS = "snapshot_ts"


# ------------------------------------------------------- first cart copies

def new_carts_stream(carts: DataFrame) -> DataFrame:
    """Per cart id, its row in the earliest snapshot (smallest date text,
    nulls last, then smallest products text). One state row per cart id; a
    late row of an earlier snapshot updates it."""
    keyed = carts.where(F.col("id").isNotNull())
    pick = F.min(F.struct(
        F.col(TS), F.col("date").isNull().alias("_dn"), F.col("date"),
        F.col("products").isNull().alias("_pn"), F.col("products"), F.col("userId")))
    agg = keyed.groupBy(F.col("id").alias("cart_id")).agg(pick.alias("_m"))
    return agg.select("cart_id", F.col(f"_m.{TS}").alias("first_seen"), F.col("_m.userId").alias("user_id"),
                      F.col("_m.date").alias("date"), F.col("_m.products").alias("products"))


def streaming_new_carts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each cart id once, with its first appearance."""
    base = scratch_path(spark, "new-carts")
    stream = new_carts_stream(sf_feed_stream(spark, feed_dir, "cart_feed"))
    run_available(stream, f"{base}/checkpoint", changelog_sink(f"{base}/out"))
    return latest_per_key(spark, f"{base}/out", ["cart_id"],
                          "cart_id bigint, first_seen timestamp_ntz, user_id bigint, date string, "
                          "products string")


# --------------------------------------------------- units per cart date

def cart_copies_stream(carts: DataFrame) -> DataFrame:
    """Per cart id and snapshot, the different rows it was sent with."""
    keyed = carts.where(F.col("id").isNotNull())
    return keyed.groupBy("id", TS).agg(F.collect_set(F.struct("userId", "date", "products")).alias("rows"))


def streaming_daily_units(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units and carts per cart date, each cart counted from its first copy."""
    base = scratch_path(spark, "daily-units")
    run_available(cart_copies_stream(sf_feed_stream(spark, feed_dir, "cart_feed")),
                  f"{base}/checkpoint", changelog_sink(f"{base}/out"))
    copies = latest_per_key(spark, f"{base}/out", ["id", TS],
                            "id bigint, snapshot_ts timestamp_ntz, rows array<struct<userId: bigint, date: string, products: string>>")
    first = first_per_key(copies, ["id"], [TS])
    lines = stage_cart_lines(first.select("id", TS, F.inline("rows")))
    return lines.groupBy(F.to_date("date").alias("cart_date")).agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count_distinct("cart_id").alias("carts"))


# ------------------------------------------------------------ change events

def _events(observed: DataFrame, key: str, value: str) -> DataFrame:
    """Of one observation for each key and snapshot, the first of each key (``_first``)
    and those whose value differs from the one before (``_prev``), nulls equal."""
    w = Window.partitionBy(key).orderBy(TS)
    seq = observed.withColumn("_prev", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    return seq.where(F.col("_first") | ~F.col(value).eqNullSafe(F.col("_prev")))


def price_observations_stream(products: DataFrame) -> DataFrame:
    """Per product and snapshot, its price and whether all its rows have that one."""
    keyed = products.where(F.col("id").isNotNull())
    least, most, priced = F.min("price"), F.max("price"), F.count("price")
    same = (priced == 0) | (priced == F.count(F.lit(1))) & (least == most)
    return keyed.groupBy("id", TS).agg(least.alias("price"), same.alias("same"))


def streaming_price_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Price change events per product, in snapshot order."""
    base = scratch_path(spark, "price-changes")
    run_available(price_observations_stream(sf_feed_stream(spark, feed_dir, "product_feed")),
                  f"{base}/checkpoint", changelog_sink(f"{base}/out"))
    observed = latest_per_key(spark, f"{base}/out", ["id", TS],
                              "id string, snapshot_ts timestamp_ntz, price double, same boolean").where("same")
    pct = F.when(F.col("_prev") != 0, (F.col("price") - F.col("_prev")) / F.col("_prev") * 100)
    return _events(observed, "id", "price").where(~F.col("_first")).select(
        TS, "id", F.col("_prev").alias("old_price"), F.col("price").alias("new_price"), pct.alias("change_pct"))


def customer_observations_stream(users: DataFrame) -> DataFrame:
    """Per customer and snapshot, its fingerprint and whether all its rows agree in
    what makes the customer."""
    flat = users.where(F.col("id").isNotNull()).select(
        TS, F.col("id"), F.col("email"), F.col("username"), F.col("password"), F.col("phone"),
        F.col("name.firstname").alias("name_first"), F.col("name.lastname").alias("name_last"),
        F.col("address.city").alias("address_city"), F.col("address.street").alias("address_street"),
        F.col("address.number").alias("address_number"), F.col("address.zipcode").alias("address_zipcode"),
        F.col("address.geolocation.lat").alias("address_geolocation_lat"),
        F.col("address.geolocation.long").alias("address_geolocation_long"))
    derived = flat.withColumns(customer_attributes()).withColumn("data_hash", customer_hash())
    row = F.md5(F.to_json(F.struct("full_name", "full_address", "geolocation", "data_hash")))
    return derived.groupBy(F.col("id").cast("string").alias("customer_id"), TS).agg(
        F.min("data_hash").alias("data_hash"), (F.min(row) == F.max(row)).alias("same"))


def streaming_customer_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert and update events of customer fingerprints, in snapshot order."""
    base = scratch_path(spark, "customer-changes")
    run_available(customer_observations_stream(sf_feed_stream(spark, feed_dir, "user_feed")),
                  f"{base}/checkpoint", changelog_sink(f"{base}/out"))
    observed = latest_per_key(spark, f"{base}/out", ["customer_id", TS],
                              "customer_id string, snapshot_ts timestamp_ntz, data_hash string, same boolean").where("same")
    event = F.when(F.col("_first"), F.lit("insert")).otherwise(F.lit("update"))
    return _events(observed, "customer_id", "data_hash").select(
        TS, "customer_id", event.alias("event"), F.col("_prev").alias("old_hash"), F.col("data_hash").alias("new_hash"))


# ----------------------------------------------- per-snapshot recomputation

def tagged_feeds_stream(spark: SparkSession, feed_dir: str, names=("cart_feed", "product_feed")) -> DataFrame:
    """Several feeds as one stream of ``(feed, snapshot_ts, payload)`` rows,
    the payload being the row as JSON text."""
    parts = []
    for n in names:
        s = sf_feed_stream(spark, feed_dir, n)
        parts.append(s.select(F.lit(n).alias("feed"), F.col(TS), F.to_json(F.struct(*s.columns)).alias("payload")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LANDED = "feed string, snapshot_ts timestamp_ntz, payload string, snapshot string, _batch bigint"


def snapshot_recompute_sink(spark: SparkSession, land: str, out: str, compute):
    """``foreachBatch`` writer for per-snapshot results that need rows of
    several feeds: each batch is landed under (snapshot, batch id), then
    ``compute(carts, products)`` is rerun over the landed rows of just the
    snapshots the batch touched, replacing their result partitions. Work per
    batch follows the touched snapshots; a snapshot whose rows arrive over
    several batches ends equal to the batch result; a replayed batch rewrites
    the same partitions."""
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("snapshot", F.date_format(TS, "yyyyMMddHHmmss")).persist()
        touched = [r[0] for r in keyed.select("snapshot").distinct().collect()]
        (keyed.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot", "_batch").parquet(land))
        keyed.unpersist()
        if not touched:
            return
        landed = spark.read.schema(LANDED).parquet(land).where(F.col("snapshot").isin(touched))

        def rows(feed):
            return (landed.where(F.col("feed") == feed)
                    .select(F.from_json("payload", schemas.FEEDS[feed]).alias("r")).select("r.*"))

        result = compute(rows("cart_feed"), rows("product_feed"))
        (result.withColumn("snapshot", F.date_format(TS, "yyyyMMddHHmmss")).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(out))
    return write


def snapshot_totals(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Carts, units and value per snapshot over the priced cart groups."""
    lines = stage_cart_lines(carts).withColumnRenamed(TS, "run")
    prods = stage_product_rows(products).withColumnRenamed(TS, "run")
    t = cart_totals(lines, prods)
    return t.groupBy(F.col("run").alias(TS)).agg(
        F.count_distinct("cart_id").alias("carts"), F.sum("total_items").cast("bigint").alias("units"),
        F.sum("total_value").cast("decimal(38,4)").alias("value"))


def snapshot_orphans(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan cart lines per snapshot and product id."""
    staged = Staged(stage_product_rows(products), None, stage_cart_lines(carts), None, None, None)
    return orphan_line_summary(staged)


def _run_snapshot_monitor(spark: SparkSession, feed_dir: str, name: str, compute, ddl: str) -> DataFrame:
    base = scratch_path(spark, name)
    sink = snapshot_recompute_sink(spark, f"{base}/land", f"{base}/out", compute)
    run_available(tagged_feeds_stream(spark, feed_dir), f"{base}/checkpoint", sink, output_mode="append")
    return spark.read.schema(ddl + ", snapshot string").parquet(f"{base}/out").drop("snapshot")


def streaming_cart_totals_by_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per snapshot, carts, units and value that can be priced, from streams."""
    return _run_snapshot_monitor(spark, feed_dir, "cart-totals", snapshot_totals,
                                 "snapshot_ts timestamp_ntz, carts bigint, units bigint, value decimal(38,4)")


def streaming_orphan_alerts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orphan cart line alerts per snapshot and product id, from streams."""
    return _run_snapshot_monitor(spark, feed_dir, "orphan-alerts", snapshot_orphans,
                                 "snapshot_ts timestamp_ntz, product_id bigint, lines bigint, units bigint, "
                                 "carts bigint")
