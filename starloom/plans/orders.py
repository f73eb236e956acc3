"""What carts were worth when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.facts import AMOUNT, PRICE
from starloom.plans.staging import stage_cart_lines
from starloom.session import pin
from starloom.sources.feeds import read_feed

TS = "snapshot_ts"


def _prices_at(prices: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``pid``, ``at``) with the price in the latest snapshot up to ``at`` that
    has the product, also if that price is null. Both sides hold a row for each product and
    snapshot at most, so no product is large."""
    both = prices.select("pid", F.col(TS).alias("at"), F.struct("price").alias("known"), F.lit(0).alias("asks")).unionByName(
        wanted.select("pid", "at", F.lit(None).cast(prices.select(F.struct("price")).schema[0].dataType).alias("known"), F.lit(1).alias("asks")))
    until = Window.partitionBy("pid").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("known", F.last("known", ignorenulls=True).over(until)).where("asks = 1").select(
        "pid", "at", F.col("known.price").alias("order_price"))


def value_at_order_time(lines: DataFrame, products: DataFrame) -> DataFrame:
    """For each cart, as it first came: ``lines``, ``priced_lines``, and their value at the
    prices valid at the cart's time and at those of the snapshot that brought it.

    ``lines`` are staged cart lines, ``products`` product records. A line counts as priced
    if it has a quantity and both prices; repeated lines and quantities below 1 count too."""
    # A window, not a join with each cart's first snapshot, which would stage all lines twice.
    first = F.min(TS).over(Window.partitionBy("cart_id"))
    own = (lines.withColumn("first", first).where(F.col(TS) == F.col("first"))
                .select("cart_id", TS, "date", "quantity", F.col("product_id").cast("string").alias("pid")))
    prices = products.where("id is not null").groupBy(TS, F.col("id").alias("pid")).agg(F.min(F.col("price").cast(PRICE)).alias("price"))
    # Prices change with snapshots only: the last one before a cart stands for its time.
    # One value for each snapshot reaches the driver.
    polls = [r[0] for r in prices.select(TS).distinct().orderBy(TS).collect()]
    known = F.array(*[F.lit(str(p)).cast("timestamp_ntz") for p in polls]).cast("array<timestamp_ntz>")
    # Read twice below, while staging it parses all carts.
    own = pin(own.withColumn("at", F.array_max(F.filter(known, lambda p: p <= F.col("date")))).drop("date"))
    then = _prices_at(prices, own.where("pid is not null and at is not null").select("pid", "at").distinct())
    priced = own.join(prices, [TS, "pid"], "left").join(then, ["pid", "at"], "left")
    counts = F.col("quantity").isNotNull() & F.col("price").isNotNull() & F.col("order_price").isNotNull()

    def value(price):
        return F.coalesce(F.sum(F.when(counts, F.col("quantity").cast("decimal(20,0)") * F.col(price))), F.lit(0)).cast(AMOUNT)
    return priced.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(counts, 1)).alias("priced_lines"),
        value("order_price").alias("order_value"), value("price").alias("load_value"))


def cart_value_at_order_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each cart's value at order time against its value when it was loaded."""
    return value_at_order_time(stage_cart_lines(read_feed(spark, feed_dir, "cart_feed")), read_feed(spark, feed_dir, "product_feed"))
