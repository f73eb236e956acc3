"""Customer segments by how recently, how often and for how much customers bought."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.reports import customer_lifetime_value
from starloom.session import pin

MEASURES = ["recency", "frequency", "amount"]


def _distances(centres: list[tuple]) -> Column:
    """The straight-line distance of a customer's point to each centre."""
    return F.array(*[F.sqrt(sum((F.col(m) - F.lit(float(c))) ** 2 for m, c in zip(MEASURES, centre))) for centre in centres])


def _placed(points: DataFrame, centres: list[tuple]) -> DataFrame:
    """``points`` with the number of their nearest centre, from 0, and its distance."""
    near = points.withColumn("d", _distances(centres))
    return near.withColumn("place", F.array_position("d", F.array_min("d")).cast("int") - 1).withColumn("d", F.array_min("d"))


def _settle(points: DataFrame, centres: list[tuple], tolerance: float) -> list[tuple]:
    """Move ``centres`` until each has points and at most ``tolerance`` of all points lie
    nearer to the mean of others than to that of their own. A few numbers for each centre
    reach the driver."""
    while True:
        placed = _placed(points, centres)
        held = {r["place"]: r for r in placed.groupBy("place").agg(
            *[F.avg(m).alias(m) for m in MEASURES], F.max(F.struct("d", *MEASURES)).alias("far")).collect()}
        empty = [i for i in range(len(centres)) if i not in held]
        if empty:
            # It starts again at the point that is farthest from its own centre.
            centres[empty[0]] = tuple(max(r["far"] for r in held.values()))[1:]
            continue
        means = [tuple(held[i][m] for m in MEASURES) for i in range(len(centres))]
        d = _distances(means)
        misplaced = F.avg(F.when(F.get(d, F.col("place")) > F.array_min(d) + 1e-9, 1.0).otherwise(0.0))
        if placed.agg(misplaced).first()[0] <= tolerance:
            return centres
        centres = means


def segment(customers: DataFrame, k: int = 5, tolerance: float = 0.005, seed: int = 7) -> DataFrame:
    """Split ``customers`` (``customer_id``, ``carts``, ``value``, ``last_cart``) into
    ``k`` segments by k-means; adds ``recency_days`` and ``segment``, 1 for the highest
    average value.

    Recency, the logarithm of carts and that of 1 + value are scaled to mean 0 and
    deviation 1; a null or negative value counts as 0. Customers without ``last_cart`` are
    left out. With fewer than ``k`` different points, each point is a segment."""
    dated = customers.where("last_cart is not null")
    latest = F.broadcast(dated.agg(F.max("last_cart").alias("latest")))
    spent = F.greatest(F.coalesce(F.col("value").cast("double"), F.lit(0.0)), F.lit(0.0))
    raw = pin(dated.join(latest).withColumn("recency_days", F.date_diff("latest", "last_cart")).withColumns({
        "recency": F.col("recency_days").cast("double"), "frequency": F.log(F.col("carts").cast("double")), "amount": F.log1p(spent)}))
    scale = raw.agg(*[f(m).alias(f"{n}_{m}") for m in MEASURES for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    points = raw.withColumns({
        m: (F.col(m) - F.lit(scale[f"mean_{m}"])) / F.lit(scale[f"dev_{m}"]) if scale[f"dev_{m}"] else F.lit(0.0) for m in MEASURES})

    centres = [tuple(r) for r in points.select(*MEASURES).distinct().limit(k + 1).collect()]
    if len(centres) > k:
        vectors = points.select(array_to_vector(F.array(*MEASURES)).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=50).fit(vectors)
        centres = [tuple(c) for c in model.clusterCenters()]
        centres = _settle(points, centres + centres[:1] * (k - len(centres)), tolerance)
    if not centres:
        return points.select("customer_id", "recency_days", "carts", "value", F.lit(1).alias("segment"))
    placed = _placed(points, centres)
    means = placed.groupBy("place").agg(F.avg("value").alias("value")).collect()
    order = sorted(means, key=lambda r: (r["value"] is None, -(r["value"] or 0), r["place"]))
    number = F.create_map(*[F.lit(x) for i, r in enumerate(order, 1) for x in (r["place"], i)])
    return placed.select("customer_id", "recency_days", "carts", "value", number[F.col("place")].alias("segment"))


def customer_segments(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """``k`` segments of the customers with dated carts."""
    return segment(customer_lifetime_value(spark, feed_dir), k)
