"""Ordered operations that stay parallel when one group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(df: DataFrame, group: str, order: list[str], bucket, carry: list[str],
                      prefix: str = "previous_") -> DataFrame:
    """Add, for each row, the ``carry`` columns of the row just before it in
    its ``group`` when rows are ordered by ``order`` (a total order).

    A plain ``lag`` over ``partitionBy(group)`` sorts a whole group in one
    task, which a dominant group (one account holding a large share of all
    rows) turns into a straggler. Here rows are split by ``group`` and a
    ``bucket`` expression that is monotone in the order (for example the hour
    of a timestamp): ``lag`` runs inside each bucket, and the first row of a
    bucket takes the last row of the nearest earlier bucket from a per-bucket
    summary, whose window holds one row per bucket of the group."""
    b = "_bucket"
    data = df.withColumn(b, bucket)
    packed = F.struct(*[F.col(c) for c in order + carry])
    inner = Window.partitionBy(group, b).orderBy(*order)
    data = data.withColumn("_prev", F.lag(packed).over(inner))
    lasts = data.groupBy(group, b).agg(F.max(packed).alias("_last"))
    earlier = Window.partitionBy(group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    joined = data.join(lasts, [group, b], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in order + carry])


def top_k_with_ties(df: DataFrame, value: str, k: int, rank: str = "rank") -> DataFrame:
    """Rows whose ``rank`` (1 + number of rows with a larger ``value``) is at
    most ``k``; ties at the boundary are all kept. The cut-off value comes
    from a per-partition top-k merged on the driver (k rows), and only the
    rows at or above it are ranked, so no global sort of the input runs. Null
    values rank last."""
    cut = df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k).agg(
        F.min(value).alias("_cut"), F.count(F.lit(1)).alias("_n")).first()
    if cut["_n"] < k:
        chosen = df  # fewer than k valued rows: everything qualifies
    else:
        chosen = df.where(F.col(value) >= F.lit(cut["_cut"]))
    # ``chosen`` holds k rows plus ties (plus nulls when fewer than k rows).
    ranked = chosen.withColumn(rank, F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())))
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))
