"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import pin


def linked_groups(holders: DataFrame, node: str, value: str) -> DataFrame:
    """``node`` and ``group`` (the smallest node of its group) for every node that shares a
    ``value`` with another one, or is linked to one by a chain of shared values.

    In each round every value learns the smallest group of its holders, and every holder
    the smallest group of its values; then groups take over what their own smallest node
    has learned, which halves long chains. All of it is aggregation by key: a value with
    many holders is combined before it moves, and no pairs are formed. Null values link
    nothing."""
    held = pin(holders.where(F.col(value).isNotNull()).select(F.col(node).alias("node"), F.col(value).alias("value")).distinct())
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    held = pin(held.join(shared, "value"))
    groups = pin(held.select("node", F.col("node").alias("group")).distinct())
    while True:
        least = held.join(groups, "node").groupBy("value").agg(F.min("group").alias("group"))
        learned = held.join(least, "value").groupBy("node").agg(F.min("group").alias("near"))
        # What a node learned holds for its whole group so far.
        told = (groups.join(learned, "node").groupBy("group").agg(F.min("near").alias("near"))
                      .select(F.col("group").alias("of"), "near"))
        further = told.select(F.col("of").alias("near"), F.col("near").alias("far"))
        told = told.join(further, "near", "left").select("of", F.least("near", "far").alias("next"))
        after = pin(groups.join(told, groups["group"] == told["of"]).select("node", F.col("next").alias("group"),
                                                                           (F.col("next") < F.col("group")).alias("moved")))
        groups = after.select("node", "group")
        if after.where("moved").isEmpty():
            return groups.select(F.col("node").alias(node), "group")
