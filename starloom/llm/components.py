"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored


def _star(links: DataFrame) -> DataFrame:
    """Every node of ``links`` with the smallest node next to it, or itself."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link
    to another node. Links to itself, repeated links and nulls count for nothing.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    links never grows, a hub's links are spread over tasks by the skew join, and
    the number of steps follows the logarithm of the longest path."""
    now = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where("u > v").distinct(), "links")
    mark = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if found == mark or not found[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        mark = found
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_star(both), "u").where("v > u")
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = large.join(_star(large), "u")
        now = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                          .unionByName(small.select("u", F.col("m").alias("v")))
                          .where("u > v").distinct(), "links")
