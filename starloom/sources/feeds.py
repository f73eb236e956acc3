"""Reading the four catalogue feeds with their explicit nested schemas.

A feed location is a folder holding ``<feed>.parquet`` (a file or a folder of
files). Snapshot bounds become parquet filters on ``snapshot_ts``, so a run
that applies a few new snapshots only reads the row groups that hold them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.time import instant

FEED_NAMES = ("product_feed", "user_feed", "cart_feed", "category_feed")


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str,
              after: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """One raw feed, typed by its schema, optionally limited to snapshots in
    ``(after, until]``. Sets how the session reads JSON with a repeated key: its last
    value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(feed_dir, name))
    return restrict(df, after, until)


def restrict(df: DataFrame, after=None, until=None) -> DataFrame:
    if after is not None:
        df = df.where(F.col("snapshot_ts") > instant(after))
    if until is not None:
        df = df.where(F.col("snapshot_ts") <= instant(until))
    return df


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds of one or more snapshots."""

    products: DataFrame
    users: DataFrame
    carts: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, feed_dir: str, after=None, until=None) -> "Feeds":
        return cls(*(read_feed(spark, feed_dir, n, after, until) for n in FEED_NAMES))

    def restrict(self, after=None, until=None) -> "Feeds":
        return Feeds(*(restrict(df, after, until) for df in self))

    def __iter__(self):
        return iter((self.products, self.users, self.carts, self.categories))
