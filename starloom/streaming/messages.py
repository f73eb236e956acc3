"""The warehouse from single feed messages, late ones included.

Messages are landed as a stream and applied in two steps: first those that came before
their snapshot was applied, then the late ones, each in its own snapshot. Under the
output location lie ``messages/`` (by batch and feed; what can't be read as a record is
kept under ``set_aside``), the stream's ``checkpoint/``, the ``warehouse/`` and
``applied/``, which lists the batches that the warehouse has. A job that stopped anywhere
goes on from there and ends with the same warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.plans.refresh import compared, correct, profile
from starloom.plans.store import WarehouseStore, read_stored
from starloom.session import pin, scratch_path
from starloom.sources import json as js
from starloom.sources.feeds import FEED_NAMES, Feeds
from starloom.streaming.late import MESSAGES, applied_times
from starloom.streaming.sources import stored_table

TS = "snapshot_ts"
SET_ASIDE = "set_aside"
LANDED = "feed string, snapshot_ts timestamp_ntz, body string, late boolean, batch bigint, stored_as string"
APPLIED = "batch bigint, late boolean"
# The JSON kinds that a column of a type can hold, besides null.
KINDS = {T.StringType: ["STRING"], T.LongType: ["BIGINT"], T.DoubleType: ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"], T.StructType: ["OBJECT"]}


def _record_type(feed: str) -> T.StructType:
    """A feed's columns as its messages hold them."""
    return T.StructType([f for f in schemas.FEEDS[feed] if f.name != TS])


def _fits(value: Column, of: T.DataType, path: str = "$") -> Column:
    """Whether a JSON value has the type ``of``, inner fields included. Missing keys and
    nulls fit inside an object, further keys don't matter."""
    kind = js.kind(F.try_variant_get(value, path, "variant"))
    if path == "$":
        own = F.coalesce(kind == "OBJECT", F.lit(False))
    else:
        own = kind.isNull() | kind.isin("NULL", *KINDS[type(of)])
    inner = [_fits(value, f.dataType, f"{path}.{f.name}") for f in of] if isinstance(of, T.StructType) else []
    return reduce(lambda a, b: a & b, inner, own)


def land_messages(messages: DataFrame, closings: DataFrame, output: str) -> None:
    """Run the stream ``messages`` over all that is there and store what it brings.
    Messages of snapshots that ``closings`` never let be applied are left out."""
    applied = F.broadcast(applied_times(closings))

    def land(batch: DataFrame, batch_id: int) -> None:
        body = js.parse("body")
        stored_as = F.coalesce(*[F.when((F.col("feed") == name.removesuffix("_feed")) & _fits(F.col("v"), _record_type(name)), name)
                                 for name in FEED_NAMES], F.lit(SET_ASIDE))
        rows = batch.join(applied, TS).withColumn("v", body).select(
            "feed", TS, "body", (F.col("arrived_at") > F.col("applied_at")).alias("late"),
            F.lit(batch_id).cast("bigint").alias("batch"), stored_as.alias("stored_as"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch", "stored_as").parquet(f"{output}/messages"))

    (messages.writeStream.option("checkpointLocation", f"{output}/checkpoint").foreachBatch(land)
             .trigger(availableNow=True).start().awaitTermination())


def apply_messages(spark: SparkSession, output: str, late: bool) -> WarehouseStore:
    """Bring the landed messages that the warehouse doesn't have yet into it, late ones
    only with ``late``. Their snapshots are applied anew with all messages that they have
    so far, so it doesn't matter which batch brought a message, or how often."""
    store = WarehouseStore(spark, f"{output}/warehouse")
    store.declare()
    landed = read_stored(spark, f"{output}/messages", LANDED)
    done = read_stored(spark, f"{output}/applied", APPLIED)
    # Two rows for each batch at most.
    new = pin(landed.where(F.lit(late) | ~F.col("late")).select("batch", "late").distinct().join(done, ["batch", "late"], "left_anti"))
    records = landed.where(F.col("stored_as") != SET_ASIDE)
    changed = records.join(F.broadcast(new), ["batch", "late"], "left_semi").select(TS).distinct()
    usable = (records.join(F.broadcast(done.unionByName(new)), ["batch", "late"], "left_semi")
                     .join(F.broadcast(pin(changed)), TS, "left_semi"))

    def rows(name):
        record = F.try_variant_get(js.parse("body"), "$", _record_type(name).simpleString())
        found = usable.where(F.col("stored_as") == name).select(TS, record.alias("r")).select(TS, "r.*")
        return found.select(*schemas.FEEDS[name].names).distinct()
    correct(store, Feeds(*map(rows, FEED_NAMES)), new_carts_only=True)
    new.write.mode("append").parquet(f"{output}/applied")
    return store


def apply_late_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows and value of each warehouse table as the messages in time leave it, and after
    late messages were applied in their own snapshots."""
    output = scratch_path(spark, "messages")
    stream = spark.readStream.schema(MESSAGES).parquet(stored_table(feed_dir, "feed_messages"))
    land_messages(stream, spark.read.parquet(f"{feed_dir}/snapshot_closings.parquet"), output)
    before = profile(apply_messages(spark, output, late=False).state())
    return compared(before, profile(apply_messages(spark, output, late=True).state()))
