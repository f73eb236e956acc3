"""Messages that reach the refresh after their snapshot was applied.

Snapshots are applied in order, each as soon as it and all before it are closed. The
feeds' messages are read as a stream and split by that time: late ones are stored by
feed and snapshot, of the others only a digest, which tells whether a late message
repeats one that came in time. The stream's checkpoint lies beside its output, so a
restart goes on where it stopped; a batch that runs again replaces what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.store import KEY_FORMAT, read_stored
from starloom.session import scratch_path
from starloom.streaming.sources import stored_table

TS = "snapshot_ts"
MESSAGES = "arrived_at timestamp_ntz, feed string, snapshot_ts timestamp_ntz, body string"
_LATE = MESSAGES + ", applied_at timestamp_ntz, digest string, of_feed string, snapshot string, batch bigint"
_SEEN = "feed string, snapshot_ts timestamp_ntz, digest string, batch bigint"


def applied_times(closings: DataFrame) -> DataFrame:
    """When each snapshot is applied: the latest closing up to its own. A snapshot that
    was never closed keeps itself and all after it from being applied."""
    # One row for each snapshot, so a single window is small.
    so_far = Window.orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    open_ = F.count(F.when(F.col("closed_at").isNull(), 1)).over(so_far)
    return closings.select(TS, F.when(open_ == 0, F.max("closed_at").over(so_far)).alias("applied_at")).where(
        "applied_at is not null")


def store_late_messages(messages: DataFrame, closings: DataFrame, output: str) -> DataFrame:
    """Run the stream ``messages`` over all that is there, and return every late message
    stored so far, with ``missed``: no equal one of its feed and snapshot came in time."""
    applied = F.broadcast(applied_times(closings))
    digest = F.coalesce(F.sha2("body", 256), F.lit("null"))
    spark = messages.sparkSession

    def write(rows: DataFrame, name: str, *by: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch", *by).parquet(f"{output}/{name}"))

    def split(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(applied, TS).withColumn("digest", digest).withColumn("batch", F.lit(batch_id).cast("bigint"))
        late = F.col("arrived_at") > F.col("applied_at")
        write(known.where(late).withColumn("of_feed", F.col("feed")).withColumn("snapshot", F.date_format(TS, KEY_FORMAT)),
              "late", "of_feed", "snapshot")
        write(known.where(~late).select("feed", TS, "digest", "batch").distinct(), "in_time")

    (messages.writeStream.option("checkpointLocation", f"{output}/checkpoint").foreachBatch(split)
             .trigger(availableNow=True).start().awaitTermination())
    found = read_stored(spark, f"{output}/late", _LATE)
    seen = (read_stored(spark, f"{output}/in_time", _SEEN).select(
        F.col("feed").alias("_feed"), F.col(TS).alias("_snapshot"), F.col("digest").alias("_digest")).distinct())
    same = F.col("feed").eqNullSafe(F.col("_feed")) & (F.col(TS) == F.col("_snapshot")) & (F.col("digest") == F.col("_digest"))
    return found.join(seen, same, "left").select("feed", TS, "arrived_at", "body", "applied_at",
                                                 F.col("_digest").isNull().alias("missed"))


def late_feed_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Messages of all feeds that came after their snapshot was applied."""
    messages = spark.readStream.schema(MESSAGES).parquet(stored_table(feed_dir, "feed_messages"))
    return store_late_messages(messages, spark.read.parquet(f"{feed_dir}/snapshot_closings.parquet"),
                               scratch_path(spark, "late-messages"))
