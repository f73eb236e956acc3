"""Session settings and scratch locations.

Intermediate results that must be computed exactly once (sampled range
partitions, surrogate keys) are pinned: written as Parquet to the folder the
cluster names in ``spark.checkpoint.dir``, and read back from there. Scratch
tables of the library also live under that folder, never on a machine-local
temporary path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when its measured size is under the
# threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    # A repeated key in a JSON object keeps its last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state grows with the keys seen, so it is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs pin intermediate "
                           "results there (set it to a shared folder of the cluster)")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for this run's tables."""
    return f"{checkpoint_root(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the writes made within go as soon as each write ends. Otherwise
    Spark keeps them until the driver happens to collect its garbage, so those of a long
    job pile up on the disks. For tables that are written once and then read back."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pin(df: DataFrame, name: str = "pinned") -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back. Later steps don't
    compute it again, also when executors are lost, read only the columns they need,
    and know its true size."""
    path = scratch_path(df.sparkSession, name)
    with short_lived_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
