"""Surrogate keys, one-row-per-key selection and interval lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import pin

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest key issued so far, 0 for an empty or missing table. One
    scalar reaches the driver."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def assign_keys(df: DataFrame, key: str, order_by: list, offset: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` = ``offset + 1, offset + 2, ...`` in ``order_by`` order,
    equal to a global ``row_number`` but computed in parallel.

    Rows are range-partitioned on the order and sorted within partitions;
    the position inside a partition comes from ``monotonically_increasing_id``
    and the start of each partition from a running total of partition sizes
    (one row per partition, so that step is tiny). Range bounds are sampled,
    so the partitioned rows are pinned once: every later use sees the
    same partitioning, also when a lost executor's tasks are recomputed. The
    starts are pinned too, so the result is cheap to read again as it is.
    The ordering should be total (end with a unique column) when keys must be
    reproducible; ties get distinct keys in an arbitrary order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = pin(df.repartitionByRange(n, *order)
                   .sortWithinPartitions(*order)
                   .withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _PARTITION_SHIFT)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a single-partition window over it is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pin(sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    local = F.col("_pos") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    keyed = (ranged.withColumn("_part", part)
                   .join(F.broadcast(starts), "_part")
                   .withColumn(key, F.lit(offset).cast("bigint") + F.col("_start") + local + 1))
    return keyed.drop("_pos", "_part", "_start")


def keep_keys(df: DataFrame, key: str, order_by: list, existing: DataFrame | None, issued: DataFrame | None,
              natural: list[str]) -> DataFrame:
    """Add ``key`` above those of ``existing``, as :func:`assign_keys` does; rows whose
    ``natural`` key has one in ``issued`` get that one, and no other row does."""
    if issued is None:
        return assign_keys(df, key, order_by, offset=max_key(existing, key))
    old = issued.select(*[F.col(c).alias(f"_old_{c}") for c in natural], F.col(key).alias(key))
    same = [F.col(c) == F.col(f"_old_{c}") for c in natural]
    marked = df.join(old, same, "left").drop(*[f"_old_{c}" for c in natural])
    fresh = assign_keys(marked.where(F.col(key).isNull()).drop(key), key, order_by, offset=max_key(issued, key))
    return marked.where(F.col(key).isNotNull()).unionByName(fresh)


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                  descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order_by`` (ascending,
    nulls last; or largest with ``descending``, nulls still last), carrying
    all other columns.

    Computed as ``min`` of a struct in a hash aggregate, so it combines
    map-side before the shuffle and never sorts or holds a whole group, which
    keeps hot keys cheap. Rows equal in ``order_by`` are broken by the other
    columns."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = []
    for c in order_by:
        # The flag sorts null values after all others in either direction.
        flag = F.col(c).isNotNull() if descending else F.col(c).isNull()
        fields += [flag.alias(f"_n_{c}"), F.col(c).alias(c)]
    packed = F.struct(*fields, *[F.col(c) for c in rest])
    agg = F.max(packed) if descending else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def valid_at(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts < end``, with a null ``end`` meaning open-ended."""
    return (start <= ts) & (end.isNull() | (ts < end))


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Values of ``key`` held by at least ``share`` of the rows. At most
    ``1 / share`` values qualify, so the list is bounded whatever the data
    size; the counts combine map-side."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    return [r[0] for r in counts.where(F.col("_n") >= F.lit(share * total)).select(key).collect()]


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                condition: Column | None = None, share: float = 0.01, salts: int = 32) -> DataFrame:
    """Equi-join ``big.big_key = small.small_key`` (plus ``condition``) in
    which rows of hot keys are spread over ``salts`` tasks: each hot row of
    ``big`` gets a random salt, and the ``small`` rows of hot keys are
    replicated once per salt, so no single task receives a hot key's rows.
    Cold keys keep salt 0 and join as usual. The result does not depend on
    the salts drawn, so a retried task gives the same rows."""
    hot = hot_keys(big, big_key, share)
    if not hot:
        cond = F.col(big_key) == F.col(small_key)
        return big.join(small, cond if condition is None else cond & condition, how)
    is_hot_big = F.col(big_key).isin(hot)
    is_hot_small = F.col(small_key).isin(hot)
    b = big.withColumn("_salt", F.when(is_hot_big, (F.rand() * salts).cast("int")).otherwise(F.lit(0)))
    s = small.withColumn("_salt_s", F.explode(
        F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    cond = (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_salt_s"))
    joined = b.join(s, cond if condition is None else cond & condition, how)
    return joined.drop("_salt", "_salt_s")
