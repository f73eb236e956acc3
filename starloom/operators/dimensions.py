"""Slowly changing dimensions as set-based DataFrame functions.

Each maintenance function takes the dimension as it stands (or ``None``) and
source observations that may span many runs (a run is identified by its
``run`` timestamp column), and returns the dimension after applying the runs
in time order. The per-run semantics are reproduced with window functions over
each key's observations, so a history of runs costs one plan instead of one
plan per run. Windows are partitioned by the natural key and hold one row per
run in which the key was observed, so their size is bounded by the number of
runs, never by data volume.

New surrogate keys are ordered by (run time, natural key). Applying runs one
at a time or all at once therefore issues the same keys.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import calendar_parts, normalize_key
from starloom.operators.keys import keep_keys

RUN = "run"


# ------------------------------------------------------------ calendar (SCD0)

def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive; no rows when start > end."""
    days = max(0, (end - start).days + 1)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_id"))


def calendar_rows(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar rows (day, month, year, quarter, weekend flag) for a range."""
    spine = date_spine(spark, start, end)
    return spine.select("date_id", *[c.alias(n) for n, c in calendar_parts("date_id").items()])


def load_calendar(existing: DataFrame | None, spark: SparkSession,
                  start: dt.date | None = None, end: dt.date | None = None,
                  today: dt.date | None = None) -> DataFrame:
    """Type 0 calendar: adds the missing days of ``[start, end]`` (default:
    today minus five years to today plus five years) and never changes a
    stored day."""
    today = today or dt.date.today()
    start = start or _add_years(today, -5)
    end = end or _add_years(today, 5)
    new = calendar_rows(spark, start, end)
    if existing is None:
        return new
    return existing.unionByName(new.join(existing.select("date_id"), "date_id", "left_anti"))


def _add_years(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year + years)
    except ValueError:  # 29 February in a non-leap target year
        return d.replace(year=d.year + years, day=28)


# ------------------------------------------------------- insert-only members

def insert_only(source: DataFrame, existing: DataFrame | None, name: str, key: str,
                created: str = "created_at", norm=normalize_key, issued: DataFrame | None = None) -> DataFrame:
    """Insert-only dimension of names matched by ``norm``.

    ``source`` has columns ``run`` and ``name``. Each normalized name not yet
    held by a member gets one member at the first run it appears in, named by
    the smallest space-trimmed spelling of that run. Members never change; null
    names never become members."""
    spellings = source.where(F.col(name).isNotNull()).select(
        RUN, F.trim(F.col(name)).alias("_spelling"), norm(F.col(name)).alias("_norm"))
    firsts = spellings.groupBy("_norm").agg(F.min(F.struct(RUN, "_spelling")).alias("_m"))
    new = firsts.select("_norm", F.col("_m._spelling").alias(name), F.col(f"_m.{RUN}").alias(created))
    if existing is not None:
        held = existing.select(norm(F.col(name)).alias("_norm"))
        new = new.join(held, "_norm", "left_anti")
    issued = issued and issued.select(norm(F.col(name)).alias("_norm"), key)
    new = keep_keys(new, key, [created, name], existing, issued, ["_norm"])
    new = new.select(key, name, created)
    return new if existing is None else existing.select(key, name, created).unionByName(new)


# ------------------------------------------------------------------- type 1

@dataclass(frozen=True)
class Type1Result:
    dimension: DataFrame   # the dimension after all runs
    changes: DataFrame     # one row per observation: key, run, status
    history: DataFrame     # state intervals: key, sk, created, attributes, valid_from, valid_to


def type1(observations: DataFrame, existing: DataFrame | None, key: str, sk: str,
          fingerprint: str, attributes: list[str], created: str = "created_at",
          updated: str = "updated_at", issued: DataFrame | None = None) -> Type1Result:
    """Type 1 maintenance over many runs.

    ``observations`` has one row per key and run (columns ``run``, ``key``,
    ``fingerprint`` and ``attributes``). A new key is inserted; a key whose
    stored fingerprint differs from the observed one (null counting as a
    value) has all attributes overwritten and ``updated`` set to the run
    time, keeping its surrogate key and ``created``. Keys absent from a run
    are untouched."""
    values = [fingerprint] + attributes
    obs = observations.select(
        key, RUN, *values, F.lit(False).alias("_prior"),
        F.lit(None).cast("bigint").alias("_sk"), F.lit(None).cast("timestamp_ntz").alias("_created"))
    seq = obs
    if existing is not None:
        prior = existing.select(
            key, F.col(updated).alias(RUN), *values, F.lit(True).alias("_prior"),
            F.col(sk).alias("_sk"), F.col(created).alias("_created"))
        seq = prior.unionByName(obs)
    w = Window.partitionBy(key).orderBy(F.col("_prior").desc(), F.col(RUN))
    seq = seq.withColumn("_n", F.row_number().over(w)).withColumn("_prev", F.lag(fingerprint).over(w))
    status = (F.when(F.col("_prior"), F.lit(None))
               .when(F.col("_n") == 1, F.lit("inserted"))
               .when(~F.col(fingerprint).eqNullSafe(F.col("_prev")), F.lit("overwritten"))
               .otherwise(F.lit("unchanged")))
    seq = seq.withColumn("status", status)
    events = seq.where(F.col("_prior") | F.col("status").isin("inserted", "overwritten"))

    last = events.groupBy(key).agg(
        F.max_by(F.struct(*values), F.col(RUN)).alias("_last"),
        F.max(RUN).alias(updated),
        F.min(F.coalesce("_created", RUN)).alias(created),
        F.max("_sk").alias("_sk"),
    )
    known = last.where(F.col("_sk").isNotNull()).withColumn(sk, F.col("_sk"))
    fresh = keep_keys(last.where(F.col("_sk").isNull()), sk, [created, key], existing, issued, [key])
    both = known.unionByName(fresh)
    dimension = both.select(sk, key, *[F.col(f"_last.{c}").alias(c) for c in values], created, updated)

    keys = dimension.select(key, sk, created)
    after = Window.partitionBy(key).orderBy(RUN)
    history = (events.select(key, RUN, *values)
                     .withColumn("valid_to", F.lead(RUN).over(after))
                     .withColumnRenamed(RUN, "valid_from")
                     .join(keys, key))
    changes = seq.where(~F.col("_prior")).select(key, RUN, "status")
    return Type1Result(dimension, changes, history)


# ------------------------------------------------------------------- type 2

@dataclass(frozen=True)
class Type2Result:
    dimension: DataFrame   # all versions after all runs
    changes: DataFrame     # one row per observation: key, run, status, null_fingerprint


def type2(observations: DataFrame, existing: DataFrame | None, key: str, sk: str,
          fingerprint: str, attributes: list[str], start: str = "start_date",
          end: str = "end_date", current: str = "is_current", issued: DataFrame | None = None) -> Type2Result:
    """Type 2 maintenance over many runs.

    ``observations`` has one row per key and run. A key with no current
    version gets one (start = run time). A current version whose fingerprint
    and the observed one are both non-null and differ is closed at the run
    time and a new version opens at the same instant. A null fingerprint on
    either side means no change, so a version stored with a null fingerprint
    is final. Absent keys are untouched. Versions never overlap and the
    current version of each key is unique."""
    values = [fingerprint] + attributes
    obs = observations.select(key, RUN, *values, F.lit(False).alias("_prior"),
                              F.lit(None).cast("bigint").alias("_sk"))
    seq = obs
    if existing is not None:
        prior = existing.where(F.col(current)).select(
            key, F.col(start).alias(RUN), *values, F.lit(True).alias("_prior"), F.col(sk).alias("_sk"))
        seq = prior.unionByName(obs)
    w = Window.partitionBy(key).orderBy(F.col("_prior").desc(), F.col(RUN))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    fp = F.col(fingerprint)
    # The current fingerprint before a row is the last non-null one seen,
    # provided the key's first version had one; otherwise it is frozen.
    seq = (seq.withColumn("_n", F.row_number().over(w))
              .withColumn("_first", F.first(fp).over(whole))
              .withColumn("_held", F.last(fp, ignorenulls=True).over(before)))
    opens = (F.when(F.col("_prior"), F.lit(False))
              .when(F.col("_n") == 1, F.lit(True))
              .otherwise(F.col("_first").isNotNull() & fp.isNotNull() & (fp != F.col("_held"))))
    seq = seq.withColumn("_opens", opens)
    status = (F.when(F.col("_n") == 1, F.lit("new"))
               .when(F.col("_opens"), F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    changes = seq.where(~F.col("_prior")).select(
        key, RUN, status.alias("status"), fp.isNull().alias("null_fingerprint"))

    opened = seq.where(F.col("_prior") | F.col("_opens")).select(
        key, F.col(RUN).alias(start), *values, "_sk")
    chain = Window.partitionBy(key).orderBy(start)
    versions = opened.withColumn(end, F.lead(start).over(chain)).withColumn(current, F.col(end).isNull())
    known = versions.where(F.col("_sk").isNotNull()).withColumn(sk, F.col("_sk"))
    fresh = keep_keys(versions.where(F.col("_sk").isNull()), sk, [start, key], existing, issued, [key, start])
    cols = [sk, key, *attributes, start, end, current, fingerprint]
    dimension = known.unionByName(fresh).select(*cols)
    if existing is not None:
        dimension = existing.where(~F.col(current)).select(*cols).unionByName(dimension)
    return Type2Result(dimension, changes)


def conflicting_runs(rows: DataFrame, key: str) -> DataFrame:
    """Runs in which one key has two or more different rows (``rows`` must
    already be distinct). Such a run fails as a whole."""
    return (rows.where(F.col(key).isNotNull()).groupBy(RUN, key).agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") > 1).select(RUN).distinct())
