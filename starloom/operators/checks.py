"""Integrity checks as queries that return violations (empty when clean)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION = "table_name string, key_columns string, key_value string, count bigint"
ORPHAN = "reference string, child_value bigint, child_rows bigint"


def duplicate_keys(df: DataFrame, table: str, keys: list[str], primary: bool = False) -> DataFrame:
    """Non-null key values held by more than one row, rendered as text with
    columns joined by '|'. For a primary key, also one row counting the rows
    whose key holds a null (``key_value`` null). A key with a null column
    never collides, as in a SQL unique constraint."""
    label = ",".join(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    dupes = (df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
               .where(F.col("count") > 1)
               .select(F.lit(table).alias("table_name"), F.lit(label).alias("key_columns"),
                       value.alias("key_value"), F.col("count").cast("bigint")))
    if not primary:
        return dupes
    nulls = (df.where(any_null).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 0)
               .select(F.lit(table).alias("table_name"), F.lit(label).alias("key_columns"),
                       F.lit(None).cast("string").alias("key_value"), F.col("count").cast("bigint")))
    return dupes.unionByName(nulls)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, reference: str) -> DataFrame:
    """Distinct non-null child references with no parent row, with the number
    of child rows holding each. Null references are allowed."""
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    missing = refs.join(parents, column, "left_anti")
    return missing.select(F.lit(reference).alias("reference"),
                          F.col(column).cast("bigint").alias("child_value"),
                          F.col("child_rows").cast("bigint"))
