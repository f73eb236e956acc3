"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import pin

# Rows sent to Python at once: texts and their arrays are long.
BATCH_ROWS = 1000
# A join side of at most this many short rows is sent to every executor.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of that name, see :func:`starloom.session.pin`."""
    return pin(df, name)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if a count shows that it is small. ``df``
    should be stored and have short rows."""
    return F.broadcast(df) if df.count() <= rows else df


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling its session to send :data:`BATCH_ROWS` rows at a time to
    Python, so that the memory of a worker stays small."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return df
