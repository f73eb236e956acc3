"""Intermediate tables and what they leave on disk."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from starloom.session import pin


def shuffle_files(spark):
    folders = spark.conf.get("spark.local.dir", tempfile.gettempdir()).split(",")
    return {f for folder in folders for f in Path(folder).glob("blockmgr-*/*/shuffle_*")}


def test_a_pinned_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    found = pin(spark.range(1000).groupBy((F.col("id") % 100).alias("key")).agg(F.sum("id").alias("total")))
    assert not shuffle_files(spark) - before
    assert found.agg(F.count("key"), F.sum("total")).first() == (100, 499500)
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
