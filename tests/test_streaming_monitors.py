"""Streaming monitors end equal to the batch computation of the same rows."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans import loads, staging
from starloom.sources.feeds import Feeds
from starloom.streaming import feeds as monitors
from starloom.streaming import late


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_orphan_alerts_equal_batch(spark, data_dir):
    d = f"{data_dir}/odd"
    assert bag(monitors.streaming_orphan_alerts(spark, d)) == bag(staging.orphan_cart_lines(spark, d))


def test_cart_totals_by_snapshot_equal_batch(spark, data_dir):
    d = f"{data_dir}/odd"
    t = loads.cart_totals(spark, d).groupBy("snapshot_ts").agg(
        F.count_distinct("cart_id").alias("carts"), F.sum("total_items").cast("bigint").alias("units"),
        F.sum("total_value").cast("decimal(38,4)").alias("value"))
    assert bag(monitors.streaming_cart_totals_by_snapshot(spark, d)) == bag(t)


def test_new_carts_equal_batch(spark, data_dir):
    d = f"{data_dir}/odd"
    rows = Feeds.read(spark, d).carts.where(F.col("id").isNotNull()).collect()
    want = {}
    for r in rows:
        key = (r["snapshot_ts"], r["date"] is None, r["date"] or "", r["products"] is None, r["products"] or "")
        if r["id"] not in want or key < want[r["id"]][0]:
            want[r["id"]] = (key, r)
    got = {r["cart_id"]: r for r in monitors.streaming_new_carts(spark, d).collect()}
    assert set(got) == set(want)
    for cid, (_, r) in want.items():
        g = got[cid]
        assert (g["first_seen"], g["date"], g["products"]) == (r["snapshot_ts"], r["date"], r["products"])


def test_daily_units_equal_batch(spark, data_dir):
    d = f"{data_dir}/odd"
    carts = Feeds.read(spark, d).carts.where(F.col("id").isNotNull())
    first = carts.groupBy("id").agg(F.min("snapshot_ts").alias("snapshot_ts"))
    rows = Feeds.read(spark, d).carts.join(first, ["id", "snapshot_ts"])
    lines = staging.stage_cart_lines(rows)
    want = lines.groupBy(F.to_date("date").alias("cart_date")).agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count_distinct("cart_id").alias("carts"))
    assert bag(monitors.streaming_daily_units(spark, d)) == bag(want)


@pytest.fixture(scope="module")
def split_feeds(data_dir, tmp_path_factory):
    """The odd feeds with each table stored as a folder of files."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("product_feed", "user_feed", "cart_feed", "feed_messages", "snapshot_closings"):
        rows = pq.read_table(f"{data_dir}/odd/{name}.parquet")
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            step = len(rows) // 3 + 1
            pq.write_table(rows.slice(part * step, step), folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


@pytest.mark.parametrize("monitor", [
    monitors.streaming_cart_totals_by_snapshot,
    late.late_feed_rows,
    monitors.streaming_customer_changes,
    monitors.streaming_daily_units,
    monitors.streaming_new_carts,
    monitors.streaming_orphan_alerts,
    monitors.streaming_price_changes,
], ids=lambda m: m.__name__)
def test_a_table_may_be_a_folder_of_files(spark, data_dir, split_feeds, monitor):
    found = bag(monitor(spark, split_feeds))
    assert found and found == bag(monitor(spark, f"{data_dir}/odd"))
