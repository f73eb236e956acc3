"""Reports read their input once, and load no table that they don't need."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starloom.plans import reports, segments, staging
from starloom.plans import warehouse as wh
from starloom.plans.orders import value_at_order_time
from starloom.sources.feeds import Feeds

MONDAY = dt.datetime(2026, 1, 5)


def counted(spark, rows):
    """``rows`` with a counter of how often any of them is read."""
    reads = spark.sparkContext.accumulator(0)

    def seen(_):
        reads.add(1)
        return True
    return rows.where(F.udf(seen, "boolean").asNondeterministic()(F.col("snapshot_ts"))), reads


@pytest.mark.parametrize("report", [
    reports.cohort_retention, reports.customers_without_carts, reports.weekend_vs_weekday_sales, segments.customer_segments])
def test_reports_on_headers_load_no_items(spark, data_dir, monkeypatch, report):
    def stop(*_):
        raise AssertionError("items are loaded")
    monkeypatch.setattr(wh, "load_items", stop)
    monkeypatch.setattr(wh, "_BUILDS", {})
    assert report(spark, f"{data_dir}/sf0.001").count()


def test_guest_share_counts_carts_without_repeating_rows(spark, data_dir):
    share = reports.guest_checkout_share(spark, f"{data_dir}/sf0.001")
    assert "Expand" not in share._jdf.queryExecution().optimizedPlan().toString()


def test_order_values_stage_lines_once(spark):
    lines = spark.createDataFrame(
        [(MONDAY, 1, MONDAY, 7, 2), (MONDAY + dt.timedelta(1), 1, MONDAY, 7, 9), (MONDAY, 2, MONDAY, 7, 1)],
        "snapshot_ts timestamp_ntz, cart_id bigint, date timestamp_ntz, product_id bigint, quantity bigint")
    products = spark.createDataFrame([(MONDAY, "7", 1.5)], "snapshot_ts timestamp_ntz, id string, price double")
    lines, reads = counted(spark, lines)
    found = {r["cart_id"]: (r["lines"], float(r["order_value"])) for r in value_at_order_time(lines, products).collect()}
    assert found == {1: (1, 3.0), 2: (1, 1.5)}
    assert reads.value == 3


def test_quality_report_reads_each_feed_once(spark, data_dir):
    feeds = Feeds.read(spark, f"{data_dir}/sf0.001")
    carts, reads = counted(spark, feeds.carts)
    staged = staging.Staged.from_feeds(feeds)
    staging.quality_report(replace(feeds, carts=carts), staged).collect()
    assert reads.value == feeds.carts.count()
