"""The set-based warehouse build against a row-by-row replay of the runs."""

from collections import Counter

import pytest

from starloom.plans import warehouse as wh
from tests.replay import replay

TABLE_COLUMNS = {
    "dim_category": ["category_sk", "category_name", "created_at"],
    "dim_customer": ["customer_sk", "customer_id", "full_name", "username", "password", "email", "phone",
                     "full_address", "geolocation", "start_date", "end_date", "is_current", "data_hash"],
    "dim_product": ["product_sk", "product_id", "title", "price", "description", "image_url", "rating_rate",
                    "rating_count", "data_hash", "created_at", "updated_at", "category_sk"],
    "fact_cart": ["cart_sk", "cart_id", "customer_sk", "cart_date", "total_items", "total_value",
                  "user_id", "loaded_at"],
    "fact_cart_item": ["cart_sk", "product_sk", "cart_id", "product_id", "quantity", "price", "total",
                       "created_at"],
}


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def expected_of(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("new_only", [False, True])
def test_build_matches_replay(spark, data_dir, scale, new_only):
    feed_dir = f"{data_dir}/{scale}"
    built = wh.build(spark, feed_dir, new_carts_only=new_only).warehouse.tables()
    expected = replay(feed_dir, new_carts_only=new_only)
    for table, cols in TABLE_COLUMNS.items():
        got, want = rows_of(built[table], cols), expected_of(expected[table], cols)
        assert got == want, (table, list((got - want).items())[:3], list((want - got).items())[:3])


def test_item_keys_unique(spark, data_dir):
    items = wh.build(spark, f"{data_dir}/sf0.001").warehouse.fact_cart_item
    assert items.select("cart_item_sk").distinct().count() == items.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_classification_matches_replay(spark, data_dir, scale):
    feed_dir = f"{data_dir}/{scale}"
    expected = replay(feed_dir)
    built = wh.build(spark, feed_dir)
    got_c = Counter(tuple(r) for r in built.customer_changes.select(
        "snapshot_ts", "customer_id", "status", "null_hash").collect())
    assert got_c == Counter(expected["customer_status"])
    got_p = Counter(tuple(r) for r in built.product_changes.select("snapshot_ts", "id", "status").collect())
    assert got_p == Counter(expected["product_status"])
