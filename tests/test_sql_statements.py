"""Queries with a SQL statement of their result, compared with DuckDB."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from starloom.plans import loads, reports, staging
from starloom.plans import sql as expected_sql

QUERIES = {
    "stage_products": staging.stage_products,
    "stage_users": staging.stage_users,
    "flatten_user_records": staging.flatten_user_records,
    "duplicate_feed_rows": staging.duplicate_feed_rows,
    "disappeared_products": reports.disappeared_products,
    "cart_resends": reports.cart_resends,
    "insert_only_dim_category": loads.insert_only_dim_category,
    "assign_surrogate_keys": loads.assign_surrogate_keys,
    "stage_categories": staging.stage_categories,
    "product_price_history": reports.product_price_history,
}
FEEDS = ["product_feed", "user_feed", "cart_feed", "category_feed"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    return v


def duck_rows(feed_dir, sql, columns):
    con = duckdb.connect()
    for f in FEEDS:
        con.execute(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{feed_dir}/{f}.parquet')")
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, scale, name):
    feed_dir = f"{data_dir}/{scale}"
    df = QUERIES[name](spark, feed_dir)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = duck_rows(feed_dir, expected_sql.by_query()[name], df.columns)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
