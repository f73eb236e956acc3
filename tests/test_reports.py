"""Warehouse reports against aggregates of the row-by-row replay."""

import itertools
import re
from collections import defaultdict
from decimal import Decimal
from types import SimpleNamespace

import pytest

from starloom import schemas
from starloom.plans import reports
from starloom.plans.warehouse import Warehouse
from tests.replay import replay


@pytest.fixture(scope="module")
def expected(data_dir):
    return replay(f"{data_dir}/sf0.001")


def test_daily_revenue(spark, data_dir, expected):
    want = defaultdict(lambda: [0, 0, Decimal(0), set()])
    for h in expected["fact_cart"]:
        w = want[h["cart_date"]]
        w[0] += 1
        w[1] += h["total_items"] or 0
        w[2] += h["total_value"] or 0
        if h["customer_sk"] is not None:
            w[3].add(h["customer_sk"])
    got = {r["cart_date"]: (r["carts"], r["units"], r["revenue"], r["customers"])
           for r in reports.daily_revenue(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {d: (a, b, c, len(s)) for d, (a, b, c, s) in want.items()}


def test_header_item_reconciliation(spark, data_dir, expected):
    items = defaultdict(lambda: [0, 0, Decimal(0)])
    for i in expected["fact_cart_item"]:
        if i["cart_sk"] is None:
            continue
        it = items[i["cart_sk"]]
        it[0] += 1
        if i["quantity"] is not None:
            it[1] += i["quantity"]
        if i["total"] is not None:
            it[2] += i["total"]
    want = {}
    for h in expected["fact_cart"]:
        n, units, value = items.get(h["cart_sk"], [0, 0, Decimal(0)])
        gap = None if h["total_value"] is None else value - h["total_value"]
        want[h["cart_id"]] = (n, units, value, gap)
    got = {r["cart_id"]: (r["item_rows"], r["item_units"], r["item_value"], r["value_gap"])
           for r in reports.header_item_reconciliation(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


@pytest.fixture(scope="module")
def sold(data_dir):
    """The item rows of newly loaded carts, each with its product and category."""
    found = replay(f"{data_dir}/sf0.001", new_carts_only=True)
    products = {p["product_sk"]: p for p in found["dim_product"]}
    categories = {c["category_sk"]: c["category_name"] for c in found["dim_category"]}
    months = {h["cart_sk"]: h["cart_date"] and h["cart_date"].replace(day=1) for h in found["fact_cart"]}
    rows = []
    for i in found["fact_cart_item"]:
        p = products.get(i["product_sk"])
        rows.append((p and p["product_id"], p and categories[p["category_sk"]], months[i["cart_sk"]], i))
    return found, rows


def _sums(rows, key):
    """Units, revenue and number of item rows by ``key``; nulls are left out of the
    sums, and a sum of nulls alone is null."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row[-1])

    def total(items, name):
        values = [i[name] for i in items if i[name] is not None]
        return sum(values) if values else None
    return {k: (total(g, "quantity"), total(g, "total"), len(g)) for k, g in groups.items()}


def test_revenue_by_category_month(spark, data_dir, sold):
    got = {(r["category_name"], r["month"]): (r["units"], r["revenue"], r["lines"])
           for r in reports.revenue_by_category_month(spark, f"{data_dir}/sf0.001").collect()}
    assert got == _sums(sold[1], lambda r: (r[1], r[2]))


def test_product_reports(spark, data_dir, sold):
    folder = f"{data_dir}/sf0.001"
    found, rows = sold
    per = _sums([r for r in rows if r[0] is not None], lambda r: r[0])
    units = sorted((u or 0 for u, _, _ in per.values()), reverse=True)
    top = {r["product_id"]: (r["units"], r["revenue"], r["rank"])
           for r in reports.top_products_by_units(spark, folder).collect()}
    assert top == {p: (u, v, 1 + sum(x > u for x in units)) for p, (u, v, _) in per.items() if u and u >= units[9]}

    never = {r["product_id"] for r in reports.products_never_sold(spark, folder).collect()}
    assert never == {p["product_id"] for p in found["dim_product"]} - per.keys()

    ranked = {(r["category_name"], r["product_id"]): r["revenue"]
              for r in reports.product_rank_within_category(spark, folder).collect()}
    assert ranked == {k: v or 0 for k, (_, v, _) in _sums([r for r in rows if r[0] is not None],
                                                         lambda r: (r[1], r[0])).items()}

    by_category = {k: u for k, (u, _, _) in _sums(rows, lambda r: r[1]).items()}
    shares = {r["category_name"]: (r["units"], r["share"]) for r in reports.category_share_of_units(spark, folder).collect()}
    everything = sum(u or 0 for u in by_category.values())
    assert {k: u for k, (u, _) in shares.items()} == by_category
    assert all(s == pytest.approx(u / everything) for u, s in shares.values() if u is not None)


def test_units_by_city(spark, data_dir, expected):
    cities = {v["customer_sk"]: v["full_address"].split(",")[2].strip() or None for v in expected["dim_customer"]}
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for h in expected["fact_cart"]:
        w = want[cities.get(h["customer_sk"])]
        w[0] += 1
        w[1] += h["total_items"] or 0
        w[2] += h["total_value"] or 0
    got = {r["city"]: [r["carts"], r["units"] or 0, r["value"] or 0]
           for r in reports.units_by_city(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


def test_repeat_customers_and_top_customers(spark, data_dir, expected):
    ids = {v["customer_sk"]: v["customer_id"] for v in expected["dim_customer"]}
    carts, value = defaultdict(int), defaultdict(Decimal)
    for h in expected["fact_cart"]:
        if h["customer_sk"] is not None:
            carts[ids[h["customer_sk"]]] += 1
            value[ids[h["customer_sk"]]] += h["total_value"] or 0
    rate = reports.repeat_customer_rate(spark, f"{data_dir}/sf0.001").first()
    assert (rate["customers"], rate["repeat_customers"]) == (len(carts), sum(n > 1 for n in carts.values()))
    least = sorted(value.values(), reverse=True)[9]
    got = {r["customer_id"]: (r["carts"], r["value"])
           for r in reports.top_customers_by_value(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {c: (carts[c], v) for c, v in value.items() if v >= least}


def test_customer_lifetime_value(spark, data_dir, expected):
    cid = {v["customer_sk"]: v["customer_id"] for v in expected["dim_customer"]}
    per = defaultdict(list)
    for h in expected["fact_cart"]:
        if h["customer_sk"] is not None:
            per[cid[h["customer_sk"]]].append(h)
    got = {r["customer_id"]: (r["carts"], r["value"]) for r in
           reports.customer_lifetime_value(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {c: (len(hs), sum((h["total_value"] or 0) for h in hs)) for c, hs in per.items()}


def test_items_are_not_gathered_by_customer(spark):
    """A shared account can own a large share of all items, so customers join headers first."""
    tables = {name: spark.createDataFrame([], ddl) for name, ddl in schemas.WAREHOUSE.items()}
    view = reports.star_items(SimpleNamespace(warehouse=Warehouse(**tables)))
    plan = view._jdf.queryExecution().analyzed().toString().splitlines()
    at = next(i for i, step in enumerate(plan) if "Join" in step and "customer_sk" in step)
    depth = re.search(r"\w", plan[at]).start()
    below = list(itertools.takewhile(lambda step: re.search(r"\w", step).start() > depth, plan[at + 1:]))
    assert below and not any("quantity" in step for step in below)


def test_resent_carts_are_compared_without_copies_of_their_rows(spark, data_dir):
    plan = reports.cart_resends(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange") == 1
