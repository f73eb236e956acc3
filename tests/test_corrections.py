"""Cart corrections, repaired references, stale values, recommendations and segments,
each against brute force over the feeds or the row-by-row replay."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.plans import audit, corrections, segments
from starloom.plans.reports import customer_lifetime_value
from starloom.sources.feeds import FEED_NAMES
from tests.replay import cart_lines, conflicting, customer_attrs, distinct, norm, price4, read, replay

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def by_snapshot(rows):
    found = defaultdict(list)
    for r in rows:
        found[r["snapshot_ts"]].append(r)
    return dict(sorted(found.items()))


def is_list(text):
    try:
        return isinstance(json.loads(text or ""), list)
    except ValueError:
        return False


def corrections_by_hand(carts, products):
    prices = {}
    for p in products:
        if p["id"] is not None:
            old, new = prices.get((p["snapshot_ts"], p["id"])), price4(p["price"])
            prices[p["snapshot_ts"], p["id"]] = min((x for x in (old, new) if x is not None), default=None)
    held, found = {}, {}
    for s, rows in by_snapshot(carts).items():
        copies = {r["id"]: Counter() for r in rows if r["id"] is not None and is_list(r["products"])}
        lines = cart_lines(rows)
        loadable = {x["cart_id"] for x in lines if (s, str(x["product_id"])) in prices}
        for x in lines:
            if x["product_id"] is not None:
                copies[x["cart_id"]][x["product_id"]] += x["quantity"] or 0
        for cart, units in copies.items():
            if cart in held:
                for p in units.keys() | held[cart].keys():
                    if change := units[p] - held[cart][p]:
                        price = prices.get((s, str(p)))
                        found[s, cart, p] = (change, None if price is None else change * price)
            if cart in held or cart in loadable:
                held[cart] = units
    return found


@SCALES
def test_cart_corrections(spark, data_dir, scale):
    feed_dir = f"{data_dir}/{scale}"
    expected = corrections_by_hand(read(feed_dir, "cart_feed"), read(feed_dir, "product_feed"))
    got = corrections.cart_corrections(spark, feed_dir).collect()
    assert expected and len(got) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected


def test_an_emptied_cart_gives_its_units_back(spark):
    day = ["2026-01-0%d" % d for d in range(1, 6)]
    texts = ['[{"productId":8,"quantity":1}]', '[{"productId":7,"quantity":2},{"productId":7,"quantity":null}]', "[]",
             "not JSON", '[{"productId":7,"quantity":5},{"quantity":1}]']
    carts = spark.createDataFrame([(1, 1, None, t, d) for t, d in zip(texts, day)],
                                  "id long, userId long, date string, products string, ts string")
    products = spark.createDataFrame([("7", 1.5, d) for d in day[:4]], "id string, price double, ts string")
    timed = [df.selectExpr("*", "cast(ts as timestamp_ntz) as snapshot_ts").drop("ts") for df in (carts, products)]
    got = {(r[0].day, r["product_id"]): (r["units_change"], r["value_change"]) for r in corrections.changed_units(*timed).collect()}
    assert got == {(3, 7): (-2, Decimal(-3)), (5, 7): (5, None)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def partly_failing(request, data_dir, tmp_path_factory):
    """Feeds of which some runs fail. In the odd tables every run has ids with different
    rows; here only those of every fourth run are left."""
    feed_dir = f"{data_dir}/{request.param}"
    if request.param != "odd":
        return feed_dir
    folder, bad = tmp_path_factory.mktemp("feeds"), {(s, i) for s, _, i in conflicting(feed_dir)}
    fail = set(sorted({s for s, _ in bad})[3::4])
    for name in FEED_NAMES:
        table = pq.read_table(f"{feed_dir}/{name}.parquet")
        if name in ("product_feed", "user_feed"):
            keys = zip(table["snapshot_ts"].to_pylist(), table["id"].to_pylist())
            table = table.filter(pa.array([s in fail or (s, str(i)) not in bad for s, i in keys]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def applied_by_replay(feed_dir):
    return replay(feed_dir, leave_out={s for s, _, _ in conflicting(feed_dir)})


def test_stale_values(spark, partly_failing):
    feed_dir = partly_failing
    held = applied_by_replay(feed_dir)
    category = {c["category_sk"]: norm(c["category_name"]) for c in held["dim_category"]}

    def latest(name):
        last = {}
        for s, rows in by_snapshot(distinct(read(feed_dir, name))).items():
            last |= {i: (s, [r for r in rows if r["id"] == i]) for i in {r["id"] for r in rows} - {None}}
        return {str(i): (s, rows[0]) for i, (s, rows) in last.items() if len(rows) == 1}
    expected, products, users = set(), latest("product_feed"), latest("user_feed")
    for p in held["dim_product"]:
        if p["product_id"] in products:
            s, r = products[p["product_id"]]
            rating = r["rating"] or {}
            sent = dict(title=r["title"], price=price4(r["price"]), description=r["description"], image_url=r["image"],
                        rating_rate=rating.get("rate"), rating_count=rating.get("count"),
                        category_name=r["category"] and norm(r["category"]))
            expected |= {("dim_product", p["product_id"], c, s) for c, v in sent.items()
                         if v != (category.get(p["category_sk"]) if c == "category_name" else p[c])}
    for v in held["dim_customer"]:
        if v["is_current"] and v["customer_id"] in users:
            s, r = users[v["customer_id"]]
            expected |= {("dim_customer", v["customer_id"], c, s) for c, x in customer_attrs(r).items() if c != "data_hash" and x != v[c]}
    got = audit.stale_warehouse_values(spark, feed_dir).collect()
    assert expected and Counter(map(tuple, got)) == Counter(expected)


def recommended_by_hand(lines, on_sale, k):
    carts, bought, holders, both = defaultdict(set), defaultdict(set), Counter(), Counter()
    for x in lines:
        if x["product_id"] is not None:
            carts[x["cart_id"]].add(x["product_id"])
            if x["user_id"] is not None:
                bought[x["user_id"]].add(x["product_id"])
    for held in carts.values():
        holders.update(held)
        both.update(permutations(held, 2))
    found = {}
    for user, own in bought.items():
        scores = []
        for p in holders.keys() - own:
            score = math.fsum(both[p, q] / math.sqrt(holders[p] * holders[q]) for q in own)
            score = Decimal(repr(round(score, 12))).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            if score > 0 and str(p) in on_sale:
                scores.append((-score, p))
        found |= {(user, rank): (p, float(-score)) for rank, (score, p) in enumerate(sorted(scores)[:k], 1)}
    return found


def check_segments(rows, customers, k):
    """Rows as returned, against ``customers``: id -> (carts, value, last cart)."""
    latest = max(c[2] for c in customers.values())
    raw = {i: ((latest - last).days, math.log(n), math.log1p(max(float(v or 0), 0))) for i, (n, v, last) in customers.items()}
    assert {r["customer_id"]: (r["recency_days"], r["carts"], r["value"]) for r in rows} == {
        i: (raw[i][0], n, v) for i, (n, v, _) in customers.items()}
    columns = list(zip(*raw.values()))
    mean = [sum(c) / len(c) for c in columns]
    dev = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) for c, m in zip(columns, mean)]
    point = {i: [(x - m) / d if d > 1e-12 else 0.0 for x, m, d in zip(p, mean, dev)] for i, p in raw.items()}
    members = defaultdict(list)
    for r in rows:
        members[r["segment"]].append(r["customer_id"])
    different = len({tuple(round(x, 9) for x in p) for p in point.values()})
    assert sorted(members) == list(range(1, min(k, different) + 1))
    centre = {s: [sum(point[i][d] for i in own) / len(own) for d in range(3)] for s, own in members.items()}
    wrong = sum(math.dist(point[i], centre[s]) > min(math.dist(point[i], c) for c in centre.values()) + 1e-6
                for s, own in members.items() for i in own)
    assert wrong <= 0.01 * len(point)
    value = [sum(customers[i][1] or 0 for i in members[s]) / len(members[s]) for s in sorted(members)]
    assert value == sorted(value, reverse=True)


def test_segments(spark, data_dir):
    feed_dir = f"{data_dir}/sf0.001"
    customers = {r["customer_id"]: (r["carts"], r["value"], r["last_cart"]) for r in
                 customer_lifetime_value(spark, feed_dir).where("last_cart is not null").collect()}
    check_segments(segments.customer_segments(spark, feed_dir).collect(), customers, 5)


@pytest.mark.parametrize("points", [0, 1, 3, 5, 6])
def test_segments_of_few_different_customers(spark, points):
    # Made-up customers, 20 at each point; one has no dated cart.
    customers = {f"{p}-{i}": (1 + p, Decimal(10 ** p), dt.date(2026, 1, 1 + p % 2)) for p in range(points) for i in range(20)}
    rows = [(i, *c) for i, c in customers.items()] + [("undated", 1, None, None)]
    got = segments.segment(spark.createDataFrame(rows, "customer_id string, carts long, value decimal(38,4), last_cart date"), 5).collect()
    if points:
        check_segments(got, customers, 5)
    else:
        assert got == []
