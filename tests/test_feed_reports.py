"""Reports and monitors against plain Python over the feeds and the row-by-row replay,
on regular and odd tables."""

import json
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starloom.plans import loads, reports, staging
from starloom.plans import warehouse as wh
from starloom.streaming import feeds as monitors
from tests.replay import cart_lines, customer_attrs, distinct, norm, parse_time, read, replay


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, data_dir):
    """A feed folder, and the warehouse replayed from it."""
    return f"{data_dir}/{request.param}", replay(f"{data_dir}/{request.param}")


def bag(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def total(values):
    """A sum without nulls; null if there is nothing else."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def grouped(pairs):
    groups = defaultdict(list)
    for k, v in pairs:
        groups[k].append(v)
    return groups


def close(got, want):
    assert got.keys() == want.keys()
    assert all((got[k] is None) == (v is None) and (v is None or float(got[k]) == pytest.approx(float(v), abs=1e-4))
               for k, v in want.items())


def owned(found):
    """(customer id, header) of every header with a known customer and a date."""
    ids = {v["customer_sk"]: v["customer_id"] for v in found["dim_customer"]}
    return [(ids[h["customer_sk"]], h) for h in found["fact_cart"] if h["customer_sk"] is not None and h["cart_date"]]


def test_sales_by_calendar(spark, shop):
    folder, found = shop
    heads = [h for h in found["fact_cart"] if h["cart_date"]]
    days = {d: total(v) for d, v in grouped((h["cart_date"], h["total_value"]) for h in heads).items()}
    want = Counter((d, v, total(x for e, x in days.items() if e <= d), total(x for e, x in days.items() if 0 <= (d - e).days < 7))
                   for d, v in days.items())
    assert bag(reports.running_daily_revenue(spark, folder), "cart_date", "revenue", "running", "moving_7d") == want

    ends = grouped((h["cart_date"].isoweekday() > 5, h["total_value"]) for h in heads)
    rows = reports.weekend_vs_weekday_sales(spark, folder).collect()
    assert {r["is_weekend"]: (r["carts"], r["revenue"]) for r in rows} == {k: (len(v), total(v)) for k, v in ends.items()}
    close({r["is_weekend"]: r["avg_value"] for r in rows}, {k: total(v) / len(v) for k, v in ends.items()})

    quarters = {k: total(v) for k, v in grouped(
        ((h["cart_date"].year, (h["cart_date"].month + 2) // 3), h["total_value"]) for h in heads).items()}
    rows = {(r["year"], r["quarter"]): r for r in reports.quarterly_revenue(spark, folder).collect()}
    assert {k: r["revenue"] for k, r in rows.items()} == quarters
    close({k: r["year_share"] for k, r in rows.items()},
          {k: v if v is None else v / total(x for q, x in quarters.items() if q[0] == k[0]) for k, v in quarters.items()})


def test_calendar_keys(spark, shop):
    folder, found = shop
    days = [h["cart_date"] for h in found["fact_cart"] if h["cart_date"]]
    got = {r["date_id"]: (r["date_sk"], r["week"]) for r in loads.calendar_week_and_key(spark, folder).collect()}
    assert len(got) == (max(days) - min(days)).days + 1
    assert all(v == (int(d.strftime("%Y%m%d")), d.isocalendar().week) for d, v in got.items())


def test_customers_over_time(spark, shop):
    folder, found = shop
    carts = grouped((c, (h["cart_date"], h["cart_id"])) for c, h in owned(found))
    cohorts, kinds = Counter(), defaultdict(lambda: [0, 0])
    for rows in carts.values():
        first = min(rows)[0]
        for year, month in {(d.year, d.month) for d, _ in rows}:
            cohorts[first.replace(day=1), year * 12 + month - first.year * 12 - first.month] += 1
        for row in rows:
            kinds[row[0]][row != min(rows)] += 1
    assert bag(reports.cohort_retention(spark, folder), "cohort", "months_after", "customers") == Counter(
        (*k, n) for k, n in cohorts.items())
    assert bag(reports.new_vs_returning_daily(spark, folder), "cart_date", "new_carts", "returning_carts") == Counter(
        (d, *n) for d, n in kinds.items())


def test_customers_and_carts_without_each_other(spark, shop):
    folder, found = shop
    starts = grouped((v["customer_id"], v["start_date"]) for v in found["dim_customer"])
    ids = {v["customer_sk"]: v["customer_id"] for v in found["dim_customer"]}
    owners = {ids.get(h["customer_sk"]) for h in found["fact_cart"]}
    assert bag(reports.customers_without_carts(spark, folder), "customer_id", "first_start") == Counter(
        (c, min(s)) for c, s in starts.items() if c not in owners)
    assert bag(reports.carts_unknown_customer(spark, folder), "cart_id", "user_id", "loaded_at", "known_later") == Counter(
        (h["cart_id"], h["user_id"], h["loaded_at"], any(s > h["loaded_at"] for s in starts.get(str(h["user_id"]), [])))
        for h in found["fact_cart"] if h["customer_sk"] is None)


def test_star_views(spark, shop):
    folder, found = shop
    customers = {v["customer_sk"]: v for v in found["dim_customer"]} | {None: defaultdict(lambda: None)}
    want = Counter((h["cart_id"], h["cart_date"], h["total_value"], customers[h["customer_sk"]]["customer_id"],
                    customers[h["customer_sk"]]["full_name"]) for h in found["fact_cart"])
    assert bag(reports.star_cart_view(spark, folder), "cart_id", "cart_date", "total_value", "customer_id", "full_name") == want

    found = replay(folder, new_carts_only=True)
    heads = {h["cart_sk"]: h for h in found["fact_cart"]}
    names = {c["category_sk"]: c["category_name"] for c in found["dim_category"]}
    products = {p["product_sk"]: (p["product_id"], p["title"], names[p["category_sk"]]) for p in found["dim_product"]}
    want = Counter((heads[i["cart_sk"]]["cart_id"], customers[heads[i["cart_sk"]]["customer_sk"]]["customer_id"],
                    *products.get(i["product_sk"], (None,) * 3), i["quantity"], i["total"]) for i in found["fact_cart_item"])
    assert bag(reports.star_item_view(spark, folder), "cart_id", "customer_id", "product_id", "title", "category_name",
               "quantity", "line_total") == want


def test_customer_versions(spark, shop):
    folder, found = shop
    versions = found["dim_customer"]
    for at in {v["start_date"] for v in versions[::max(1, len(versions) // 3)]}:
        assert bag(loads.customer_version_as_of(spark, folder, at), "customer_id", "start_date", "end_date") == Counter(
            (v["customer_id"], v["start_date"], v["end_date"]) for v in versions
            if v["start_date"] <= at and (v["end_date"] is None or at < v["end_date"]))
    starts = grouped((v["customer_id"], v["start_date"]) for v in versions)
    assert bag(loads.customer_version_counts(spark, folder), "customer_id", "versions", "first_start", "last_start") == Counter(
        (c, len(s), min(s), max(s)) for c, s in starts.items())
    assert bag(loads.customers_with_null_fingerprint(spark, folder), "customer_id", "missing") == Counter(
        (v["customer_id"], ",".join(k for k in ("username", "password", "email", "phone") if v[k] is None))
        for v in versions if v["is_current"] and v["data_hash"] is None)


def test_categories(spark, shop):
    folder, found = shop
    members = {norm(c["category_name"]): c for c in found["dim_category"]}
    staged = {(p["snapshot_ts"], p["category"]) for p in read(folder, "product_feed") if p["id"] is not None and p["category"] is not None}
    assert bag(loads.new_categories_per_snapshot(spark, folder), "snapshot_ts", "category", "member_name", "is_new") == Counter(
        (s, c, members[norm(c)]["category_name"], members[norm(c)]["created_at"] == s) for s, c in staged)
    assert bag(loads.unmatched_products(spark, folder), "snapshot_ts", "id", "category") == Counter(
        {(s, i, None) for s, i, status in found["product_status"] if status == "skipped"})
    rows = [norm(p["category"]) for p in distinct(read(folder, "product_feed")) if p["id"] is not None and p["category"] is not None]
    got = {r["norm_name"]: r["product_rows"] for r in reports.category_name_variants(spark, folder).collect() if r["in_products"]}
    assert got == Counter(rows)


def accepted(folder):
    """Distinct cart rows with an id whose products are a JSON list, and their times."""
    for c in distinct(read(folder, "cart_feed")):
        try:
            if c["id"] is not None and isinstance(json.loads(c["products"] or ""), list):
                yield c, parse_time(c["date"])
        except ValueError:
            pass


def test_cart_times(spark, shop):
    folder, _ = shop
    dated = [(c, t) for c, t in accepted(folder) if t]
    hours = Counter(min(t).hour for t in grouped((c["id"], t) for c, t in dated).values())
    assert bag(reports.hourly_cart_profile(spark, folder), "hour", "carts") == Counter(hours.items())
    firsts = [min(v) for v in grouped((c["id"], (c["snapshot_ts"], t)) for c, t in dated).values()]
    assert bag(reports.late_cart_arrivals(spark, folder), "delay_days", "carts") == Counter(
        Counter((seen - t).days for seen, t in firsts).items())


def test_snapshot_differences(spark, shop):
    folder, _ = shop
    products = read(folder, "product_feed")
    held = {s: defaultdict(set) for s in sorted({p["snapshot_ts"] for p in products})}
    for p in products:
        if p["id"] is not None:
            held[p["snapshot_ts"]][p["id"]].add(json.dumps({k: v for k, v in p.items() if k != "snapshot_ts"}, default=str))
    want, times = Counter(), list(held)
    for before, now in zip(times, times[1:]):
        for i in held[before].keys() | held[now].keys():
            a, b = held[before].get(i), held[now].get(i)
            if a != b:
                want[now, i, "added" if a is None else "removed" if b is None else "changed"] += 1
    assert bag(reports.product_snapshot_diff(spark, folder), "snapshot_ts", "id", "change") == want

    users = grouped(((r["id"], r["snapshot_ts"]), r) for r in staging.stage_users(spark, folder).distinct().collect())
    want, last = Counter(), {}
    for (i, s), rows in sorted(users.items()):
        if len(rows) == 1:
            for field in reports.USER_FIELDS if i in last else ():
                old, new = (None if r[field] is None else str(r[field]) for r in (last[i], rows[0]))
                if old != new:
                    want[s, i, field, old, new] += 1
            last[i] = rows[0]
    assert bag(reports.customer_snapshot_diff(spark, folder), "snapshot_ts", "id", "field", "old_value", "new_value") == want


def changes(observed):
    """(key, snapshot, previous, value) where the one value of a snapshot differs from
    that of the key's previous one; the first of a key has no previous."""
    last = {}
    for (key, at), values in sorted(observed.items()):
        if len(values) == 1:
            value, = values
            if key not in last or last[key] != value:
                yield key, at, last.get(key, "none"), value
            last[key] = value


def test_streamed_changes(spark, shop):
    folder, _ = shop
    prices = defaultdict(set)
    for p in read(folder, "product_feed"):
        if p["id"] is not None:
            prices[p["id"], p["snapshot_ts"]].add(p["price"])
    assert bag(monitors.streaming_price_changes(spark, folder), "id", "snapshot_ts", "old_price", "new_price") == Counter(
        c for c in changes(prices) if c[2] != "none")
    users = defaultdict(set)
    for u in read(folder, "user_feed"):
        if u["id"] is not None:
            users[str(u["id"]), u["snapshot_ts"]].add(tuple(sorted(customer_attrs(u).items())))
    hashes = {k: {dict(v)["data_hash"] for v in rows} if len(rows) == 1 else {1, 2} for k, rows in users.items()}
    want = Counter((k, s, "insert" if old == "none" else "update", None if old == "none" else old, new)
                   for k, s, old, new in changes(hashes))
    assert bag(monitors.streaming_customer_changes(spark, folder), "customer_id", "snapshot_ts", "event", "old_hash", "new_hash") == want


def test_estimates(spark, shop):
    folder, _ = shop
    lines = cart_lines(read(folder, "cart_feed"))
    exact = Counter(ln["product_id"] for ln in lines if ln["product_id"] is not None)
    everything = sum(exact.values())
    for share in (0.01, 0.03):
        got = {r["product_id"]: r["lines_estimate"] for r in reports.approx_top_products(spark, folder, share).collect()}
        assert {p for p, n in exact.items() if n >= share * everything} <= got.keys()
        assert all(abs(exact[p] - n) <= share / 10 * everything and exact[p] >= 0.9 * share * everything for p, n in got.items())
    days = {d: len(set(u) - {None}) for d, u in grouped((ln["date"].date(), ln["user_id"]) for ln in lines if ln["date"]).items()}
    got = {r["cart_date"]: r["users_estimate"] for r in reports.approx_distinct_customers_per_day(spark, folder).collect()}
    assert got.keys() == {d for d, n in days.items() if n} and all(abs(n - days[d]) <= 0.05 * days[d] for d, n in got.items())
    sold = grouped((r["category_name"], r["product_id"]) for r in reports.star_item_view(spark, folder).collect() if r["product_id"])
    got = {r["category_name"]: r["products_estimate"] for r in reports.approx_distinct_products_per_category(spark, folder).collect()}
    assert got.keys() == sold.keys() and all(abs(n - len(set(sold[c]))) <= 0.05 * len(set(sold[c])) for c, n in got.items())


def test_guest_share_and_value_quantiles(spark, shop):
    folder, _ = shop
    groups = grouped((r["snapshot_ts"], r) for r in loads.cart_totals(spark, folder).collect())
    guest = Counter(r["user_id"] for rows in groups.values() for r in rows).most_common(1)[0][0]
    want = Counter((s, len({r["cart_id"] for r in rows}), len({r["cart_id"] for r in rows if r["user_id"] == guest}),
                    total(r["total_value"] for r in rows), total(r["total_value"] for r in rows if r["user_id"] == guest))
                   for s, rows in groups.items())
    assert bag(reports.guest_checkout_share(spark, folder, guest), "snapshot_ts", "carts", "guest_carts", "value", "guest_value") == want
    values = grouped((r["snapshot_ts"], r["total_value"]) for r in loads.first_header_per_cart(spark, folder).collect()
                     if r["total_value"] is not None)
    for r in reports.approx_cart_value_quantiles(spark, folder).collect():
        held = sorted(values.get(r["snapshot_ts"], []))
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if held:
                assert sum(v < r[name] for v in held) - 1 <= q * len(held) <= sum(v <= r[name] for v in held) + 1
            else:
                assert r[name] is None


def test_quality_report(spark, shop):
    folder, _ = shop
    got = {(r["snapshot_ts"], r["feed"]): tuple(r)[2:] for r in staging.snapshot_quality_report(spark, folder).select(
        "snapshot_ts", "feed", "rows", "null_keys", "repeated_rows", "conflicting_keys", "bad_values", "unknown_refs").collect()}
    products = grouped((p["snapshot_ts"], p["id"]) for p in read(folder, "product_feed"))
    want, good = {}, {id_of(c) for c, t in accepted(folder) if t or c["date"] is None}
    for feed, needed in (("product", ("price", "category")), ("user", ("email", "username", "password", "phone")), ("cart", ())):
        for s, rows in grouped((r["snapshot_ts"], r) for r in read(folder, f"{feed}_feed")).items():
            once = distinct(rows)
            bad = sum(any(r[c] is None for c in needed) for r in rows)
            unknown = 0
            if feed == "cart":
                bad = sum(r["id"] is not None and id_of(r) not in good for r in once)
                unknown = sum(str(ln["product_id"]) not in products[s] for ln in cart_lines(rows))
            ids = Counter(r["id"] for r in once if r["id"] is not None)
            want[s, feed] = (len(rows), sum(r["id"] is None for r in rows), len(rows) - len(once), sum(n > 1 for n in ids.values()),
                             bad, unknown)
    assert got == want


def id_of(row):
    return tuple(row.values())


def test_planted_violations_are_found(spark, data_dir):
    """A product that comes twice, and carts of a customer that is not there; made up."""
    w = wh.build(spark, f"{data_dir}/sf0.001").warehouse
    assert wh.validate(w).isEmpty()
    twice = w.dim_product.where("product_sk = 1")
    lost = w.fact_cart.withColumn("customer_sk", F.when(F.col("cart_sk") <= 3, F.lit(-5)).otherwise(F.col("customer_sk")))
    broken = replace(w, dim_product=w.dim_product.unionByName(twice), fact_cart=lost)
    assert bag(wh.unique_violations(broken), "table_name", "key_columns", "key_value", "count") == Counter([
        ("dim_product", "product_sk", "1", 2), ("dim_product", "product_id", twice.first()["product_id"], 2)])
    assert bag(wh.reference_violations(broken), "reference", "child_value", "child_rows") == Counter([("fact_cart.customer_sk", -5, 3)])
