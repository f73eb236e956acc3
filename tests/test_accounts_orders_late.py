"""Order-time values, linked accounts, late messages and erased customers, each against
brute force over the feeds or over rows made up here."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starloom.operators.components import linked_groups
from starloom.plans import accounts, orders
from starloom.session import scratch_path
from starloom.streaming.late import MESSAGES, late_feed_rows, store_late_messages
from tests.replay import cart_lines, price4, read, replay

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_order_values(spark, data_dir, scale):
    feed_dir, prices, carts = f"{data_dir}/{scale}", defaultdict(dict), defaultdict(list)
    for p in read(feed_dir, "product_feed"):
        if p["id"] is not None:
            old, new = prices[p["id"]].get(p["snapshot_ts"]), price4(p["price"])
            prices[p["id"]][p["snapshot_ts"]] = min((x for x in (old, new) if x is not None), default=None)
    for c in read(feed_dir, "cart_feed"):
        carts[c["snapshot_ts"]].append(c)
    expected = {}
    for s in sorted(carts):
        new = defaultdict(list)
        for line in cart_lines(carts[s]):
            if line["cart_id"] not in expected:
                new[line["cart_id"]].append(line)
        for cart, lines in new.items():
            priced, order, load = 0, Decimal(0), Decimal(0)
            for line in lines:
                known = prices.get(str(line["product_id"]), {})
                then = max((t for t in known if line["date"] and t <= line["date"]), default=None)
                if None not in (line["quantity"], known.get(s), known.get(then)):
                    priced += 1
                    order += line["quantity"] * known[then]
                    load += line["quantity"] * known[s]
            expected[cart] = (len(lines), priced, order, load)
    assert {r[0]: tuple(r)[1:] for r in orders.cart_value_at_order_time(spark, feed_dir).collect()} == expected


def groups_of(rows):
    """Groups of (id, values) by repeated merging."""
    group = {i: {i} for i, _ in rows}
    holders = defaultdict(list)
    for i, values in rows:
        for v in values:
            holders[v].append(i)
    for same in holders.values():
        merged = set().union(*(group[i] for i in same))
        for i in merged:
            group[i] = merged
    return {i: (min(g), len(g)) for i, g in group.items() if len(g) > 1}


@SCALES
def test_linked_accounts(spark, data_dir, scale):
    feed_dir = f"{data_dir}/{scale}"
    current = [v for v in replay(feed_dir)["dim_customer"] if v["is_current"]]
    rows = [(int(v["customer_id"]), [(k, v[k].lower().strip(" ")) for k in ("email", "phone") if (v[k] or "").strip(" ")])
            for v in current]
    got = accounts.duplicate_customer_accounts(spark, feed_dir).collect()
    assert {int(r["customer_id"]): (int(r["group_id"]), r["accounts"]) for r in got} == groups_of(rows)


def test_long_chains_and_a_number_that_many_share(spark):
    chain = [(i, f"v{i}") for i in range(1, 200)] + [(i, f"v{i - 1}") for i in range(2, 200)]
    rows = chain + [(1000 + i, "hub") for i in range(500)] + [(999, None), (998, None), (997, "own"), (1007, "other"), (5000, "other")]
    got = linked_groups(spark.createDataFrame(rows, "id long, value string"), "id", "value").collect()
    assert {r[0]: r[1] for r in got} == {i: 1 for i in range(1, 200)} | {i: 1000 for i in [*range(1000, 1500), 5000]}


def late_by_hand(messages, closings):
    applied, last = {}, dt.datetime.min
    for c in sorted(closings, key=lambda c: c["snapshot_ts"]):
        if c["closed_at"] is None:
            break
        last = applied[c["snapshot_ts"]] = max(last, c["closed_at"])
    known = [m for m in messages if m["snapshot_ts"] in applied]
    seen = {(m["feed"], m["snapshot_ts"], m["body"]) for m in known if m["arrived_at"] <= applied[m["snapshot_ts"]]}
    return Counter((m["feed"], m["snapshot_ts"], m["arrived_at"], m["body"], applied[m["snapshot_ts"]],
                    (m["feed"], m["snapshot_ts"], m["body"]) not in seen)
                   for m in known if m["arrived_at"] > applied[m["snapshot_ts"]])


@SCALES
def test_late_messages(spark, data_dir, scale):
    feed_dir = f"{data_dir}/{scale}"
    expected = late_by_hand(read(feed_dir, "feed_messages"), read(feed_dir, "snapshot_closings"))
    assert Counter(map(tuple, late_feed_rows(spark, feed_dir).collect())) == expected


def test_late_messages_in_any_order_and_after_a_restart(spark, data_dir, tmp_path):
    feed_dir, output = f"{data_dir}/odd", scratch_path(spark, "late")
    rows = pq.read_table(f"{feed_dir}/feed_messages.parquet").sort_by([("body", "descending")])
    closings = spark.read.parquet(f"{feed_dir}/snapshot_closings.parquet")
    step = -(-len(rows) // 6)
    for part in range(6):
        pq.write_table(rows.slice(part * step, step), tmp_path / f"{part}.parquet")
        if part in (2, 5):   # Stopped after three files, then started again.
            stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 2).parquet(str(tmp_path))
            found = store_late_messages(stream, closings, output)
    assert Counter(map(tuple, found.collect())) == late_by_hand(rows.to_pylist(), read(feed_dir, "snapshot_closings"))
