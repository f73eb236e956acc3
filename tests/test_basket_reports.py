"""Basket reports against brute force over the feed rows."""

import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starloom.plans import reports
from tests.replay import distinct, read


def first_copies(feed_dir):
    rows = [r for r in distinct(read(feed_dir, "cart_feed")) if r["id"] is not None]
    accepted = defaultdict(list)
    for r in rows:
        try:
            body = json.loads(r["products"]) if r["products"] is not None else None
        except ValueError:
            continue
        if isinstance(body, list):
            accepted[r["id"]].append((r["snapshot_ts"], body))
    out = {}
    for cid, copies in accepted.items():
        first = min(ts for ts, _ in copies)
        out[cid] = [b for ts, b in copies if ts == first]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_product_pairs(spark, data_dir, scale):
    feed_dir = f"{data_dir}/{scale}"
    pairs = Counter()
    for bodies in first_copies(feed_dir).values():
        ids = {e.get("productId") for b in bodies for e in b if isinstance(e, dict)}
        ids = sorted(i for i in ids if isinstance(i, int))
        pairs.update(combinations(ids, 2))
    want = {p: n for p, n in pairs.items() if n >= 2}
    got = {(r["product_a"], r["product_b"]): r["carts"]
           for r in reports.product_pairs_in_carts(spark, feed_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_basket_sizes(spark, data_dir, scale):
    feed_dir = f"{data_dir}/{scale}"
    sizes = Counter(sum(1 for b in bodies for e in b if e is not None)
                    for bodies in first_copies(feed_dir).values())
    got = {r["lines"]: r["carts"] for r in reports.basket_size_distribution(spark, feed_dir).collect()}
    assert got == dict(sizes)
