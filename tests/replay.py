"""A plain-Python replay of the warehouse, one snapshot and one row at a
time, written straight from the load rules. Slow and single-threaded on
purpose: it is the independent answer the Spark jobs are compared with on
small tables."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:Z|[+-]\d{2}:\d{2})?)?$")


def read(feed_dir, name):
    return pq.read_table(f"{feed_dir}/{name}.parquet").to_pylist()


def parse_time(text):
    import datetime as dt
    if text is None:
        return None
    m = TIME.match(text)
    if not m:
        return None
    day, clock = m.group(1), m.group(2) or "00:00:00"
    try:
        base = dt.datetime.strptime(day + " " + clock.split(".")[0], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if "." in clock:
        frac = clock.split(".")[1][:6].ljust(6, "0")
        base = base.replace(microsecond=int(frac))
    return base


def price4(x):
    if x is None:
        return None
    return Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def price_text(x):
    p = price4(x)
    if p is None:
        return None
    s = format(p, "f")
    s = s.rstrip("0").rstrip(".") if "." in s else s
    return s


def md5(s):
    return None if s is None else hashlib.md5(s.encode("utf-8")).hexdigest()


def norm(x):
    return x.lower().strip(" ")


def freeze(row):
    return tuple(sorted((k, json.dumps(v, sort_keys=True, default=str)) for k, v in row.items()))


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        f = freeze(r)
        if f not in seen:
            seen.add(f)
            out.append(r)
    return out


def cart_lines(cart_rows):
    lines = []
    for c in distinct(cart_rows):
        if c["id"] is None or c["products"] is None:
            continue
        try:
            body = json.loads(c["products"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for e in body:
            if isinstance(e, dict):
                pid, q = e.get("productId"), e.get("quantity")
                lines.append(dict(cart_id=c["id"], user_id=c["userId"], date=parse_time(c["date"]),
                                  product_id=pid if isinstance(pid, int) else None,
                                  quantity=q if isinstance(q, int) else None))
    return lines


def customer_attrs(u):
    def t(x):
        return "" if x is None else str(x)
    name, addr = u["name"] or {}, u["address"] or {}
    geo = addr.get("geolocation") or {}
    a = dict(full_name=t(name.get("firstname")) + " " + t(name.get("lastname")),
             username=u["username"], password=u["password"], email=u["email"], phone=u["phone"],
             full_address=f"{t(addr.get('number'))}, {t(addr.get('street'))}, {t(addr.get('city'))}, Atlanta, USA",
             geolocation=t(geo.get("lat")) + ", " + t(geo.get("long")))
    parts = [a[k] for k in ("full_name", "username", "password", "email", "phone", "full_address", "geolocation")]
    a["data_hash"] = None if any(p is None for p in parts) else md5("|".join(parts))
    return a


def conflicting(feed_dir):
    """(snapshot, check, id) -> different rows of one product or user id in a snapshot."""
    found = {}
    for name, check in (("product_feed", "dim_product.product_id"), ("user_feed", "dim_customer.customer_id")):
        for r in distinct(read(feed_dir, name)):
            if r["id"] is not None:
                key = r["snapshot_ts"], check, str(r["id"])
                found[key] = found.get(key, 0) + 1
    return {k: n for k, n in found.items() if n > 1}


def replay(feed_dir, new_carts_only=False, leave_out=()):
    prods, users, carts = read(feed_dir, "product_feed"), read(feed_dir, "user_feed"), read(feed_dir, "cart_feed")
    by_snap = defaultdict(lambda: defaultdict(list))
    for name, rows in (("p", prods), ("u", users), ("c", carts)):
        for r in rows:
            by_snap[r["snapshot_ts"]][name].append(r)
    categories, customers, products, headers, items = {}, [], {}, {}, []
    customer_status, product_status = [], []
    for s in sorted(set(by_snap) - set(leave_out)):
        staged_p = [r for r in distinct(by_snap[s]["p"]) if r["id"] is not None]
        staged_u = [r for r in distinct(by_snap[s]["u"]) if r["id"] is not None]
        # categories
        spell = defaultdict(list)
        for p in staged_p:
            if p["category"] is not None:
                spell[norm(p["category"])].append(p["category"].strip(" "))
        new = sorted((min(v), k) for k, v in spell.items() if k not in categories)
        nxt = max([c["category_sk"] for c in categories.values()], default=0)
        for name, k in new:
            nxt += 1
            categories[k] = dict(category_sk=nxt, category_name=name, created_at=s)
        # customers
        counts = defaultdict(int)
        for u in staged_u:
            counts[u["id"]] += 1
        if not any(v > 1 for v in counts.values()):
            opened = []
            for u in staged_u:
                cid = str(u["id"])
                a = customer_attrs(u)
                cur = [v for v in customers if v["customer_id"] == cid and v["is_current"]]
                status = "unchanged"
                if not cur:
                    opened.append((cid, a))
                    status = "new"
                elif cur[0]["data_hash"] is not None and a["data_hash"] is not None \
                        and cur[0]["data_hash"] != a["data_hash"]:
                    cur[0]["end_date"], cur[0]["is_current"] = s, False
                    opened.append((cid, a))
                    status = "changed"
                customer_status.append((s, cid, status, a["data_hash"] is None))
            nxt = max([v["customer_sk"] for v in customers], default=0)
            for cid, a in sorted(opened, key=lambda x: x[0]):
                nxt += 1
                customers.append(dict(customer_sk=nxt, customer_id=cid, start_date=s, end_date=None,
                                      is_current=True, **a))
        # products
        counts = defaultdict(int)
        for p in staged_p:
            counts[p["id"]] += 1
        if any(v > 1 for v in counts.values()):
            product_status += [(s, i, "failed") for i in counts]
        else:
            inserted = []
            for p in staged_p:
                if p["category"] is None or norm(p["category"]) not in categories:
                    product_status.append((s, p["id"], "skipped"))
                    continue
                h = None
                if p["title"] is not None and p["price"] is not None:
                    h = md5(p["title"] + "|" + p["category"] + "|" + price_text(p["price"]))
                rating = p["rating"] or {}
                attrs = dict(title=p["title"], price=price4(p["price"]), description=p["description"],
                             image_url=p["image"], rating_rate=rating.get("rate"),
                             rating_count=rating.get("count"), data_hash=h,
                             category_sk=categories[norm(p["category"])]["category_sk"])
                old = products.get(p["id"])
                if old is None:
                    inserted.append((p["id"], attrs))
                    product_status.append((s, p["id"], "inserted"))
                elif old["data_hash"] != h:
                    old.update(attrs)
                    old["updated_at"] = s
                    product_status.append((s, p["id"], "overwritten"))
                else:
                    product_status.append((s, p["id"], "unchanged"))
            nxt = max([v["product_sk"] for v in products.values()], default=0)
            for pid, attrs in sorted(inserted, key=lambda x: x[0]):
                nxt += 1
                products[pid] = dict(product_sk=nxt, product_id=pid, created_at=s, updated_at=s, **attrs)
        # headers
        lines = cart_lines(by_snap[s]["c"])
        price_of = defaultdict(list)
        for p in staged_p:
            price_of[p["id"]].append(p["price"])
        groups = {}
        for ln in lines:
            for price in price_of.get(None if ln["product_id"] is None else str(ln["product_id"]), []):
                g = groups.setdefault((ln["cart_id"], ln["user_id"], ln["date"]), [None, None])
                if ln["quantity"] is not None:
                    g[0] = (g[0] or 0) + ln["quantity"]
                    if price is not None:
                        g[1] = (g[1] or Decimal(0)) + ln["quantity"] * price4(price)
        best = {}
        for (cid, uid, date), (units, value) in groups.items():
            order = (date is None, date or 0, uid is None, uid or 0)
            if cid not in best or order < best[cid][0]:
                best[cid] = (order, uid, date, units, value)
        loaded_now = []
        for cid in sorted(best, key=str):
            if str(cid) in headers:
                continue
            _, uid, date, units, value = best[cid]
            cur = [v for v in customers if v["customer_id"] == str(uid) and v["is_current"]]
            loaded_now.append(str(cid))
            headers[str(cid)] = dict(cart_id=str(cid), customer_sk=cur[0]["customer_sk"] if cur else None,
                                     cart_date=date.date() if date else None, total_items=units,
                                     total_value=value, user_id=uid, loaded_at=s)
        nxt = max([h.get("cart_sk", 0) for h in headers.values()], default=0)
        for cid in loaded_now:
            nxt += 1
            headers[cid]["cart_sk"] = nxt
        # items
        for ln in lines:
            h = headers.get(str(ln["cart_id"]))
            if new_carts_only and (h is None or h["loaded_at"] != s):
                continue
            prod = products.get(None if ln["product_id"] is None else str(ln["product_id"]))
            price = prod["price"] if prod else None
            total = None if price is None or ln["quantity"] is None else ln["quantity"] * price
            items.append(dict(cart_sk=h["cart_sk"] if h else None, product_sk=prod["product_sk"] if prod else None,
                              cart_id=ln["cart_id"], product_id=ln["product_id"], quantity=ln["quantity"],
                              price=price, total=total, created_at=s))
    return dict(dim_category=list(categories.values()), dim_customer=customers,
                dim_product=list(products.values()), fact_cart=list(headers.values()), fact_cart_item=items,
                customer_status=customer_status, product_status=product_status)
