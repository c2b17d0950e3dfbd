"""The replayed log equals a plain loop that applies one command at a time, however it is cut."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from handloom.operators import replay
from handloom.plans import jobs
from handloom.plans.ranking import running
from handloom.sources.commands import parse_commands
from handloom.sources.schemas import ALL_TABLES
from handloom.sources.tables import Tables, bundle_from, load_tables
from handloom.streaming.snapshots import apply_batch


def whole(text):
    text = None if text is None else str(text).strip()
    return int(text) if text and text.lstrip("+-").isdigit() else None


class PlainShop:
    """The shop's tables as Python values, changed by one command at a time."""

    def __init__(self, t):
        rows = lambda name: [r.asDict() for r in t[name].collect()]
        self.users = {u["u_id"]: u for u in rows("users")}
        self.emails = [u["u_email"] for u in self.users.values()]
        self.products = {p["p_id"]: p for p in rows("products")}
        self.requests = {r["cr_id"]: r for r in rows("custom_requests")}
        self.codes = {c["cp_code"]: (c["cp_status"], c["cp_discount_perc"]) for c in rows("coupons")}
        self.cart = sorted(([c["cart_id"], c["u_id"], c["p_id"], c["quantity"]] for c in rows("cart")),
                           key=lambda c: c[0])
        self.images = {}
        for image in rows("product_images"):
            self.images[image["p_id"]] = self.images.get(image["p_id"], 0) + 1
        self.claims, self.sold, self.lines, self.added = {}, {}, 0, 10 ** 12

    def apply(self, c):
        kind, u, seq = c["kind"], c["u_id"], c["seq"]
        b = json.loads(c["payload"])
        role = self.users.get(u, {}).get("u_role")
        p_id = whole(b.get("p_id"))
        product = self.products.get(p_id)
        owns = role == "seller" and product is not None and product["seller_id"] == u
        mine = lambda p: [r for r in self.cart if r[1] == u and r[2] == p]
        if kind in ("cart_add", "cart_set", "cart_remove") and u is not None and p_id is not None:
            n = 1 if kind == "cart_add" and b.get("quantity") is None else whole(b.get("quantity"))
            if kind == "cart_add" and n is not None:
                if mine(p_id):
                    mine(p_id)[0][3] += n
                else:
                    self.added += 1
                    self.cart.append([self.added, u, p_id, n])
            elif kind == "cart_remove" or (n is not None and n < 1):
                self.cart = [r for r in self.cart if r[1:3] != [u, p_id]]
            elif n is not None:
                for r in mine(p_id):
                    r[3] = n
        elif kind == "cart_clear" and u is not None:
            self.cart = [r for r in self.cart if r[1] != u]
        elif kind == "coupon_claim" and u is not None and self.codes.get(b.get("code"), ("",))[0] == "active":
            self.claims[u] = b["code"]
        elif kind == "coupon_load" and role == "admin" and whole(b.get("discount")) is not None:
            if b.get("code") is not None:
                self.codes.setdefault(b["code"], ("active", whole(b["discount"])))
        elif kind == "seller_decision" and role == "admin":
            target = self.users.get(whole(b.get("target_u_id")))
            if target and b.get("action") == "approve":
                target["u_role"] = "Seller"
        elif kind == "admin_grant" and role == "admin" and b.get("email") is not None:
            for user in self.users.values():
                if user["u_email"] == b["email"]:
                    user["u_role"] = "admin"
            if b["email"] not in self.emails:
                self.emails.append(b["email"])
        elif kind == "register":
            email = (b.get("email") or "").strip().lower()
            form = str(b.get("seller_form")).strip().lower() == "true"
            if (b.get("first_name") or "").strip() and email and email not in self.emails:
                if not form or (b.get("address") or "").strip():
                    self.emails.append(email)
        elif kind == "product_edit" and owns:
            price = b.get("p_price")
            price = Decimal(0) if price is None else jobs_price(price)
            stock = 0 if b.get("p_stock") is None else whole(b["p_stock"])
            if price is not None and stock is not None:
                product["p_price"] = price
        elif kind == "images_replace" and owns and any(b.get("files") or []):
            self.images[p_id] = len([f for f in b["files"] if f])
        elif kind == "product_delete" and product is not None and (owns or role == "admin"):
            del self.products[p_id]
            if role == "admin":
                self.images.pop(p_id, None)
        elif kind == "request_decision":
            request = self.requests.get(whole(b.get("cr_id")))
            if request and role == "seller" and request["seller_id"] == u:
                request["status"] = "accepted" if b.get("action") == "accept" else "rejected"
                if b.get("action") == "accept":
                    price = b.get("final_price")
                    request["final_price"] = None if price is None else Decimal(str(price))
        elif kind == "checkout":
            self.sold[seq] = self.checkout(u)

    def checkout(self, u):
        rows = [r for r in self.cart if u is not None and r[1] == u]
        asked = [r for r in self.requests.values() if u is not None and r["u_id"] == u and r["status"] == "accepted"]
        if any(r[2] not in self.products for r in rows):
            return (u, "missing_product", None, None, None, None)
        if not rows and not asked:
            return (u, "empty", None, None, None, None)
        total = sum((self.products[r[2]]["p_price"] or 0) * (r[3] or 0) for r in rows)
        total += sum((r["final_price"] or r["estimated_price"] or 0) * (r["quantity"] or 0) for r in asked)
        code = self.claims.pop(u, None)
        discount = Decimal(total) * (self.codes[code][1] if code else 0) / 100
        self.cart = [r for r in self.cart if r[1] != u]
        self.lines += len(rows) + len(asked)
        for r in asked:
            r["status"] = "ordered"
        return (u, "placed", len(rows) + len(asked), Decimal(total), discount, code)


def jobs_price(text):
    try:
        return round(Decimal(str(text).strip()), 2)
    except ArithmeticError:
        return None


def busy_log(seed, length=500):
    """A made-up shop in which few users and products meet often, so that every rule matters."""
    rng = random.Random(seed)
    when = datetime(2025, 1, 1)
    users = [(i, f"u{i}@x", role) for i, role in enumerate(
        ["admin", "admin", "seller", "seller", "buyer", "buyer", "buyer", "Seller"])]
    any_user = lambda: rng.choice([0, 1, 2, 2, 3, 3, 4, 4, 5, 6, 99, None])
    products = [(p, 2 + p % 2, Decimal(p)) for p in range(1, 9)]
    bodies = {
        "cart_add": lambda: {"p_id": rng.randrange(1, 11), "quantity": rng.choice([None, 2, "3", -1, "x"])},
        "cart_set": lambda: {"p_id": rng.randrange(1, 11), "quantity": rng.choice([0, 4, "5"])},
        "cart_remove": lambda: {"p_id": rng.randrange(1, 11)}, "cart_clear": dict,
        "checkout": lambda: {"paid": rng.random() < 0.5},
        "coupon_claim": lambda: {"code": rng.choice(["TEN", "OLD", "NEW", "ten"])},
        "coupon_load": lambda: {"code": rng.choice(["NEW", "TEN"]), "discount": 20},
        "seller_decision": lambda: {"target_u_id": rng.randrange(8), "action": rng.choice(["approve", "reject"])},
        "admin_grant": lambda: {"email": f"u{rng.randrange(12)}@x"},
        "register": lambda: {"first_name": "A", "last_name": "B", "email": f"u{rng.randrange(12)}@X"},
        "product_edit": lambda: {"p_id": rng.randrange(1, 10), "p_price": str(rng.randrange(50)), "p_stock": "1"},
        "product_delete": lambda: {"p_id": rng.randrange(1, 30)},
        "images_replace": lambda: {"p_id": rng.randrange(1, 10), "files": ["a.jpg", "b.jpg"][:rng.randrange(3)]},
        "request_decision": lambda: {"cr_id": rng.randrange(1, 7), "action": rng.choice(["accept", "accept", "reject"]),
                                     "final_price": rng.choice([None, 0, 70])}}
    often = {"cart_add": 12, "checkout": 8, "request_decision": 4, "coupon_claim": 3, "product_edit": 4,
             "seller_decision": 0.4, "admin_grant": 0.6}
    kinds = rng.choices(list(bodies), [often.get(k, 1) for k in bodies], k=length)
    log = [(seq, when, kind, any_user(), json.dumps(bodies[kind]())) for seq, kind in enumerate(kinds, 1)]
    return {
        "users": ("u_id long, u_email string, u_role string", users),
        "products": ("p_id long, seller_id long, p_price decimal(18,2)", products),
        "product_images": ("img_id long, p_id long, image_url string", [(i, i % 9, "x") for i in range(12)]),
        "coupons": ("cp_id long, cp_code string, cp_discount_perc int, cp_status string",
                    [(1, "TEN", 10, "active"), (2, "OLD", 5, "expired")]),
        "custom_requests": ("cr_id long, u_id long, seller_id long, quantity int, estimated_price decimal(18,2), "
                            "final_price decimal(18,2), status string, product_type string",
                            [(i, 4 + i % 3, 2 + i % 2, i % 3 or None, Decimal(100 * i), None,
                              "accepted" if i < 3 else "pending", "Toy") for i in range(1, 7)]),
        "cart": ("cart_id long, u_id long, p_id long, quantity int",
                 [(1, 4, 1, 2), (2, 4, 1, 3), (3, 5, 2, None), (4, 6, 10, 1), (5, None, 3, 1), (6, 5, 5, 0)]),
        "commands": ("seq long, ts timestamp_ntz, kind string, u_id long, payload string", log)}


def bundle(spark, data):
    frames = {}
    for name, (schema, rows) in data.items():
        df = spark.createDataFrame(rows, schema)
        frames[name] = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(
            f.dataType).alias(f.name) for f in ALL_TABLES[name]])
    return bundle_from(spark, frames)


def told(report):
    return {r["seq"]: (r["u_id"], r["outcome"], r["line_count"], r["subtotal"], r["discount"], r["coupon_used"])
            for r in report.collect()}


def played(t):
    shop = PlainShop(t)
    seen = set()
    for c in sorted(t.commands.collect(), key=lambda c: c["seq"]):
        try:
            if c["seq"] not in seen:
                shop.apply(c)
        except json.JSONDecodeError:
            pass
        seen.add(c["seq"])
    return shop


@pytest.mark.parametrize("seed", [1, 2])
def test_checkouts_of_a_busy_log(spark, seed):
    t = bundle(spark, busy_log(seed))
    shop = played(t)
    outcomes = [s[1] for s in shop.sold.values()]
    assert min(outcomes.count(o) for o in ("placed", "empty", "missing_product")) > 3
    found = replay.replay_checkouts(replay.as_of_log(t, parse_commands(t)))
    assert told(found.report) == shop.sold


def test_checkouts_of_the_stored_log(spark, small):
    assert told(jobs.replay_checkouts(spark, small)) == played(load_tables(spark, small)).sold


@pytest.mark.parametrize("cuts", [[], [130]])
def test_batches_end_with_the_tables_of_a_plain_loop(spark, tmp_path, cuts):
    t = bundle(spark, busy_log(3))
    shop, claims = played(t), None
    now, log = t, t.commands
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, 10 ** 9], strict=True)):
        done = apply_batch(now, log.filter(f"seq > {a} and seq <= {b}"), f"{tmp_path}/{i}", claims)
        now = Tables(spark, {name: now[name] for name in ALL_TABLES} | {
            name: spark.read.schema(ALL_TABLES[name]).parquet(path) for name, path in done.paths.items()})
        claims = spark.read.schema(replay.CLAIMS).parquet(done.claims)
    stored = set(shop.users)
    assert {(r["u_id"], r["u_role"]) for r in now.users.collect() if r["u_id"] in stored} == {
        (u, user["u_role"]) for u, user in shop.users.items()}
    assert sorted(r["u_email"] for r in now.users.collect()) == sorted(shop.emails)
    assert {(r["p_id"], r["p_price"]) for r in now.products.collect()} == {
        (p, product["p_price"]) for p, product in shop.products.items()}
    assert now.product_images.count() == sum(shop.images.values())
    assert {(r["cr_id"], r["status"]) for r in now.custom_requests.collect()} == {
        (i, r["status"]) for i, r in shop.requests.items()}
    cart = lambda rows: sorted((u or -1, p, q or 0) for u, p, q in rows)
    assert cart((r["u_id"], r["p_id"], r["quantity"]) for r in now.cart.collect()) == cart(
        r[1:] for r in shop.cart)
    assert now.shop_orders.count() == sum(s[1] == "placed" for s in shop.sold.values())
    assert now.order_items.count() == shop.lines
    assert {(r["u_id"], r["code"]) for r in claims.collect()} == set(shop.claims.items())


def test_running_values_do_not_depend_on_how_rows_are_dealt(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, None]), i, rng.choice([None, 1, 5])) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running(spark.createDataFrame(rows, "k long, i long, v long"), ["k"], ["i"],
                        {"total": F.col("v")}, {"latest": F.col("v")}).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sums, lasts, want = {}, {}, set()
    for k, i, v in rows:
        sums[k] = sums.get(k, 0) + (v or 0)
        lasts[k] = v if v is not None else lasts.get(k)
        want.add((k, i, v, sums[k], lasts[k]))
    assert {tuple(r) for r in found} == want
