"""The shop's own rules, on small made-up tables with hand-computed answers."""

import json
from datetime import datetime
from decimal import Decimal

from handloom.operators import admin, sellers
from handloom.operators.changes import (
    decide_requests, delete_products, moderate_sellers, register_users, toggle_wishlist,
)
from handloom.sources.schemas import (
    COMMANDS, CUSTOM_REQUESTS, ORDER_ITEMS, PRODUCT_IMAGES, PRODUCTS, SHOP_ORDERS,
    USERS,
)
from handloom.sources.tables import bundle_from

T0 = datetime(2025, 3, 1, 10, 0)


def _users(spark, rows):
    full = [(u, f"{n} X", n, "X", f"{n.lower()}@mail.test", None, role, status, T0)
            for u, n, role, status in rows]
    return spark.createDataFrame(full, USERS)


def _cmd(seq, kind, u_id, body, ts=T0):
    return (seq, ts, kind, u_id, body if isinstance(body, str) else json.dumps(body))


def test_approved_sellers_are_not_counted_as_sellers(spark):
    users = _users(spark, [(1, "Ann", "seller", "Pending"), (2, "Bo", "Seller", "Approved"),
                           (3, "Cy", "buyer", "Approved"), (4, "Di", "admin", "Approved")])
    t = bundle_from(spark, {"users": users})
    kpis = admin.platform_kpis(t).first()
    assert (kpis.total_sellers, kpis.total_buyers, kpis.pending_approvals) == (1, 1, 1)
    standing = {r.u_id: (r.area, r.blocked) for r in admin.account_standing(t).collect()}
    assert standing == {1: ("seller", True), 2: ("buyer", False), 3: ("buyer", False),
                        4: ("admin", False)}


def test_revenue_counts_capital_cancelled_unless_folded(spark):
    users = _users(spark, [(7, "Sel", "seller", "Approved")])
    prods = spark.createDataFrame(
        [(1, 7, None, "Mug", None, Decimal("10.00"), None, 1, None, "Active", None, None, None,
          None, None, None, T0)], PRODUCTS)
    orders = spark.createDataFrame(
        [(o, 9, 7, None, None, None, s, None, None, None, None, T0)
         for o, s in [(1, "cancelled"), (2, "Cancelled"), (3, "delivered"), (4, None)]],
        SHOP_ORDERS)
    items = spark.createDataFrame(
        [(o, o, 1, "Mug", 2, Decimal("10.00"), None, 0, None) for o in (1, 2, 3, 4)],
        ORDER_ITEMS)
    t = bundle_from(spark, {"users": users, "products": prods, "shop_orders": orders,
                            "order_items": items})
    exact = sellers.seller_revenue(t, False).first()
    folded = sellers.seller_revenue(t, True).first()
    assert exact.revenue == Decimal("40.00")
    assert folded.revenue == Decimal("20.00")
    counts = sellers.seller_order_counts(t).first()
    assert counts.order_count == 4


def test_moderation_register_wishlist_and_deletes(spark):
    users = _users(spark, [(1, "Adm", "admin", "Approved"), (2, "Sel", "seller", "Pending"),
                           (3, "Own", "seller", "Approved")])
    prods = spark.createDataFrame(
        [(p, 3, None, "P", None, Decimal("1.00"), None, 1, None, "Active", None, None, None,
          None, None, None, T0) for p in (1, 2)], PRODUCTS)
    imgs = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], PRODUCT_IMAGES)
    # made-up request log for the test
    log = [_cmd(1, "seller_decision", 1, {"target_u_id": 2, "action": "approve"}),
           _cmd(2, "seller_decision", 1, {"target_u_id": 2, "action": "reject"}),
           _cmd(3, "seller_decision", 2, {"target_u_id": 2, "action": "approve"}),
           _cmd(4, "register", None, {"seller_form": False, "first_name": " Neo ",
                                      "last_name": "", "email": " NEO@Mail.test\t"}),
           _cmd(5, "register", None, {"seller_form": True, "first_name": "Sam",
                                      "email": "sam@mail.test", "address": "1 Road"}),
           _cmd(6, "register", None, {"first_name": "Dup", "email": "neo@mail.test"}),
           _cmd(7, "wishlist_toggle", 2, {"p_id": 9}), _cmd(8, "wishlist_toggle", 2, {"p_id": 9}),
           _cmd(9, "wishlist_toggle", 2, {"p_id": 8}), _cmd(10, "wishlist_toggle", 2, {"p_id": 0}),
           _cmd(11, "product_delete", 3, {"p_id": 1}), _cmd(12, "product_delete", 1, {"p_id": 1}),
           _cmd(13, "product_delete", 1, {"p_id": 2})]
    t = bundle_from(spark, {"users": users, "products": prods, "product_images": imgs,
                            "commands": spark.createDataFrame(log, COMMANDS)})
    mod = {r.u_id: (r.u_role, r.approval_status) for r in moderate_sellers(t).report.collect()}
    assert mod[2] == ("Seller", "Rejected")
    reg = register_users(t)
    got = {r.seq: (r.u_email, r.u_name, r.u_role, r.approval_status, r.shop_name)
           for r in reg.report.collect()}
    assert got == {4: ("neo@mail.test", "Neo ", "buyer", "Approved", None),
                   5: ("sam@mail.test", "Sam ", "seller", "Pending", "Sam 's Shop")}
    assert {r.seq: r.reason for r in reg.rejected.collect()} == {6: "email_in_use"}
    wish = toggle_wishlist(t)
    assert [(r.u_id, r.p_id) for r in wish.report.collect()] == [(2, 8)]
    deleted = {r.p_id: (r.seq, r.deleted_by, r.images_removed)
               for r in delete_products(t).report.collect()}
    assert deleted == {1: (11, "owner", 0), 2: (13, "admin", 1)}


def test_decisions_only_by_the_addressed_seller(spark):
    users = _users(spark, [(7, "S", "seller", "Approved"), (8, "T", "seller", "Approved")])
    reqs = spark.createDataFrame(
        [(1, 5, 7, "Crochet Toy", None, None, None, None, None, None, 1, Decimal("800.00"),
          None, None, None, "pending", T0)], CUSTOM_REQUESTS)
    log = [_cmd(1, "request_decision", 8, {"cr_id": 1, "action": "accept", "final_price": 5}),
           _cmd(2, "request_decision", 7, {"cr_id": 1, "action": "accept", "final_price": 900.5,
                                           "delivery_time": "2 weeks"}),
           _cmd(3, "request_decision", 7, {"cr_id": 1, "action": "reject"})]
    t = bundle_from(spark, {"users": users, "custom_requests": reqs,
                            "commands": spark.createDataFrame(log, COMMANDS)})
    change = decide_requests(t)
    row = change.report.first()
    assert (row.status, row.final_price, row.delivery_time) == ("rejected", Decimal("900.50"),
                                                               "2 weeks")
    assert [r.seq for r in change.rejected.collect()] == [1]
