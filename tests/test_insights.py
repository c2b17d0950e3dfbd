"""Reports on past orders, on hand-made rows and against plain loops."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from handloom.operators import insights, recommendations
from handloom.plans import ranking
from handloom.sources.schemas import ALL_TABLES
from handloom.sources.tables import bundle_from, load_tables


def table(spark, name, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in ALL_TABLES[name]])


def test_each_problem_of_an_order_is_listed(spark):
    t = bundle_from(spark, {
        "users": table(spark, "users", "u_id long", [(1,)]),
        "coupons": table(spark, "coupons", "cp_id long, cp_code string, cp_discount_perc int", [(1, "TEN", 10)]),
        "order_items": table(spark, "order_items", "oi_id long, order_id long, price decimal(18,2), quantity int",
                             [(1, 1, Decimal("10.05"), 2), (2, 2, Decimal(5), None), (3, 9, Decimal(5), 1),
                              (4, 4, Decimal(50), 2)]),
        "shop_orders": table(
            spark, "shop_orders", "order_id long, u_id long, total_amount decimal(20,4), "
            "discount_amount decimal(20,4), coupon_used string",
            [(1, 1, Decimal("18.09"), Decimal("2.01"), "TEN"), (2, None, None, None, None),
             (3, 7, Decimal(1), Decimal(0), "ten"), (4, 1, Decimal(100), Decimal(0), "TEN")])})
    assert {tuple(r) for r in insights.audit_orders(t).collect()} == {
        (2, "unknown_buyer", None, None), (3, "total", Decimal(0), Decimal(1)), (3, "no_lines", None, None),
        (3, "unknown_buyer", None, None), (4, "discount", Decimal(10), Decimal(0))}
    assert [r["oi_id"] for r in insights.stray_lines(t).collect()] == [3]


def test_merged_accounts_keep_every_row_and_merge_once(spark, small):
    t = load_tables(spark, small)
    guests = spark.read.parquet(f"{small}/guest_cart.parquet")
    report, after = insights.merge_duplicate_accounts(t, guests)
    removed = {r["removed_u_id"]: r["kept_u_id"] for r in report.collect()}
    assert removed and after["users"].count() == t.users.count() - len(removed)
    for name, before in {"shop_orders": t.shop_orders, "reviews": t.reviews, "cart": t.cart,
                         "custom_requests": t.custom_requests, "guest_cart": guests}.items():
        key = before.columns[0]
        want = {r[key]: removed.get(r["u_id"], r["u_id"]) for r in before.select(key, "u_id").collect()}
        rows = after[name].select(key, "u_id").collect()
        assert len(rows) == len(want) and {r[key]: r["u_id"] for r in rows} == want
    assert insights.duplicate_accounts(t.replace(users=after["users"])).count() == 0


@pytest.mark.parametrize("block", [3, 256])
def test_huge_orders_are_paired_in_blocks(spark, block):
    rng = random.Random(6)
    held = {(order, p) for order in range(30) for p in rng.sample(range(60), 50 if order == 0 else 4)}
    shared = Counter(pair for order in range(30)
                     for pair in itertools.combinations(sorted(p for o, p in held if o == order), 2))
    found = insights.shared_baskets(spark.createDataFrame(list(held), "order_id long, p_id long"), block)
    assert {(r["a"], r["b"]): r["shared_orders"] for r in found.collect()} == shared


def test_pairs_and_candidates_are_spread_by_their_number(spark, small, monkeypatch):
    """Few bytes of purchases become many rows, which must not all meet in the same few tasks."""
    monkeypatch.setattr(ranking, "TASK_ROWS", 100)
    t = load_tables(spark, small)
    bought = recommendations.purchases(t).cache()
    pairs = insights.shared_baskets(bought.select("order_id", "p_id").distinct())
    found = recommendations.recommend(recommendations.learn(bought), bought, t.products)
    for rows in (pairs, found):
        assert rows.select(F.spark_partition_id()).distinct().count() > 4


def test_recommendations(spark, small):
    t = load_tables(spark, small)
    bought = recommendations.purchases(t).cache()
    found = recommendations.recommend(recommendations.learn(bought), bought, t.products).toPandas()
    own = set(map(tuple, bought.select("u_id", "p_id").collect()))
    active = {r["p_id"] for r in t.products.filter("p_status = 'Active'").collect()}
    buyers = {u for u, _ in own}
    assert set(found.u_id) == {u for u in buyers if active - {p for b, p in own if b == u}}
    assert not own & set(zip(found.u_id, found.p_id)) and set(found.p_id) <= active
    for u, rows in found.sort_values("rank").groupby("u_id"):
        left = len(active - {p for b, p in own if b == u})
        assert list(rows["rank"]) == list(range(1, min(10, left) + 1)) and rows.p_id.is_unique
        assert rows.score.is_monotonic_decreasing
    quality = recommendations.held_out_hits(bought, t.products).first()
    assert quality["hits"] * 2 >= quality["hits_by_popularity"] and quality["buyers"] > 0
