"""Plan checks: batch reports run no Python UDF and build no Cartesian product.

The only nested-loop joins allowed are the cross joins of one-row
aggregates (headline counts, the highest id of a table).
"""

import re

import pytest
from pyspark.sql import functions as F

from handloom.operators import catalog, sellers
from handloom.operators.common import join_spread, product_facts
from handloom.plans import jobs
from handloom.sources.tables import load_tables

REPORTS = [
    "payout_summary", "seller_dashboard", "seller_revenue", "seller_order_counts",
    "seller_pending_requests", "shop_profiles", "shop_list", "low_stock", "seller_inventory",
    "seller_order_lines", "seller_orders_report", "seller_recent_lines", "seller_requests",
    "seller_recent_reviews", "seller_top_products", "seller_scorecard", "seller_catalog",
    "seller_top_rated", "product_cards", "primary_images", "search_catalog", "gallery_catalog",
    "featured_products", "trending_products", "new_arrivals", "latest_collection",
    "occasion_sample", "occasion_shelves", "newest_shops", "related_products",
    "more_from_seller", "category_counts", "category_list", "product_details",
    "product_reviews", "product_ratings", "product_image_urls", "account_standing",
    "lookup_users", "buyer_directory", "seller_directory", "pending_approvals",
    "moderation_queue", "admin_orders", "platform_kpis", "user_stats", "product_status_stats",
    "order_status_stats", "revenue_trend", "order_status_share", "order_headers",
    "order_history", "order_lines", "order_receipt", "wishlist_items", "wishlist_ids",
    "buyer_requests", "buyer_complaints", "pending_reviews", "buyer_order_stats",
    "buyer_request_stats", "buyer_recent_orders", "buyer_recent_requests",
    "buyer_profile_summary", "quote_requests", "request_previews", "cart_lines", "cart_counts",
    "cart_totals", "active_coupons", "checkout_totals", "payment_amounts", "category_sales",
    "coupon_usage",
]

ONE_ROW_CROSS = {"platform_kpis", "order_status_share", "buyer_complaints", "wishlist_items",
                 "wishlist_ids", "buyer_profile_summary"}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_only_and_pairless(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_CROSS:
        assert "BroadcastNestedLoopJoin" not in plan


def _scan_lines(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_filters_and_columns_reach_the_scan(spark, small, monkeypatch):
    # ranking writes its input, which hides the scans, so the plan of that input is inspected
    monkeypatch.setattr(catalog, "rank_within", lambda df, *_: df.withColumn("rank", F.lit(1)))
    df = jobs.search_catalog(spark, small)
    scans = [s for s in _scan_lines(df) if "products.parquet" in s]
    assert len(scans) == 1
    assert all("PushedFilters: [IsNotNull(p_price), GreaterThanOrEqual(p_price" in s for s in scans)
    # the flagship job writes its table, so its operator's plan is inspected instead
    plan = sellers.monthly_earnings(load_tables(spark, small))
    orders = [s for s in _scan_lines(plan) if "shop_orders.parquet" in s]
    assert orders and all("total_amount" not in s for s in orders)
    assert any("Not(EqualTo(order_status,cancelled))" in s for s in orders)


def test_no_task_joins_all_lines_of_a_busy_product(spark, small):
    t = load_tables(spark, small)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = join_spread(t.order_items, product_facts(t), "p_id", busy_rows=20)
        tasks = lines.filter("p_id = 1").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 3 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 2
        plain = t.order_items.join(product_facts(t), "p_id", "left").select(lines.columns)
        assert lines.count() == plain.count() and lines.exceptAll(plain).isEmpty()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
