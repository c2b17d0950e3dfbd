"""Platform administration: account lists, moderation queues and KPI panels.

Statuses are compared exactly, as the administration pages always have:
an approved seller carries role ``Seller`` and is not counted among
``seller`` accounts, and only ``Delivered``/``Cancelled`` (capitalised) are
completed or cancelled orders here.  The trend and share panels compare
statuses ignoring case.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import day_of
from ..plans.ranking import rank_within
from ..sources.tables import Tables
from .common import join_spread, product_facts, shop_of_user


def account_standing(t: Tables) -> DataFrame:
    """Which area each account may use, and whether a seller is blocked."""
    role = F.col("u_role")
    area = (F.when(role == "admin", "admin").when(role == "seller", "seller")
            .otherwise("buyer"))
    blocked = F.coalesce((role == "seller") & F.col("approval_status").isin("Pending", "Rejected"),
                         F.lit(False))
    return t.users.select("u_id", area.alias("area"), blocked.alias("blocked"))


def lookup_users(t: Tables, keys: DataFrame, by: str = "id") -> DataFrame:
    """Resolve keys (a one-column ``key`` frame) to users by id or exact e-mail."""
    users = t.users.select("u_id", "u_email", "u_name", "u_role", "approval_status")
    keys = keys.select(F.col("key").cast("string").alias("key")).distinct()
    if by == "email":
        cond = keys["key"] == users["u_email"]
    elif by == "id":
        cond = keys["key"].try_cast("long") == users["u_id"]
    else:
        raise ValueError("by must be 'id' or 'email'")
    return keys.join(users, cond).select("key", "u_id", "u_email", "u_name", "u_role",
                                         "approval_status")


def _newest_first(df: DataFrame, key: str) -> DataFrame:
    return rank_within(df, [], [F.col("created_at").desc_nulls_last(), F.col(key)])


def buyer_directory(t: Tables) -> DataFrame:
    """Accounts with role exactly ``buyer``, newest first."""
    buyers = t.users.filter(F.col("u_role") == "buyer").select(
        "u_id", "u_name", "u_email", "phone_number", "approval_status", "created_at")
    return _newest_first(buyers, "u_id")


def seller_directory(t: Tables) -> DataFrame:
    """Accounts with role exactly ``seller`` and their shop name, newest first."""
    shops = shop_of_user(t).select("u_id", "shop_name")
    sellers = t.users.filter(F.col("u_role") == "seller").join(shops, "u_id", "left").select(
        "u_id", "u_name", "u_email", "approval_status", "created_at", "shop_name")
    return _newest_first(sellers, "u_id")


def pending_approvals(t: Tables) -> DataFrame:
    """Accounts of any role awaiting approval, with shop name if any, newest first."""
    shops = shop_of_user(t).select("u_id", "shop_name")
    pending = (t.users.filter(F.col("approval_status") == "Pending").join(shops, "u_id", "left")
               .select("u_id", "u_name", "u_email", "u_role", "created_at", "shop_name"))
    return _newest_first(pending, "u_id")


def moderation_queue(t: Tables, status: str | None = None) -> DataFrame:
    """Products with their shop name (through the owner's account), newest first."""
    prods = t.products
    if status:
        prods = prods.filter(F.col("p_status") == status)
    owners = t.users.select(F.col("u_id").alias("seller_id"))
    shops = shop_of_user(t).select(F.col("u_id").alias("seller_id"), "shop_name")
    shop_via_user = owners.join(shops, "seller_id")
    out = prods.join(shop_via_user, "seller_id", "left").select(
        "p_id", "seller_id", "p_name", "p_price", "p_stock", "p_status", "created_at",
        "shop_name")
    return _newest_first(out, "p_id")


def admin_orders(t: Tables) -> DataFrame:
    """Orders of known buyers with header shop, first product name, first image, line count.

    The three per-order lookups are one aggregation over the order's lines.
    """
    facts = product_facts(t).drop("product_seller", "current_price")
    lines = join_spread(t.order_items.select("oi_id", "order_id", "p_id"), facts, "p_id")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.min_by("current_name", F.when(F.col("product_exists"), F.col("oi_id"))).alias("p_name"),
        F.min_by("product_image", F.when(F.col("has_image"), F.col("oi_id")))
        .alias("p_image"))
    buyers = t.users.select("u_id", F.col("u_name").alias("buyer_name"))
    shops = shop_of_user(t).select(F.col("u_id").alias("seller_id"), "shop_name")
    orders = t.shop_orders.join(buyers, "u_id").join(shops, "seller_id", "left")
    return orders.join(per_order, "order_id", "left").select(
        "order_id", "buyer_name", "order_status", "total_amount", "created_at", "shop_name",
        "p_name", "p_image", F.coalesce("item_count", F.lit(0)).alias("item_count"))


def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False)))


def platform_kpis(t: Tables) -> DataFrame:
    """Headline counts: sellers, buyers, live products, pending approvals (one row)."""
    u = t.users.agg(
        _count_if(F.col("u_role") == "seller").alias("total_sellers"),
        _count_if(F.col("u_role") == "buyer").alias("total_buyers"),
        _count_if(F.col("approval_status") == "Pending").alias("pending_approvals"))
    p = t.products.agg(_count_if(F.col("p_status") == "Active").alias("live_products"))
    return u.crossJoin(p).select("total_sellers", "total_buyers", "live_products",
                                 "pending_approvals")


def user_stats(t: Tables) -> DataFrame:
    """Sellers in total, approved and suspended; buyers; pending applications (one row)."""
    seller = F.col("u_role") == "seller"
    return t.users.agg(
        _count_if(seller).alias("total_sellers"),
        _count_if(seller & (F.col("approval_status") == "Approved")).alias("active_sellers"),
        _count_if(seller & (F.col("approval_status") == "Rejected")).alias("suspended_sellers"),
        _count_if(F.col("u_role") == "buyer").alias("total_buyers"),
        _count_if(F.col("approval_status") == "Pending").alias("pending_apps"))


def product_status_stats(t: Tables) -> DataFrame:
    """Products in total and with status exactly Active, Pending and Reported (one row)."""
    s = F.col("p_status")
    return t.products.agg(
        F.count(F.lit(1)).alias("total"), _count_if(s == "Active").alias("active"),
        _count_if(s == "Pending").alias("pending"), _count_if(s == "Reported").alias("reported"))


def order_status_stats(t: Tables) -> DataFrame:
    """Orders of known buyers: total, active, Delivered, Cancelled, open order value."""
    s = F.col("order_status")
    orders = t.shop_orders.join(t.users.select("u_id"), "u_id", "left_semi")
    active = ~F.coalesce(s.isin("Delivered", "Cancelled"), F.lit(False))
    return orders.agg(
        F.count(F.lit(1)).alias("total"), _count_if(active).alias("active"),
        _count_if(s == "Delivered").alias("completed"),
        _count_if(s == "Cancelled").alias("cancelled"),
        F.coalesce(F.sum(F.when(active, F.col("total_amount"))), F.lit(0))
        .cast("decimal(38,4)").alias("open_order_value"))


SPANS = {"7d": 7, "30d": 30}


def revenue_trend(t: Tables, as_of: dt.date, span: str = "30d") -> DataFrame:
    """Daily value and count of orders not cancelled (any case) over a trailing window."""
    if span == "6m":
        start = _months_back(as_of, 6)
    else:
        start = as_of - dt.timedelta(days=SPANS[span] - 1)
    spark = t.spark
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("day"))
    day = day_of("created_at")
    orders = (t.shop_orders
              .filter((F.col("created_at") >= _wall_clock(start))
                      & (F.col("created_at") < _wall_clock(as_of + dt.timedelta(days=1))))
              .filter(~F.coalesce(F.lower("order_status") == "cancelled", F.lit(False)))
              .groupBy(day.alias("day"))
              .agg(F.sum("total_amount").alias("value"), F.count(F.lit(1)).alias("order_count")))
    return days.join(orders, "day", "left").select(
        "day", F.coalesce("value", F.lit(0)).cast("decimal(38,4)").alias("value"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"))


def _wall_clock(day: dt.date):
    """Midnight of ``day`` as a zone-less timestamp, whatever the session's time zone."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def _months_back(day: dt.date, months: int) -> dt.date:
    """The day after the same day ``months`` months earlier (clamped to month end)."""
    y, m = day.year, day.month - months
    while m <= 0:
        m += 12
        y -= 1
    d = min(day.day, calendar.monthrange(y, m)[1])
    return dt.date(y, m, d) + dt.timedelta(days=1)


def order_status_share(t: Tables) -> DataFrame:
    """Percent of orders completed, active, cancelled or refunded (statuses ignoring case)."""
    s = F.lower("order_status")
    bucket = (F.when(s == "delivered", "completed").when(s == "cancelled", "cancelled")
              .when(s == "refunded", "refunded").otherwise("active"))
    counts = t.shop_orders.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    spark = t.spark
    buckets = spark.createDataFrame([(b,) for b in ("completed", "active", "cancelled",
                                                    "refunded")], "bucket string")
    total = counts.agg(F.sum("n").alias("all"))
    out = buckets.join(counts, "bucket", "left").crossJoin(total)
    orders = F.coalesce("n", F.lit(0))
    return out.select(
        "bucket", orders.alias("orders"),
        F.when(F.coalesce("all", F.lit(0)) > 0, orders * 100.0 / F.col("all"))
        .otherwise(F.lit(0.0)).alias("percent"))


def admin_dashboard(t: Tables) -> DataFrame:
    """Platform counts, product and order summaries and the top shop, in one row."""
    from .sellers import seller_leaderboard
    kpis = platform_kpis(t)
    prod = product_status_stats(t).select(
        F.col("total").alias("products_total"), F.col("pending").alias("products_pending"),
        F.col("reported").alias("products_reported"))
    orders = order_status_stats(t).select(
        F.col("total").alias("orders_total"), F.col("active").alias("orders_active"),
        F.col("completed").alias("orders_completed"),
        F.col("cancelled").alias("orders_cancelled"), "open_order_value")
    top = seller_leaderboard(t, 1).agg(F.max("seller_id").alias("top_shop_id"))
    return kpis.crossJoin(prod).crossJoin(orders).crossJoin(top)

