"""Seller analytics: revenue, commission and payouts, dashboards and shop pages.

Revenue is attributed per order line: a catalog line earns for its
product's seller, a custom line for its request's seller.  Lines of deleted
products earn nothing, coupons never reduce seller revenue, and an order is
counted unless its status is NULL or exactly ``cancelled`` (an admin's
``Cancelled`` still counts) -- the rule the shop has always applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    is_paid, line_amount, mean_rating, money_text, month_of, status_text,
)
from ..plans.ranking import bounded_broadcast, first_k, rank_within, top_k
from ..sources.tables import Tables
from .common import (
    attributed_lines, counted_status, only, primary_images, review_totals, shop_of_user,
    users_with_role,
)

COMMISSION = "0.10"
NET_SHARE = "0.90"


def monthly_earnings(t: Tables, seller: int | None = None) -> DataFrame:
    """Per seller and ``yyyy-MM`` of the order: gross catalog revenue, 10% commission, 90% net.

    Lines are first summed per (product, month), which collapses a
    best-selling product's lines on the map side, and only then joined to
    products to find the seller.
    """
    orders = (t.shop_orders.filter(counted_status())
              .select("order_id", month_of("created_at").alias("month")))
    items = t.order_items.filter(F.col("p_id").isNotNull()).select(
        "order_id", "p_id", line_amount("price", "quantity").alias("amount"))
    per_product = (items.join(orders, "order_id")
                   .groupBy("p_id", "month").agg(F.sum("amount").alias("amount")))
    prods = t.products.select("p_id", "seller_id")
    if seller is not None:
        prods = prods.filter(F.col("seller_id") == seller)
    gross = (per_product.join(prods, "p_id")
             .groupBy("seller_id", "month").agg(F.sum("amount").alias("gross")))
    return gross.select(
        "seller_id", "month",
        F.col("gross").cast("decimal(38,2)").alias("gross_revenue"),
        (F.col("gross") * F.lit(COMMISSION).cast("decimal(2,2)")).cast("decimal(38,4)")
        .alias("commission"),
        (F.col("gross") * F.lit(NET_SHARE).cast("decimal(2,2)")).cast("decimal(38,4)")
        .alias("net_earnings"),
    )


def payout_summary(t: Tables, monthly: DataFrame | None = None,
                   seller: int | None = None) -> DataFrame:
    """Payout due (net of the latest month with sales) and lifetime earnings per seller."""
    monthly = monthly if monthly is not None else monthly_earnings(t)
    per_seller = monthly.groupBy("seller_id").agg(
        F.max("month").alias("last_sales_month"),
        F.max_by("net_earnings", "month").alias("payout"),
        F.sum("gross_revenue").alias("lifetime_gross"))
    sellers = users_with_role(t, "seller").select(F.col("u_id").alias("seller_id"))
    joined = sellers.join(per_seller, "seller_id", "full_outer")
    gross = F.coalesce(F.col("lifetime_gross"), F.lit(0)).cast("decimal(38,2)")
    return only(joined, "seller_id", seller).select(
        "seller_id", "last_sales_month",
        F.when(F.col("last_sales_month").isNull(), F.lit(0)).otherwise(F.col("payout"))
        .cast("decimal(38,4)").alias("payout"),
        gross.alias("lifetime_gross"),
        (gross * F.lit(NET_SHARE).cast("decimal(2,2)")).cast("decimal(38,4)")
        .alias("lifetime_net"))


def _revenue_parts(t: Tables, fold_case: bool) -> DataFrame:
    """Catalog and custom revenue per seller over counted orders.

    Lines are summed per product and per request first (a best seller's
    lines collapse in the map-side partial aggregate), then joined to their
    owner and summed per seller.
    """
    orders = t.shop_orders.filter(counted_status(fold_case=fold_case)).select("order_id")
    lines = t.order_items.join(orders, "order_id", "left_semi")
    amount = line_amount("price", "quantity")
    per_product = (lines.filter(F.col("p_id").isNotNull()).groupBy("p_id")
                   .agg(F.sum(amount).alias("amt")))
    per_request = (lines.filter((F.col("is_custom") == 1) & F.col("custom_request_id").isNotNull())
                   .groupBy("custom_request_id").agg(F.sum(amount).alias("amt")))
    catalog = per_product.join(t.products.select("p_id", "seller_id"), "p_id").select(
        "seller_id", F.col("amt").alias("catalog"), F.lit(None).alias("custom"))
    custom = per_request.join(
        t.custom_requests.select(F.col("cr_id").alias("custom_request_id"), "seller_id"),
        "custom_request_id").select("seller_id", F.lit(None).alias("catalog"),
                                    F.col("amt").alias("custom"))
    return (catalog.unionByName(custom).groupBy("seller_id")
            .agg(F.sum("catalog").alias("catalog"), F.sum("custom").alias("custom")))


def _money0(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")


def seller_revenue(t: Tables, fold_case: bool = False) -> DataFrame:
    """Catalog plus custom revenue per seller; idle sellers get zeros."""
    sellers = users_with_role(t, "seller", fold_case).select(F.col("u_id").alias("seller_id"))
    parts = _revenue_parts(t, fold_case)
    joined = sellers.join(parts, "seller_id", "left")
    return joined.select(
        F.lit(fold_case).alias("fold_case"), "seller_id",
        _money0("catalog").alias("catalog_revenue"), _money0("custom").alias("custom_revenue"),
        (_money0("catalog") + _money0("custom")).cast("decimal(38,2)").alias("revenue"))


def seller_order_counts(t: Tables) -> DataFrame:
    """Distinct existing orders, any status, holding a line the seller owns.

    Distinct (product, order) and (request, order) pairs are taken first, so
    a best seller's many lines per order shrink before the owner joins.
    """
    items = t.order_items.join(t.shop_orders.select("order_id"), "order_id", "left_semi")
    by_product = (items.select("p_id", "order_id").filter(F.col("p_id").isNotNull()).distinct()
                  .join(t.products.select("p_id", F.col("seller_id").alias("owner")), "p_id")
                  .select("owner", "order_id"))
    by_request = (items.select("custom_request_id", "order_id")
                  .filter(F.col("custom_request_id").isNotNull()).distinct()
                  .join(t.custom_requests.select(F.col("cr_id").alias("custom_request_id"),
                                                 F.col("seller_id").alias("owner")),
                        "custom_request_id")
                  .select("owner", "order_id"))
    owned = (by_product.unionByName(by_request).groupBy("owner")
             .agg(F.count_distinct("order_id").alias("order_count")))
    sellers = users_with_role(t, "seller").select(F.col("u_id").alias("seller_id"))
    return (sellers.join(owned, sellers.seller_id == owned.owner, "left")
            .select("seller_id", F.coalesce("order_count", F.lit(0)).alias("order_count")))


def seller_pending_requests(t: Tables) -> DataFrame:
    """Custom requests with status exactly ``pending`` per seller."""
    pending = (t.custom_requests.filter(F.col("status") == "pending")
               .groupBy("seller_id").agg(F.count(F.lit(1)).alias("n")))
    sellers = users_with_role(t, "seller").select(F.col("u_id").alias("seller_id"))
    return (sellers.join(pending, "seller_id", "left")
            .select("seller_id", F.coalesce("n", F.lit(0)).alias("pending_requests")))


def seller_dashboard(t: Tables, seller: int | None = None) -> DataFrame:
    """Revenue parts, orders touched and pending requests for every ``seller`` account."""
    rev = only(seller_revenue(t).drop("fold_case"), "seller_id", seller)
    return (rev.join(seller_order_counts(t), "seller_id", "left")
            .join(seller_pending_requests(t), "seller_id", "left")
            .select("seller_id", "catalog_revenue", "custom_revenue",
                    F.col("revenue").alias("total_revenue"), "order_count", "pending_requests"))


def shop_profiles(t: Tables) -> DataFrame:
    """Public profile of every shop with its owner's name and member-since time."""
    owners = t.users.select(F.col("u_id"), F.col("u_name").alias("owner_name"),
                            F.col("created_at").alias("member_since"))
    return (t.seller_profiles.join(owners, "u_id")
            .select("sp_id", F.col("u_id").alias("seller_id"), "shop_name", "shop_description",
                    "seller_bio", "address", "workshop_address", "owner_name", "member_since"))


def shop_list(t: Tables) -> DataFrame:
    """Every shop with its owner's first and last name, in binary shop-name order."""
    owners = t.users.select("u_id", "first_name", "last_name")
    shops = (t.seller_profiles.join(owners, "u_id")
             .select("sp_id", F.col("u_id").alias("seller_id"), "shop_name", "first_name",
                     "last_name"))
    return rank_within(shops, [], [F.col("shop_name").asc_nulls_first(), F.col("sp_id")])


def low_stock(t: Tables, threshold: int = 5, seller: int | None = None) -> DataFrame:
    """Products with ``p_stock <= threshold``, lowest stock first within each seller."""
    low = only(t.products, "seller_id", seller).filter(F.col("p_stock") <= threshold).select(
        "seller_id", "p_id", "p_name", "p_stock")
    return rank_within(low, ["seller_id"], [F.col("p_stock"), F.col("p_id")])


def seller_inventory(t: Tables, seller: int | None = None) -> DataFrame:
    """Each seller's products with category, main image and low-stock flag, newest first."""
    cats = bounded_broadcast(t.categories.select("c_id", "c_name"))
    imgs = primary_images(t).select("p_id", F.col("image_url").alias("main_image"))
    inv = (only(t.products, "seller_id", seller).select(
        "seller_id", "p_id", "p_name", "p_price", "p_stock", "p_status",
                             "c_id", "created_at")
           .join(cats, "c_id", "left").join(imgs, "p_id", "left")
           .withColumn("low_stock", F.col("p_stock") <= 5))
    ranked = rank_within(inv, ["seller_id"], [F.col("created_at").desc_nulls_last(),
                                              F.col("p_id")])
    return ranked.select("seller_id", "p_id", "p_name", "p_price", "p_stock", "p_status",
                         "c_name", "main_image", "low_stock", "rank")


def _owned_lines(t: Tables, images: bool = False) -> DataFrame:
    """Lines of existing orders with a known buyer, with their single owner.

    The owner is the existing product's seller, else the request's seller.
    """
    orders = t.shop_orders.select("order_id", F.col("u_id").alias("buyer_id"), "order_status",
                                  "created_at", "payment_method", "razorpay_payment_id",
                                  F.col("seller_id").alias("header_seller"))
    buyers = t.users.select(F.col("u_id").alias("buyer_id"), F.col("u_name").alias("buyer_name"))
    lines = attributed_lines(t, images).join(orders, "order_id").join(buyers, "buyer_id")
    return lines


def seller_order_lines(t: Tables, seller: int | None = None) -> DataFrame:
    """Every seller's order lines, catalog and custom, with buyer, amount and payment state."""
    lines = _owned_lines(t, images=True)
    owner = F.when(F.col("product_exists"), F.col("product_seller")).when(
        F.col("request_exists"), F.col("request_seller"))
    lines = only(lines.withColumn("seller_id", owner).filter(
        F.col("product_exists") | F.col("request_exists")), "seller_id", seller)
    shops = shop_of_user(t).select(F.col("u_id").alias("seller_id"), "shop_name")
    out = lines.join(shops, "seller_id", "left")
    return out.select(
        "oi_id", "order_id", "seller_id", "buyer_name",
        F.coalesce(F.when(F.col("product_exists"), F.col("current_name")),
                   F.col("product_name")).alias("item_name"),
        "quantity", F.col("amount").cast("decimal(29,2)").alias("amount"), "order_status",
        "created_at", "shop_name",
        F.coalesce(F.when(F.col("product_exists"), F.col("product_image")),
                   F.col("request_image")).alias("image"),
        "is_custom", "payment_method",
        F.coalesce(is_paid("payment_method", "razorpay_payment_id"), F.lit(False)).alias("paid"))


def seller_orders_report(t: Tables) -> DataFrame:
    """The seller orders page as text: amount, day, payment label and status."""
    lines = seller_order_lines(t)
    return lines.select(
        "oi_id", "seller_id", money_text("amount").alias("amount_text"),
        F.date_format("created_at", "yyyy-MM-dd").alias("day"),
        F.when(F.col("paid"), F.lit("Paid (Razorpay)")).otherwise(F.lit("COD / Pending"))
        .alias("payment_label"),
        status_text("order_status").alias("status_text"))


def seller_recent_lines(t: Tables, k: int = 10) -> DataFrame:
    """Each seller's k latest lines; a line may belong to its product's and its request's seller."""
    lines = _owned_lines(t)
    owners = F.array_distinct(F.filter(
        F.array(F.when(F.col("product_exists"), F.col("product_seller")),
                F.when(F.col("request_exists"), F.col("request_seller"))),
        lambda x: x.isNotNull()))
    owned = lines.withColumn("seller_id", F.explode(owners))
    ranked = top_k(owned, ["seller_id"], [F.col("created_at").desc_nulls_last(),
                                          F.col("oi_id")], k)
    shops = shop_of_user(t).select(F.col("u_id").alias("header_seller"),
                                   F.col("shop_name").alias("header_shop"))
    return ranked.join(shops, "header_seller", "left").select(
        "seller_id", "rank", "oi_id", "order_id", "buyer_name",
        F.coalesce(F.when(F.col("product_exists"), F.col("current_name")),
                   F.col("product_name")).alias("display_name"),
        "quantity", F.col("amount").cast("decimal(29,2)").alias("amount"), "order_status",
        "created_at", "header_shop", "is_custom")


def seller_requests(t: Tables, seller: int | None = None) -> DataFrame:
    """Custom requests each seller received, with the buyer's name, newest first."""
    buyers = t.users.select("u_id", F.col("u_name").alias("buyer_name"))
    reqs = only(t.custom_requests, "seller_id", seller).join(buyers, "u_id").select(
        "cr_id", "seller_id", "buyer_name", "product_type", "product_size", "color_complexity",
        "personalization_details", "quantity", "estimated_price", "final_price", "status",
        "created_at")
    return rank_within(reqs, ["seller_id"], [F.col("created_at").desc_nulls_last(),
                                             F.col("cr_id")])


def seller_recent_reviews(t: Tables, k: int = 4, seller: int | None = None) -> DataFrame:
    """Each seller's k latest reviews with reviewer and product name."""
    users = t.users.select("u_id", F.col("u_name").alias("reviewer_name"))
    prods = only(t.products, "seller_id", seller).select(
        "p_id", "seller_id", F.col("p_name").alias("product_name"))
    revs = t.reviews.join(users, "u_id").join(prods, "p_id")
    ranked = top_k(revs, ["seller_id"], [F.col("created_at").desc_nulls_last(), F.col("r_id")],
                   k)
    return ranked.select("seller_id", "rank", "r_id", "rating", "comment", "created_at",
                         "reviewer_name", "product_name")


def seller_top_products(t: Tables, k: int = 5, fanout: bool = True,
                        seller: int | None = None) -> DataFrame:
    """Each seller's k best-selling products by units, counting every order status.

    With ``fanout`` units and revenue are multiplied by the image count, as
    the shop's page computes them; without it they are the true sums.
    """
    sold = (t.order_items.filter(F.col("p_id").isNotNull())
            .groupBy("p_id").agg(F.sum("quantity").alias("units"),
                                 F.sum(line_amount("price", "quantity")).alias("rev")))
    imgs = primary_images(t)
    prods = only(t.products, "seller_id", seller).select("p_id", "seller_id", "p_name")
    per = prods.join(sold, "p_id").join(imgs, "p_id", "left")
    factor = (F.greatest(F.coalesce("image_count", F.lit(0)), F.lit(1)) if fanout
              else F.lit(1))
    per = per.select("seller_id", "p_id", "p_name", "image_url",
                     (F.col("units") * factor).cast("long").alias("sold_count"),
                     (F.col("rev") * factor).cast("decimal(38,2)").alias("revenue"))
    ranked = top_k(per, ["seller_id"], [F.col("sold_count").desc_nulls_last(), F.col("p_id")],
                   k)
    return ranked.select("seller_id", "rank", "p_id", "p_name", "sold_count", "revenue",
                         "image_url")


def seller_scorecard(t: Tables) -> DataFrame:
    """Per shop: products, orders containing them, exact mean rating, reviews, requests."""
    shops = (t.seller_profiles.select("u_id").filter(F.col("u_id").isNotNull()).distinct()
             .join(t.users.select("u_id"), "u_id", "left_semi")
             .select(F.col("u_id").alias("seller_id")))
    prods = t.products.select("p_id", "seller_id")
    n_products = prods.groupBy("seller_id").agg(F.count(F.lit(1)).alias("product_count"))
    # distinct (p_id, order) pairs first: collapses the lines of a best seller
    pairs = t.order_items.select("p_id", "order_id").filter(
        F.col("p_id").isNotNull() & F.col("order_id").isNotNull()).distinct()
    orders = (pairs.join(prods, "p_id").groupBy("seller_id")
              .agg(F.count_distinct("order_id").alias("orders_completed")))
    revs = (review_totals(t).join(prods, "p_id").groupBy("seller_id")
            .agg(F.sum("rating_sum").alias("rs"), F.sum("n_ratings").alias("nr"),
                 F.sum("n_reviews").alias("review_count")))
    reqs = t.custom_requests.groupBy("seller_id").agg(F.count(F.lit(1)).alias("request_count"))
    out = (shops.join(n_products, "seller_id", "left").join(orders, "seller_id", "left")
           .join(revs, "seller_id", "left").join(reqs, "seller_id", "left"))
    return out.select(
        "seller_id", F.coalesce("product_count", F.lit(0)).alias("product_count"),
        F.coalesce("orders_completed", F.lit(0)).alias("orders_completed"),
        mean_rating(F.coalesce("rs", F.lit(0)), F.coalesce("nr", F.lit(0))).alias("avg_rating"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        F.coalesce("request_count", F.lit(0)).alias("request_count"),
        F.lit("Yes").alias("accepts_custom"))


def seller_leaderboard(t: Tables, k: int = 3) -> DataFrame:
    """The k shops with the most revenue (statuses compared ignoring case)."""
    shops = (t.seller_profiles.groupBy("u_id")
             .agg(F.min_by("shop_name", "sp_id").alias("shop_name"))
             .withColumnRenamed("u_id", "seller_id"))
    rev = _revenue_parts(t, fold_case=True).select(
        "seller_id", (_money0("catalog") + _money0("custom")).alias("revenue"))
    live = (t.products.filter(F.lower("p_status") == "active").groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("live_products")))
    prods = t.products.select("p_id", "seller_id")
    rating = (review_totals(t).join(prods, "p_id").groupBy("seller_id")
              .agg(F.sum("rating_sum").alias("rs"), F.sum("n_ratings").alias("nr")))
    board = (shops.join(rev, "seller_id", "left").join(live, "seller_id", "left")
             .join(rating, "seller_id", "left")
             .select("seller_id", "shop_name",
                     F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                     F.coalesce("live_products", F.lit(0)).alias("live_products"),
                     mean_rating(F.coalesce("rs", F.lit(0)), F.coalesce("nr", F.lit(0)))
                     .alias("rating")))
    ranked = first_k(board, [F.col("revenue").desc(), F.col("seller_id").asc_nulls_first()], k)
    return ranked.select("rank", "seller_id", "shop_name", "revenue", "live_products", "rating")


__all__ = [
    "low_stock", "monthly_earnings", "payout_summary", "seller_dashboard",
    "seller_inventory", "seller_leaderboard", "seller_order_counts", "seller_order_lines",
    "seller_orders_report", "seller_pending_requests", "seller_recent_lines",
    "seller_recent_reviews", "seller_requests", "seller_revenue", "seller_scorecard",
    "seller_top_products", "shop_list", "shop_profiles",
]


def category_sales(t: Tables) -> DataFrame:
    """Per category and order month: units and gross catalog revenue of counted orders.

    The catalogue-side view of monthly earnings: the same lines (existing
    products, orders not NULL and not exactly ``cancelled``), grouped by the
    product's category instead of its seller.  Lines are summed per
    (product, month) first, then joined to products.
    """
    orders = (t.shop_orders.filter(counted_status())
              .select("order_id", month_of("created_at").alias("month")))
    items = t.order_items.filter(F.col("p_id").isNotNull()).select(
        "order_id", "p_id", "quantity", line_amount("price", "quantity").alias("amount"))
    per_product = (items.join(orders, "order_id").groupBy("p_id", "month")
                   .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount")))
    cats = bounded_broadcast(t.categories.select("c_id", F.col("c_name").alias("category_name")))
    prods = t.products.select("p_id", "c_id").join(cats, "c_id", "left")
    return (per_product.join(prods, "p_id").groupBy("c_id", "category_name", "month")
            .agg(F.sum("units").cast("long").alias("units"),
                 F.sum("amount").cast("decimal(38,2)").alias("gross_revenue")))


def coupon_usage(t: Tables) -> DataFrame:
    """Per coupon code named on orders: orders, discount granted and amount paid.

    Every stored coupon appears (0 orders when unused); a code on orders
    that is not in the coupon table still gets its row, with NULL status.
    """
    used = (t.shop_orders.filter(F.col("coupon_used").isNotNull()).groupBy("coupon_used")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("discount_amount").alias("discount"),
                 F.sum("total_amount").alias("paid")))
    coupons = t.coupons.select(F.col("cp_code").alias("coupon_used"), "cp_discount_perc",
                               "cp_status")
    out = coupons.join(used, "coupon_used", "full_outer")
    return out.select(
        F.col("coupon_used").alias("code"), "cp_discount_perc", "cp_status",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("discount", F.lit(0)).cast("decimal(38,4)").alias("discount_total"),
        F.coalesce("paid", F.lit(0)).cast("decimal(38,4)").alias("paid_total"))


def _share_of(amount: str, part: str, whole: str) -> Column:
    """``amount`` * ``part`` / ``whole`` to 4 decimals, half away from zero; 0 if ``whole`` is 0.

    Whole numbers (1/10000 and paise) keep the rounding exact.
    """
    units = (F.coalesce(amount, F.lit(0)) * 10000).cast("decimal(20,0)")
    product = units * (F.col(part) * 100).cast("decimal(18,0)")
    total = (F.col(whole) * 100).cast("decimal(18,0)")
    rounded = F.call_function("div", F.abs(product) * 2 + F.abs(total), F.abs(total) * 2)
    value = F.when(F.signum(product) * F.signum(total) < 0, -rounded).otherwise(rounded)
    return F.when(total == 0, F.lit(0)).otherwise(value).cast("decimal(24,0)") / 10000


def _order_amounts(t: Tables) -> DataFrame:
    """What each seller's lines, catalog and custom, are worth in each order."""
    return attributed_lines(t).groupBy(
        "order_id", F.coalesce("product_seller", "request_seller").alias("seller_id")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))


def seller_payout_history(t: Tables) -> DataFrame:
    """Per seller and month, the payout after commission and coupons, against what buyers paid.

    An order's discount and total are shared out by the worth of each seller's
    lines.  ``difference`` is 0, rounding aside, unless a stored total is wrong.
    """
    amounts = _order_amounts(t)
    whole = amounts.groupBy("order_id").agg(F.sum("amount").alias("whole"))
    orders = t.shop_orders.filter(counted_status()).select(
        "order_id", month_of("created_at").alias("month"), "discount_amount", "total_amount")
    sums = orders.join(amounts, "order_id").join(whole, "order_id").groupBy(
        "seller_id", "month").agg(
        F.sum("amount").cast("decimal(38,2)").alias("gross_revenue"),
        F.sum(_share_of("discount_amount", "amount", "whole")).cast("decimal(38,4)")
        .alias("coupon_charge"),
        F.sum(_share_of("total_amount", "amount", "whole")).cast("decimal(38,4)")
        .alias("buyers_paid"))
    commission = (F.col("gross_revenue") * F.lit(COMMISSION).cast("decimal(2,2)")).cast(
        "decimal(38,4)")
    paid_out = sums.withColumn("commission", commission).withColumn("payout", (
        F.col("gross_revenue") - F.col("commission") - F.col("coupon_charge")).cast("decimal(38,4)"))
    return paid_out.select(
        "seller_id", "month", "gross_revenue", "commission", "coupon_charge", "payout",
        "buyers_paid", (F.col("buyers_paid") - F.col("payout") - F.col("commission"))
        .cast("decimal(38,4)").alias("difference"))


def unshared_orders(t: Tables) -> DataFrame:
    """Counted orders that no seller has a share of: without lines, or with lines worth 0."""
    worth = _order_amounts(t).groupBy("order_id").agg(F.sum("amount").alias("whole"))
    return t.shop_orders.filter(counted_status()).join(
        worth.filter("whole != 0"), "order_id", "left_anti").select(
        "order_id", "total_amount", "discount_amount")
