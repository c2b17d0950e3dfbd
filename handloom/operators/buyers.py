"""Buyer pages: order history, wishlist, requests, complaints and profile KPIs.

Listings that the shop showed for one signed-in buyer are computed here for
every buyer at once, with ranks within the buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import effective_price, full_name, request_label, urgency_label
from ..plans.ranking import rank_within, top_k
from ..sources.tables import Tables
from .carts import cart_counts
from .changes import file_complaints, toggle_wishlist
from .common import attributed_lines, join_spread, only, primary_images, shop_of_user

ACTIVE_ORDER_STATUSES = ("pending", "confirmed", "processing", "shipped")


def order_headers(t: Tables, user: int | None = None, order: int | None = None) -> DataFrame:
    """Every buyer's orders, newest first; a (user, order) filter must match both."""
    orders = t.shop_orders.select("u_id", "order_id", "total_amount", "discount_amount",
                                  "coupon_used", "order_status", "created_at",
                                  "shipping_address", "payment_method")
    if user is not None:
        orders = orders.filter(F.col("u_id") == user)
    if order is not None:
        orders = orders.filter(F.col("order_id") == order)
    return rank_within(orders, ["u_id"], [F.col("created_at").desc_nulls_last(),
                                          F.col("order_id")])


def _line_views(t: Tables) -> DataFrame:
    """Lines with current name (else stored), image (product, else request) and owner."""
    lines = attributed_lines(t, images=True)
    name = F.coalesce(F.when(F.col("product_exists"), F.col("current_name")),
                      F.col("product_name"))
    image = F.coalesce(F.when(F.col("product_exists"), F.col("product_image")), F.col("request_image"))
    owner = F.when(F.col("product_exists"), F.col("product_seller")).otherwise(
        F.col("request_seller"))
    return (lines.withColumn("display_name", name).withColumn("image_url", image)
            .withColumn("owner", owner))


def order_history(t: Tables, user: int | None = None) -> DataFrame:
    """One row per line of an existing order, with the order total and the line's shop."""
    orders = only(t.shop_orders, "u_id", user).select(
        "order_id", "u_id", "total_amount", "order_status", "created_at")
    shops = shop_of_user(t).select(F.col("u_id").alias("owner"), "shop_name")
    lines = _line_views(t).join(orders, "order_id").join(shops, "owner", "left")
    out = lines.select("u_id", "order_id", "oi_id", "total_amount", "order_status",
                       "created_at", "quantity", "price",
                       F.col("display_name").alias("product_name"), "image_url", "shop_name")
    return rank_within(out, ["u_id"], [F.col("created_at").desc_nulls_last(), F.col("oi_id")])


def order_lines(t: Tables) -> DataFrame:
    """Order detail lines: current name, image, line total; p_id only while it exists."""
    lines = _line_views(t)
    return lines.select(
        "order_id", "oi_id", "quantity", "price",
        (F.col("price") * F.col("quantity")).cast("decimal(29,2)").alias("line_total"),
        F.col("display_name").alias("product_name"),
        F.when(F.col("product_exists"), F.col("p_id")).alias("p_id"), "image_url")


def order_receipt(t: Tables, fanout: bool = True) -> DataFrame:
    """Catalog lines of existing products; with ``fanout`` once per product image."""
    image = F.struct("img_id", "image_url")
    shown = F.collect_list(image) if fanout else F.array(F.min_by(image, "img_id"))
    facts = t.products.select("p_id", F.col("p_name").alias("product_name")).join(
        t.product_images.groupBy("p_id").agg(shown.alias("images")), "p_id", "left")
    lines = join_spread(t.order_items.select("order_id", "oi_id", "p_id", "quantity", "price"), facts,
                        "p_id", "inner")
    return lines.withColumn("_i", F.explode_outer("images")).select(
        F.lit(fanout).alias("fanout"), "order_id", "oi_id", "p_id", "product_name", "quantity", "price",
        "_i.img_id", "_i.image_url")


def wishlist(t: Tables) -> DataFrame:
    """The wishlist built from all toggle commands."""
    return toggle_wishlist(t).tables.wishlist


def wishlist_ids(t: Tables) -> DataFrame:
    """Per buyer, the ascending list of wished product ids."""
    return (wishlist(t).groupBy("u_id")
            .agg(F.sort_array(F.collect_set("p_id")).alias("p_ids")))


def wishlist_items(t: Tables) -> DataFrame:
    """Wished products that still exist, with price, image and shop, latest wish first."""
    prods = t.products.select("p_id", "p_name", "p_price", "seller_id")
    imgs = primary_images(t).select("p_id", "image_url")
    shops = shop_of_user(t).select(F.col("u_id").alias("seller_id"), "shop_name")
    items = (wishlist(t).join(prods, "p_id").join(imgs, "p_id", "left")
             .join(shops, "seller_id", "left")
             .select("u_id", "p_id", "p_name", "p_price", "image_url", "shop_name",
                     F.col("created_at").alias("wished_at")))
    return rank_within(items, ["u_id"], [F.col("wished_at").desc_nulls_last(), F.col("p_id")])


def buyer_requests(t: Tables, user: int | None = None) -> DataFrame:
    """Requests each buyer sent, with shop, seller's name and phone, effective price."""
    shops = shop_of_user(t).select(F.col("u_id").alias("seller_id"), "shop_name")
    sellers = t.users.select(F.col("u_id").alias("seller_id"),
                             full_name("first_name", "last_name").alias("seller_name"),
                             F.col("phone_number").alias("seller_phone"))
    reqs = (only(t.custom_requests, "u_id", user).join(shops, "seller_id")
            .join(sellers, "seller_id"))
    return reqs.select(
        "cr_id", "u_id", "product_type", "product_size", "color_complexity", "urgency",
        "quantity", "estimated_price", "final_price", "status", "created_at", "shop_name",
        "seller_name", "seller_phone",
        effective_price("final_price", "estimated_price").alias("effective_price"),
        request_label("status").alias("status_label"),
        urgency_label("urgency").alias("urgency_label"))


def buyer_complaints(t: Tables) -> DataFrame:
    """Each buyer's accepted complaints with the order number they name, newest first."""
    filed = file_complaints(t).report
    known = t.shop_orders.select(F.col("order_id").alias("o_id"), F.lit(True).alias("_known"))
    out = filed.join(known, "o_id", "left").select(
        "seq", "u_id", "complaint_text", "complaint_status", "created_at",
        F.col("o_id").alias("order_id"),
        F.when(F.col("_known"), F.col("o_id").cast("string")).alias("order_number"))
    return rank_within(out, ["u_id"], [F.col("created_at").desc_nulls_last(), F.col("seq")])


def pending_reviews(t: Tables, user: int | None = None) -> DataFrame:
    """Lines of the buyer's ``delivered`` orders whose product the buyer has not reviewed."""
    delivered = t.shop_orders.filter(F.col("order_status") == "delivered").select(
        "order_id", "u_id")
    lines = t.order_items.select("order_id", "p_id").join(delivered, "order_id")
    reviewed = t.reviews.select("u_id", "p_id").distinct()
    unreviewed = lines.join(reviewed, ["u_id", "p_id"], "left_anti")
    counts = unreviewed.groupBy("u_id").agg(F.count(F.lit(1)).alias("n"))
    return (only(t.users, "u_id", user).select("u_id").join(counts, "u_id", "left")
            .select("u_id", F.coalesce("n", F.lit(0)).alias("pending_reviews")))


def buyer_order_stats(t: Tables, user: int | None = None) -> DataFrame:
    """Per user: all orders and active ones (pending, confirmed, processing, shipped)."""
    active = F.coalesce(F.col("order_status").isin(*ACTIVE_ORDER_STATUSES), F.lit(False))
    counts = t.shop_orders.groupBy("u_id").agg(F.count(F.lit(1)).alias("_t"),
                                               F.count_if(active).alias("_a"))
    return (only(t.users, "u_id", user).select("u_id").join(counts, "u_id", "left")
            .select("u_id", F.coalesce("_t", F.lit(0)).alias("total_orders"),
                    F.coalesce("_a", F.lit(0)).alias("active_orders")))


def buyer_request_stats(t: Tables) -> DataFrame:
    """Per user: requests sent, still ``pending`` and ``accepted``."""
    s = F.col("status")
    counts = t.custom_requests.groupBy("u_id").agg(
        F.count(F.lit(1)).alias("_t"), F.count_if(F.coalesce(s == "pending", F.lit(False)))
        .alias("_p"), F.count_if(F.coalesce(s == "accepted", F.lit(False))).alias("_a"))
    return (t.users.select("u_id").join(counts, "u_id", "left")
            .select("u_id", F.coalesce("_t", F.lit(0)).alias("total_requests"),
                    F.coalesce("_p", F.lit(0)).alias("pending_requests"),
                    F.coalesce("_a", F.lit(0)).alias("accepted_requests")))


def buyer_recent_orders(t: Tables, k: int = 3, user: int | None = None) -> DataFrame:
    """Each buyer's k latest orders holding an existing product, with one product shown."""
    prods = t.products.select("p_id", "p_name")
    imgs = primary_images(t).select("p_id", "image_url")
    shown = (t.order_items.select("order_id", "oi_id", "p_id").join(prods, "p_id")
             .groupBy("order_id").agg(F.min_by(F.struct("p_name", "p_id"), "oi_id").alias("_s"))
             .select("order_id", F.col("_s.p_name").alias("product_name"),
                     F.col("_s.p_id").alias("p_id")))
    orders = only(t.shop_orders, "u_id", user).join(shown, "order_id")
    ranked = top_k(orders, ["u_id"], [F.col("created_at").desc_nulls_last(),
                                      F.col("order_id")], k)
    return ranked.join(imgs, "p_id", "left").select(
        "u_id", "rank", "order_id", "total_amount", "order_status", "created_at",
        "product_name", "image_url")


def buyer_recent_requests(t: Tables, k: int = 3) -> DataFrame:
    """Each buyer's k latest custom requests."""
    ranked = top_k(t.custom_requests, ["u_id"], [F.col("created_at").desc_nulls_last(),
                                                 F.col("cr_id")], k)
    return ranked.select("u_id", "rank", "cr_id", "request_details", "status", "created_at")


def buyer_profile_summary(t: Tables) -> DataFrame:
    """Orders, requests, pending reviews, cart units and wishlist size per user."""
    wl = wishlist(t).groupBy("u_id").agg(F.count(F.lit(1)).alias("wishlist_size"))
    out = (buyer_order_stats(t).join(buyer_request_stats(t), "u_id")
           .join(pending_reviews(t), "u_id")
           .join(cart_counts(t).withColumnRenamed("units", "cart_units"), "u_id")
           .join(wl, "u_id", "left"))
    return out.select("u_id", "total_orders", "active_orders", "total_requests",
                      "pending_requests", "accepted_requests", "pending_reviews", "cart_units",
                      F.coalesce("wishlist_size", F.lit(0)).alias("wishlist_size"))
