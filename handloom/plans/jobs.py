"""Runnable jobs: each takes a session and the folder holding the marketplace
tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler calls, one per report or change.
Change jobs apply the command log to the stored tables, write the tables
they change as a new published snapshot version plus the refused commands,
and return their report.  Jobs whose result is a table of record (monthly
earnings) write it too.  Parameters have the defaults the shop's pages use.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    admin, adhoc, buyers, carts, catalog, changes, checkout, common, insights, notifications,
    pricing, ratings, recommendations, replay, sellers,
)
from ..session import new_run_dir
from ..sources import commands as cmdlog
from ..sources.snapshots import persist_table, publish_snapshot
from ..sources.tables import Tables, load_tables, table_path
from ..sources.validate import validate_tables
from ..streaming.carts import run_live_cart_counts
from ..streaming.snapshots import run_command_stream, stream_summary


def _t(spark: SparkSession, path: str) -> Tables:
    """The stored bundle below ``path``."""
    return load_tables(spark, path)


def _apply(change: changes.Change, written: list[str], name: str) -> DataFrame:
    """Publish the changed tables and the refused commands; return the report."""
    spark = change.tables.spark
    out = new_run_dir(spark, name)
    publish_snapshot(change.tables, store=f"{out}/snapshots", tables=written)
    change.rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return change.report


# --- sources ---------------------------------------------------------------

def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Validate the stored tables and write a clean snapshot plus quarantine."""
    report, _, out = validate_tables(spark, path)
    return persist_table(report, "load_report", f"{out}/report")


def parse_commands(spark: SparkSession, path: str) -> DataFrame:
    """Parse the log; write quarantined payloads and one typed table per kind."""
    t = _t(spark, path)
    out = new_run_dir(spark, "parsed_commands")
    parsed = persist_table(cmdlog.parse_commands(t), "parsed", f"{out}/parsed")
    cmdlog.quarantined_commands(parsed).write.parquet(f"{out}/quarantine")
    kinds = cmdlog.typed_command_tables(Tables(spark, {"commands": t.commands}), parsed)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda kv: kv[1].write.parquet(f"{out}/kinds/{kv[0]}"), kinds.items()))
    return parsed.drop("payload")


def publish_snapshot_job(spark: SparkSession, path: str) -> DataFrame:
    """Publish the stored bundle (with empty wishlist and complaints) as a new version."""
    return publish_snapshot(_t(spark, path))


def ad_hoc_sql(spark: SparkSession, path: str,
               sql: str = ("SELECT p.p_id, p.p_name, count(oi.oi_id) AS lines FROM products p "
                           "JOIN order_items oi ON oi.p_id = p.p_id WHERE p.p_price >= ? "
                           "GROUP BY p.p_id, p.p_name"),
               args=(500,), one: bool = False) -> DataFrame:
    """Run ``sql`` with positional parameters; ``one`` keeps only the first row."""
    return adhoc.run_sql(_t(spark, path), sql, list(args), one)


# --- sellers ---------------------------------------------------------------

def monthly_earnings(spark: SparkSession, path: str) -> DataFrame:
    """Write the monthly earnings table and return it."""
    return persist_table(sellers.monthly_earnings(_t(spark, path)), "monthly_earnings")


def payout_summary(spark, path):
    """Payout due (net of the latest month with sales) and lifetime earnings per seller."""
    return sellers.payout_summary(_t(spark, path))


def seller_dashboard(spark, path):
    """Revenue parts, orders touched and pending requests for every ``seller`` account."""
    return sellers.seller_dashboard(_t(spark, path))


def seller_revenue(spark, path):
    """Catalog plus custom revenue per seller; idle sellers get zeros."""
    t = _t(spark, path)
    return sellers.seller_revenue(t, False).unionByName(sellers.seller_revenue(t, True))


def seller_order_counts(spark, path):
    """Distinct existing orders, any status, holding a line the seller owns."""
    return sellers.seller_order_counts(_t(spark, path))


def seller_pending_requests(spark, path):
    """Custom requests with status exactly ``pending`` per seller."""
    return sellers.seller_pending_requests(_t(spark, path))


def shop_profiles(spark, path):
    """Public profile of every shop with its owner's name and member-since time."""
    return sellers.shop_profiles(_t(spark, path))


def shop_list(spark, path):
    """Every shop with its owner's first and last name, in binary shop-name order."""
    return sellers.shop_list(_t(spark, path))


def low_stock(spark, path):
    """Products with ``p_stock <= threshold``, lowest stock first within each seller."""
    return sellers.low_stock(_t(spark, path))


def seller_inventory(spark, path):
    """Each seller's products with category, main image and low-stock flag, newest first."""
    return sellers.seller_inventory(_t(spark, path))


def seller_order_lines(spark, path):
    """Every seller's order lines, catalog and custom, with buyer, amount and payment state."""
    return sellers.seller_order_lines(_t(spark, path))


def seller_orders_report(spark, path):
    """The seller orders page as text: amount, day, payment label and status."""
    return sellers.seller_orders_report(_t(spark, path))


def seller_recent_lines(spark, path):
    """Each seller's k latest lines; a line may belong to its product's and its request's seller."""
    return sellers.seller_recent_lines(_t(spark, path))


def seller_requests(spark, path):
    """Custom requests each seller received, with the buyer's name, newest first."""
    return sellers.seller_requests(_t(spark, path))


def seller_recent_reviews(spark, path):
    """Each seller's k latest reviews with reviewer and product name."""
    return sellers.seller_recent_reviews(_t(spark, path))


def seller_top_products(spark, path):
    """Each seller's k best-selling products by units, counting every order status."""
    return sellers.seller_top_products(_t(spark, path))


def seller_scorecard(spark, path):
    """Per shop: products, orders containing them, exact mean rating, reviews, requests."""
    return sellers.seller_scorecard(_t(spark, path))


def seller_leaderboard(spark, path):
    """The k shops with the most revenue (statuses compared ignoring case)."""
    return sellers.seller_leaderboard(_t(spark, path))


def seller_catalog(spark, path):
    """Every seller's products with rating and (image-multiplied) review count, newest first."""
    return catalog.seller_catalog(_t(spark, path))


def seller_top_rated(spark, path):
    """Each seller's k products with the highest mean rating, then most reviews."""
    return catalog.seller_top_rated(_t(spark, path))


# --- catalog ---------------------------------------------------------------

def product_cards(spark, path):
    """The card columns only."""
    return catalog.product_cards_report(_t(spark, path))


def primary_images(spark, path):
    """One row per p_id of product_images: the lowest-img_id URL and the image count."""
    return common.primary_images(_t(spark, path))


def search_catalog(spark, path, q=" wool ", category=None, seller=None, min_price=500,
                   max_price=2000, sort="price_asc"):
    """Cards matching text, category, seller and inclusive price bounds, ranked by ``sort``."""
    return catalog.search_catalog(_t(spark, path), q, category, seller, min_price, max_price,
                                  sort)


def gallery_catalog(spark, path, q=None, category=1, min_price=None, max_price=None,
                    occasion="Diwali", sort="rating"):
    """Search with an exact occasion filter and a bestseller flag (review_count > 5)."""
    return catalog.gallery_catalog(_t(spark, path), q, category, min_price, max_price,
                                   occasion, sort)


def featured_products(spark, path):
    """Highest mean rating first (unrated last), then newest."""
    return catalog.featured_products(_t(spark, path))


def trending_products(spark, path):
    """Highest mean rating with unrated as 0, then most (image-multiplied) reviews."""
    return catalog.trending_products(_t(spark, path))


def new_arrivals(spark, path):
    """The newest products with their mean rating (0 when unrated)."""
    return catalog.new_arrivals(_t(spark, path))


def latest_collection(spark, path):
    """The newest products that belong to an existing category, with their first image."""
    return catalog.latest_collection(_t(spark, path))


def occasion_sample(spark, path, k=6, seed=7):
    """k products carrying an occasion, chosen by a seeded hash: repeatable, id-neutral."""
    return catalog.occasion_sample(_t(spark, path), k, seed)


def occasion_shelves(spark, path):
    """k products (lowest ids) per occasion, with image and shop."""
    return catalog.occasion_shelves(_t(spark, path))


def newest_shops(spark, path):
    """The k shops with the highest profile id, with the owner's name."""
    return catalog.newest_shops(_t(spark, path))


def related_products(spark, path):
    """Up to k other products of the same category (lowest ids); none for a NULL category."""
    return catalog.related_products(_t(spark, path))


def more_from_seller(spark, path):
    """Up to k other products of the same seller, when the seller has a shop profile."""
    return catalog.more_from_seller(_t(spark, path))


def category_counts(spark, path):
    """Products per category, empty categories included, in binary name order."""
    return catalog.category_counts(_t(spark, path))


def category_list(spark, path):
    """All categories in binary name order."""
    return catalog.category_list(_t(spark, path))


def product_details(spark, path):
    """Every product's stored attributes with shop and category names."""
    return catalog.product_details(_t(spark, path))


def product_reviews(spark, path):
    """Reviews of existing products by existing users, newest first within the product."""
    return catalog.product_reviews(_t(spark, path))


def product_ratings(spark, path):
    """Per product: exact mean rating (half-even, one decimal), whole stars, true count."""
    return catalog.product_ratings(_t(spark, path))


def product_image_urls(spark, path):
    """Every image of each existing product, URL normalised, numbered in upload order."""
    return catalog.product_image_urls(_t(spark, path))


# --- admin -----------------------------------------------------------------

def account_standing(spark, path):
    """Which area each account may use, and whether a seller is blocked."""
    return admin.account_standing(_t(spark, path))


def lookup_users(spark, path, by="email"):
    """Resolve every e-mail sent in a sign-up command to the accounts holding it."""
    t = _t(spark, path)
    keys = cmdlog.commands_of(t, "register").select(F.col("email").alias("key")).filter(
        F.col("key").isNotNull())
    return admin.lookup_users(t, keys, by)


def buyer_directory(spark, path):
    """Accounts with role exactly ``buyer``, newest first."""
    return admin.buyer_directory(_t(spark, path))


def seller_directory(spark, path):
    """Accounts with role exactly ``seller`` and their shop name, newest first."""
    return admin.seller_directory(_t(spark, path))


def pending_approvals(spark, path):
    """Accounts of any role awaiting approval, with shop name if any, newest first."""
    return admin.pending_approvals(_t(spark, path))


def moderation_queue(spark, path, status=None):
    """Products with their shop name (through the owner's account), newest first."""
    return admin.moderation_queue(_t(spark, path), status)


def admin_orders(spark, path):
    """Orders of known buyers with header shop, first product name, first image, line count."""
    return admin.admin_orders(_t(spark, path))


def platform_kpis(spark, path):
    """Headline counts: sellers, buyers, live products, pending approvals (one row)."""
    return admin.platform_kpis(_t(spark, path))


def user_stats(spark, path):
    """Sellers in total, approved and suspended; buyers; pending applications (one row)."""
    return admin.user_stats(_t(spark, path))


def product_status_stats(spark, path):
    """Products in total and with status exactly Active, Pending and Reported (one row)."""
    return admin.product_status_stats(_t(spark, path))


def order_status_stats(spark, path):
    """Orders of known buyers: total, active, Delivered, Cancelled, open order value."""
    return admin.order_status_stats(_t(spark, path))


def revenue_trend(spark, path, as_of=dt.date(2026, 12, 31), span="30d"):
    """Daily value and count of orders not cancelled (any case) over a trailing window."""
    return admin.revenue_trend(_t(spark, path), as_of, span)


def order_status_share(spark, path):
    """Percent of orders completed, active, cancelled or refunded (statuses ignoring case)."""
    return admin.order_status_share(_t(spark, path))


def admin_dashboard(spark, path):
    """Platform counts, product and order summaries and the top shop, in one row."""
    return admin.admin_dashboard(_t(spark, path))


# --- buyers ----------------------------------------------------------------

def order_headers(spark, path):
    """Every buyer's orders, newest first; a (user, order) filter must match both."""
    return buyers.order_headers(_t(spark, path))


def order_history(spark, path):
    """One row per line of an existing order, with the order total and the line's shop."""
    return buyers.order_history(_t(spark, path))


def order_lines(spark, path):
    """Order detail lines: current name, image, line total; p_id only while it exists."""
    return buyers.order_lines(_t(spark, path))


def order_receipt(spark, path):
    """Catalog lines of existing products; with ``fanout`` once per product image."""
    t = _t(spark, path)
    return buyers.order_receipt(t, True).unionByName(buyers.order_receipt(t, False))


def wishlist_items(spark, path):
    """Wished products that still exist, with price, image and shop, latest wish first."""
    return buyers.wishlist_items(_t(spark, path))


def wishlist_ids(spark, path):
    """Per buyer, the ascending list of wished product ids."""
    return buyers.wishlist_ids(_t(spark, path))


def buyer_requests(spark, path):
    """Requests each buyer sent, with shop, seller's name and phone, effective price."""
    return buyers.buyer_requests(_t(spark, path))


def buyer_complaints(spark, path):
    """Each buyer's accepted complaints with the order number they name, newest first."""
    return buyers.buyer_complaints(_t(spark, path))


def pending_reviews(spark, path):
    """Lines of the buyer's ``delivered`` orders whose product the buyer has not reviewed."""
    return buyers.pending_reviews(_t(spark, path))


def buyer_order_stats(spark, path):
    """Per user: all orders and active ones (pending, confirmed, processing, shipped)."""
    return buyers.buyer_order_stats(_t(spark, path))


def buyer_request_stats(spark, path):
    """Per user: requests sent, still ``pending`` and ``accepted``."""
    return buyers.buyer_request_stats(_t(spark, path))


def buyer_recent_orders(spark, path):
    """Each buyer's k latest orders holding an existing product, with one product shown."""
    return buyers.buyer_recent_orders(_t(spark, path))


def buyer_recent_requests(spark, path):
    """Each buyer's k latest custom requests."""
    return buyers.buyer_recent_requests(_t(spark, path))


def buyer_profile_summary(spark, path):
    """Orders, requests, pending reviews, cart units and wishlist size per user."""
    return buyers.buyer_profile_summary(_t(spark, path))


# --- pricing, carts and checkout -------------------------------------------

def quote_requests(spark, path):
    """unit_price, estimate = unit_price x quantity (NULL as 1) and whether the type is priced."""
    return pricing.quote_requests(_t(spark, path))


def request_previews(spark, path):
    """First n characters of each request message, ``...`` when longer, and its length."""
    return pricing.request_previews(_t(spark, path))


def cart_lines(spark, path):
    """Saved products at the current price, then accepted requests at their effective price."""
    t = _t(spark, path)
    return carts.cart_lines(t, False).unionByName(carts.cart_lines(t, True))


def cart_counts(spark, path):
    """Units in each user's saved cart (custom requests excluded); 0 when empty."""
    return carts.cart_counts(_t(spark, path))


def cart_totals(spark, path):
    """Per user: cart-page line count and total before coupons; no shipping, no tax."""
    return carts.cart_totals(_t(spark, path))


def active_coupons(spark, path):
    """The coupon in force just before each checkout command (NULL when none)."""
    return checkout.active_coupons(_t(spark, path))


def checkout_totals(spark, path):
    """Per buyer with a basket: subtotal, coupon discount (unrounded) and total due."""
    return checkout.checkout_totals(_t(spark, path))


def payment_amounts(spark, path):
    """Gateway request per basket: total in paise (truncated), currency, receipt id."""
    return checkout.payment_amounts(_t(spark, path))


def notification_outbox(spark, path):
    """seq, event, recipient_u_id and recipient_email per applied change and recipient."""
    return notifications.notification_outbox(_t(spark, path))


# --- change jobs -----------------------------------------------------------

def register_users(spark, path):
    """Create accounts (and shops for sellers) from sign-up commands."""
    return _apply(changes.register_users(_t(spark, path)), ["users", "seller_profiles"],
                  "register_users")


def update_user_names(spark, path):
    """Set display, first and last name when all three are non-blank after stripping."""
    return _apply(changes.update_user_names(_t(spark, path)), ["users"], "update_user_names")


def update_shops(spark, path):
    """Overwrite shop name, bio and workshop address of a seller's profiles, unvalidated."""
    return _apply(changes.update_shops(_t(spark, path)), ["seller_profiles"], "update_shops")


def moderate_sellers(spark, path):
    """Approve sets ``Approved`` and role ``Seller``; reject sets ``Rejected`` only."""
    return _apply(changes.moderate_sellers(_t(spark, path)), ["users"], "moderate_sellers")


def grant_admins(spark, path):
    """Make accounts administrators by exact e-mail, creating missing ones."""
    return _apply(changes.grant_admins(_t(spark, path)), ["users"], "grant_admins")


def add_products(spark, path):
    """Insert listings from sellers; each uploaded file name becomes an image row."""
    return _apply(changes.add_products(_t(spark, path)), ["products", "product_images"],
                  "add_products")


def edit_products(spark, path):
    """The owner's latest accepted edit overwrites six product fields."""
    return _apply(changes.edit_products(_t(spark, path)), ["products"], "edit_products")


def replace_images(spark, path):
    """The owner's latest non-empty upload replaces all image rows of the product."""
    return _apply(changes.replace_images(_t(spark, path)), ["product_images"], "replace_images")


def backfill_images(spark, path):
    """Pad every product to n images with placeholders at positions count .. n-1."""
    return _apply(changes.backfill_images(_t(spark, path)), ["product_images"],
                  "backfill_images")


def moderate_products(spark, path):
    """The admin's latest decision: approve gives ``Active``, reject ``Rejected``."""
    return _apply(changes.moderate_products(_t(spark, path)), ["products"],
                  "moderate_products")


def delete_products(spark, path):
    """An admin deletes a product and its images; an owning seller only the product."""
    return _apply(changes.delete_products(_t(spark, path)), ["products", "product_images"],
                  "delete_products")


def upsert_reviews(spark, path):
    """One review per (user, product): update the lowest r_id, else insert."""
    return _apply(changes.upsert_reviews(_t(spark, path)), ["reviews"], "upsert_reviews")


def toggle_wishlist(spark, path):
    """Each accepted toggle flips membership; an odd count leaves the pair present."""
    return _apply(changes.toggle_wishlist(_t(spark, path)), ["wishlist"], "toggle_wishlist")


def apply_cart_commands(spark, path):
    """Apply add, set, remove and clear commands, in seq order, to the saved carts."""
    return _apply(carts.apply_cart_commands(_t(spark, path)), ["cart"], "apply_cart_commands")


def cancel_orders(spark, path):
    """Set named existing orders to ``Cancelled`` from any state (admins only)."""
    return _apply(changes.cancel_orders(_t(spark, path)), ["shop_orders"], "cancel_orders")


def submit_requests(spark, path):
    """Insert custom-order requests of signed-in senders as ``pending``, options and estimate
    as sent."""
    return _apply(changes.submit_requests(_t(spark, path)), ["custom_requests"],
                  "submit_requests")


def decide_requests(spark, path):
    """The addressed seller accepts (price, delivery time) or rejects a request."""
    return _apply(changes.decide_requests(_t(spark, path)), ["custom_requests"],
                  "decide_requests")


def file_complaints(spark, path):
    """Insert ``open`` complaints with non-blank text; the order number is unchecked."""
    return _apply(changes.file_complaints(_t(spark, path)), ["complaints"], "file_complaints")


def load_coupons(spark, path):
    """Insert unseen codes as ``active``; the lowest-seq command of a code wins."""
    return _apply(changes.load_coupons(_t(spark, path)), ["coupons"], "load_coupons")


def checkout_orders(spark, path):
    """Turn each buyer's first checkout into an order priced from the saved basket."""
    t = _t(spark, path)
    change = checkout.checkout_orders(t)
    out = new_run_dir(spark, "checkout_orders")
    checkout.consumed_claims(t).write.parquet(f"{out}/consumed_claims")
    return _apply(change, ["shop_orders", "order_items", "custom_requests", "cart"],
                  "checkout_orders")


def replay_checkouts(spark, path):
    """Price every checkout of the log as of its moment; write the new orders and their lines."""
    t = _t(spark, path)
    sold = replay.replay_checkouts(replay.as_of_log(t, persist_table(cmdlog.parse_commands(t), "parsed")))
    _apply(changes.Change(checkout.add_orders(t, sold.orders, sold.lines), sold.report, sold.rejected),
           ["shop_orders", "order_items"], "replay_checkouts")
    persist_table(sold.claims, "open_claims")
    return sold.report


# --- streams ---------------------------------------------------------------

def live_cart_counts(spark, path):
    """Stream the cart commands over the saved carts; return each buyer's final units."""
    _, counts = run_live_cart_counts(spark, path)
    return counts


def apply_command_stream(spark, path):
    """Stream the whole log into snapshot versions; return the newest version's row counts."""
    return stream_summary(spark, run_command_stream(spark, path))


def merge_guest_carts(spark, path):
    """Merge the carts of visitors who then signed in into the saved carts; publish the next table.

    Rows without an account or without a positive quantity are not merged.
    """
    guest = (spark.read.parquet(table_path(path, "guest_cart"))
             .filter("u_id is not null and p_id is not null and quantity > 0")
             .select("u_id", "p_id", "quantity", F.lit(None).cast("string").alias("custom_note")))
    return _apply(changes.merge_guest_carts(_t(spark, path), guest), ["cart"],
                  "merge_guest_carts").groupBy("u_id", "p_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").cast("long").alias("quantity"),
        F.min_by("custom_note", "cart_id").alias("custom_note"))


# --- added reports ---------------------------------------------------------

def category_sales(spark, path):
    """Per category and order month: units and gross catalog revenue of counted orders."""
    return sellers.category_sales(_t(spark, path))


def coupon_usage(spark, path):
    """Per coupon code named on orders: orders, discount granted and amount paid."""
    return sellers.coupon_usage(_t(spark, path))


def seller_payout_history(spark, path):
    """Write the payout history and the orders that can't be shared out; return the history."""
    t = _t(spark, path)
    persist_table(sellers.unshared_orders(t), "unshared_orders")
    return persist_table(sellers.seller_payout_history(t), "seller_payout_history")


def buyer_cohorts(spark, path):
    """Buyers by the month of their first order: who came back later, and what they spent."""
    return insights.buyer_cohorts(_t(spark, path))


def restock_plan(spark, path, as_of=dt.date(2026, 12, 31), days=30):
    """Products sold lately, with the days their stock will last."""
    return insights.restock_plan(_t(spark, path), as_of, days)


def audit_orders(spark, path):
    """Orders that do not add up, one row a problem; lines without an order are written aside."""
    t = _t(spark, path)
    persist_table(insights.stray_lines(t), "stray_lines")
    return insights.audit_orders(t)


def merge_duplicate_accounts(spark, path):
    """Fold buyers who share an e-mail address into the oldest account; write the six next tables."""
    guests = spark.read.parquet(table_path(path, "guest_cart"))
    report, tables = insights.merge_duplicate_accounts(_t(spark, path), guests)
    out = new_run_dir(spark, "merged_accounts")
    for name, table in tables.items():
        persist_table(table, name, f"{out}/{name}")
    return persist_table(report, "", f"{out}/report")


def bought_together(spark, path):
    """Per product the four others most closely tied to it by being bought in the same orders."""
    return insights.bought_together(insights.baskets(_t(spark, path)))


def buyer_recommendations(spark, path):
    """Ten products for every buyer; writes the model and its hits on orders kept from it."""
    t = _t(spark, path)
    out = new_run_dir(spark, "recommendations")
    bought = persist_table(recommendations.purchases(t), "", f"{out}/purchases")
    persist_table(recommendations.held_out_hits(bought, t.products), "", f"{out}/quality")
    model = recommendations.learn(bought).save(f"{out}/model")
    return recommendations.recommend(model, bought, t.products)


def fair_ratings(spark, path, weight=5.0):
    """Product ratings that allow for few reviews and for strict or generous reviewers."""
    return ratings.fair_ratings(_t(spark, path), weight)
