"""What past orders say about buyers and products: retention, stock, baskets and errors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import clean_email, coalesce_false, inventory_image, line_amount, month_of
from ..plans.ranking import cut_lineage, spread, top_k
from ..sources.tables import Tables
from .common import left_join_skipping_nulls, primary_images

#: About so many products of one order are paired with each other at a time.
BASKET_BLOCK = 256


def not_cancelled() -> Column:
    """Orders not marked ``cancelled`` in any case; no status counts."""
    return ~coalesce_false(F.lower("order_status") == "cancelled")


def buyer_cohorts(t: Tables) -> DataFrame:
    """Buyers by the month of their first order: who came back later, and what they spent."""
    counted = t.shop_orders.filter(
        F.col("u_id").isNotNull() & F.col("created_at").isNotNull() & not_cancelled())
    # One row a buyer and month, so that a busy buyer's orders collapse before they move.
    months = cut_lineage(counted.groupBy("u_id", month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue")))
    first = months.groupBy("u_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    since = (number("month") - number("cohort_month")).alias("months_since")
    return (months.join(first, "u_id").groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue")).join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers", "orders", "revenue",
        (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def restock_plan(t: Tables, as_of: dt.date, days: int) -> DataFrame:
    """Products sold in the ``days`` up to ``as_of``, with the days their stock will last at that pace."""
    start = as_of - dt.timedelta(days=days - 1)
    recent = t.shop_orders.filter(not_cancelled() & (F.col("created_at") >= F.lit(start)) & (
        F.col("created_at") < F.lit(as_of + dt.timedelta(days=1)))).select("order_id")
    sold = (t.order_items.filter("p_id is not null").join(recent, "order_id", "left_semi")
            .groupBy("p_id").agg(F.sum("quantity").alias("units_sold")).filter("units_sold > 0"))
    return (t.products.join(sold, "p_id").join(primary_images(t), "p_id", "left").select(
        "seller_id", "p_id", "p_name", "p_stock", "units_sold",
        (F.col("p_stock") * F.lit(float(days)) / F.col("units_sold")).alias("days_left"),
        inventory_image("image_url").alias("image_url")))


def audit_orders(t: Tables) -> DataFrame:
    """One row for each order and problem: wrong total or discount, no lines, unknown buyer."""
    amounts = t.order_items.filter("order_id is not null").groupBy("order_id").agg(
        F.coalesce(F.sum(line_amount("price", "quantity")), F.lit(0)).cast("decimal(38,2)").alias("lines"))
    percent = t.coupons.select(F.col("cp_code").alias("coupon_used"), "cp_discount_perc")
    buyers = t.users.select("u_id", F.lit(True).alias("known"))
    orders = t.shop_orders.select("order_id", "u_id", "coupon_used", *[
        F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("total_amount", "discount_amount")])
    orders = left_join_skipping_nulls(orders, buyers, "u_id").join(amounts, "order_id", "left")
    orders = left_join_skipping_nulls(orders, percent, "coupon_used")
    lines = F.coalesce("lines", F.lit(0)).cast("decimal(34,2)")
    due = (lines * F.coalesce("cp_discount_perc", F.lit(0)).cast("decimal(4,0)") / F.lit(100).cast(
        "decimal(3,0)")).cast("decimal(38,4)")
    total = (lines - F.col("discount_amount")).cast("decimal(38,4)")
    nothing = F.lit(None).cast("decimal(38,4)")

    def problem(name: str, wrong: Column, expected: Column = nothing, stored: Column = nothing) -> Column:
        return F.when(wrong, F.struct(F.lit(name).alias("problem"), expected.alias("expected"),
                                      stored.alias("stored")))

    found = F.array(
        problem("total", F.col("total_amount") != total, total, F.col("total_amount")),
        problem("discount", F.col("discount_amount") != due, due, F.col("discount_amount")),
        problem("no_lines", F.col("lines").isNull()), problem("unknown_buyer", F.col("known").isNull()))
    return orders.select("order_id", F.explode(F.array_compact(found)).alias("p")).select("order_id", "p.*")


def stray_lines(t: Tables) -> DataFrame:
    """Order lines whose order does not exist."""
    return t.order_items.join(t.shop_orders.select("order_id"), "order_id", "left_anti")


# --- accounts ------------------------------------------------------------------------

def duplicate_accounts(t: Tables) -> DataFrame:
    """removed_u_id and kept_u_id of buyers that share an e-mail address; the oldest account stays."""
    buyers = t.users.filter("u_role = 'buyer'").select("u_id", clean_email("u_email").alias("email"))
    buyers = buyers.filter("email != ''")
    kept = buyers.groupBy("email").agg(F.min("u_id").alias("kept_u_id"), F.count(F.lit(1)).alias("n"))
    return buyers.join(kept.filter("n > 1"), "email").filter("u_id != kept_u_id").select(
        F.col("u_id").alias("removed_u_id"), "kept_u_id")


def merge_duplicate_accounts(t: Tables, guest_cart: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fold duplicate buyers into their oldest account.

    Returns the removed accounts with the number of rows moved from each table,
    and the next version of all six tables.
    """
    merged = cut_lineage(duplicate_accounts(t))
    moves = merged.withColumnRenamed("removed_u_id", "u_id")
    tables = {"orders": ("shop_orders", t.shop_orders), "reviews": ("reviews", t.reviews),
              "requests": ("custom_requests", t.custom_requests), "cart_rows": ("cart", t.cart),
              "guest_rows": ("guest_cart", guest_cart)}
    report = merged
    after = {"users": t.users.join(moves, "u_id", "left_anti").select(*t.users.columns)}
    for column, (name, table) in tables.items():
        moved = table.join(moves, "u_id", "left_semi").groupBy(F.col("u_id").alias("removed_u_id")).agg(
            F.count(F.lit(1)).alias(column))
        report = report.join(moved, "removed_u_id", "left")
        after[name] = left_join_skipping_nulls(table, moves, "u_id").withColumn(
            "u_id", F.coalesce("kept_u_id", "u_id")).select(*table.columns)
    return report.select("removed_u_id", "kept_u_id", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in tables]), after


# --- products bought together ---------------------------------------------------------

def baskets(t: Tables) -> DataFrame:
    """order_id and p_id of existing products, once each."""
    return (t.order_items.filter("order_id is not null and p_id is not null")
            .select("order_id", "p_id").distinct().join(t.products.select("p_id"), "p_id", "left_semi"))


def shared_baskets(held: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """a, b (a < b) and the number of orders that hold both products.

    An order's products are dealt into blocks of about ``block``, and each task
    pairs one block with one other, so that a huge order is spread over many tasks.
    """
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "order_id", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    dealt = spread(held.join(sizes, "order_id").withColumn(
        "block", F.pmod(F.xxhash64("p_id"), F.col("blocks")).cast("int")), held.count(), "order_id", "block")
    blocks = cut_lineage(dealt.groupBy("order_id", "blocks", "block").agg(
        F.collect_list("p_id").alias("mine")))
    # A block of a large order meets every later one; most orders are one block and stay where they are.
    large = blocks.filter("blocks > 1")
    sent = large.filter("block < blocks - 1").select(
        "order_id", F.col("mine").alias("theirs"),
        F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("block"))
    across = large.join(sent, ["order_id", "block"]).select(F.explode("mine").alias("a"), "theirs")
    inside = blocks.select(F.explode("mine").alias("a"), F.col("mine").alias("theirs")).select(
        "a", F.explode("theirs").alias("b")).filter("a < b")
    across = across.select("a", F.explode("theirs").alias("b"))
    pairs = inside.unionByName(across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    found = blocks.agg(F.sum(F.size("mine").cast("long") * F.size("mine") * F.col("blocks") / 2)).first()[0]
    return spread(pairs, found or 0, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders"))


def bought_together(held: DataFrame, k: int = 4) -> DataFrame:
    """Per product the ``k`` others most closely tied to it by the orders that hold both.

    ``held`` has order_id and p_id, once each.  strength is the share of orders
    with both among those with at least one of the two.
    """
    held = cut_lineage(held)
    counts = cut_lineage(held.groupBy("p_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = cut_lineage(shared_baskets(held)
                        .join(counts.select(F.col("p_id").alias("a"), F.col("n").alias("n_a")), "a")
                        .join(counts.select(F.col("p_id").alias("b"), F.col("n").alias("n_b")), "b"))
    strength = F.col("shared_orders") / (F.col("n_a") + F.col("n_b") - F.col("shared_orders"))
    sides = [pairs.select(F.col(p).alias("p_id"), F.col(q).alias("other_p_id"), "shared_orders",
                          strength.alias("strength")) for p, q in (("a", "b"), ("b", "a"))]
    both = spread(sides[0].unionByName(sides[1]), 2 * pairs.count(), "p_id")
    return top_k(both, ["p_id"], [F.desc("strength"), F.col("other_p_id")], k).select(
        "p_id", "rank", "other_p_id", "shared_orders", "strength")
