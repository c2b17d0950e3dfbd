"""Splitting a log in two and applying the halves one after the other gives the
same tables as applying it at once (ids aside)."""

from collections import Counter

from pyspark.sql import functions as F
from handloom.operators.changes import (
    decide_requests, moderate_sellers, toggle_wishlist, update_shops, upsert_reviews,
)
from handloom.sources.tables import load_tables


def _halves(t):
    cut = t.commands.agg(F.percentile_approx("seq", 0.5)).first()[0]
    return (t.replace(commands=t.commands.filter(F.col("seq") <= cut)),
            t.commands.filter(F.col("seq") > cut))


def _same(a, b, cols):
    def rows(df):
        return Counter(tuple(r) for r in df.select(*cols).collect())
    return rows(a) == rows(b)


def _split_run(op, t, table):
    first, rest = _halves(t)
    mid = op(first).tables
    return op(mid.replace(commands=rest)).tables[table]


def test_wishlist_split(spark, small):
    t = load_tables(spark, small)
    whole = toggle_wishlist(t).tables.wishlist
    split = _split_run(toggle_wishlist, t, "wishlist")
    assert _same(whole, split, ["u_id", "p_id", "created_at"])


def test_reviews_split(spark, small):
    t = load_tables(spark, small)
    whole = upsert_reviews(t).tables.reviews
    split = _split_run(upsert_reviews, t, "reviews")
    assert _same(whole, split, ["u_id", "p_id", "rating", "comment", "created_at"])


def test_latest_wins_jobs_split(spark, small):
    t = load_tables(spark, small)
    for op, table, cols in [
        (moderate_sellers, "users", ["u_id", "u_role", "approval_status"]),
        (decide_requests, "custom_requests", ["cr_id", "status", "final_price", "delivery_time"]),
        (update_shops, "seller_profiles", ["sp_id", "shop_name", "seller_bio", "workshop_address"]),
    ]:
        assert _same(op(t).tables[table], _split_run(op, t, table), cols), table
