"""Jobs whose output is not fixed by a statement: properties and brute-force checks."""

from datetime import datetime

from pyspark.sql import functions as F

from handloom.operators import adhoc, catalog
from handloom.operators.admin import lookup_users
from handloom.operators.changes import (
    add_products, merge_guest_carts, submit_requests, toggle_wishlist,
)
from handloom.sources.schemas import CART
from handloom.sources.tables import bundle_from, load_tables

T0 = datetime(2025, 1, 1)


def test_ad_hoc_sql_with_parameters_and_first_row(spark, small):
    t = load_tables(spark, small)
    sql = "SELECT p_id, p_price FROM products WHERE p_price >= ? AND p_price < ? ORDER BY p_id"
    got = adhoc.run_sql(t, sql, [100, 500])
    want = t.products.filter((F.col("p_price") >= 100) & (F.col("p_price") < 500)).select(
        "p_id", "p_price")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    first = adhoc.run_sql(t, sql, [100, 500], one=True).collect()
    assert len(first) == 1 and first[0].p_id == want.agg(F.min("p_id")).first()[0]


def test_occasion_sample_is_repeatable_and_seeded(spark, small):
    t = load_tables(spark, small)
    a = [r.p_id for r in catalog.occasion_sample(t, 6, seed=1).collect()]
    b = [r.p_id for r in catalog.occasion_sample(t, 6, seed=1).collect()]
    c = {r.p_id for r in catalog.occasion_sample(t, 6, seed=2).collect()}
    assert a == b and len(set(a)) == 6
    eligible = {r.p_id for r in t.products.filter(F.col("p_occasion").isNotNull()).collect()}
    assert set(a) <= eligible and c <= eligible
    assert set(a) != c


def test_merge_guest_carts_adds_quantities(spark):
    saved = spark.createDataFrame([(1, 5, 10, 2, "keep"), (2, 5, 10, 1, None), (3, 6, 11, 4, None)],
                                  CART)
    guest = spark.createDataFrame([(5, 10, 3, None), (5, 12, 1, "new"), (6, 11, 2, "hi")],
                                  "u_id long, p_id long, quantity int, custom_note string")
    t = bundle_from(spark, {"cart": saved})
    cart = merge_guest_carts(t, guest).tables.cart
    got = {(r.u_id, r.p_id): (r.q, r.n) for r in cart.groupBy("u_id", "p_id").agg(
        F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n")).collect()}
    assert got == {(5, 10): (6, 2), (5, 12): (1, 1), (6, 11): (6, 1)}
    notes = {r.cart_id: r.custom_note for r in cart.collect()}
    assert notes[1] == "keep" and notes[3] == "hi"
    assert cart.select("cart_id").distinct().count() == cart.count()


def test_new_ids_are_unique_and_fresh(spark, small):
    t = load_tables(spark, small)
    added = add_products(t).tables
    assert added.products.select("p_id").distinct().count() == added.products.count()
    assert added.product_images.select("img_id").distinct().count() == added.product_images.count()
    reqs = submit_requests(t).tables.custom_requests
    assert reqs.select("cr_id").distinct().count() == reqs.count()


def test_wishlist_ids_stay_unique_across_batches(spark, small):
    t = load_tables(spark, small)
    cut = t.commands.agg(F.percentile_approx("seq", 0.5)).first()[0]
    mid = toggle_wishlist(t.replace(commands=t.commands.filter(F.col("seq") <= cut))).tables
    final = toggle_wishlist(mid.replace(commands=t.commands.filter(F.col("seq") > cut)))
    rows = final.tables.wishlist.collect()
    assert len({r.w_id for r in rows}) == len(rows)
    kept = {(r.u_id, r.p_id): r.w_id for r in mid.wishlist.collect()}
    again = {(r.u_id, r.p_id): r.w_id for r in rows}
    untouched = [k for k in kept if k in again and again[k] == kept[k]]
    assert untouched


def test_lookup_users_by_id_and_email(spark, small):
    t = load_tables(spark, small)
    some = t.users.filter(F.col("u_email").isNotNull()).orderBy("u_id").limit(3).collect()
    # made-up keys for the test: two real ids, one unknown id and one that is not a number
    keys = spark.createDataFrame([(str(some[0].u_id),), (str(some[1].u_id),), ("999999999",),
                                  ("abc",)], "key string")
    by_id = {r.key: r.u_id for r in lookup_users(t, keys, "id").collect()}
    assert by_id == {str(some[0].u_id): some[0].u_id, str(some[1].u_id): some[1].u_id}
    mails = spark.createDataFrame([(some[2].u_email,), (some[2].u_email.upper() + " ",)],
                                  "key string")
    by_mail = lookup_users(t, mails, "email").collect()
    assert [r.u_id for r in by_mail if r.key == some[2].u_email] == [some[2].u_id]
    assert all(r.key == r.u_email for r in by_mail)


def test_a_saved_note_outlives_a_guest_note(spark):
    cart = spark.createDataFrame([(1, 7, 5, 2, "saved"), (2, 7, 6, 1, None)],
                                 "cart_id long, u_id long, p_id long, quantity int, custom_note string")
    guest = spark.createDataFrame([(7, 5, 1, "guest"), (7, 6, 1, "b"), (7, 6, 1, "a")],
                                  "u_id long, p_id long, quantity int, custom_note string")
    merged = merge_guest_carts(bundle_from(spark, {"cart": cart}), guest).tables.cart
    assert {(r["p_id"], r["quantity"], r["custom_note"]) for r in merged.collect()} == {
        (5, 3, "saved"), (6, 3, "a")}
