"""Catalog: product cards, search, shelves, product pages and categories.

Every listing is built on :func:`product_cards`, which aggregates images and
reviews per product *before* joining them to products.  The shop's pages
joined images to reviews first and then counted, which multiplies review
counts by the image count; ``review_count`` reproduces that number (listings
rank by it) and ``true_review_count`` gives the real one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import image_url, mean_rating, stars, strip_py, text_match
from ..plans.ranking import bounded_broadcast, first_k, rank_within, top_k
from ..sources.tables import Tables
from .common import only, primary_images, review_totals, shop_of_user


def categories_small(t: Tables) -> DataFrame:
    """The category table, broadcast once a count shows it is the short list it should be."""
    return bounded_broadcast(t.categories)


def product_cards(t: Tables, fanout: bool = True) -> DataFrame:
    """One card per product: first image, shop, category, mean rating, review counts.

    With ``fanout`` (the listings' behaviour) ``review_count`` is the review
    count times the image count; without it, the true count.
    ``true_review_count`` is always the true count.
    """
    imgs = primary_images(t)
    revs = review_totals(t).select(
        "p_id", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
        F.col("n_reviews").alias("true_review_count"))
    shops = shop_of_user(t).select(F.col("u_id").alias("owner_id"),
                                   F.col("u_id").alias("profile_seller"), "shop_name")
    cats = categories_small(t).select("c_id", F.col("c_name").alias("category_name"))
    prods = t.products.select("p_id", F.col("seller_id").alias("owner_id"), "c_id", "p_name",
                              "p_price", "p_description", "created_at", "p_occasion",
                              "p_status")
    cards = (prods.join(imgs, "p_id", "left").join(revs, "p_id", "left")
             .join(shops, "owner_id", "left").join(cats, "c_id", "left"))
    true_count = F.coalesce("true_review_count", F.lit(0))
    image_count = F.coalesce("image_count", F.lit(0))
    return cards.select(
        "p_id", F.col("p_name").alias("product_name"), F.col("p_price").alias("price"),
        F.col("p_description").alias("description"), "image_url",
        image_count.alias("image_count"), F.col("profile_seller").alias("seller_id"),
        "shop_name", "category_name", F.col("avg_rating").cast("double").alias("avg_rating"),
        true_count.alias("true_review_count"),
        (true_count * (F.greatest(image_count, F.lit(1)) if fanout else F.lit(1)))
        .alias("review_count"),
        # carried for filters and ordering; not part of the card itself
        F.col("owner_id").alias("product_seller_id"), "c_id", "created_at", "p_occasion",
        "p_status")


CARD_COLUMNS = ["p_id", "product_name", "price", "description", "image_url", "image_count",
                "seller_id", "shop_name", "category_name", "avg_rating", "true_review_count",
                "review_count"]


def _sort_order(sort: str | None):
    if sort == "price_asc":
        return [F.col("price").asc_nulls_first(), F.col("p_id")]
    if sort == "price_desc":
        return [F.col("price").desc_nulls_last(), F.col("p_id")]
    if sort == "rating":
        return [F.col("avg_rating").desc_nulls_last(), F.col("p_id")]
    return [F.col("created_at").desc_nulls_last(), F.col("p_id")]


def _filtered_products(t: Tables, q, category, min_price, max_price) -> DataFrame:
    """Products passing the common search filters (applied before any join)."""
    prods = t.products
    q = strip_py(q)
    if q:
        prods = prods.filter(F.coalesce(text_match("p_name", q), F.lit(False))
                             | F.coalesce(text_match("p_description", q), F.lit(False)))
    if category:
        prods = prods.filter(F.col("c_id") == int(category))
    if min_price is not None:
        prods = prods.filter(F.col("p_price") >= F.lit(min_price).cast("decimal(18,2)"))
    if max_price is not None:
        prods = prods.filter(F.col("p_price") <= F.lit(max_price).cast("decimal(18,2)"))
    return prods


def _cards_for(t: Tables, prods: DataFrame) -> DataFrame:
    return product_cards(t.replace(products=prods))


def search_catalog(t: Tables, q: str | None = None, category: int | None = None,
                   seller: int | None = None, min_price=None, max_price=None,
                   sort: str | None = None) -> DataFrame:
    """Cards matching text, category, seller and inclusive price bounds, ranked by ``sort``."""
    prods = _filtered_products(t, q, category, min_price, max_price)
    if seller:
        prods = prods.filter(F.col("seller_id") == int(seller))
    cards = _cards_for(t, prods)
    ranked = rank_within(cards, [], _sort_order(sort))
    return ranked.select("rank", "p_id", "product_name", "price", "description", "image_url",
                         "seller_id", "shop_name", "category_name", "avg_rating",
                         "review_count")


def gallery_catalog(t: Tables, q: str | None = None, category: int | None = None,
                    min_price=None, max_price=None, occasion: str | None = None,
                    sort: str | None = None) -> DataFrame:
    """Search with an exact occasion filter and a bestseller flag (review_count > 5)."""
    prods = _filtered_products(t, q, category, min_price, max_price)
    occasion = strip_py(occasion)
    if occasion:
        prods = prods.filter(F.col("p_occasion") == occasion)
    cards = _cards_for(t, prods).withColumn("bestseller", F.col("review_count") > 5)
    ranked = rank_within(cards, [], _sort_order(sort))
    return ranked.select("rank", "p_id", "product_name", "price", "image_url", "seller_id",
                         "shop_name", "category_name", "avg_rating", "review_count",
                         "p_occasion", "bestseller")


SHELF_COLUMNS = ["rank", "p_id", "product_name", "price", "image_url", "seller_id",
                 "shop_name", "avg_rating", "review_count"]


def featured_products(t: Tables, k: int = 6) -> DataFrame:
    """Highest mean rating first (unrated last), then newest."""
    order = [F.col("avg_rating").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
             F.col("p_id")]
    return first_k(product_cards(t), order, k).select(*SHELF_COLUMNS)


def trending_products(t: Tables, k: int = 3) -> DataFrame:
    """Highest mean rating with unrated as 0, then most (image-multiplied) reviews."""
    cards = product_cards(t).withColumn("avg_rating", F.coalesce("avg_rating", F.lit(0.0)))
    order = [F.col("avg_rating").desc(), F.col("review_count").desc(), F.col("p_id")]
    return first_k(cards, order, k).select(*SHELF_COLUMNS)


def new_arrivals(t: Tables, k: int = 3) -> DataFrame:
    """The newest products with their mean rating (0 when unrated)."""
    cards = product_cards(t).withColumn("avg_rating", F.coalesce("avg_rating", F.lit(0.0)))
    order = [F.col("created_at").desc_nulls_last(), F.col("p_id")]
    return first_k(cards, order, k).select(*SHELF_COLUMNS)


def latest_collection(t: Tables, k: int = 21) -> DataFrame:
    """The newest products that belong to an existing category, with their first image."""
    cats = categories_small(t).select("c_id", F.col("c_name").alias("category_name"))
    prods = t.products.join(cats, "c_id")
    order = [F.col("created_at").desc_nulls_last(), F.col("p_id")]
    top = first_k(prods, order, k)
    imgs = primary_images(t).select("p_id", "image_url")
    return top.join(imgs, "p_id", "left").select(
        "rank", "p_id", F.col("p_name").alias("product_name"), F.col("p_price").alias("price"),
        "category_name", "image_url")


def occasion_sample(t: Tables, k: int = 6, seed: int = 0) -> DataFrame:
    """k products carrying an occasion, chosen by a seeded hash: repeatable, id-neutral."""
    prods = t.products.filter(F.col("p_occasion").isNotNull())
    key = F.xxhash64(F.lit(int(seed)), F.col("p_id"))
    top = prods.orderBy(key, F.col("p_id")).limit(k)
    return top.select("p_id", F.col("p_name").alias("product_name"),
                      F.col("p_price").alias("price"), "p_occasion")


def occasion_shelves(t: Tables, occasions=("Valentine's", "Diwali"), k: int = 4) -> DataFrame:
    """k products (lowest ids) per occasion, with image and shop."""
    prods = t.products.filter(F.col("p_occasion").isin(list(occasions)))
    ranked = top_k(prods, ["p_occasion"], [F.col("p_id")], k)
    imgs = primary_images(t).select("p_id", "image_url")
    shops = shop_of_user(t).select(F.col("u_id").alias("seller_id"),
                                   F.col("u_id").alias("profile_seller"), "shop_name")
    return (ranked.join(imgs, "p_id", "left").join(shops, "seller_id", "left")
            .select(F.col("p_occasion").alias("occasion"), "rank", "p_id",
                    F.col("p_name").alias("product_name"), F.col("p_price").alias("price"),
                    "image_url", F.col("profile_seller").alias("seller_id"), "shop_name"))


def newest_shops(t: Tables, k: int = 4) -> DataFrame:
    """The k shops with the highest profile id, with the owner's name."""
    owners = t.users.select("u_id", "u_name")
    shops = t.seller_profiles.join(owners, "u_id")
    return first_k(shops, [F.col("sp_id").desc()], k).select(
        "rank", "sp_id", F.col("u_id").alias("seller_id"), "shop_name", "shop_description",
        "u_name")


def _others_in_group(t: Tables, prods: DataFrame, key: str, k: int, other: str) -> DataFrame:
    """For each product, the k lowest other p_id sharing ``key``.

    Only the k+1 lowest ids of each group can be among any product's k
    others, so each group has one short list, with all that is shown of them.
    Where the lists are few, as for categories, products look them up in place
    instead of being gathered by group.
    """
    cands = top_k(prods.select(key, "p_id", "p_name", "p_price"), [key], [F.col("p_id")], k + 1,
                  "_cand_rank").join(primary_images(t), "p_id", "left")
    shown = F.struct(F.col("p_id").alias(other), F.col("p_name").alias("product_name"),
                     F.col("p_price").alias("price"), "image_url")
    lists = bounded_broadcast(cands.groupBy(key).agg(F.sort_array(F.collect_list(shown)).alias("_list")))
    others = F.slice(F.filter("_list", lambda c: c[other] != F.col("p_id")), 1, k)
    return prods.select("p_id", key).join(lists, key).select(
        "p_id", F.posexplode(others).alias("_at", "_o")).select(
        "p_id", (F.col("_at") + 1).alias("rank"), "_o.*")


def related_products(t: Tables, k: int = 4) -> DataFrame:
    """Up to k other products of the same category (lowest ids); none for a NULL category."""
    prods = t.products.filter(F.col("c_id").isNotNull())
    out = _others_in_group(t, prods, "c_id", k, "related_p_id")
    return out.select("p_id", "rank", "related_p_id", "product_name", "price", "image_url")


def more_from_seller(t: Tables, k: int = 4) -> DataFrame:
    """Up to k other products of the same seller, when the seller has a shop profile."""
    with_shop = t.seller_profiles.select(F.col("u_id").alias("seller_id")).filter(
        F.col("seller_id").isNotNull())
    prods = t.products.filter(F.col("seller_id").isNotNull()).join(
        with_shop, "seller_id", "left_semi")
    out = _others_in_group(t, prods, "seller_id", k, "other_p_id")
    return out.select("p_id", "rank", "other_p_id", "product_name", "price", "image_url")


def category_counts(t: Tables) -> DataFrame:
    """Products per category, empty categories included, in binary name order."""
    counts = (t.products.filter(F.col("c_id").isNotNull()).groupBy("c_id")
              .agg(F.count(F.lit(1)).alias("n")))
    cats = t.categories.join(counts, "c_id", "left").select(
        "c_id", F.col("c_name").alias("category_name"),
        F.coalesce("n", F.lit(0)).alias("product_count"), "c_name")
    ranked = rank_within(cats, [], [F.col("c_name").asc_nulls_first(), F.col("c_id")])
    return ranked.select("rank", "c_id", "category_name", "product_count")


def category_list(t: Tables) -> DataFrame:
    """All categories in binary name order."""
    ranked = rank_within(t.categories, [], [F.col("c_name").asc_nulls_first(), F.col("c_id")])
    return ranked.select("rank", "c_id", "c_name", "c_image")


def product_details(t: Tables) -> DataFrame:
    """Every product's stored attributes with shop and category names."""
    shops = shop_of_user(t).select(F.col("u_id").alias("seller_id"), "shop_name")
    cats = categories_small(t).select("c_id", F.col("c_name").alias("category_name"))
    cols = ["p_id", "seller_id", "c_id", "p_name", "p_description", "p_price", "p_old_price",
            "p_stock", "p_occasion", "p_status", "created_at", "p_material", "p_filling",
            "p_dimensions", "p_weight", "p_care", "p_perfect_for"]
    return t.products.join(shops, "seller_id", "left").join(cats, "c_id", "left").select(
        *cols, "shop_name", "category_name")


def product_reviews(t: Tables, product: int | None = None) -> DataFrame:
    """Reviews of existing products by existing users, newest first within the product."""
    users = t.users.select("u_id", F.col("u_name").alias("reviewer_name"))
    revs = (only(t.reviews, "p_id", product).join(t.products.select("p_id"), "p_id", "left_semi")
            .join(users, "u_id")
            .select("r_id", "p_id", "u_id", "reviewer_name", "rating", "comment", "created_at"))
    return rank_within(revs, ["p_id"], [F.col("created_at").desc_nulls_last(), F.col("r_id")])


def product_ratings(t: Tables, product: int | None = None) -> DataFrame:
    """Per product: exact mean rating (half-even, one decimal), whole stars, true count."""
    revs = review_totals(t)
    out = only(t.products, "p_id", product).select("p_id").join(revs, "p_id", "left")
    avg = mean_rating(F.coalesce("rating_sum", F.lit(0)), F.coalesce("n_ratings", F.lit(0)))
    return out.select("p_id", avg.alias("avg_rating"), stars(avg).alias("stars"),
                      F.coalesce("n_reviews", F.lit(0)).alias("review_count"))


def product_image_urls(t: Tables, product: int | None = None) -> DataFrame:
    """Every image of each existing product, URL normalised, numbered in upload order."""
    imgs = (only(t.product_images, "p_id", product).join(t.products.select("p_id"), "p_id",
                                                         "left_semi")
            .select("img_id", "p_id", image_url("image_url").alias("image_url")))
    return rank_within(imgs, ["p_id"], [F.col("img_id")], name="position").select(
        "img_id", "p_id", "position", "image_url")


def seller_catalog(t: Tables) -> DataFrame:
    """Every seller's products with rating and (image-multiplied) review count, newest first."""
    cards = product_cards(t).select(
        F.col("product_seller_id").alias("seller_id"), "p_id", "product_name", "price",
        "image_url", "avg_rating", "review_count", "created_at")
    ranked = rank_within(cards, ["seller_id"], [F.col("created_at").desc_nulls_last(),
                                                F.col("p_id")])
    return ranked.drop("created_at")


def seller_top_rated(t: Tables, k: int = 4) -> DataFrame:
    """Each seller's k products with the highest mean rating, then most reviews."""
    cards = product_cards(t).select(
        F.col("product_seller_id").alias("seller_id"), "p_id", "product_name", "price",
        "image_url", "avg_rating", "review_count")
    order = [F.col("avg_rating").desc_nulls_last(), F.col("review_count").desc(),
             F.col("p_id")]
    ranked = top_k(cards, ["seller_id"], order, k)
    return ranked.select("seller_id", "rank", "p_id", "product_name", "price", "image_url",
                         "avg_rating", "review_count")


def product_cards_report(t: Tables) -> DataFrame:
    """The card columns only."""
    return product_cards(t).select(*CARD_COLUMNS)
