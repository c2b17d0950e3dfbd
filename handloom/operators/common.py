"""Building blocks that several operator groups share.

Each returns a DataFrame keyed the way its consumers join on, and each
aggregates *before* it joins, so the hot keys of a marketplace (one product
on a tenth of all lines, one buyer sending a tenth of all requests) are
collapsed by the map-side partial aggregation rather than shuffled raw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import line_amount
from ..sources.tables import Tables


def counted_status(status_col: str = "order_status", fold_case: bool = False):
    """Orders that earn revenue: status not NULL and not ``cancelled``.

    Exact comparison by default (an admin's ``Cancelled`` still counts);
    ``fold_case`` ignores case.
    """
    s = F.col(status_col)
    if fold_case:
        return s.isNotNull() & (F.lower(s) != "cancelled")
    return s.isNotNull() & (s != "cancelled")


def primary_images(t: Tables) -> DataFrame:
    """One row per p_id of product_images: the lowest-img_id URL and the image count."""
    return (t.product_images.groupBy("p_id")
            .agg(F.min_by("image_url", "img_id").alias("image_url"),
                 F.count(F.lit(1)).alias("image_count")))


def shop_of_user(t: Tables) -> DataFrame:
    """The shop of each user that has a profile: the lowest sp_id's name."""
    return (t.seller_profiles.filter(F.col("u_id").isNotNull()).groupBy("u_id")
            .agg(F.min_by("shop_name", "sp_id").alias("shop_name"),
                 F.min("sp_id").alias("sp_id")))


def review_totals(t: Tables) -> DataFrame:
    """Per p_id of reviews: rating sum, count and mean (double)."""
    return (t.reviews.groupBy("p_id")
            .agg(F.sum("rating").alias("rating_sum"),
                 F.count(F.lit(1)).alias("n_reviews"),
                 F.count("rating").alias("n_ratings")))


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``key``, without shuffling rows whose key is NULL.

    A NULL key never matches, yet a shuffle join would send every such row
    to the same task; when most rows have no key (catalog lines have no
    request) that task would hold nearly all the data.  Those rows bypass
    the join and get NULL right-hand columns instead.
    """
    keyed = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    unkeyed = left.filter(F.col(key).isNull())
    return keyed.unionByName(unkeyed, allowMissingColumns=True)


#: Rows of one key that one task may join; a key with more is spread over several.
BUSY_ROWS = 1_000_000


def join_spread(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                busy_rows: int | None = None) -> DataFrame:
    """``left`` JOIN ``right`` USING ``key``, with the rows of busy keys spread over many tasks.

    ``right`` has one row a key.  A key on more than ``busy_rows`` rows of ``left``
    is cut into as many parts as it needs, each of which gets its own copy of the
    right-hand row.  There are at most rows / busy_rows such keys, so the table of
    them is small enough to broadcast.  Rows without a key bypass the join.
    """
    limit = busy_rows or BUSY_ROWS
    busy = F.broadcast(left.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                       .filter(F.col("_n") > limit)
                       .select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    part = F.pmod(F.xxhash64(*left.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    keyed = left.filter(F.col(key).isNotNull()).join(busy, key, "left").withColumn("_part", part)
    copies = right.join(busy, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    joined = keyed.drop("_parts").join(copies.drop("_parts"), [key, "_part"], how).drop("_part")
    if how == "inner":
        return joined
    return joined.unionByName(left.filter(F.col(key).isNull()), allowMissingColumns=True)


def product_facts(t: Tables) -> DataFrame:
    """What lines show of a product, one row a product: its name, price, seller and main image.

    Deleted products that still have images keep a row, with ``product_exists`` NULL.
    """
    prods = t.products.select("p_id", F.col("seller_id").alias("product_seller"),
                              F.col("p_name").alias("current_name"), F.col("p_price").alias("current_price"),
                              F.lit(True).alias("product_exists"))
    images = primary_images(t).select("p_id", F.col("image_url").alias("product_image"),
                                      F.lit(True).alias("has_image"))
    return prods.join(images, "p_id", "full_outer")


def attributed_lines(t: Tables, images: bool = False) -> DataFrame:
    """Order lines with the seller reached through their product and their request.

    ``product_seller``/``product_exists`` come from the line's p_id,
    ``request_seller``/``request_exists`` from custom_request_id (whatever
    is_custom says).  Lines of deleted products keep NULL there.  With ``images``
    the product's main image comes along as ``product_image``.
    """
    items = t.order_items.select("oi_id", "order_id", "p_id", "custom_request_id", "is_custom",
                                 "price", "quantity", "product_name")
    prods = t.products.select("p_id", F.col("seller_id").alias("product_seller"),
                              F.col("p_name").alias("current_name"),
                              F.lit(True).alias("product_exists"))
    reqs = t.custom_requests.select(F.col("cr_id").alias("custom_request_id"),
                                    F.col("seller_id").alias("request_seller"),
                                    F.col("reference_image").alias("request_image"),
                                    F.lit(True).alias("request_exists"))
    if images:
        prods = product_facts(t).drop("current_price", "has_image")
    lines = left_join_skipping_nulls(join_spread(items, prods, "p_id"), reqs, "custom_request_id")
    return (lines
            .withColumn("product_exists", F.coalesce("product_exists", F.lit(False)))
            .withColumn("request_exists", F.coalesce("request_exists", F.lit(False)))
            .withColumn("amount", line_amount("price", "quantity")))


def only(df: DataFrame, column: str, value) -> DataFrame:
    """``df`` for one entity when ``value`` is given (the optional id filter of a report).

    Catalyst pushes the predicate below aggregations and joins on that key,
    down to the Parquet scan, so asking for one seller costs a scan of that
    seller's rows rather than a full report.
    """
    return df if value is None else df.filter(F.col(column) == value)


def users_with_role(t: Tables, role: str, fold_case: bool = False) -> DataFrame:
    r = F.col("u_role")
    cond = (F.lower(r) == role.lower()) if fold_case else (r == role)
    return t.users.filter(cond)
