"""Custom-order pricing and request previews.

The quote is the request form's rate card applied to every stored request
in one job: a base price by product type (or by the category the type
names), plus size, pattern and add-on surcharges, times the quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import clean_text, preview
from ..plans.ranking import bounded_broadcast
from ..sources.tables import Tables

# Rate card of the custom-order form, in rupees.
FIXED_TYPE_BASE = {"Crochet Toy": 800, "Amigurumi Doll": 1200, "Other Custom Item": 1500}
CATEGORY_BASE = {"Home & Living": 1000, "Bags & Totes": 1200, "Apparel & Wear": 1500}
OTHER_CATEGORY_BASE = 800
SIZE_PRICE = {"Small": 0, "Medium": 350, "Large": 700}
PATTERN_PRICE = {"Standard": 0, "Multi-color": 250}
ADDON_PRICE = {"Embroidery": 150, "Gift Wrap": 100}


def _lookup(c, table: dict):
    """A CASE expression over a small literal map (NULL when absent)."""
    expr = None
    for name, price in table.items():
        expr = (F.when(c == name, F.lit(price)) if expr is None
                else expr.when(c == name, F.lit(price)))
    return expr


def base_rates(t: Tables) -> DataFrame:
    """Base price per product type: the fixed types plus every category name."""
    spark = t.spark
    fixed = spark.createDataFrame(list(FIXED_TYPE_BASE.items()), "type_name string, base int")
    cats = t.categories.select(clean_text("c_name").alias("type_name")).filter(
        F.col("type_name").isNotNull() & (F.col("type_name") != ""))
    cat_base = F.coalesce(_lookup(F.col("type_name"), CATEGORY_BASE), F.lit(OTHER_CATEGORY_BASE))
    cats = cats.join(fixed.select("type_name"), "type_name", "left_anti").select(
        "type_name", cat_base.alias("base"))
    return fixed.unionByName(cats).dropDuplicates(["type_name"])


def quote_requests(t: Tables) -> DataFrame:
    """unit_price, estimate = unit_price x quantity (NULL as 1) and whether the type is priced."""
    rates = bounded_broadcast(base_rates(t))
    reqs = t.custom_requests.withColumn("type_name", clean_text("product_type"))
    reqs = reqs.join(rates, "type_name", "left")
    addons = F.array_distinct(F.transform(
        F.split(F.coalesce(F.col("personalization_details"), F.lit("")), ","),
        lambda a: clean_text(a)))
    addon_total = F.aggregate(
        addons, F.lit(0),
        lambda acc, a: acc + F.coalesce(_lookup(a, ADDON_PRICE), F.lit(0)))
    size = F.coalesce(_lookup(clean_text("product_size"), SIZE_PRICE), F.lit(0))
    pattern = F.coalesce(_lookup(clean_text("color_complexity"), PATTERN_PRICE), F.lit(0))
    priced = F.col("base").isNotNull()
    unit = F.when(priced, F.col("base") + size + pattern + addon_total).otherwise(F.lit(0))
    unit = unit.cast("decimal(18,2)")
    qty = F.coalesce(F.col("quantity"), F.lit(1)).cast("decimal(10,0)")
    return reqs.select("cr_id", unit.alias("unit_price"),
                       (unit * qty).cast("decimal(38,2)").alias("estimate"),
                       priced.alias("priced"))


def request_previews(t: Tables, n: int = 80) -> DataFrame:
    """First n characters of each request message, ``...`` when longer, and its length."""
    msg = F.col("custom_message")
    return t.custom_requests.select(
        "cr_id", preview(msg, n).alias("preview"),
        F.coalesce(F.char_length(msg), F.lit(0)).cast("int").alias("length"))
