"""Personal recommendations: products that a buyer has not bought, learned from all orders.

The model is two tables: how popular each product is, and which products are most
closely tied to it by orders that hold both.  A product's score for a buyer is its
popularity, up to 1, plus TIE_WEIGHT times its ties to what the buyer has bought.
Popular products fill the list where ties give too few, so no list is short while
products are left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.ranking import cut_lineage, rank_within, spread, top_k
from ..sources.snapshots import persist_table
from ..sources.tables import Tables
from .insights import bought_together

TIES = 20
TIE_WEIGHT = 1.0


def purchases(t: Tables) -> DataFrame:
    """u_id, order_id, created_at and p_id of bought products that still exist."""
    orders = t.shop_orders.filter("u_id is not null").select("order_id", "u_id", "created_at")
    return (t.order_items.filter("p_id is not null").select("order_id", "p_id")
            .join(t.products.select("p_id"), "p_id", "left_semi").join(orders, "order_id"))


@dataclass
class Model:
    popularity: DataFrame  # p_id, popularity
    ties: DataFrame        # p_id, other_p_id, strength

    def save(self, path: str) -> "Model":
        return Model(persist_table(self.popularity, "", f"{path}/popularity"),
                     persist_table(self.ties, "", f"{path}/ties"))


def learn(bought: DataFrame) -> Model:
    counts = cut_lineage(bought.groupBy("p_id").agg(F.count(F.lit(1)).alias("n")))
    most = counts.agg(F.max("n").alias("most"))
    held = bought.select("order_id", "p_id").distinct()
    return Model(counts.crossJoin(most).select("p_id", (F.col("n") / F.col("most")).alias("popularity")),
                 bought_together(held, TIES).select("p_id", "other_p_id", "strength"))


def recommend(model: Model, bought: DataFrame, products: DataFrame, k: int = 10,
              tie_weight: float = TIE_WEIGHT) -> DataFrame:
    """u_id, rank, p_id and score of the ``k`` best active products each buyer has not bought."""
    owned = cut_lineage(bought.select("u_id", "p_id").distinct())
    active = products.filter("p_status = 'Active'").select("p_id").join(
        model.popularity, "p_id", "left").select("p_id", F.coalesce("popularity", F.lit(0.0)).alias("popularity"))
    placed = cut_lineage(rank_within(active, [], [F.desc("popularity"), F.col("p_id")], "place"))
    listed = placed.groupBy("p_id").agg(F.max("popularity").alias("popularity"),
                                        F.count(F.lit(1)).cast("int").alias("listings"))
    ties = cut_lineage(model.ties.join(listed.withColumnRenamed("p_id", "other_p_id"), "other_p_id"))
    tied = owned.join(ties, "p_id").select("u_id", F.col("other_p_id").alias("p_id"), F.col("strength").alias("tie"),
                                           "popularity", "listings")
    # Of the first n + k popular products a buyer of n can have bought at most n.
    wanted = owned.groupBy("u_id").agg(F.count(F.lit(1)).alias("n")).crossJoin(
        placed.agg(F.count(F.lit(1)).alias("all"))).filter("all > 0").select("u_id", F.explode(F.sequence(
            F.lit(1), F.least(F.col("n") + k, F.col("all")).cast("int"))).alias("place"))
    popular = wanted.join(placed.select("place", "p_id").join(listed, "p_id"), "place").select(
        "u_id", "p_id", F.lit(0.0).alias("tie"), "popularity", "listings")
    # Bought products come along marked, so that one grouping adds up ties and drops what is owned.
    rows = tied.unionByName(popular).unionByName(
        owned.withColumn("bought", F.lit(True)), allowMissingColumns=True)
    scored = (spread(rows, owned.count() * (TIES + 2), "u_id").groupBy("u_id", "p_id").agg(
        F.sum("tie").alias("tie"), F.max("popularity").alias("popularity"),
        F.max("listings").alias("listings"), F.max("bought").alias("bought")).filter("bought is null")
        .withColumn("listing", F.explode(F.sequence(F.lit(1), F.col("listings")))))
    # Rounded, as the order in which ties are added must not decide a rank.
    score = F.round(F.col("popularity") + F.col("tie") * tie_weight, 9).alias("score")
    return top_k(scored.select("u_id", "p_id", score), ["u_id"], [F.desc("score"), F.col("p_id")], k).select(
        "u_id", "rank", "p_id", "score")


def held_out_hits(bought: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Take away each buyer's latest order, learn from the rest, and count the buyers who were
    recommended something from it: by the model, and by popularity alone."""
    orders = bought.groupBy("u_id").agg(
        F.max(F.struct("created_at", "order_id")).alias("last"), F.min("order_id").alias("low"),
        F.max("order_id").alias("high")).filter("low != high").select("u_id", F.col("last.order_id").alias("last"))
    marked = cut_lineage(bought.join(orders, "u_id", "left").withColumn(
        "away", F.coalesce(F.col("order_id") == F.col("last"), F.lit(False))))
    rest, away = marked.filter("not away"), marked.filter("away").select("u_id", "p_id").distinct()
    model = learn(rest)
    model = Model(cut_lineage(model.popularity), cut_lineage(model.ties))

    def hits(weight: float) -> DataFrame:
        return recommend(model, rest, products, k, weight).join(away, ["u_id", "p_id"], "left_semi").agg(
            F.countDistinct("u_id"))

    buyers = away.agg(F.countDistinct("u_id")).first()[0]
    return bought.sparkSession.createDataFrame(
        [(buyers, hits(TIE_WEIGHT).first()[0], hits(0.0).first()[0])],
        "buyers long, hits long, hits_by_popularity long")
