"""Fair product ratings: few reviews count less, strict and generous reviewers are evened out.

Each product p has an effect a(p) and each reviewer u an effect b(u).  They minimise the sum
over the reviews of (rating - mean - a(p) - b(u)) squared plus ``weight`` times the sum of all
squared effects.  For given a(p) the best b(u) are plain averages, which leaves one linear
equation a product.  The conjugate gradient method solves them: a step is two joins of the
review counts, first to add up by reviewer, then by product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.ranking import cut_lineage
from ..sources.tables import Tables


class NotSettled(RuntimeError):
    """The effects did not reach the accuracy asked for."""


def product_effects(pairs: DataFrame, mean: float, weight: float, accuracy: float = 1e-9,
                    steps: int = 1000) -> DataFrame:
    """p_id, n and effect of each reviewed product, from ``pairs``: p_id, u_id, n reviews, total rating.

    No effect is further than ``accuracy`` from the exact one: errors are at most the
    length of the residual divided by ``weight``.
    """
    above = F.sum("total") - mean * F.sum("n")
    reviewers = pairs.groupBy("u_id").agg((above / (F.sum("n") + weight)).alias("share"))
    state = pairs.join(reviewers, "u_id").groupBy("p_id").agg(
        F.sum("n").alias("n"), (above - F.sum(F.col("n") * F.col("share"))).alias("rest")).select(
        "p_id", "n", F.lit(0.0).alias("effect"), "rest",
        (F.col("rest") / (F.col("n") + weight)).alias("way"))
    for _ in range(steps):
        state = cut_lineage(state)
        shares = pairs.join(state.select("p_id", "way"), "p_id").groupBy("u_id").agg(
            (F.sum(F.col("n") * F.col("way")) / (F.sum("n") + weight)).alias("share"))
        shared = pairs.join(shares, "u_id").groupBy("p_id").agg(
            F.sum(F.col("n") * F.col("share")).alias("shared"))
        size = F.col("n") + weight
        state = cut_lineage(state.join(shared, "p_id").withColumn(
            "change", size * F.col("way") - F.col("shared")).drop("shared"))
        rest, way, change = F.col("rest"), F.col("way"), F.col("change")
        now = state.agg(
            F.sum(rest * rest).alias("left"), F.sum(rest * rest / size).alias("rr"),
            F.sum(rest * change / size).alias("rc"), F.sum(change * change / size).alias("cc"),
            F.sum(way * change).alias("wc")).first()
        if (now["left"] or 0.0) ** 0.5 <= accuracy * weight:
            return state.select("p_id", "n", "effect")
        far = now["rr"] / now["wc"]
        turn = max(0.0, now["rr"] - 2 * far * now["rc"] + far * far * now["cc"]) / now["rr"]
        state = state.select(
            "p_id", "n", (F.col("effect") + far * way).alias("effect"),
            (rest - far * change).alias("rest"),
            ((rest - far * change) / size + turn * way).alias("way"))
    raise NotSettled(f"effects not within {accuracy} after {steps} steps")


def fair_ratings(t: Tables, weight: float) -> DataFrame:
    """p_id, review_count and fair_rating of every product; the mean rating where it has no review.

    Reviews without a product, reviewer or rating are left out.  Without any review
    the mean, and so every fair rating, is NULL.
    """
    if not weight > 0:
        raise ValueError("weight must be above 0")
    pairs = cut_lineage(t.reviews.dropna(subset=["p_id", "u_id", "rating"]).groupBy("p_id", "u_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total")))
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0]
    if mean is None:
        return t.products.select("p_id", F.lit(0).cast("long").alias("review_count"),
                                 F.lit(None).cast("double").alias("fair_rating"))
    effects = product_effects(pairs, mean, weight)
    return t.products.select("p_id").join(effects, "p_id", "left").select(
        "p_id", F.coalesce("n", F.lit(0)).cast("long").alias("review_count"),
        (mean + F.coalesce("effect", F.lit(0.0))).alias("fair_rating"))
