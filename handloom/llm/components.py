"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def _hooked(edges: DataFrame, keep_larger_only: bool) -> DataFrame:
    """For each node u, link its neighbours v (and, on small steps, u) to its least neighbour."""
    sides = edges
    if keep_larger_only:
        sides = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("at"), F.least("u", "least").alias("least"))
    hooked = sides.join(least, F.col("u") == F.col("at"))
    if keep_larger_only:
        new = hooked.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        new = hooked.select(F.explode(F.array(F.struct(F.col("v").alias("u"), "least"),
                                              F.struct("u", "least"))).alias("e")).select(
            F.col("e.u").alias("u"), F.col("e.least").alias("v"))
    return new.filter("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, its least node, for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: link all larger neighbours of
    a node to its least one, then all smaller ones.  The number of links never
    grows, and long chains shrink by half a round.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .filter("u != v").distinct(), "links")
    mark = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if new == mark or new[0] == 0:
            break
        mark = new
        edges = written(_hooked(_hooked(edges, True), False), "links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
