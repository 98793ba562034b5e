"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import materialize


def _hook(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Move the v end of every (u, v) to the least node that ``near`` shows next to u, or u itself."""
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``edges`` (u, v) to the least node of its component.

    Alternates two star steps until nothing changes: larger neighbours move to
    a node's least neighbour, then smaller ones do. Every component ends as a
    star around its least node after about log(n) turns. Only edges are kept,
    never a component as one value, and each turn is checkpointed. Returns
    (node, root); the root itself is included. An empty input gives no rows.
    """
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both.where("v > u"), both).distinct()
        small = _hook(large, large).unionByName(large.groupBy("u").agg(F.min("v").alias("v"))).distinct()
        edges = materialize(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    leaves = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return leaves.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

