"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where(F.col("low") > F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return least.toDF("high", "low").unionByName(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it reaches.

    ``links`` has two columns of comparable values, in any direction; repeated
    links, self-links and nulls are harmless. Returns ``node`` and
    ``component`` for each node that has a link to another one; the smallest
    node of a component is listed with itself. No links give no rows.

    Each step writes its links to the shared checkpoint folder, so that a lost
    executor costs no earlier step. The number of steps grows with the
    logarithm of the longest chain.
    """
    first, second = links.columns
    edges = materialize(links.where(F.col(first) != F.col(second))
                        .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                        .distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            break
        state = tuple(found)
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").unionByName(roots)
