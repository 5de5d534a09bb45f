"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import staged


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")))
                 .first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, low): every node that has a link to another, and the least node
    it can reach.

    Alternates two steps until nothing changes. The first links each node's
    larger neighbours to its least neighbour, the second does the same with
    its smaller ones. Chains halve in each round, so the rounds grow with the
    logarithm of the longest chain. Every step aggregates per task before its
    shuffle, and joins can split a node with very many links.
    """
    edges = staged(links.select(F.greatest(left, right).alias("node"),
                                F.least(left, right).alias("low"))
                   .filter("node > low").distinct(), "components")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        larger = (both.join(least, "node").filter("low > node")
                  .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
                  .distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "node").filter("low > least")
                   .select(F.col("low").alias("node"), F.col("least").alias("low")))
        edges = staged(smaller.union(least).distinct(), "components")
        previous, state = state, _state(edges)
        if state == previous:
            return edges
