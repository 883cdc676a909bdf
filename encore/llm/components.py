"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an edge.

    ``edges`` has columns ``a`` and ``b`` of one comparable type; the result has ``node`` and
    ``component``, the smallest node included. Every round links the larger neighbours of a
    node to its smallest neighbour, then its smaller ones, until each component is a star.
    A node with very many edges is reduced to a minimum before its rows are shuffled.
    Each round is written to the session's checkpoint folder, so lost executors cost one
    round at most.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").union(least.select("a", F.col("m").alias("b")))
                 .distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
