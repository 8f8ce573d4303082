"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``a``, ``b`` links.

    Links are rewired to ever smaller neighbours, first from each node to its larger
    neighbours and then to its smaller ones, until nothing changes; the rounds grow with
    the logarithm of the longest chain. Only aggregates and joins on nodes are used, so a
    node with very many links is summed where its rows lie.
    """

    def rewire(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` has a > b. Links neighbours to the smallest node around them."""
        if larger:
            around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            around = edges
        least = around.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least"))
        joined = around.join(least, F.col("a") == F.col("at"))
        root = F.least("least", "a")
        moved = joined.where(F.col("b") > F.col("a")) if larger else joined
        moved = moved.select(F.col("b").alias("a"), root.alias("b"))
        if not larger:
            moved = moved.unionByName(least.select(F.col("at").alias("a"), F.col("least").alias("b")))
        return moved.where("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "components")
    before, after = None, state(edges)
    while before != after:
        edges = stored(rewire(rewire(edges, True), False), "components")
        before, after = after, state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
