"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for edges ``a, b`` of bigints.

    Each turn links every node's larger neighbours, and then its smaller ones,
    to the least node around it, until the edges no longer change.  Turns grow
    with the logarithm of the longest path.  Minima are combined before the
    shuffle, so a node with very many neighbours does no harm.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs if not larger else pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
                least.select("a", F.col("root").alias("b"))
            )
        return moved.filter("a > b").distinct()

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
        pairs = star(star(pairs, larger=True), larger=False).checkpoint()
