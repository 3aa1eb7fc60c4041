"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.session import settle


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first`` for links ``a, b``: the smallest node that each node is connected to.

    Every round points a node's larger neighbours, then its smaller ones, at the smallest it knows,
    until nothing changes. Long chains halve each time, and a node with very many links is one
    minimum per task. Nodes that are the smallest of their group are rows too.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    seen = None
    while (state := tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        outward = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = outward.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = settle(inward.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("first")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("first")).distinct())
