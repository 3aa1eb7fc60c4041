"""Rank users and businesses by a random walk over their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.operators.ranking import numbered
from flatload.session import settle


def walk_shares(links: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """``node, score``: the share of steps that an endless random walk spends at each node.

    ``links`` holds ``node, other`` both ways, without repeats. A step follows one of the node's links
    with probability ``follow`` and jumps to any node otherwise. Every score is within ``error`` of its
    exact value, relative to it.

    Links without a direction make the walk's matrix symmetric but for a scaling, so Chebyshev's
    acceleration applies: each step also uses the scores before the last, and about sixteen steps
    do instead of sixty. Each step is written. Nodes go by number meanwhile, which keeps the links that
    every step shuffles small. A node's incoming shares add up before they are
    shuffled, so a much-reviewed business costs one row per task.
    """
    degrees = links.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    names = settle(degrees.withColumn("number", F.monotonically_increasing_id()), "degrees")
    degrees = names.select(F.col("number").alias("node"), "degree")
    total, ends = degrees.agg(F.count(F.lit(1)), F.sum("degree")).first()
    if not total:
        return names.select("node", F.lit(0.0).alias("score"))
    other = names.select(F.col("node").alias("other"), F.col("number").alias("to"))
    links = settle(links.join(names, "node").join(other, "other").select(F.col("number").alias("node"), F.col("to").alias("other")), "numbered-links")
    # without jumps the shares would be in proportion to the links: a close start
    now = degrees.select("node", "degree", (F.col("degree") / ends).alias("x"), F.lit(0.0).alias("before"))
    weight = 1.0
    while True:
        arriving = links.join(now.select("node", (F.col("x") / F.col("degree")).alias("share")), "node").groupBy("other").agg(F.sum("share").alias("sum"))
        stepped = now.join(arriving, now["node"] == arriving["other"]).select(
            "node", "degree", "x", "before", (follow * F.col("sum") + (1 - follow) / total).alias("walked"))
        following = stepped.select("node", "degree", (F.lit(weight) * (F.col("walked") - F.col("before")) + F.col("before")).alias("x"),
                                   F.col("x").alias("before"), (F.abs(F.col("walked") - F.col("x")) / F.col("degree")).alias("off"), (F.col("x") / F.col("degree")).alias("least"))
        written = settle(following, "walk")
        off, least = written.agg(F.max("off"), F.min("least")).first()
        # one more step brings the scores closer by the factor ``follow``: this bounds what is still missing
        if least > 0 and off <= error * (1 - follow) * least:
            return names.join(written.select(F.col("node").alias("number"), F.col("before").alias("score")), "number").select("node", "score")
        now = written.select("node", "degree", "x", "before")
        weight = 1 / (1 - follow ** 2 / 2) if weight == 1.0 else 1 / (1 - follow ** 2 * weight / 4)


def reviewer_ranking(typed: DataFrame) -> DataFrame:
    """``kind, id, score, rank`` of every user and business that a review links.

    A user and a business are linked once, however often the user reviewed it.
    """
    known = typed.where("user_id <> 'None' AND business_id <> 'None'")
    pairs = settle(known.select(F.concat(F.lit("u"), "user_id").alias("node"), F.concat(F.lit("b"), "business_id").alias("other")).distinct(), "links")
    scores = walk_shares(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))))
    named = scores.select(F.when(F.col("node").startswith("u"), "user").otherwise("business").alias("kind"), F.expr("substring(node, 2)").alias("id"), "score")
    return numbered(named, "kind", [F.desc("score"), F.col("id")])
