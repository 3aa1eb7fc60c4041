"""Businesses that share their reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatload.session import settle

#: A user's businesses are compared in parts of about this size.
PART = 500


def shared_reviewers(links: DataFrame, part: int = PART, least: int = 1) -> DataFrame:
    """``one, other, common``: how many users each two businesses share, for pairs that share at least ``least``.

    ``links`` holds distinct ``user_id, business_id``. Two businesses that share ``least`` users also
    share one when each leaves out its ``least - 1`` busiest reviewers. So only the others' businesses
    are paired, which spares most pairs of very busy users, and the busiest are counted afterwards.
    """
    if least <= 1:
        return _pairs(links, part)
    activity = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    busiest_first = Window.partitionBy("business_id").orderBy(F.desc("n"), F.desc("user_id"))
    busiest = settle(links.join(activity, "user_id").withColumn("place", F.row_number().over(busiest_first)).where(F.col("place") < least)
                     .groupBy("business_id").agg(F.sort_array(F.collect_list(F.struct("n", "user_id"))).alias("top")), "busiest-reviewers")
    others = settle(links.join(busiest, "business_id").where(~F.array_contains("top.user_id", F.col("user_id"))).select("user_id", "business_id"), "other-reviewers")
    found = (_pairs(others, part).join(busiest.select(F.col("business_id").alias("one"), F.col("top").alias("top1")), "one")
             .join(busiest.select(F.col("business_id").alias("other"), F.col("top").alias("top2")), "other"))

    def unsure(top: str, least_busy: Column, holder: str) -> Column:
        """Those of ``top`` that may be among the holder's other reviewers, all less busy than its busiest."""
        return F.transform(F.filter(top, lambda u: u < least_busy), lambda u: F.struct(F.col(holder).alias("business_id"), u["user_id"].alias("user_id")))

    found = found.select("one", "other", (F.col("common") + F.size(F.array_intersect("top1", "top2"))).alias("sure"),
                         F.concat(unsure("top1", F.col("top2")[0], "other"), unsure("top2", F.col("top1")[0], "one")).alias("unsure"))
    found = found.where(F.col("sure") + F.size("unsure") >= least).select("one", "other", "sure", F.explode_outer("unsure").alias("u"))
    counted = found.select("one", "other", "sure", "u.*").join(others.withColumn("hit", F.lit(1)), ["business_id", "user_id"], "left")
    return (counted.groupBy("one", "other").agg((F.first("sure") + F.count("hit")).alias("common")).where(F.col("common") >= least))


def _pairs(links: DataFrame, part: int) -> DataFrame:
    """``one, other, common`` of all businesses that share a user.

    The busiest users' businesses are split into parts, and every two parts meet under a key of
    their own: no task compares more than two parts at once, and each adds up its own pairs before
    they are shuffled.
    """
    sizes = links.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")).where("parts > 1")
    placed = (links.join(sizes, "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("business_id"), F.col("parts")).cast("int")))
    lower = placed.select("user_id", F.col("part").alias("p"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("q"), F.col("business_id").alias("a"))
    upper = placed.select("user_id", F.explode(F.sequence(F.lit(0), "part")).alias("p"), F.col("part").alias("q"), F.col("business_id").alias("b"))
    return (lower.join(upper, ["user_id", "p", "q"]).where("p < q OR a < b")
            .groupBy(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).agg(F.count(F.lit(1)).alias("common")))


def also_reviewed(typed: DataFrame, k: int = 10, m: int = 2) -> DataFrame:
    """``business_id, rank, other_id, common, similarity``: the ``k`` businesses most alike in reviewers.

    Similarity is the share of both businesses' reviewers who reviewed both. Pairs with fewer than
    ``m`` common reviewers are left out, and so are reviews without a user or business.
    """
    links = settle(typed.where("user_id <> 'None' AND business_id <> 'None'").select("user_id", "business_id").distinct(), "reviewers")
    reviewers = links.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (shared_reviewers(links, least=m)
             .join(reviewers.withColumnsRenamed({"business_id": "one", "n": "n1"}), "one")
             .join(reviewers.withColumnsRenamed({"business_id": "other", "n": "n2"}), "other")
             .select("one", "other", "common", (F.col("common") / (F.col("n1") + F.col("n2") - F.col("common"))).alias("similarity")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("one").alias("business_id"), F.col("other").alias("other_id")),
                                          F.struct(F.col("other").alias("business_id"), F.col("one").alias("other_id")))).alias("ids"), "common", "similarity")
    best_first = Window.partitionBy("business_id").orderBy(F.desc("similarity"), F.desc("common"), "other_id")
    return (both.select("ids.*", "common", "similarity").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("business_id", "rank", "other_id", "common", "similarity"))
