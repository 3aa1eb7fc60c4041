"""Listings that probably are the same business: nearly equal name and address in one city.

Two texts that differ by at most two edits agree in at least one of three parts, up to a shift. So a
listing is filed under the parts of its name and looked up under every place where such a part may
stand in another's. Where many names share a part, as those of a chain do, the parts of the address
are added to the key: a large block splits up and none of its matches is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.operators.groups import linked_groups
from flatload.plans.analytics import trim_space
from flatload.session import settle

EDITS = 2
PARTS = EDITS + 1
#: Blocks with more filed listings than this are split by address.
BLOCK = 200


def _part(text: Column, size: Column, part: Column, shift: Column | int = 0) -> Column:
    """Part 1, 2 or 3 of a text of the given size as it may stand, shifted, in ``text``; the last takes the remainder."""
    step = F.floor(size / PARTS).cast("int")
    start = (part - 1) * step + 1 + shift
    length = F.when(part == PARTS, size - (PARTS - 1) * step).otherwise(step)
    inside = (size >= 0) & (start >= 1) & (start + length - 1 <= F.length(text))
    return F.when(inside, F.struct(size.alias("size"), part.alias("part"), F.substring(text, start, length).alias("text")))


def _filed(text: Column) -> Column:
    """The parts of a text, each with its number and the text's length."""
    return F.transform(F.sequence(F.lit(1), F.lit(PARTS)), lambda p: _part(text, F.length(text), p))


def _looked_up(text: Column, longer_only: bool) -> Column:
    """Where the parts of a similar text may stand in this one; ``longer_only`` leaves out longer partners.

    If an earlier part held an edit more than its share, a later one would match without shift, so the
    shifts worth trying are few: part ``i`` moves by fewer than ``i`` places from the left, and likewise
    from the right.
    """
    places = [(by, i, shift) for by in range(0 if longer_only else -EDITS, EDITS + 1) for i in range(1, PARTS + 1)
              for shift in range(max(1 - i, by - (PARTS - i)), min(i - 1, by + (PARTS - i)) + 1)]
    given = F.array(*[F.struct(F.lit(by).alias("by"), F.lit(i).alias("part"), F.lit(shift).alias("shift")) for by, i, shift in places])
    return F.filter(F.transform(given, lambda p: _part(text, F.length(text) - p["by"], p["part"], p["shift"])), lambda k: k.isNotNull())


def _similar(filed: DataFrame, looked_up: DataFrame, key: list[str]) -> DataFrame:
    """Pairs of listings that meet under a key and differ by at most two edits in either text."""
    a, b = filed.alias("a"), looked_up.alias("b")
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key] + [F.col("a.id") != F.col("b.id")]
    near = [F.levenshtein(F.col(f"a.{t}"), F.col(f"b.{t}"), EDITS).between(0, EDITS) for t in ("name", "address")]
    condition = same[0]
    for one in same[1:] + near:
        condition &= one
    return a.join(b, condition).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def listings(businesses: DataFrame) -> DataFrame:
    """``listing_id, name, address, city, state`` of the businesses that have all four."""
    given = businesses.select(F.col("business_id").alias("listing_id"), "name", "address", "city", "state")
    for column in ("name", "address", "city", "state"):
        given = given.where((F.col(column) != "None") & (trim_space(F.col(column)) != ""))
    return given


def same_business_candidates(given: DataFrame, block: int = BLOCK) -> DataFrame:
    """``listing_id, group_id`` of every listing that others match, directly or through a chain.

    Names, addresses and cities compare in lower case without outer white space. ``block`` changes
    how the work is split, not the result.
    """
    plain = {c: F.lower(trim_space(F.col(c))) for c in ("name", "address", "city")}
    texts = settle(given.select("listing_id", "state", *(v.alias(c) for c, v in plain.items())), "listings")
    # equal listings are one in the search, however many there are
    where = ["state", "city", "name", "address"]
    different = texts.groupBy(*where).agg(F.min("listing_id").alias("id"))
    copies = texts.join(different, where).select(F.col("listing_id").alias("a"), F.col("id").alias("b")).where("a <> b")

    def under(parts: Column) -> DataFrame:
        rows = different.select("*", F.explode(parts).alias("part"))
        return settle(rows.select("id", "name", "address", F.xxhash64("state", "city", "part").alias("key")), "name-parts")

    filed, looked_up = under(_filed(F.col("name"))), under(_looked_up(F.col("name"), True))
    large = settle(filed.groupBy("key").count().where(F.col("count") > block).select("key"), "large-blocks")
    found = _similar(filed.join(large, "key", "left_anti"), looked_up.join(large, "key", "left_anti"), ["key"])
    split = _similar(filed.join(large, "key", "left_semi").select("*", F.explode(_filed(F.col("address"))).alias("part")),
                     looked_up.join(large, "key", "left_semi").select("*", F.explode(_looked_up(F.col("address"), False)).alias("part")), ["key", "part"])
    return linked_groups(found.unionByName(split).unionByName(copies)).select(F.col("node").alias("listing_id"), F.col("first").alias("group_id"))
