"""The nearest other businesses of every business, on a sphere.

Positions are points in space, sorted into cubes, so the poles and the 180th meridian are nothing
special. A position looks into its own cube and the 26 around it. If it finds enough neighbours
within one cube's width, no closer one can lie outside; otherwise it looks again among larger cubes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatload.session import settle

RADIUS = 6_371_000
#: Widths of the cubes in metres: the first holds a few streets, the last the whole sphere.
FIRST_WIDTH, GROWTH = 400, 8
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def positions(businesses: DataFrame) -> DataFrame:
    """``business_id, lat, lon`` of the businesses whose position is a pair of numbers in range."""

    def number(column: str, most: int) -> Column:
        value = F.when(F.col(column).rlike(NUMBER), F.col(column).try_cast("double"))
        return F.when(F.abs(value) <= most, value + F.lit(0.0))  # -0.0 becomes 0.0

    return businesses.select("business_id", number("latitude", 90).alias("lat"), number("longitude", 180).alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")


def metres(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance, rounded to whole metres."""
    a = F.pow(F.sin(F.radians(lat2 - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon) / 2), 2)
    return F.round(2 * RADIUS * F.asin(F.sqrt(F.least(a, F.lit(1.0))))).cast("long")


def _cube(width: int) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(RADIUS * c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def within_reach(searching: DataFrame, targets: DataFrame, width: int) -> DataFrame:
    """``lat, lon, neighbour_id, distance_m``: the targets in each position's cube and the 26 around it.

    Every position comes 27 times, which Spark's size estimates don't know: a broadcast of them could
    fill the driver, so both sides are sorted and merged.
    """
    x, y, z = _cube(width)
    around = F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + h).alias("z")) for i in (-1, 0, 1) for j in (-1, 0, 1) for h in (-1, 0, 1)])
    there = targets.select(F.struct(x.alias("x"), y.alias("y"), z.alias("z")).alias("cube"), F.col("business_id").alias("neighbour_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    seen = searching.select("lat", "lon", F.explode(around).alias("cube")).hint("merge").join(there, "cube")
    return seen.select("lat", "lon", "neighbour_id", metres(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")).alias("distance_m"))


def nearby_businesses(placed: DataFrame, k: int = 5) -> DataFrame:
    """``business_id, rank, neighbour_id, distance_m``: the ``k`` nearest others, by distance and then by id.

    However many businesses share a position, only the first ``k + 1`` of them can be among anyone's
    neighbours, and their neighbours are searched for once.
    """
    placed = settle(placed, "placed-businesses")
    at_one = Window.partitionBy("lat", "lon").orderBy("business_id")
    targets = settle(placed.withColumn("_n", F.row_number().over(at_one)).where(F.col("_n") <= k + 1).drop("_n"), "neighbours")
    searching = settle(targets.select("lat", "lon").distinct(), "positions")
    nearest_first = Window.partitionBy("lat", "lon").orderBy("distance_m", "neighbour_id")
    width, done = FIRST_WIDTH, []
    while not searching.isEmpty():
        found = (within_reach(searching, targets, width)
                 .withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= k + 1)
                 .groupBy("lat", "lon").agg(F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias("near")))
        # a metre more than the last distance covers all that round to the same
        whole = width > 2 * RADIUS
        sure = F.lit(True) if whole else (F.size("near") > k) & (F.col("near")[k]["distance_m"] + 1 <= width)
        found = settle(found.withColumn("sure", F.coalesce(sure, F.lit(False))), "found-neighbours")
        done.append(found.where("sure").select("lat", "lon", "near"))
        searching, width = found.where("NOT sure").select("lat", "lon"), width * GROWTH
    if not done:
        return placed.select("business_id", F.lit(0).alias("rank"), F.col("business_id").alias("neighbour_id"), F.lit(0).cast("long").alias("distance_m"))
    near = done[0]
    for more in done[1:]:
        near = near.unionByName(more)
    others = F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("business_id")), 1, k)
    return (placed.join(near, ["lat", "lon"]).select("business_id", F.posexplode(others).alias("at", "n"))
            .select("business_id", (F.col("at") + 1).alias("rank"), "n.neighbour_id", "n.distance_m"))
