"""Running review totals per business, corrected when a review is delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.operators import merge
from flatload.plans import loads
from flatload.plans.analytics import decimal_or_null
from flatload.sources.tables import TableStore

RATED, TOTALS = "rated_reviews", "rating_totals"
#: Sums of stars are kept to so many decimals, which removes what floating point leaves over.
DECIMALS = 9


def apply_folder(store: TableStore, source, dataset: Dataset, folder: str) -> None:
    """Bring the totals up to date with one folder; folders follow in name order.

    ``rated_reviews`` remembers what each folder said about a review. Of earlier folders only the
    reviews that come again are looked up: their old stars go out, their new ones come in.
    ``rating_totals`` gets the new totals of the businesses this changes. Both tables are written by
    folder and read up to the one before, so applying a folder again gives the same rows.
    """
    columns = ["review_id", "business_id", "stars"]
    delivered = loads.delivered_versions(source.lines(dataset, [folder]), dataset, "review_id", columns)
    latest = merge.latest_per_key(delivered, "review_id", columns)
    store.replace_partition(RATED, latest.select("review_id", "business_id", decimal_or_null(F.col("stars")).alias("stars"), F.lit(folder).alias("folder")), "folder", folder)
    rated = store.read(RATED)
    new = rated.where(F.col("folder") == folder)
    old = (rated.where(F.col("folder") < folder).join(new.select("review_id"), "review_id", "left_semi")
           .groupBy("review_id").agg(F.max_by(F.struct("business_id", "stars"), "folder").alias("was")).select("was.*"))
    moves = new.select("business_id", "stars", F.lit(1).alias("n")).unionByName(old.withColumn("n", F.lit(-1)))
    changes = (moves.where("stars IS NOT NULL AND business_id <> 'None'").groupBy("business_id")
               .agg(F.sum("n").alias("n"), F.round(F.sum(F.col("n") * F.col("stars")), DECIMALS).alias("s")).where("n <> 0 OR s <> 0"))
    after = changes.select("business_id", F.col("n").alias("reviews"), F.col("s").alias("star_sum"))
    if store.exists(TOTALS):
        before = (store.read(TOTALS).where(F.col("folder") < folder).join(changes.select("business_id"), "business_id", "left_semi")
                  .groupBy("business_id").agg(F.max_by(F.struct("reviews", "star_sum"), "folder").alias("was")))
        reviews = F.col("n") + F.coalesce("was.reviews", F.lit(0))
        total = F.round(F.col("s") + F.coalesce("was.star_sum", F.lit(0.0)), DECIMALS)
        after = changes.join(before, "business_id", "left").select("business_id", reviews.alias("reviews"), F.when(reviews == 0, 0.0).otherwise(total).alias("star_sum"))
    store.replace_partition(TOTALS, after.withColumn("folder", F.lit(folder)), "folder", folder)


def changes_by_folder(store: TableStore) -> DataFrame:
    """``folder, business_id, reviews, star_sum``: the totals that each folder changed, after it."""
    return store.read(TOTALS).select("folder", "business_id", "reviews", "star_sum")
