"""Report businesses whose ratings fall, while the months' reviews arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatload.datasets import Dataset
from flatload.functions.records import strip_cr
from flatload.operators.validate import checked_rows
from flatload.plans.analytics import decimal_or_null, wall_clock
from flatload.sources.tables import TableStore
from flatload.streaming.ingest import stream_lines

MONTHLY, DROPS = "monthly_ratings", "rating_drops"
#: A drop compares a month with so many before; both need so many reviews, and so many stars lie between.
BEFORE, REVIEWS, STARS = 3, 3, 1
ROUNDING = 1e-9


def months_before(month: str, count: int) -> list[str]:
    """The ``count`` calendar months before ``YYYY-MM``."""
    at = int(month[:4]) * 12 + int(month[5:7]) - 1
    return [f"{(at - i) // 12:04}-{(at - i) % 12 + 1:02}" for i in range(1, count + 1)]


def monthly_ratings(checked: DataFrame) -> DataFrame:
    """``folder, business_id, reviews, stars`` of the reviews written in their folder's month.

    Lines without stars or an id don't count. Of several lines of a review the greatest counts.
    """
    rated = (checked.where("reason IS NULL AND review_id <> 'None' AND business_id <> 'None'")
             .select("folder", "review_id", "business_id", decimal_or_null(F.col("stars")).alias("stars"), strip_cr("line").alias("line"), wall_clock(F.col("date")).alias("time"))
             .where((F.date_format("time", "yyyy-MM") == F.col("folder")) & F.col("stars").isNotNull()))
    once = rated.groupBy("folder", "review_id").agg(F.max_by(F.struct("business_id", "stars"), "line").alias("r"))
    return once.groupBy("folder", "r.business_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("r.stars").alias("stars"))


def report_month(store: TableStore, month: str) -> None:
    """Write the month's drops: businesses rated clearly lower than in the months before."""
    monthly = store.read(MONTHLY)
    before = (monthly.where(F.col("month").isin(months_before(month, BEFORE))).groupBy("business_id")
              .agg(F.sum("reviews").alias("n"), (F.sum("stars") / F.sum("reviews")).alias("mean_before")).where(F.col("n") >= REVIEWS))
    now = monthly.where((F.col("month") == month) & (F.col("reviews") >= REVIEWS)).withColumn("mean_stars", F.col("stars") / F.col("reviews"))
    drops = now.join(before, "business_id").where(F.col("mean_before") - F.col("mean_stars") >= STARS - ROUNDING)
    store.replace_partition(DROPS, drops.select("business_id", "month", "reviews", "mean_stars", "mean_before"), "month", month)


def start_drop_reports(spark: SparkSession, landing: str, reviews: Dataset, store: TableStore, checkpoint: str,
                       trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Keep ``rating_drops`` current as each month's review file arrives, as a whole.

    All that is kept between files is one small row per business and month. A month's rows and its
    report are partitions of that name, so a batch that is repeated after a stop writes the same again.
    A file is late, and ignored, once that of a later month has arrived; files that arrive together
    count in the order of their months.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        ratings = monthly_ratings(checked_rows(batch, reviews)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = max(store.partitions(MONTHLY), default="") if store.exists(MONTHLY) else ""
            arrived = [r["folder"] for r in batch.select("folder").distinct().orderBy("folder").collect()]
            for month in (m for m in arrived if m >= newest):
                store.replace_partition(MONTHLY, ratings.where(F.col("folder") == month).select("business_id", "reviews", "stars", F.lit(month).alias("month")), "month", month)
                report_month(store, month)
        finally:
            ratings.unpersist()

    writer = stream_lines(spark, landing, reviews).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def rating_drops(store: TableStore) -> DataFrame:
    """``business_id, month, reviews, mean_stars, mean_before`` of every drop so far."""
    return store.read(DROPS).select("business_id", "month", "reviews", "mean_stars", "mean_before")
