"""Match arriving reviews with visits to the same business on the same day.

Every micro-batch writes its lines to files, by batch and by the month of their folder, and joins
them with the lines of earlier batches from months that can still match. So what the stream
remembers is neither held in memory nor bound to a number of partitions, and months that nothing
can match any more are not read again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatload.datasets import Dataset
from flatload.operators.validate import checked_rows
from flatload.plans.analytics import visit_times, wall_clock
from flatload.streaming.ingest import stream_lines

#: How many months the folders of a review and of a check-in may lie apart.
MONTHS = 2
SEEN = "folder string, review_id string, business_id string, at timestamp_ntz, batch long, month int"
MATCH = "folder string, review_id string, business_id string, review_time timestamp_ntz, visit timestamp_ntz"


def _month(folder: str) -> Column:
    """The folder's month, counted from year 0."""
    return F.substring(folder, 1, 4).try_cast("int") * 12 + F.substring(folder, 6, 2).try_cast("int")


def start_matching(spark: SparkSession, landing: str, reviews: Dataset, checkins: Dataset, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append every review and visit of the same business and day to Parquet files under ``sink``.

    A line can match until the newest folder of either stream is more than ``MONTHS`` later, and lines
    that arrive after that are late. A batch that is run again after a stop only repeats rows, and
    :func:`matched_visits`, which reads the result, gives each once.
    """

    def good(dataset: Dataset) -> DataFrame:
        rows = checked_rows(stream_lines(spark, landing, dataset, max_files_per_trigger), dataset)
        return rows.where("reason IS NULL AND business_id <> 'None'").withColumn("month", _month("folder")).where("month IS NOT NULL")

    # visits have no review_id; lines without a usable time stay, as their folder counts as arrived
    reviewed = good(reviews).select("folder", F.coalesce("review_id", F.lit("None")).alias("review_id"), "business_id", wall_clock(F.col("date")).alias("at"), "month")
    visited = good(checkins).select("folder", F.lit(None).cast("string").alias("review_id"), "business_id", F.explode_outer(F.array_distinct(visit_times(F.col("date")))).alias("at"), "month")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def seen() -> DataFrame:
            return session.read.schema(SEEN).parquet(f"{sink}/seen")

        newest = seen().where(F.col("batch") < batch_id).agg(F.max("month")).first()[0] if batch_id else None
        first = 0 if newest is None else newest - MONTHS
        batch.where(F.col("month") >= first).withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch", "month").parquet(f"{sink}/seen")
        usable = seen().where((F.col("month") >= first - MONTHS) & (F.col("batch") <= batch_id) & F.col("at").isNotNull()).withColumn("day", F.to_date("at"))
        told = usable.where("review_id <> 'None'")
        visits = usable.where("review_id IS NULL").select("business_id", "day", F.col("at").alias("visit"), F.col("month").alias("listed"), F.col("batch").alias("listed_in"))
        new, old = F.col("batch") == batch_id, F.col("batch") < batch_id
        pairs = told.where(new).join(visits, ["business_id", "day"]).unionByName(told.where(old).join(visits.where(F.col("listed_in") == batch_id), ["business_id", "day"]))
        (pairs.where(F.abs(F.col("month") - F.col("listed")) <= MONTHS).select("folder", "review_id", "business_id", F.col("at").alias("review_time"), "visit")
         .write.mode("append").parquet(f"{sink}/matches"))

    writer = reviewed.unionByName(visited).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def matched_visits(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct matches: repeated lines and later lists name the same visit again."""
    return spark.read.schema(MATCH).parquet(f"{sink}/matches").distinct()
