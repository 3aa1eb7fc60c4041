"""Read reviews against the state that businesses had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.plans.analytics import decimal_or_null


def reviews_with_record_then(typed: DataFrame, history: DataFrame) -> DataFrame:
    """Every review with the version of its business that held in the review's month.

    An as-of join in two steps. Versions are looked up once per business and month, of which there
    are few; reviews then join on both, which spreads the busiest business over its months.
    Reviews without a time, of an unknown business or from before its first record keep NULLs.
    """
    reviews = typed.select("review_id", "business_id", F.date_format("review_time", "yyyy-MM").alias("month"))
    months = reviews.where("business_id IS NOT NULL AND month IS NOT NULL").select("business_id", "month").distinct()
    record = F.col("record")
    versions = history.select(F.col("business_id").alias("_id"), "version", "valid_from", "valid_to", record["name"].alias("name"),
                              record["city"].alias("city"), decimal_or_null(record["stars"]).alias("listed_stars"))
    holds = (F.col("business_id") == F.col("_id")) & (F.col("valid_from") <= F.col("month")) & (F.col("valid_to").isNull() | (F.col("month") < F.col("valid_to")))
    then = months.join(versions, holds).select("business_id", "month", "version", "name", "city", "listed_stars")
    return (reviews.join(then, ["business_id", "month"], "left")
            .select("review_id", "business_id", "month", "version", "name", "city", "listed_stars"))
