"""How many different people reviewed a business, from small monthly summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each sketch has up to 2 ** 14 registers: a standard error of 0.8 %, and small numbers are exact.
REGISTERS = 14


def monthly_audience(typed: DataFrame) -> DataFrame:
    """``business_id, month, reviews, people``: a mergeable distinct-count sketch per business and month.

    Reviews without a time, a business or a user are left out.
    """
    known = typed.where("review_time IS NOT NULL AND business_id <> 'None' AND user_id <> 'None'")
    return known.groupBy("business_id", F.date_format("review_time", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("user_id", REGISTERS).alias("people"))


def audience_by_period(monthly: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Reviews and estimated reviewers of every business in each period, from its first to its last month.

    Whoever reviews in several months counts once. Periods may overlap.
    """
    if not periods:
        raise ValueError("at least one period is needed")
    given = F.array(*[F.struct(F.lit(a).alias("from_month"), F.lit(b).alias("to_month")) for a, b in dict.fromkeys(periods)])
    month = F.col("month")
    matching = F.filter(given, lambda p: (p["from_month"] <= month) & (month <= p["to_month"]))
    return (monthly.select("business_id", "reviews", "people", F.inline(matching)).groupBy("from_month", "to_month", "business_id")
            .agg(F.sum("reviews").alias("reviews"), F.hll_sketch_estimate(F.hll_union_agg("people")).alias("reviewers")))
