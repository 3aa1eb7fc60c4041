"""Analysis over the merged (latest per key) text tables.

The loads keep every value as text. These jobs give typed and split views
for analysts, with unconvertible text becoming NULL rather than failing.
All conversions are native expressions guarded by a pattern match, so they
never raise under ANSI mode and stay inside generated code. Per-business
work on one row (a visit list, seven weekday texts, a category list) uses
array functions on that row and needs no shuffle; joins between tables come
after per-business aggregation, so each side holds one row per business.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatload.functions import sql
from flatload.functions.records import unquoted_texts
from flatload.operators import merge
from flatload.plans.nearby import NUMBER

# Whole-text patterns (Java regex). They end in \z, not $, because $ also
# matches before a final line break and "4\n" must not count as a number.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"
PLAIN_DIGITS = r"^[0-9]+\z"
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
WALL_CLOCK_ZULU = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z\z"
HOURS_RANGE = r"^([0-9]+):([0-9]+)-([0-9]+):([0-9]+)\z"

# What typed_reviews reads besides the key.
TYPED_REVIEW_COLUMNS = ("business_id", "user_id", "stars", "useful", "funny", "cool", "date")

# What typed_businesses reads besides the key and the attributes, whose names begin alike.
TYPED_BUSINESS_COLUMNS = ("name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars", "review_count", "is_open")
ATTRIBUTE = "attributes_"

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def decimal_or_null(text: Column) -> Column:
    """A plain decimal text (``4``, ``4.0``, ``-1.5``) as a double, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def integer_or_null(text: Column) -> Column:
    """Digits with an optional leading ``-`` as a bigint, else NULL."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def number_or_null(text: Column) -> Column:
    """A decimal text that may have an exponent (``1e-05``) as a double, else NULL."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def digits_or_null(text: Column) -> Column:
    """Plain digits (no sign) as a bigint, else NULL."""
    return F.when(text.rlike(PLAIN_DIGITS), text.try_cast("bigint"))


def wall_clock(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ`` as written, without
    a time zone; any other text, or an impossible date, gives NULL."""
    plain = F.when(text.rlike(WALL_CLOCK) | text.rlike(WALL_CLOCK_ZULU),
                   F.translate(F.substring(text, 1, 19), "T", " "))
    return F.try_make_timestamp_ntz(
        F.substring(plain, 1, 4).cast("int"), F.substring(plain, 6, 2).cast("int"),
        F.substring(plain, 9, 2).cast("int"), F.substring(plain, 12, 2).cast("int"),
        F.substring(plain, 15, 2).cast("int"), F.substring(plain, 18, 2).cast("decimal(16,6)"))


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Typed columns of the merged review table, one row per review."""
    return reviews.select(
        "review_id", "business_id", "user_id",
        decimal_or_null(F.col("stars")).alias("stars"),
        integer_or_null(F.col("useful")).alias("useful"),
        integer_or_null(F.col("funny")).alias("funny"),
        integer_or_null(F.col("cool")).alias("cool"),
        wall_clock(F.col("date")).alias("review_time"))


def typed_businesses(businesses: DataFrame) -> DataFrame:
    """Typed columns of the merged business table, one row per business.

    ``attributes`` maps each filled attribute to its text; a text that is one quoted Python
    string, such as ``u'free'``, gives the string inside. Without attributes the map is empty.
    """
    names = [c for c in businesses.columns if c.startswith(ATTRIBUTE)]
    texts = unquoted_texts(F.expr("array(" + ", ".join(map(sql.ident, names)) + ")")) if names else F.expr(sql.text_array([]))
    short = F.expr(sql.text_array([c.removeprefix(ATTRIBUTE) for c in names]))
    return businesses.select(
        "business_id", "name", "address", "city", "state", "postal_code",
        number_or_null(F.col("latitude")).alias("latitude"), number_or_null(F.col("longitude")).alias("longitude"),
        decimal_or_null(F.col("stars")).alias("stars"), integer_or_null(F.col("review_count")).alias("review_count"),
        F.when(F.col("is_open") == "1", True).when(F.col("is_open") == "0", False).alias("is_open"),
        F.map_filter(F.map_from_arrays(short, texts), lambda _, text: text.isNotNull()).alias("attributes"))


def visit_times(date_text: Column) -> Column:
    """The valid visit times of one comma-separated list, in list order."""
    items = F.transform(F.split(date_text, ","), lambda s: F.trim(s))
    kept = F.filter(items, lambda s: s.rlike(WALL_CLOCK))
    times = F.transform(kept, lambda s: wall_clock(s))
    return F.filter(times, lambda t: t.isNotNull())


def _listed(date_text: Column) -> Column:
    return date_text.isNotNull() & (date_text != "None")


def checkin_visits(checkins: DataFrame) -> DataFrame:
    """``business_id, visit``: one row per valid visit time, repeats kept."""
    return (checkins.filter(_listed(F.col("date")))
            .select("business_id", F.explode(visit_times(F.col("date"))).alias("visit")))


def lost_visits(versions: DataFrame) -> DataFrame:
    """``business_id, folder, previous_folder, lost, kept``: lists that lack visits of the one before.

    ``versions`` holds the delivered check-ins. Each business's list is compared with the one in the
    last earlier folder that has one, as sets of times. A visit that returns later is lost until then.
    """
    visits = F.array_distinct(F.coalesce(visit_times(F.col("v.date")), F.expr("CAST(array() AS ARRAY<TIMESTAMP_NTZ>)")))
    lists = per_folder(versions, "business_id", ["date"]).select("_k", "_f", visits.alias("v"))
    w = Window.partitionBy("_k").orderBy("_f")
    pairs = lists.select("_k", "_f", "v", F.lag("_f").over(w).alias("_p"), F.lag("v").over(w).alias("p")).where("_p IS NOT NULL")
    return (pairs.select(F.col("_k").alias("business_id"), F.col("_f").alias("folder"), F.col("_p").alias("previous_folder"),
                         F.size(F.array_except("p", "v")).cast("long").alias("lost"), F.size(F.array_intersect("p", "v")).cast("long").alias("kept"))
            .where("lost > 0"))


def checkin_list_quality(checkins: DataFrame) -> DataFrame:
    """Per business: item counts, whether times never decrease, first and last."""
    listed = _listed(F.col("date"))
    with_visits = checkins.select("business_id", "date", visit_times(F.col("date")).alias("v"))
    pairs = F.zip_with(F.slice("v", 1, F.greatest(F.size("v") - 1, F.lit(0))),
                       F.slice("v", 2, F.greatest(F.size("v"), F.lit(1))),
                       lambda a, b: a <= b)
    ascending = F.when(~listed, F.lit(None).cast("boolean")).otherwise(
        F.when(F.size("v") < 2, F.lit(True)).otherwise(F.forall(pairs, lambda ok: ok)))
    return with_visits.select(
        "business_id",
        F.when(listed, F.size("v")).otherwise(0).cast("long").alias("items"),
        F.when(listed, F.size(F.array_distinct("v"))).otherwise(0).cast("long").alias("distinct_items"),
        ascending.alias("ascending"),
        F.when(listed, F.array_min("v")).alias("first_visit"),
        F.when(listed, F.array_max("v")).alias("last_visit"))


def _minutes(hours: Column, minutes: Column) -> Column:
    return hours * 60 + minutes


def business_hours(businesses: DataFrame, days: Sequence[str] = WEEKDAYS) -> DataFrame:
    """``business_id, day, open_minute, close_minute`` for each well-formed day."""
    per_day = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"hours_{d}").alias("text"))
                        for d in days])
    rows = businesses.select("business_id", F.explode(per_day).alias("h"))
    text = F.col("h.text")
    parts = [F.regexp_extract(text, HOURS_RANGE, i).try_cast("int") for i in (1, 2, 3, 4)]
    ok = (text.rlike(HOURS_RANGE)
          & parts[0].between(0, 24) & parts[1].between(0, 59)
          & parts[2].between(0, 24) & parts[3].between(0, 59))
    return (rows.filter(ok)
            .select("business_id", F.col("h.day").alias("day"),
                    _minutes(parts[0], parts[1]).alias("open_minute"),
                    _minutes(parts[2], parts[3]).alias("close_minute")))


def trim_space(text: Column) -> Column:
    """The text without white space at its ends, by the Unicode rule that blank lines follow."""
    return F.regexp_replace(text, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def business_categories(businesses: DataFrame) -> DataFrame:
    """``business_id, category``: distinct trimmed items of each category list."""
    items = F.transform(F.split(F.col("categories"), ","), trim_space)
    kept = F.array_distinct(F.filter(items, lambda s: s != ""))
    return (businesses.filter(F.col("categories").isNotNull() & (F.col("categories") != "None"))
            .select("business_id", F.explode(kept).alias("category")))


def review_count_drift(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered ``review_count`` against merged reviews per business."""
    delivered = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("delivered"))
    declared = digits_or_null(F.col("review_count"))
    joined = (businesses.select("business_id", declared.alias("declared_count"))
              .join(delivered, "business_id", "left"))
    n = F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    return joined.select("business_id", "declared_count", n.alias("delivered"),
                         (F.col("declared_count") - n).alias("difference"))


def business_rating_check(businesses: DataFrame, typed: DataFrame) -> DataFrame:
    """Listed stars against the mean typed stars of merged reviews."""
    rated = (typed.filter(F.col("stars").isNotNull()).groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))
    joined = (businesses.select("business_id", decimal_or_null(F.col("stars")).alias("listed_stars"))
              .join(rated, "business_id", "left"))
    return joined.select("business_id", "listed_stars",
                         F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                         "mean_stars", (F.col("mean_stars") - F.col("listed_stars")).alias("gap"))


def best_in_city(businesses: DataFrame, typed: DataFrame, k: int = 10, m: int = 5) -> DataFrame:
    """The ``k`` best-rated businesses per state, city and category.

    City spellings that differ in case or outer white space are one city.
    Businesses with fewer than ``m`` rated reviews, or without a state or
    city, are left out. Each task keeps its own best ``k`` of a group before
    the shuffle.
    """
    rated = (typed.filter(F.col("stars").isNotNull()).groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
             .filter(F.col("reviews") >= m))
    placed = businesses.filter((F.col("state") != "None") & (F.col("city") != "None")
                               & (trim_space(F.col("state")) != "") & (trim_space(F.col("city")) != ""))
    listed = (placed.select("business_id", "name", "state", F.lower(trim_space(F.col("city"))).alias("city"))
              .join(rated, "business_id").join(business_categories(placed), "business_id"))
    best_first = Window.partitionBy("state", "city", "category").orderBy(
        F.desc("mean_stars"), F.desc("reviews"), "business_id")
    return (listed.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("state", "city", "category", "rank", "business_id", "name", "reviews", "mean_stars"))


def business_month_report(businesses: DataFrame, typed: DataFrame, visits: DataFrame) -> DataFrame:
    """Per business and month with a review or visit: counts, mean stars and mean stars to date.

    Reviews without a usable time and rows without a business are left out.
    Both sides are counted per month before they are joined, so a business's
    window holds one row per month.
    """
    def monthly(rows: DataFrame, time: str) -> DataFrame:
        known = F.col(time).isNotNull() & (F.col("business_id") != "None")
        return rows.filter(known).groupBy("business_id", F.trunc(F.col(time).cast("date"), "month").alias("month"))

    reviews = monthly(typed, "review_time").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("stars").alias("rated"), F.sum("stars").alias("total"))
    visited = monthly(visits, "visit").agg(F.count(F.lit(1)).alias("visits"))
    to_date = Window.partitionBy("business_id").orderBy("month")
    return (reviews.join(visited, ["business_id", "month"], "full_outer")
            .withColumn("stars_to_date", F.try_divide(F.sum("total").over(to_date), F.sum("rated").over(to_date)))
            .join(businesses.select("business_id", "name"), "business_id", "left")
            .select("business_id", "month", "name", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    F.try_divide("total", "rated").alias("mean_stars"), "stars_to_date",
                    F.coalesce("visits", F.lit(0)).alias("visits")))


def top_reviewed(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``rank, business_id, reviews`` for the ``k`` businesses with most reviews.

    Counting combines map-side, so the hot business costs one partial row
    per task; the top ``k`` are then taken per partition and merged.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    top = counts.orderBy(F.col("reviews").desc(), F.col("business_id").asc_nulls_last()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("reviews").desc(), F.col("business_id").asc_nulls_last())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "business_id", "reviews")


def per_folder(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``_k, _f, v``: the version of each key that counts in each folder, chosen as in a merge."""
    return (versions.groupBy(F.col(key).alias("_k"), F.col(merge.FOLDER).alias("_f"))
            .agg(F.expr(f"max_by({sql.struct_of(columns)}, {sql.ident(merge.LINE)})").alias("v")))


def history(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key, version, valid_from, valid_to, record``: each state of a key's record.

    A state holds from its first folder up to the folder that brings another
    one; the last state has no end. A folder without the key ends nothing.
    """
    w = Window.partitionBy("_k").orderBy("_f")
    states = (per_folder(versions, key, columns).withColumn("p", F.lag("v").over(w))
              .filter(F.col("p").isNull() | ~F.col("v").eqNullSafe(F.col("p"))))
    values = "array(" + ", ".join(f"v.{sql.ident(c)}" for c in columns) + ")"
    return states.select(
        F.col("_k").alias(key), F.row_number().over(w).alias("version"), F.col("_f").alias("valid_from"),
        F.lead("_f").over(w).alias("valid_to"),
        F.expr(f"map_filter(map_from_arrays({sql.text_array(columns)}, {values}), (k, t) -> t IS NOT NULL)")
        .alias("record"))


def business_changes(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key and pair of consecutive folders, the declared columns that changed.

    ``versions`` holds the delivered versions (declared columns, ``_folder``,
    ``_line``); one version per key and folder is chosen as in a merge
    before comparing, so each key's window holds at most one row per folder.
    """
    w = Window.partitionBy("_k").orderBy("_f")
    with_prev = per_folder(versions, key, columns).select("_k", "_f", "v", F.lag("v").over(w).alias("p"))
    diffs = "array(" + ", ".join(
        f"named_struct('column_name', {sql.text(c)}, 'old_value', p.{sql.ident(c)}, "
        f"'new_value', v.{sql.ident(c)})" for c in columns) + ")"
    changed = F.expr(f"filter({diffs}, d -> NOT (d.old_value <=> d.new_value))")
    return (with_prev.filter(F.col("p").isNotNull())
            .select(F.col("_k").alias(key), F.col("_f").alias("folder"),
                    F.explode(changed).alias("d"))
            .select(key, "folder", "d.column_name", "d.old_value", "d.new_value"))
