"""Audits of delivered lines: what would fail a load, and what the data holds.

All of these are one pass over the line tables plus aggregations that Spark
combines map-side before the shuffle, so a hot key (one business holding a
large share of the reviews, or a line copied many times) costs one partial
row per task. Nothing but counts is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.functions import pyvalues as pv
from flatload.functions import sql
from flatload.functions.records import is_blank, nesting_depth, object_entries
from flatload.operators.parse import LOADABLE, SYNTAX_REASONS, with_string_record
from flatload.operators.validate import UNDECLARED, bad_lines, checked_rows
from flatload.sources.lines import LineTables


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def validate_folder(source: LineTables, datasets: Mapping[str, Dataset],
                    folders: Sequence[str] | None = None) -> DataFrame:
    """``dataset, folder, line, reason`` for every bad line of the canonical files."""
    return _union([bad_lines(source.lines(d, folders), d) for d in datasets.values()])


def load_readiness(source: LineTables, datasets: Mapping[str, Dataset]) -> DataFrame:
    """Per folder and dataset: lines, bad lines by reason, and whether it loads.

    ``dataset, folder, lines, blank, malformed, not_object, undeclared_name,
    loadable`` for every delivered canonical file; ``loadable`` is true when
    the file has no bad line. Counting is combined map-side, so the result
    is one small row per file however many lines are bad, where
    :func:`validate_folder` lists each bad line.
    """
    reasons = (*SYNTAX_REASONS, UNDECLARED)
    parts = []
    for d in datasets.values():
        checked = checked_rows(source.lines(d), d, (), ("folder",))
        parts.append(checked.groupBy("folder").agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.sum((F.col("reason") == r).cast("long")).alias(r) for r in reasons])
            .select(F.lit(d.name).alias("dataset"), "folder", "lines",
                    *[F.coalesce(F.col(r), F.lit(0)).cast("long").alias(r) for r in reasons]))
    out = _union(parts)
    bad = sum((F.col(r) for r in reasons[1:]), F.col(reasons[0]))
    return out.withColumn("loadable", bad == 0)


def good_rows(source: LineTables, dataset: Dataset, columns: Sequence[str]) -> DataFrame:
    """``folder`` and the given columns of the lines of a dataset's file that can be loaded."""
    checked = checked_rows(source.lines(dataset), dataset, columns, ("folder",))
    return checked.filter(F.col("reason").isNull()).drop("reason")


def _loadable_names(source: LineTables, dataset: Dataset) -> DataFrame:
    parsed = with_string_record(source.lines(dataset))
    return (parsed.filter(F.col("status").isin(*LOADABLE))
            .select("folder", F.explode("record").alias("name", "value")))


def undeclared_keys(source: LineTables, datasets: Mapping[str, Dataset]) -> DataFrame:
    """``dataset, name, lines, folders`` for names no declared column matches."""
    parts = []
    for d in datasets.values():
        names = _loadable_names(source, d).filter(~F.array_contains(d.declared_array(), F.col("name")))
        parts.append(names.groupBy("name").agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct("folder").alias("folders"))
            .select(F.lit(d.name).alias("dataset"), "name", "lines", "folders"))
    return _union(parts)


def key_census(source: LineTables, datasets: Mapping[str, Dataset]) -> DataFrame:
    """``dataset, name, lines, none_lines, declared`` over every flattened name."""
    parts = []
    for d in datasets.values():
        counted = _loadable_names(source, d).groupBy("name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum((F.col("value") == "None").cast("long")).alias("none_lines"))
        parts.append(counted.select(
            F.lit(d.name).alias("dataset"), "name", "lines", "none_lines",
            F.array_contains(d.declared_array(), F.col("name")).alias("declared")))
    return _union(parts)


def _entry_kind(entry: Column) -> Column:
    return F.when(entry["is_dict_literal"], F.lit("dict_literal")).otherwise(entry["kind"])


def value_kind_profile(source: LineTables, datasets: Mapping[str, Dataset]) -> DataFrame:
    """``dataset, key, kind, lines``: the JSON kind of every top-level value."""
    parts = []
    for d in datasets.values():
        entries = (source.lines(d).select(object_entries(F.col("line"), [()]).alias("_e"))
                   .filter(F.col("_e.status") == pv.OBJECT)
                   .select(F.explode(F.col("_e.levels")[0]).alias("e")))
        parts.append(entries.groupBy(F.col("e.key").alias("key"), _entry_kind(F.col("e")).alias("kind"))
                     .agg(F.count(F.lit(1)).alias("lines"))
                     .select(F.lit(d.name).alias("dataset"), "key", "kind", "lines"))
    return _union(parts)


def nesting_depth_profile(source: LineTables, datasets: Mapping[str, Dataset]) -> DataFrame:
    """``dataset, depth, lines``: how deep loadable lines nest, literals included."""
    parts = []
    for d in datasets.values():
        depths = (source.lines(d).select(nesting_depth(F.col("line")).alias("_d"))
                  .filter(F.col("_d.status").isin(*LOADABLE)))
        parts.append(depths.groupBy(F.col("_d.depth").alias("depth"))
                     .agg(F.count(F.lit(1)).alias("lines"))
                     .select(F.lit(d.name).alias("dataset"), "depth", "lines"))
    return _union(parts)


def attribute_form(entry: Column) -> Column:
    """How an attribute value is delivered; the first matching form wins."""
    kind, text = entry["kind"], entry["text"]
    return (F.when(((kind == pv.KIND_STRING) & (text == "{}"))
                   | ((kind == pv.KIND_OBJECT) & (entry["size"] == 0)), F.lit("empty"))
            .when(kind == pv.KIND_OBJECT, F.lit("object"))
            .when(entry["is_dict_literal"], F.lit("dict_literal"))
            .when((kind == pv.KIND_STRING) & (text == "None"), F.lit("none_text"))
            .when(kind == pv.KIND_NULL, F.lit("null"))
            .when(kind == pv.KIND_STRING, F.lit("text"))
            .otherwise(F.lit("other")))


def embedded_dict_census(source: LineTables, dataset: Dataset, parent: str = "attributes") -> DataFrame:
    """``attribute, form, lines`` for each key of the object under ``parent``."""
    entries = (source.lines(dataset).select(object_entries(F.col("line"), [(parent,)]).alias("_e"))
               .filter(F.col("_e.status") == pv.OBJECT)
               .select(F.explode(F.col("_e.levels")[0]).alias("e")))
    return (entries.groupBy(F.col("e.key").alias("attribute"), attribute_form(F.col("e")).alias("form"))
            .agg(F.count(F.lit(1)).alias("lines")))


# The same result in SQL over the line tables registered as views.
DUPLICATE_LINES_SQL = """
SELECT dataset, folder, file_name, line, count(*) AS copies
FROM (
    SELECT 'review' AS dataset, folder, file_name, line FROM review_lines
    UNION ALL SELECT 'checkin', folder, file_name, line FROM checkin_lines
    UNION ALL SELECT 'business', folder, file_name, line FROM business_lines
) AS all_lines
GROUP BY dataset, folder, file_name, line
HAVING count(*) > 1
"""


def duplicate_lines(source: LineTables, dataset_names: Sequence[str]) -> DataFrame:
    """``dataset, folder, file_name, line, copies`` for lines repeated in a file.

    One aggregation on the exact text; each task adds up its own copies before
    the shuffle, so a line repeated very often stays one row per task.
    """
    key = ["dataset", "folder", "file_name", "line"]
    lines = _union([source.all_lines(n).select(F.lit(n).alias("dataset"), "folder", "file_name", "line")
                    for n in dataset_names])
    return lines.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


# The same result in SQL over the line tables registered as views.
FOLDER_INVENTORY_SQL = """
SELECT table_name, folder, file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
       sum(octet_length(encode(line)) + 1) AS bytes,
       sum(CASE WHEN regexp_full_match(line, '[ \t\n\r\f\v]*') THEN 1 ELSE 0 END) AS blank_lines
FROM (
    SELECT 'review_lines' AS table_name, folder, file_name, arrived_at, line FROM review_lines
    UNION ALL SELECT 'checkin_lines', folder, file_name, arrived_at, line FROM checkin_lines
    UNION ALL SELECT 'business_lines', folder, file_name, arrived_at, line FROM business_lines
) AS all_lines
GROUP BY table_name, folder, file_name
"""


def folder_inventory(source: LineTables, table_names: Mapping[str, str]) -> DataFrame:
    """``table_name, folder, file_name, arrived_at, lines, bytes, blank_lines``.

    ``bytes`` is the UTF-8 size of the lines plus one LF per line.
    """
    parts = [source.all_lines(ds).select(F.lit(t).alias("table_name"), "folder", "file_name",
                                         "arrived_at", "line")
             for ds, t in table_names.items()]
    return (_union(parts).groupBy("table_name", "folder", "file_name")
            .agg(F.max("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
                 F.sum(is_blank("line").cast("long")).alias("blank_lines")))


def repeated_review_ids(source: LineTables, dataset: Dataset, key: str = "review_id") -> DataFrame:
    """``review_id, lines, versions, folders`` for ids on more than one good line."""
    rows = good_rows(source, dataset, dataset.columns).filter(F.col(key).isNotNull())
    # one row per id, folder and version digest first: texts never cross the network
    record = F.to_json(F.struct(*[F.col(sql.ident(c)) for c in dataset.columns]))
    counted = (rows.select("folder", key, F.sha2(record, 256).alias("version"))
               .groupBy(key, "folder", "version").agg(F.count(F.lit(1)).alias("n")))
    return (counted.groupBy(key)
            .agg(F.sum("n").alias("lines"),
                 F.count_distinct("version").alias("versions"),
                 F.count_distinct("folder").alias("folders"))
            .filter(F.col("lines") > 1))


def known_ids(source: LineTables, dataset: Dataset, key: str) -> DataFrame:
    """Distinct ``key`` texts carried by some good line of ``dataset``."""
    return (good_rows(source, dataset, [key]).select(key)
            .filter(F.col(key).isNotNull()).distinct())


def orphan_reviews(source: LineTables, reviews: Dataset, businesses: Dataset) -> DataFrame:
    """``business_id, review_lines, reviews`` for ids no business line carries.

    Review lines are aggregated per business first, so the anti join sees
    one row per business and a hot business never lands in one task whole.
    """
    per_business = (good_rows(source, reviews, ["business_id", "review_id"])
                    .filter(F.col("business_id").isNotNull())
                    .groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("review_lines"),
                         F.count_distinct("review_id").alias("reviews")))
    return per_business.join(known_ids(source, businesses, "business_id"), "business_id", "left_anti")


def orphan_checkins(source: LineTables, checkins: Dataset, businesses: Dataset) -> DataFrame:
    """``business_id, checkin_lines`` for check-in ids no business line carries."""
    per_business = (good_rows(source, checkins, ["business_id"])
                    .filter(F.col("business_id").isNotNull())
                    .groupBy("business_id").agg(F.count(F.lit(1)).alias("checkin_lines")))
    return per_business.join(known_ids(source, businesses, "business_id"), "business_id", "left_anti")


def late_reviews(source: LineTables, dataset: Dataset) -> DataFrame:
    """``folder, lines, late_lines, undated_lines`` per delivery folder.

    A date is unusable when absent, ``None`` or shorter than seven
    characters; it is late when its ``YYYY-MM`` sorts before the folder name.
    """
    dated = good_rows(source, dataset, ["date"]).withColumnRenamed("date", "d")
    undated = F.col("d").isNull() | (F.col("d") == "None") | (F.length("d") < 7)
    late = ~undated & (F.substring("d", 1, 7) < F.col("folder"))
    return (dated.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(late.cast("long")).alias("late_lines"),
                 F.sum(undated.cast("long")).alias("undated_lines")))


def value_length_quantiles(source: LineTables, dataset: Dataset, name: str = "text",
                           accuracy: int = 10_000) -> DataFrame:
    """``folder, n, p50, p90, p99, max_len`` of the code-point length of ``name``.

    Quantiles come from ``percentile_approx`` with rank error at most
    1/``accuracy`` of the rows; the maximum is exact.
    """
    lengths = (good_rows(source, dataset, [name]).select("folder", F.length(name).alias("len"))
               .filter(F.col("len").isNotNull()))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("len").alias("max_len"))
            .select("folder", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
                    F.col("max_len").cast("int").alias("max_len")))


def column_profile(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, position, null_rows, none_rows, value_rows`` per column.

    One aggregation over the table gives one wide row, which is then turned
    into one row per column; rows are never multiplied by the column count.
    """
    aggs = []
    for i, c in enumerate(columns):
        col = sql.ident(c)
        aggs += [f"count_if({col} IS NULL) AS n{i}", f"count_if({col} = 'None') AS o{i}",
                 f"count_if({col} IS NOT NULL AND {col} <> 'None') AS v{i}"]
    wide = table.selectExpr(*aggs)
    rows = "array(" + ", ".join(
        f"named_struct('column_name', {sql.text(c)}, 'position', {i + 1}, 'null_rows', n{i}, "
        f"'none_rows', o{i}, 'value_rows', v{i})" for i, c in enumerate(columns)) + ")"
    return wide.selectExpr(f"inline({rows})")


def approx_distinct_per_column(table: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """``column_name, approx_distinct`` of non-NULL texts per column (HyperLogLog++).

    Each row is turned into (column, text) pairs inside its task and one
    sketch per column is kept, so the shuffle carries one partial sketch per
    column and task. With ``rsd`` 0.01 an error of 5% is five standard
    deviations away; small counts are exact.
    """
    pairs = "array(" + ", ".join(
        f"named_struct('column_name', {sql.text(c)}, 'text', {sql.ident(c)})" for c in columns) + ")"
    counted = (table.selectExpr(f"inline({pairs})")
               .groupBy("column_name")
               .agg(F.approx_count_distinct("text", rsd).cast("long").alias("approx_distinct")))
    names = table.sparkSession.range(1).selectExpr(f"explode({sql.text_array(columns)}) AS column_name")
    return (names.join(counted, "column_name", "left")
            .select("column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct")))
