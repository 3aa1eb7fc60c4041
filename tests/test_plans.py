"""Plan shapes: what a load, a merge and a ranking ask of the cluster."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.plans import analytics, loads
from flatload.sources.lines import LineTables

CHECKIN = Dataset("checkin", "checkin.json", "check_in", ("business_id", "date"))


def explain(spark, df, view):
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect()[0][0]


def line_table(spark, scratch, files=16):
    """A check-in line table spread over more files than the session has cores."""
    lines = (spark.range(4000)
             .select(F.when(F.col("id") % 2 == 0, F.lit("2026-01")).otherwise(F.lit("2026-02")).alias("folder"),
                     F.when(F.col("id") % 5 == 0, F.lit("other.json"))
                     .otherwise(F.lit("checkin.json")).alias("file_name"),
                     F.lit("2026-03-01T00:00:00").cast("timestamp").alias("arrived_at"),
                     F.format_string('{"business_id":"b%d","date":"2020-01-01 00:00:00"}',
                                     F.col("id") % 37).alias("line"))
             .repartition(files))
    path = f"{scratch}/checkin_lines.parquet"
    lines.write.parquet(path)
    return LineTables({"checkin": spark.read.parquet(path)})


def test_load_is_one_stage_with_one_python_step_and_pushed_filters(spark, scratch):
    source = line_table(spark, scratch)
    rows = loads.checked_rows(source.lines(CHECKIN, ["2026-01"]), CHECKIN)
    text = explain(spark, rows, "load_plan")
    assert "Exchange" not in text
    assert text.count("ArrowEvalPython") == 2  # once in the tree, once in the details
    assert "PushedFilters: [IsNotNull(file_name), IsNotNull(folder), EqualTo(file_name,checkin.json)" in text
    # arrived_at is never read
    assert "ReadSchema: struct<folder:string,file_name:string,line:string>" in text


def test_one_pass_merge_combines_map_side_before_its_only_shuffle(spark, scratch):
    source = line_table(spark, scratch)
    merged = loads.merge_all(source, CHECKIN, "business_id")
    text = explain(spark, merged, "merge_plan")
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "partial_max_by" in text
    got = merged.collect()
    assert len(got) == 37 and len({r["business_id"] for r in got}) == 37


def test_top_reviewed_counts_map_side(spark):
    # made-up reviews: one business holds a third of them
    reviews = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("b"), (F.col("id") % 50).cast("string"))).alias("business_id"))
    ranked = analytics.top_reviewed(reviews, 3)
    text = explain(spark, ranked, "top_plan")
    assert "partial_count" in text
    rows = ranked.collect()
    assert rows[0]["business_id"] == "hot" and rows[0]["reviews"] == 1000
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_duplicate_lines_combines_copies_before_the_shuffle(spark):
    from collections import Counter

    from flatload.plans import audits

    # made-up lines: copies that differ only by a trailing CR or a space are distinct
    raw = [("2026-01", "review.json", '{"a":1}'), ("2026-01", "review.json", '{"a":1}'),
           ("2026-01", "review.json", '{"a":1}\r'), ("2026-01", "review.json", '{"a":1} '),
           ("2026-02", "review.json", '{"a":1}'), ("2026-01", "review.json.tmp", '{"a":1}'),
           ("2026-01", "review.json", ""), ("2026-01", "review.json", ""),
           ("2026-01", "review.json", "x")] + [("2026-03", "review.json", "hot")] * 50
    df = spark.createDataFrame(raw, "folder string, file_name string, line string")
    source = LineTables({"review": df})
    expected = sorted(("review", f, n, line, c) for (f, n, line), c in Counter(raw).items() if c > 1)
    found = audits.duplicate_lines(source, ["review"])
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert "partial_count" in explain(spark, found, "dup_plan")
