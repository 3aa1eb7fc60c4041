"""Replacing tables: create, replace, empty input, failed writes, partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.plans import loads
from flatload.sources.lines import LineTables
from flatload.sources.tables import TableStore

CHECKIN = Dataset("checkin", "checkin.json", "check_in", ("business_id", "date"))


def source_of(spark, rows):
    df = spark.createDataFrame(rows, "folder string, file_name string, line string")
    return LineTables({"checkin": df})


def table_rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_replace_create_rerun_empty_and_failed(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    assert not store.exists("check_in")
    a = [("A", "checkin.json", f'{{"business_id":"a{i}","date":"d"}}') for i in range(3)]
    b = [("B", "checkin.json", '{"business_id":"b1"}'), ("B", "checkin.json", '{"business_id":"b1"}')]
    bad = [("C", "checkin.json", '{"business_id":"c1"}'), ("C", "checkin.json", "{broken")]
    src = source_of(spark, a + b + bad + [("D", "other.json", "x")])
    loads.load_table(store, src, CHECKIN, ["A"])
    assert len(table_rows(store, "check_in")) == 3
    loads.load_table(store, src, CHECKIN, ["A"])
    assert len(table_rows(store, "check_in")) == 3
    loads.load_table(store, src, CHECKIN, ["B"])
    assert table_rows(store, "check_in") == [("b1", None), ("b1", None)]
    with pytest.raises(Exception):
        loads.load_table(store, src, CHECKIN, ["C"])
    assert table_rows(store, "check_in") == [("b1", None), ("b1", None)]
    loads.load_table(store, src, CHECKIN, [])
    empty = store.read("check_in")
    assert empty.count() == 0 and empty.columns == ["business_id", "date"]


def test_rows_that_no_name_points_to_are_invisible(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    store.replace("t", spark.range(3).select(F.col("id").cast("string").alias("x")))
    store.spark.range(10).select(F.col("id").cast("string").alias("x")).write.parquet(f"{store.location}/t/stopped")
    assert store.read("t").count() == 3


def test_replaced_rows_stay_readable(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    first = store.replace("t", spark.createDataFrame([("one",)], "x string"))
    store.replace("t", spark.createDataFrame([], "x string"))
    assert first.count() == 1 and store.read("t").count() == 0


def test_partition_replace_touches_one_partition(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    rows = [("A", "checkin.json", '{"business_id":"a1"}'), ("B", "checkin.json", '{"business_id":"b1"}'),
            ("B", "checkin.json", '{"business_id":"b2"}'), ("C", "checkin.json", "")]
    src = source_of(spark, rows)
    outcome = loads.load_partitions(store, src, CHECKIN, ["A", "B", "C", "A", "B"], "by_folder")
    assert [err is None for _, err in outcome] == [True, True, False, True, True]
    got = sorted(tuple(r) for r in store.read("by_folder").select("folder", "business_id", "date").collect())
    assert got == [("A", "a1", None), ("B", "b1", None), ("B", "b2", None)]


def test_merge_folder_upserts_in_any_order(spark, scratch):
    rows = [("2026-01", "checkin.json", '{"business_id":"b1","date":"old"}'),
            ("2026-01", "checkin.json", '{"business_id":"b2","date":"x"}'),
            ("2026-02", "checkin.json", '{"business_id":"b1","date":"new"}'),
            ("2026-02", "checkin.json", '{"business_id":null,"date":"n"}'),
            ("2026-02", "checkin.json", "   ")]
    src = source_of(spark, rows)
    expected = [("b1", "new"), ("b2", "x")]
    for order in (["2026-01", "2026-02"], ["2026-02", "2026-01", "2026-02", "2026-01"]):
        store = TableStore(spark, f"file://{scratch}/wh-{len(order)}")
        for folder in order:
            loads.merge_folder(store, src, CHECKIN, folder, "business_id", "latest")
        assert sorted(tuple(r) for r in store.read("latest").collect()) == expected
    assert sorted(tuple(r) for r in loads.merge_all(src, CHECKIN, "business_id").collect()) == expected


def files_below(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_merge_step_writes_only_its_own_rows(spark, scratch):
    rows = [("2026-01", "checkin.json", f'{{"business_id":"b{i}","date":"d{i}"}}') for i in range(20)]
    rows += [("2026-02", "checkin.json", '{"business_id":"b3","date":"later"}')]
    src = source_of(spark, rows)
    store = TableStore(spark, f"file://{scratch}/wh")
    loads.merge_folder(store, src, CHECKIN, "2026-01", "business_id", "latest")
    before = files_below(f"{scratch}/wh")
    loads.merge_folder(store, src, CHECKIN, "2026-02", "business_id", "latest")
    added = files_below(f"{scratch}/wh") - before
    assert spark.read.parquet(*added).count() == 1
    got = dict(tuple(r) for r in store.read("latest").collect())
    assert len(got) == 20 and got["b3"] == "later" and got["b4"] == "d4"


def test_compaction_keeps_steps_written_meanwhile(spark, scratch):
    src = source_of(spark, [("1", "checkin.json", '{"business_id":"a","date":"1"}'),
                            ("2", "checkin.json", '{"business_id":"a","date":"2"}'),
                            ("3", "checkin.json", '{"business_id":"b","date":"3"}')])
    store = TableStore(spark, f"file://{scratch}/wh")

    def merge(folder):
        loads.merge_folder(store, src, CHECKIN, folder, "business_id", "latest")

    def rows():
        return sorted(tuple(r) for r in store.read("latest").collect())

    merge("1")
    before = store.partitions("latest_steps")
    merge("2")
    store.partitions = lambda *names: before  # as if the compaction had begun before this step
    loads.compact(store, "latest", CHECKIN, "business_id")
    del store.partitions
    assert rows() == [("a", "2")] and len(store.partitions("latest_steps")) == 2
    loads.compact(store, "latest", CHECKIN, "business_id")
    assert rows() == [("a", "2")] and len(store.partitions("latest_steps")) == 1
    merge("1")
    merge("3")
    assert rows() == [("a", "2"), ("b", "3")]


def test_filter_on_a_partition_reads_only_its_folder(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    for value in ("2026-01", "2026 02", "a=b/c%d"):
        rows = spark.createDataFrame([(value, "x")], "folder string, v string")
        store.replace_partition("t", rows, "folder", value)
    found = store.read("t")
    assert found.columns == ["v", "folder"]
    assert {r["folder"] for r in found.collect()} == set(store.partitions("t")) == {"2026-01", "2026 02", "a=b/c%d"}
    one = found.filter(F.col("folder") == "2026 02")
    one.createOrReplaceTempView("one_partition")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM one_partition").collect()[0][0]
    assert "PartitionFilters: [isnotnull(folder" in plan and one.count() == 1


def test_tables_are_read_by_name_in_another_session(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh", "named_test")
    other = spark.newSession()
    for value in ("one", "two"):
        rows = spark.createDataFrame([(value,)], "x string")
        store.replace("whole", rows)
        store.replace_partition("parts", rows.withColumn("p", F.lit("a")), "p", "a")
        for table in ("whole", "parts"):
            assert [r["x"] for r in other.sql(f"SELECT x FROM named_test.{table}").collect()] == [value]


def test_an_empty_partition_replaces_its_rows(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    rows = spark.createDataFrame([("a", "x"), ("b", "y")], "p string, v string")
    for value in ("a", "b"):
        store.replace_partition("t", rows.where(F.col("p") == value), "p", value)
    store.replace_partition("t", rows.where("p = 'none'"), "p", "a")
    assert [tuple(r) for r in store.read("t").collect()] == [("y", "b")]


def test_unusual_column_names_are_kept(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh-names")
    name = "it's a\\b-c"
    store.replace("t", spark.range(2).select(F.col("id").cast("string").alias(name)))
    assert store.read("t").columns == [name]
    assert sorted(r[0] for r in store.read("t").collect()) == ["0", "1"]


def test_unknown_folder_keeps_the_tables(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    src = source_of(spark, [("A", "checkin.json", '{"business_id":"a1"}')])
    loads.load_folder(store, src, {"checkin": CHECKIN}, "A")
    with pytest.raises(FileNotFoundError):
        loads.load_folder(store, src, {"checkin": CHECKIN}, "B")
    assert table_rows(store, "check_in") == [("a1", None)]


def test_only_a_bad_line_skips_a_folder(spark, scratch):
    store = TableStore(spark, f"file://{scratch}/wh")
    src = source_of(spark, [("A", "checkin.json", '{"business_id":"a1"}')])

    def full_disk(*args):
        raise OSError("no space left")

    store.replace_partition = full_disk
    with pytest.raises(OSError):
        loads.load_partitions(store, src, CHECKIN, ["A"], "t")


def test_unusual_lines_pass_or_are_set_aside(spark, scratch):
    # made-up lines: a huge number, deep objects, and literals with text that UTF-8 can't hold
    deep = '{"a":' * 3000 + "1" + "}" * 3000
    lines = ['{"business_id":%s}' % ("9" * 5000), '{"business_id":"{\'a\': \'\\\\U0000D800\'}"}',
             '{"business_id":"{\'a\': 0x%s}"}' % ("f" * 5000), deep, '{"business_id":"b"}']
    src = source_of(spark, [("A", "checkin.json", x) for x in lines])
    rows = {r["line"]: r for r in loads.checked_rows(src.lines(CHECKIN, ["A"]), CHECKIN).collect()}
    assert rows[lines[0]]["reason"] is None and rows[lines[0]]["business_id"] == "9" * 5000
    assert all(rows[x]["reason"] == "undeclared_name" for x in lines[1:4])
    assert rows[lines[4]]["business_id"] == "b"
