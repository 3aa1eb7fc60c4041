"""Operators over small made-up lines, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.operators import flatten, merge
from flatload.operators.conform import conform_to_schema
from flatload.operators.parse import parse_json_records, with_string_record
from flatload.operators.validate import bad_lines
from flatload.plans import analytics

CHECKIN = Dataset("checkin", "checkin.json", "check_in", ("business_id", "date"))


def lines_df(spark, lines, folder="2026-01"):
    return spark.createDataFrame([(folder, "x.json", ln) for ln in lines],
                                 "folder string, file_name string, line string")


def test_record_keeps_order_and_null_line(spark):
    df = with_string_record(lines_df(spark, ['{"b":1,"a":{"c":null}}', "null", "", "[1]"]))
    rows = df.select("status", "record", F.map_entries("record").alias("entries")).collect()
    assert [r["status"] for r in rows] == ["object", "null", "blank", "not_object"]
    assert [tuple(e) for e in rows[0]["entries"]] == [("b", "1"), ("a_c", "None")]
    assert rows[1]["record"] == {}
    assert rows[2]["record"] is None


def test_reasons_first_match_wins(spark):
    lines = ['{"business_id":"b1","date":"d"}', "   ", "{bad", '"x"',
             '{"business_id":"b1","extra":1}', "null", '{"business_id":"b1"}\r']
    out = bad_lines(lines_df(spark, lines), CHECKIN).collect()
    assert sorted((r["line"], r["reason"]) for r in out) == sorted([
        ("   ", "blank"), ("{bad", "malformed"), ('"x"', "not_object"),
        ('{"business_id":"b1","extra":1}', "undeclared_name")])


def test_conform_absent_is_null_and_undeclared_fails(spark):
    good = with_string_record(lines_df(spark, ['{"business_id":"b1"}', '{"date":null}', "null"]))
    rows = conform_to_schema(good, CHECKIN).collect()
    assert [tuple(r) for r in rows] == [("b1", None), (None, "None"), (None, None)]
    bad = with_string_record(lines_df(spark, ['{"business_id":"b1","extra":1}']))
    with pytest.raises(Exception):
        conform_to_schema(bad, CHECKIN).collect()


def test_parse_json_records_kinds_and_failure(spark):
    rows = parse_json_records(lines_df(spark, ['{"a":1,"b":2.5,"c":"{}","d":[1],"a":true}', "null"]))
    got = sorted((r["key"], r["kind"], r["text"]) for r in rows.collect())
    assert got == [("a", "boolean", "True"), ("b", "float", "2.5"), ("c", "string", "{}"),
                   ("d", "array", None)]
    with pytest.raises(Exception):
        parse_json_records(lines_df(spark, ['{"a":1}', "{bad"])).collect()


def test_flatten_nested_keeps_literals_as_leaves(spark):
    df = flatten.flatten_nested(lines_df(spark, ['{"a":{"b":"{\'c\': 1}"},"d":[{"e":1}]}', "null"]))
    assert sorted((r["name"], r["value"]) for r in df.collect()) == [
        ("a_b", "{'c': 1}"), ("d", "[{'e': 1}]")]


def test_flatten_with_prefix(spark):
    lines = ['{"business_id":"b1","hours":{"Monday":"8:0-17:0","monday":"x","Funday":"y"}}',
             '{"business_id":"b2","hours":null}', '{"hours":"{\'Sunday\': \'1:0-2:0\'}"}',
             '{"business_id":"b4","hours":"None"}']
    df = flatten.flatten_with_prefix(lines_df(spark, lines), "hours", "hours",
                                     analytics.WEEKDAYS, "business_id")
    rows = {r["business_id"]: r for r in df.collect()}
    assert rows["b1"]["hours_Monday"] == "8:0-17:0"
    assert all(rows["b2"][f"hours_{d}"] is None for d in analytics.WEEKDAYS)
    assert rows[None]["hours_Sunday"] == "1:0-2:0"
    assert rows["b4"]["hours_Monday"] is None


def test_detect_and_expand_embedded_dicts(spark):
    line = ('{"business_id":"b1","attributes":{"P":"{\'lot\': True}","J":"{\\"lot\\": false}",'
            '"N":"None","E":"{}","O":{"x":1},"Z":null}}')
    detected = flatten.detect_embedded_dicts(lines_df(spark, [line]), "attributes", "business_id")
    assert sorted((r["attribute"], r["is_dict"]) for r in detected.collect()) == [
        ("E", True), ("J", False), ("N", False), ("P", True)]
    expanded = flatten.expand_embedded_dicts(lines_df(spark, [line]), "attributes", "business_id")
    assert sorted((r["name"], r["value"]) for r in expanded.collect()) == [
        ("attributes_J", '{"lot": false}'), ("attributes_N", "None"), ("attributes_O_x", "1"),
        ("attributes_P_lot", "True"), ("attributes_Z", "None")]


def versions(spark, rows):
    return spark.createDataFrame(rows, "business_id string, date string, _folder string, _line string")


def test_latest_folder_wins_then_the_greatest_line(spark):
    rows = versions(spark, [("b1", "new", "2026-02", "l2"), ("b2", "x", "2026-02", "a"),
                            ("b2", "y", "2026-02", "b"), ("b1", "old", "2026-01", "z"),
                            ("b3", "z", "2026-01", "q"), (None, "n", "2026-01", "q")])
    latest = merge.latest_per_key(rows, "business_id", ["business_id", "date"])
    assert sorted((r["business_id"], r["date"]) for r in latest.collect()) == [
        ("b1", "new"), ("b2", "y"), ("b3", "z")]


def test_typed_conversions(spark):
    df = spark.createDataFrame(
        [("r1", "b", "u", "4.0", "12", "None", "-3", "2026-01-02 03:04:05"),
         ("r2", "b", "u", "5", "12.0", None, "x", "2026-01-02T03:04:05Z"),
         ("r3", "b", "u", "4.5.1", "1", "2", "3", "2026-02-30 00:00:00")],
        "review_id string, business_id string, user_id string, stars string, useful string, "
        "funny string, cool string, date string")
    rows = {r["review_id"]: r for r in analytics.typed_reviews(df).collect()}
    assert rows["r1"]["stars"] == 4.0 and rows["r1"]["useful"] == 12 and rows["r1"]["cool"] == -3
    assert rows["r1"]["funny"] is None
    assert str(rows["r1"]["review_time"]) == "2026-01-02 03:04:05"
    assert rows["r2"]["stars"] == 5.0 and rows["r2"]["useful"] is None
    assert str(rows["r2"]["review_time"]) == "2026-01-02 03:04:05"
    assert rows["r3"]["stars"] is None and rows["r3"]["review_time"] is None


def test_checkin_quality_and_visits(spark):
    df = spark.createDataFrame(
        [("b1", "2020-01-01 00:00:00, 2019-01-01 00:00:00, 2019-01-01 00:00:00,  , bad"),
         ("b2", "None"), ("b3", ""), ("b4", "2020-01-01 00:00:00")],
        "business_id string, date string")
    q = {r["business_id"]: r for r in analytics.checkin_list_quality(df).collect()}
    assert (q["b1"]["items"], q["b1"]["distinct_items"], q["b1"]["ascending"]) == (3, 2, False)
    assert str(q["b1"]["first_visit"]) == "2019-01-01 00:00:00"
    assert q["b2"]["ascending"] is None and q["b2"]["items"] == 0
    assert q["b3"]["ascending"] is True and q["b3"]["first_visit"] is None
    assert q["b4"]["ascending"] is True
    assert analytics.checkin_visits(df).count() == 4


def test_hours_and_categories(spark):
    df = spark.createDataFrame(
        [("b1", "8:30-17:0", "0:0-0:0", "25:0-1:0", "x", None, "None", "7:5-6:00",
          " Food , food,, Bars & Pubs,Food ")],
        "business_id string, hours_Monday string, hours_Tuesday string, hours_Wednesday string, "
        "hours_Thursday string, hours_Friday string, hours_Saturday string, hours_Sunday string, "
        "categories string")
    hours = {r["day"]: (r["open_minute"], r["close_minute"])
             for r in analytics.business_hours(df).collect()}
    assert hours == {"Monday": (510, 1020), "Tuesday": (0, 0), "Sunday": (425, 360)}
    cats = sorted(r["category"] for r in analytics.business_categories(df).collect())
    assert cats == ["Bars & Pubs", "Food", "food"]


def test_typed_texts_must_match_whole_text(spark):
    # made-up texts: a trailing line break or space makes a value unconvertible
    texts = ["4", "4.0", "4\n", " 4", "-3", "12.0", "2020-01-02 03:04:05", "2020-01-02 03:04:05\n",
             "2020-02-30 00:00:00", "10:00-18:30", "10:00-18:30\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", analytics.decimal_or_null(F.col("t")).alias("d"),
                     analytics.integer_or_null(F.col("t")).alias("i"),
                     analytics.wall_clock(F.col("t")).alias("w")).collect()
    got = {r["t"]: (r["d"], r["i"], r["w"] is not None) for r in rows}
    assert got["4"] == (4.0, 4, False) and got["4.0"] == (4.0, None, False)
    assert got["4\n"] == (None, None, False) and got[" 4"] == (None, None, False)
    assert got["-3"] == (-3.0, -3, False) and got["12.0"] == (12.0, None, False)
    assert got["2020-01-02 03:04:05"][2] and not got["2020-01-02 03:04:05\n"][2]
    assert not got["2020-02-30 00:00:00"][2]
    hours = spark.createDataFrame([("b1", "10:00-18:30", "10:00-18:30\n")],
                                  "business_id string, hours_Monday string, hours_Tuesday string")
    for day in ("Wednesday", "Thursday", "Friday", "Saturday", "Sunday"):
        hours = hours.withColumn(f"hours_{day}", F.lit(None).cast("string"))
    assert [tuple(r) for r in analytics.business_hours(hours).collect()] == [("b1", "Monday", 600, 1110)]
