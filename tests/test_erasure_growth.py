"""Erasing users and growing tables, against the same rules in plain Python."""

from __future__ import annotations

import collections
import json
import os

import pandas as pd
import pytest

from flatload import jobs
from flatload.datasets import Dataset
from flatload.plans import erasure, growth, loads
from flatload.sources.lines import LineTables
from rules_by_hand import flat_record

FILES = {"review": "review.json", "checkin": "checkin.json", "business": "business.json"}


def parsed(line):
    """Why a line is no record, or its flat record."""
    if not line.strip():
        return "blank", None
    try:
        value = json.loads(line)
    except ValueError:
        return "malformed", None
    if value is not None and not isinstance(value, dict):
        return "not_object", None
    return None, flat_record(value or {})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_names_become_columns(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    declared = pd.read_parquet(f"{d}/declared_columns.parquet").sort_values("position")
    expected = []
    for name, group in declared.groupby("dataset"):
        columns, filled = dict.fromkeys(group["column_name"]), collections.Counter()
        lines = pd.read_parquet(f"{d}/{name}_lines.parquet")
        lines = lines[lines.file_name == FILES[name]]
        for delivery in sorted(set(lines.folder)):
            records = [parsed(x)[1] or {} for x in lines[lines.folder == delivery].line]
            for column in sorted({c for r in records for c in r} - set(columns)):
                columns[column] = delivery
            for r in records:
                filled.update(r.keys())
        expected += [(group["table_name"].iloc[0], i, c, by, filled[c]) for i, (c, by) in enumerate(columns.items(), 1)]
    assert sorted(map(tuple, jobs.load_with_new_columns(spark, d).collect())) == sorted(expected)


def test_names_may_differ_in_case_only_or_be_odd(spark):
    # made-up lines
    lines = [("b", '{"a": 1, "A": null, "line": "x"}'), ("a", '{"folder": 2, "x.y `z": 3}'), ("a", "null"), ("a", "[1]"), ("b", '{"": 4, "a": 5}')]
    table = spark.createDataFrame([(f, "t.json", x) for f, x in lines], "folder string, file_name string, line string")
    store = jobs.new_warehouse(spark)
    got = growth.load_with_new_columns(store, LineTables({"t": table}), {"t": Dataset("t", "t.json", "t", ("a",))}).collect()
    assert [tuple(r)[1:] for r in got] == [(1, "a", None, 2), (2, "folder", "a", 1), (3, "x.y `z", "a", 1), (4, "", "b", 1), (5, "A", "b", 1), (6, "line", "b", 1)]
    assert [tuple(r) for r in store.read("rejected").collect()] == [("t", "a", "[1]", "not_object")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_users_stay_away(spark, data_root, folder):
    source, datasets = jobs.open_tables(spark, os.path.join(data_root, folder))
    review, store = datasets["review"], jobs.new_warehouse(spark)
    ids = {erasure.busiest(source, review), "None"}
    rows = [tuple(r) for r in source.all_lines("review").select("folder", "file_name", "line").collect()]

    def goes(line):
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        return value["user_id"] in ids if isinstance(value, dict) and "user_id" in value else not isinstance(value, dict) and any(i in line for i in ids)

    left = erasure.erase_lines(store, source, review, ids, "review_id", "review_latest")
    counts = collections.defaultdict(lambda: [0, 0])
    for f, n, line in rows:
        counts[f, n][goes(line)] += 1
    assert {(r[0], r[1]): [r[2], r[3]] for r in store.read("erasures").collect()} == counts
    remaining = [tuple(r) for r in left.all_lines("review").select("folder", "file_name", "line").collect()]
    assert sorted(remaining) == sorted(r for r in rows if not goes(r[2])) and len(remaining) < len(rows)

    table = spark.createDataFrame(remaining, "folder string, file_name string, line string")
    again = loads.merge_all(LineTables({"review": table}), review, "review_id")
    merged = store.read("review_latest")
    assert sorted(map(str, merged.collect())) == sorted(map(str, again.collect()))
    second = jobs.new_warehouse(spark)
    erasure.erase_lines(second, left, review, ids, "review_id", "review_latest")
    assert second.read("erasures").where("erased_lines > 0").isEmpty()


def test_a_later_rebuild_does_not_bring_erased_users_back(spark, sf_dir):
    before = jobs.merge_reviews_latest(spark, sf_dir)
    users = [r["user_id"] for r in before.groupBy("user_id").count().orderBy("count", "user_id").tail(2)]
    for user in users:  # one after the other: the second erasure keeps what the first one wrote
        jobs.erase_users(spark, sf_dir, [user], "reviews_after_erasing")
    rebuilt = jobs.merge_reviews_latest(spark.newSession(), sf_dir, "reviews_after_erasing")
    assert rebuilt.count() == before.where(~before["user_id"].isin(users)).count()
    assert rebuilt.where(rebuilt["user_id"].isin(users)).isEmpty()


def test_whose_a_line_is(spark):
    # made-up lines: a null is nobody's, and a broken line is everybody's that it names
    lines = {'{"user_id": "u1"}': True, '{"user_id": "u12"}': False, '{"user_id": null}': False, '{"user_id": "None"}': True,
             '{"text": "u1"}': False, '{"user": {"id": "u1"}}': True, '{"user_id": "\\u0075\\u0031"}': True, '{"user_id": "u1': True,
             '"u1"': True, "": False, "{": False}
    got = erasure.mark_lines(spark.createDataFrame([(x,) for x in lines], "line string"), ["u1", "None"])
    assert {r["line"]: r["erased"] for r in got.collect()} == lines
    with pytest.raises(ValueError):
        erasure.mark_lines(got, [])
