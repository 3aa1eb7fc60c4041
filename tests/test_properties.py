"""Properties over generated JSON objects: flattening and partition independence."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flatload.functions import pyvalues as pv
from flatload.operators import flatten
from flatload.operators.parse import with_string_record
from rules_by_hand import flat_record

SCALARS = (st.none() | st.booleans() | st.integers(-10**20, 10**20)
           | st.floats(allow_nan=False, allow_infinity=False)
           | st.text(max_size=6) | st.sampled_from(["{}", "{'a': 1}", "{'a': {'b': None}}", "None", "{x"]))
KEYS = st.text(max_size=4) | st.sampled_from(["a", "a_b", "b", ""])
VALUES = st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3)
                      | st.dictionaries(KEYS, inner, max_size=4), max_leaves=12)
OBJECTS = st.dictionaries(KEYS, VALUES, max_size=5)


@settings(max_examples=300, deadline=None)
@given(OBJECTS)
def test_string_record_is_flat_text_and_matches_the_rules(obj):
    status, parsed = pv.parse_line(json.dumps(obj))
    assert status == pv.OBJECT
    entries = pv.string_record(parsed)
    assert all(isinstance(k, str) and isinstance(v, str) for k, v in entries)
    assert len({k for k, _ in entries}) == len(entries)
    assert dict(entries) == flat_record(parsed)
    assert list(dict(entries)) == list(flat_record(parsed))


ODD_LINES = ["", "   ", "null", "{bad", "[1]", '"text"', '{"a":1} x', '{"a":1}\r']


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(OBJECTS, min_size=1, max_size=30))
def test_one_row_per_line_whatever_the_partitioning(spark, objs):
    lines = [json.dumps(o) for o in objs] + ODD_LINES + [json.dumps(objs[0])]
    df = spark.createDataFrame([("f", "x.json", ln) for ln in lines],
                               "folder string, file_name string, line string")

    def records(frame):
        rows = flatten.stringify_values(frame).collect()
        return Counter((r["line"], tuple(sorted(r["record"].items()))) for r in rows)

    assert with_string_record(df).count() == len(lines)
    one, many = records(df.repartition(1)), records(df.repartition(7, F.col("line")))
    assert one == many
    expected = Counter()
    for ln in lines:
        status, parsed = pv.parse_line(ln)
        if status in (pv.OBJECT, pv.NULL):
            expected[(ln, tuple(sorted(flat_record(parsed).items())))] += 1
    assert one == expected


FOLDERS = ["2026-01", "2026-02", "2026-03"]
VERSION_LINES = st.lists(
    st.tuples(st.sampled_from(FOLDERS), st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", "z"])),
    min_size=1, max_size=12)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(VERSION_LINES, st.lists(st.sampled_from(FOLDERS), min_size=1, max_size=4))
def test_upserts_in_any_order_equal_the_one_pass_merge(spark, tmp_path_factory, rows, order):
    from flatload.datasets import Dataset
    from flatload.plans import loads
    from flatload.sources.lines import LineTables
    from flatload.sources.tables import TableStore

    checkin = Dataset("checkin", "checkin.json", "check_in", ("business_id", "date"))
    lines = [(f, "checkin.json", json.dumps({"business_id": b, "date": d})) for f, b, d in rows]
    source = LineTables({"checkin": spark.createDataFrame(
        lines, "folder string, file_name string, line string")})
    store = TableStore(spark, f"file://{tmp_path_factory.mktemp('upserts')}")
    for folder in order:
        loads.merge_folder(store, source, checkin, folder, "business_id", "latest")
    got = sorted(tuple(r) for r in store.read("latest").collect())
    best = {}
    for f, _, line in lines:
        if f in order:
            key = json.loads(line)["business_id"]
            if key not in best or (f, line) > best[key][0]:
                best[key] = ((f, line), json.loads(line)["date"])
    assert got == sorted((k, v[1]) for k, v in best.items())
    one_pass = loads.merge_all(source, checkin, "business_id", sorted(set(order)))
    assert sorted(tuple(r) for r in one_pass.collect()) == got
