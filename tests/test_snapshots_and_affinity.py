"""Withdrawing and writing folders, lost visits, typed businesses and shared reviewers, against plain Python."""

from __future__ import annotations

import ast
import collections
import itertools
import os
import re

import pytest

from flatload import jobs
from flatload.functions.pyvalues import unquoted
from flatload.plans import affinity, loads
from flatload.sources.lines import DeliveryFiles


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_by_key(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_a_withdrawn_folder_was_never_delivered(spark, folder):
    source, datasets = jobs.open_tables(spark, folder)
    gone = jobs.delivered_folders(source, datasets["review"])[-1]
    expected = set()
    for name, dataset in datasets.items():
        key = jobs.KEYS[name]
        others = [f for f in jobs.delivered_folders(source, dataset) if f != gone]
        before = rows_by_key(loads.merge_all(source, dataset, key), key)
        after = rows_by_key(loads.merge_all(source, dataset, key, others), key)
        expected |= {(dataset.table_name, i, "restored" if i in after else "removed") for i, row in before.items() if after.get(i) != row}
    found = [tuple(r) for r in jobs.withdraw_folder(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {change for *_, change in found} == {"removed", "restored"}


def test_withdrawing_again_changes_nothing(spark, sf_dir):
    source, datasets = jobs.open_tables(spark, sf_dir)
    checkin, store = datasets["checkin"], jobs.new_warehouse(spark)
    folders = jobs.delivered_folders(source, checkin)[:4]
    for name in folders:
        loads.merge_folder(store, source, checkin, name, "business_id", "check_in")
    loads.withdraw_folder(store, checkin, "business_id", folders[1], "check_in")
    for name in (folders[1], "no such folder"):
        assert loads.withdraw_folder(store, checkin, "business_id", name, "check_in").isEmpty()
    expected = loads.merge_all(source, checkin, "business_id", [folders[0], *folders[2:]])
    assert rows_by_key(store.read("check_in"), "business_id") == rows_by_key(expected, "business_id")
    loads.compact(store, "check_in", checkin, "business_id")
    with pytest.raises(ValueError):
        loads.withdraw_folder(store, checkin, "business_id", folders[3], "check_in")


def test_loading_a_snapshot_gives_the_merged_rows(spark, folder):
    from flatload.plans import snapshots
    from flatload.session import scratch_path
    source, datasets = jobs.open_tables(spark, folder)
    base, store = scratch_path(spark, "snapshots"), jobs.new_warehouse(spark)
    records = snapshots.snapshot_folder(spark, source, datasets, jobs.KEYS, base, "all").collect()
    loads.load_folder(store, DeliveryFiles(spark, base), datasets, "all")
    for name, dataset in datasets.items():
        key = jobs.KEYS[name]
        merged = loads.merge_all(source, dataset, key)
        loaded = store.read(dataset.table_name)
        assert loaded.count() == merged.count()
        expected = rows_by_key(merged, key)
        assert rows_by_key(loaded, key) == expected
        own = {r["id"]: r["record"] for r in records if r["table_name"] == dataset.table_name}
        assert own == {i: {c: v for c, v in zip(merged.columns, row, strict=True) if v is not None} for i, row in expected.items()}
    with pytest.raises(Exception, match="(?i)exists"):
        snapshots.snapshot_folder(spark, source, datasets, jobs.KEYS, base, "all")


def test_lost_visits(spark, folder):
    source, datasets = jobs.open_tables(spark, folder)
    checkin, lists = datasets["checkin"], collections.defaultdict(dict)
    for name in jobs.delivered_folders(source, checkin):
        for r in loads.merge_all(source, checkin, "business_id", [name]).collect():
            times = {t.strip(" ") for t in (r["date"] or "").split(",")}
            lists[r["business_id"]][name] = {t for t in times if re.fullmatch(r"\d{4}(-\d\d){2} \d\d(:\d\d){2}", t)}
    expected = set()
    for business, own in lists.items():
        for a, b in itertools.pairwise(sorted(own)):
            if own[a] - own[b]:
                expected.add((business, b, a, len(own[a] - own[b]), len(own[a] & own[b])))
    found = [tuple(r) for r in jobs.lost_visits(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_typed_businesses(spark, folder):
    merged = {r["business_id"]: r.asDict() for r in jobs.merge_businesses_latest(spark, folder).collect()}
    found = jobs.typed_businesses(spark, folder).collect()
    assert len(found) == len(merged)
    for r in found:
        was = merged[r["business_id"]]
        assert all(r[c] == was[c] for c in ("name", "address", "city", "state", "postal_code"))
        assert r["latitude"] == (None if was["latitude"] in (None, "None") else float(was["latitude"]))
        assert r["is_open"] == {"1": True, "0": False}.get(was["is_open"])
        texts = {c[len("attributes_"):]: v for c, v in was.items() if c.startswith("attributes_") and v not in (None, "None")}
        assert r["attributes"] == {c: ast.literal_eval(v) if re.fullmatch("u?'[^']*'", v) else v for c, v in texts.items()}


def test_only_one_whole_quoted_string_loses_its_quotes():
    # made-up attribute texts
    texts = {"u'free'": "free", '"it\'s"': "it's", r"'it\'s'": "it's", "''": "", "True": "True", "'a' 'b'": "'a' 'b'", "'a' ": "'a' ",
             "'a": "'a", "b'a'": "b'a'", "'a\nb'": "'a\nb'", r"'\x'": r"'\x'", "['a']": "['a']", "": ""}
    assert {t: unquoted(t) for t in texts} == texts


@pytest.mark.parametrize("part", [3, 500])
def test_shared_reviewers_are_counted_once(spark, sf_dir, part):
    typed = jobs.typed_reviews(spark, sf_dir)
    links = {(r["user_id"], r["business_id"]) for r in typed.collect() if not {r["user_id"], r["business_id"]} & {None, "None"}}
    people = collections.defaultdict(set)
    for user, business in links:
        people[user].add(business)
    common = collections.Counter(pair for own in people.values() for pair in itertools.combinations(sorted(own), 2))
    table = spark.createDataFrame(sorted(links), "user_id string, business_id string")
    assert {(r["one"], r["other"]): r["common"] for r in affinity.shared_reviewers(table, part).collect()} == common
    for least in (2, 3):
        assert {(r["one"], r["other"]): r["common"] for r in affinity.shared_reviewers(table, part, least).collect()} == {p: n for p, n in common.items() if n >= least}
    if part == 3:
        return
    sizes, best = collections.Counter(b for _, b in links), collections.defaultdict(list)
    for (a, b), n in common.items():
        if n >= 2:
            for one, other in ((a, b), (b, a)):
                best[one].append((-n / (sizes[a] + sizes[b] - n), -n, other))
    expected = {(one, rank, other, -n, -s) for one, own in best.items() for rank, (s, n, other) in enumerate(sorted(own)[:10], 1)}
    assert {tuple(r) for r in jobs.also_reviewed(spark, sf_dir).collect()} == expected
