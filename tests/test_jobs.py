"""Jobs over the shared test tables, against SQL and brute-force Python.

The brute-force side reads the line tables with pandas and applies the value
rules line by line in plain Python, with no Spark involved.
"""

from __future__ import annotations

import collections
import json
import os

import duckdb
import pandas as pd
import pytest

from flatload import jobs
from flatload.functions import pyvalues as pv
from flatload.plans import audits
from rules_by_hand import depth, flat_record, literal_dict

FOLDERS = ["sf0.01", "odd"]


def table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def declared(data_dir):
    d = table(data_dir, "declared_columns").sort_values("position")
    return {ds: list(g["column_name"]) for ds, g in d.groupby("dataset")}


def brute_lines(data_dir, dataset, file_name):
    """(folder, line, reason, record) for each canonical line, in plain Python."""
    cols = set(declared(data_dir)[dataset])
    df = table(data_dir, f"{dataset}_lines")
    out = []
    for folder, fname, line in zip(df["folder"], df["file_name"], df["line"]):
        if fname != file_name:
            continue
        record = None
        if not line.strip():
            reason = "blank"
        else:
            try:
                value = json.loads(line)
            except ValueError:
                reason = "malformed"
            else:
                value = {} if value is None else value
                record = flat_record(value) if isinstance(value, dict) else None
                reason = ("not_object" if record is None else
                          None if cols.issuperset(record) else "undeclared_name")
        out.append((folder, line, reason, record))
    return out


def duck(data_dir):
    con = duckdb.connect()
    for name in ("review_lines", "checkin_lines", "business_lines", "declared_columns"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_folder(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected = []
    for ds, fn in (("review", "review.json"), ("checkin", "checkin.json"), ("business", "business.json")):
        expected += [(ds, f, line, r) for f, line, r, _ in brute_lines(d, ds, fn) if r]
    got = jobs.validate_folder(spark, d).collect()
    assert norm(got) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_census(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)
    expected = collections.Counter()
    nones = collections.Counter()
    for ds, fn in (("review", "review.json"), ("checkin", "checkin.json"), ("business", "business.json")):
        for _, line, reason, record in brute_lines(d, ds, fn):
            if record is None:
                continue
            for name, value in record.items():
                expected[(ds, name)] += 1
                nones[(ds, name)] += value == "None"
    rows = [(ds, n, c, nones[(ds, n)], n in cols[ds]) for (ds, n), c in expected.items()]
    assert norm(jobs.key_census(spark, d).collect()) == norm(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_reviews_earliest_folder(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["review"]
    lines = brute_lines(d, "review", "review.json")
    first = min(f for f, *_ in lines)
    expected = [tuple(rec.get(c) for c in cols) for f, _, r, rec in lines if f == first]
    got = jobs.load_reviews(spark, d)
    assert got.columns == cols
    assert norm(got.collect()) == norm(expected)


def latest(lines, key, cols):
    best = {}
    for folder, line, reason, record in lines:
        if reason is not None or record.get(key) in (None, "None"):
            continue
        rank = (folder, line[:-1] if line.endswith("\r") else line)
        if record[key] not in best or rank > best[record[key]][0]:
            best[record[key]] = (rank, tuple(record.get(c) for c in cols))
    return [v for _, v in best.values()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_reviews_latest(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["review"]
    expected = latest(brute_lines(d, "review", "review.json"), "review_id", cols)
    assert norm(jobs.merge_reviews_latest(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_reviewed(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["review"]
    merged = latest(brute_lines(d, "review", "review.json"), "review_id", cols)
    counts = collections.Counter(r[cols.index("business_id")] for r in merged)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    expected = [(i + 1, b, n) for i, (b, n) in enumerate(ranked)]
    assert norm(jobs.top_reviewed_businesses(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("name", ["duplicate_lines", "folder_inventory", "load_checkins",
                                  "merge_checkins_latest", "checkin_visits"])
def test_against_sql(spark, sf_dir, name):
    sql = {"duplicate_lines": audits.DUPLICATE_LINES_SQL,
           "folder_inventory": audits.FOLDER_INVENTORY_SQL,
           "load_checkins": jobs.LOAD_CHECKINS_SQL,
           "merge_checkins_latest": jobs.MERGE_CHECKINS_LATEST_SQL,
           "checkin_visits": jobs.CHECKIN_VISITS_SQL}[name]
    expected = duck(sf_dir).execute(sql).fetchall()
    got = getattr(jobs, name)(spark, sf_dir).collect()
    if name == "folder_inventory":
        expected = [r[:3] + (r[3].replace(tzinfo=None),) + r[4:] for r in expected]
    assert norm(got) == norm(expected)


def test_orphans_and_changes_are_consistent(spark, sf_dir):
    reviews = brute_lines(sf_dir, "review", "review.json")
    businesses = brute_lines(sf_dir, "business", "business.json")
    known = {rec.get("business_id") for _, _, r, rec in businesses if r is None}
    lines = collections.Counter()
    ids = collections.defaultdict(set)
    for _, _, r, rec in reviews:
        b = rec.get("business_id") if r is None else None
        if b is not None and b not in known:
            lines[b] += 1
            if rec.get("review_id") is not None:
                ids[b].add(rec["review_id"])
    expected = [(b, n, len(ids[b])) for b, n in lines.items()]
    assert norm(jobs.orphan_reviews(spark, sf_dir).collect()) == norm(expected)


def test_replace_table_returns_second_step(spark, sf_dir):
    lines = brute_lines(sf_dir, "checkin", "checkin.json")
    bad = {f for f, _, r, _ in lines if r}
    clean = sorted({f for f, *_ in lines} - bad)
    expected = [(rec.get("business_id"), rec.get("date")) for f, _, r, rec in lines if f == clean[1]]
    assert norm(jobs.replace_table(spark, sf_dir).collect()) == norm(expected)


def test_review_count_drift_plain_digits(spark, sf_dir):
    delivered = collections.Counter(r["business_id"] for r in merged_reviews(sf_dir))
    expected = []
    for b in merged_businesses(sf_dir):
        listed, n = plain_number(b["review_count"], r"[0-9]+", int), delivered[b["business_id"]]
        expected.append((b["business_id"], listed, n, None if listed is None else listed - n))
    assert norm(jobs.review_count_drift(spark, sf_dir).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_folder_with_quarantine(spark, data_root, folder):
    from flatload.plans import loads

    d = os.path.join(data_root, folder)
    files = (("review", "review.json", "review"), ("checkin", "checkin.json", "check_in"),
             ("business", "business.json", "business"))
    per = {ds: brute_lines(d, ds, fn) for ds, fn, _ in files}
    bad = collections.Counter(f for ds in per for f, _, r, _ in per[ds] if r)
    target = sorted(bad.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    source, datasets = jobs.open_tables(spark, d)
    store = jobs.new_warehouse(spark)
    counts = loads.load_folder_with_quarantine(store, source, datasets, target)
    expected = {t: sum(1 for f, _, r, _ in per[ds] if f == target and r is None) for ds, _, t in files}
    expected["rejected"] = sum(1 for ds in per for f, _, r, _ in per[ds] if f == target and r)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == expected
    rejected = [(ds, f, line, r) for ds in per for f, line, r, _ in per[ds] if f == target and r]
    assert norm(store.read("rejected").collect()) == norm(rejected)
    cols = declared(d)["checkin"]
    good = [tuple(rec.get(c) for c in cols) for f, _, r, rec in per["checkin"] if f == target and r is None]
    assert norm(store.read("check_in").collect()) == norm(good)
    # the default job picks the same folder: the one with most bad lines
    assert {r["table_name"]: r["row_count"]
            for r in jobs.load_folder_with_quarantine(spark, d).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_reviews(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    per = collections.defaultdict(lambda: [0, 0, 0])
    for f, _, reason, record in brute_lines(d, "review", "review.json"):
        if reason is not None:
            continue
        date = record.get("date")
        undated = date is None or date == "None" or len(date) < 7
        per[f][0] += 1
        per[f][1] += (not undated) and date[:7] < f
        per[f][2] += undated
    expected = [(f, *v) for f, v in per.items()]
    assert norm(jobs.late_reviews(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeated_review_ids(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines, versions, folders = collections.Counter(), collections.defaultdict(set), collections.defaultdict(set)
    for f, _, reason, record in brute_lines(d, "review", "review.json"):
        if reason is not None or record.get("review_id") is None:
            continue
        rid = record["review_id"]
        lines[rid] += 1
        versions[rid].add(frozenset(record.items()))
        folders[rid].add(f)
    expected = [(r, n, len(versions[r]), len(folders[r])) for r, n in lines.items() if n > 1]
    assert norm(jobs.repeated_review_ids(spark, d).collect()) == norm(expected)


def merged_reviews(d):
    cols = declared(d)["review"]
    return [dict(zip(cols, row)) for row in latest(brute_lines(d, "review", "review.json"), "review_id", cols)]


def merged_businesses(d):
    cols = declared(d)["business"]
    return [dict(zip(cols, row)) for row in latest(brute_lines(d, "business", "business.json"),
                                                   "business_id", cols)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_categories(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    expected = set()
    for b in merged_businesses(d):
        text = b.get("categories")
        if text is None or text == "None":
            continue
        for item in text.split(","):
            item = item.strip(" \t\n\r\f\v")
            if item:
                expected.add((b["business_id"], item))
    assert norm(jobs.business_categories(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_hours(spark, data_root, folder):
    import re

    d = os.path.join(data_root, folder)
    form = re.compile(r"([0-9]+):([0-9]+)-([0-9]+):([0-9]+)")
    expected = []
    for b in merged_businesses(d):
        for day in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"):
            m = form.fullmatch(b.get(f"hours_{day}") or "")
            if not m:
                continue
            h1, m1, h2, m2 = (int(x) for x in m.groups())
            if 0 <= h1 <= 24 and 0 <= h2 <= 24 and 0 <= m1 <= 59 and 0 <= m2 <= 59:
                expected.append((b["business_id"], day, 60 * h1 + m1, 60 * h2 + m2))
    assert norm(jobs.business_hours(spark, d).collect()) == norm(expected)


def plain_number(text, pattern, convert):
    import re

    if text is None or not re.fullmatch(pattern, text):
        return None
    value = convert(text)
    return value if convert is float or -2**63 <= value < 2**63 else None


def wall_clock(text):
    import datetime
    import re

    if text is None:
        return None
    m = (re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", text)
         or re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z", text))
    if not m:
        return None
    try:
        return datetime.datetime(*(int(x) for x in m.groups()))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_reviews(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["review"]
    expected = []
    for row in latest(brute_lines(d, "review", "review.json"), "review_id", cols):
        r = dict(zip(cols, row))
        expected.append((r["review_id"], r["business_id"], r["user_id"],
                         plain_number(r["stars"], r"-?[0-9]+(\.[0-9]+)?", float),
                         *(plain_number(r[c], r"-?[0-9]+", int) for c in ("useful", "funny", "cool")),
                         wall_clock(r["date"])))
    assert norm(jobs.typed_reviews(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_rating_check(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["review"]
    stars = collections.defaultdict(list)
    for row in latest(brute_lines(d, "review", "review.json"), "review_id", cols):
        r = dict(zip(cols, row))
        s = plain_number(r["stars"], r"-?[0-9]+(\.[0-9]+)?", float)
        if s is not None:
            stars[r["business_id"]].append(s)
    expected = []
    for b in merged_businesses(d):
        listed = plain_number(b.get("stars"), r"-?[0-9]+(\.[0-9]+)?", float)
        got = stars.get(b["business_id"], [])
        mean = sum(got) / len(got) if got else None
        gap = mean - listed if mean is not None and listed is not None else None
        expected.append((b["business_id"], listed, len(got), mean, gap))
    rows = jobs.business_rating_check(spark, d).collect()
    assert len(rows) == len(expected)
    by_id = {r["business_id"]: r for r in rows}
    for bid, listed, n, mean, gap in expected:
        r = by_id[bid]
        assert (r["listed_stars"], r["reviews"]) == (listed, n)
        for a, b in ((r["mean_stars"], mean), (r["gap"], gap)):
            assert (a is None and b is None) or abs(a - b) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_undeclared_keys(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)
    lines, folders = collections.Counter(), collections.defaultdict(set)
    for ds, fn in (("review", "review.json"), ("checkin", "checkin.json"), ("business", "business.json")):
        for f, _, reason, record in brute_lines(d, ds, fn):
            if record is None:
                continue
            for name in record:
                if name not in cols[ds]:
                    lines[(ds, name)] += 1
                    folders[(ds, name)].add(f)
    expected = [(ds, n, c, len(folders[(ds, n)])) for (ds, n), c in lines.items()]
    assert norm(jobs.undeclared_keys(spark, d).collect()) == norm(expected)


def json_kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "dict_literal" if pv.dict_literal(value) is not None else "string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_kind_profile(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = collections.Counter()
    for ds, fn in (("review", "review.json"), ("checkin", "checkin.json"), ("business", "business.json")):
        df = table(d, f"{ds}_lines")
        for fname, line in zip(df["file_name"], df["line"]):
            status, obj = pv.parse_line(line)
            if fname != fn or status != pv.OBJECT:
                continue
            for key, value in obj.items():
                counts[(ds, key, json_kind(value))] += 1
    expected = [(*k, n) for k, n in counts.items()]
    assert norm(jobs.value_kind_profile(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_fill_profile(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["business"]
    lines = brute_lines(d, "business", "business.json")
    bad = {f for f, _, r, _ in lines if r}
    chosen = min({f for f, *_ in lines} - bad)
    records = [rec for f, _, _, rec in lines if f == chosen]
    expected = []
    for i, c in enumerate(cols):
        values = [rec.get(c) for rec in records]
        nulls = sum(v is None for v in values)
        nones = sum(v == "None" for v in values)
        expected.append((c, i + 1, nulls, nones, len(values) - nulls - nones))
    assert norm(jobs.column_fill_profile(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_changes(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["business"]
    best = {}
    for f, line, reason, record in brute_lines(d, "business", "business.json"):
        if reason is not None or record.get("business_id") in (None, "None"):
            continue
        key = (record["business_id"], f)
        text = line[:-1] if line.endswith("\r") else line
        if key not in best or text > best[key][0]:
            best[key] = (text, [record.get(c) for c in cols])
    per_business = collections.defaultdict(list)
    for (bid, f), (_, values) in best.items():
        per_business[bid].append((f, values))
    expected = []
    for bid, versions in per_business.items():
        versions.sort()
        for (_, old), (f, new) in zip(versions, versions[1:]):
            expected += [(bid, f, c, o, n) for c, o, n in zip(cols, old, new) if o != n]
    assert norm(jobs.business_changes(spark, d).collect()) == norm(expected)


def parsed_lines(d, dataset, file_name):
    """(folder, line, value) of each canonical line that is valid JSON."""
    import json

    df = table(d, f"{dataset}_lines")
    for folder, fname, line in zip(df["folder"], df["file_name"], df["line"]):
        if fname != file_name or not line.strip():
            continue
        try:
            yield folder, line, json.loads(line)
        except ValueError:
            continue


@pytest.mark.parametrize("folder", FOLDERS)
def test_stringify_and_flatten_views(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    records, flat, expanded = [], [], []
    for f, line, value in parsed_lines(d, "business", "business.json"):
        if value is None:
            records.append((f, line, ()))
        if not isinstance(value, dict):
            continue
        full = flat_record(value)
        records.append((f, line, tuple(sorted(full.items()))))
        flat += [(f, line, n, v) for n, v in flat_record(value, expand=False).items()]
        expanded += [(f, full.get("business_id"), n, v) for n, v in full.items()
                     if n.startswith("attributes")]
    got = [(r["folder"], r["line"], tuple(sorted(r["record"].items())))
           for r in jobs.stringify_values(spark, d).collect()]
    assert sorted(got, key=str) == sorted(records, key=str)
    assert norm(jobs.flatten_nested(spark, d).collect()) == norm(flat)
    assert norm(jobs.expand_embedded_dicts(spark, d).collect()) == norm(expanded)


@pytest.mark.parametrize("folder", FOLDERS)
def test_detect_and_census_of_embedded_dicts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    detected, census = [], collections.Counter()
    for f, line, value in parsed_lines(d, "business", "business.json"):
        if not isinstance(value, dict) or not isinstance(value.get("attributes"), dict):
            continue
        bid = flat_record(value).get("business_id")
        for key, v in value["attributes"].items():
            if isinstance(v, str):
                detected.append((f, bid, key, literal_dict(v) is not None))
            if v == "{}" or v == {}:
                form = "empty"
            elif isinstance(v, dict):
                form = "object"
            elif literal_dict(v) is not None:
                form = "dict_literal"
            elif v == "None":
                form = "none_text"
            elif v is None:
                form = "null"
            elif isinstance(v, str):
                form = "text"
            else:
                form = "other"
            census[(key, form)] += 1
    assert norm(jobs.detect_embedded_dicts(spark, d).collect()) == norm(detected)
    assert norm(jobs.embedded_dict_census(spark, d).collect()) == norm([(*k, n) for k, n in census.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_nesting_depth_profile(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = collections.Counter()
    for ds, fn in (("review", "review.json"), ("checkin", "checkin.json"), ("business", "business.json")):
        for _, _, value in parsed_lines(d, ds, fn):
            if value is None:
                counts[(ds, 0)] += 1
            elif isinstance(value, dict):
                counts[(ds, max((depth(v) for v in value.values()), default=0))] += 1
    assert norm(jobs.nesting_depth_profile(spark, d).collect()) == norm([(*k, n) for k, n in counts.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphans(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    known = {rec.get("business_id") for _, _, r, rec in brute_lines(d, "business", "business.json")
             if r is None} - {None}
    lines, reviews = collections.Counter(), collections.defaultdict(set)
    for _, _, r, rec in brute_lines(d, "review", "review.json"):
        bid = None if r else rec.get("business_id")
        if bid is not None and bid not in known:
            lines[bid] += 1
            reviews[bid] |= {rec["review_id"]} if rec.get("review_id") is not None else set()
    expected = [(b, n, len(reviews[b])) for b, n in lines.items()]
    assert norm(jobs.orphan_reviews(spark, d).collect()) == norm(expected)
    checkins = collections.Counter(
        rec.get("business_id") for _, _, r, rec in brute_lines(d, "checkin", "checkin.json")
        if r is None and rec.get("business_id") is not None and rec.get("business_id") not in known)
    assert norm(jobs.orphan_checkins(spark, d).collect()) == norm(checkins.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_json_records_earliest_folder(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = list(parsed_lines(d, "business", "business.json"))
    first = min(f for f, _, _ in rows)
    expected = []
    for f, line, value in rows:
        if f != first or value is None:
            continue
        for key, v in value.items():
            kind = "string" if isinstance(v, str) else json_kind(v)
            text = None if isinstance(v, (dict, list)) else (v if isinstance(v, str) else str(v))
            expected.append((line, key, kind, text))
    assert norm(jobs.parse_json_records(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_with_prefix(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    days = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
    expected = []
    for f, _, value in parsed_lines(d, "business", "business.json"):
        if not isinstance(value, dict):
            continue
        hours = value.get("hours")
        child = hours if isinstance(hours, dict) else literal_dict(hours)
        record = flat_record(child, "hours") if child else {}
        expected.append((f, flat_record(value).get("business_id"),
                         *(record.get(f"hours_{day}") for day in days)))
    assert norm(jobs.flatten_with_prefix(spark, d).collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_businesses_and_checkin_list_quality(spark, data_root, folder):
    import datetime
    import re

    d = os.path.join(data_root, folder)
    cols = declared(d)["business"]
    expected = latest(brute_lines(d, "business", "business.json"), "business_id", cols)
    assert norm(jobs.merge_businesses_latest(spark, d).collect()) == norm(expected)

    quality = []
    for bid, date in latest(brute_lines(d, "checkin", "checkin.json"), "business_id", declared(d)["checkin"]):
        listed = date is not None and date != "None"
        visits = []
        for item in (date.split(",") if listed else []):
            item = item.strip(" ")
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", item):
                try:
                    visits.append(datetime.datetime.strptime(item, "%Y-%m-%d %H:%M:%S"))
                except ValueError:
                    pass
        ascending = None if not listed else all(a <= b for a, b in zip(visits, visits[1:]))
        quality.append((bid, len(visits), len(set(visits)), ascending,
                        min(visits) if visits else None, max(visits) if visits else None))
    assert norm(jobs.checkin_list_quality(spark, d).collect()) == norm(quality)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    merged = merged_businesses(d)
    got = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_distinct_per_column(spark, d).collect()}
    cols = declared(d)["business"]
    assert sorted(got) == sorted(cols)
    for c in cols:
        exact = len({b[c] for b in merged if b[c] is not None})
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantiles_within_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lengths = collections.defaultdict(list)
    for f, _, reason, record in brute_lines(d, "review", "review.json"):
        if reason is None and record.get("text") is not None:
            lengths[f].append(len(record["text"]))
    rows = {r["folder"]: r for r in jobs.approx_value_length_quantiles(spark, d).collect()}
    assert sorted(rows) == sorted(lengths)
    for f, values in lengths.items():
        values.sort()
        n = len(values)
        r = rows[f]
        assert (r["n"], r["max_len"]) == (n, values[-1])
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            first, last = values.index(v) + 1, n - values[::-1].index(v)
            assert first <= q * n + 0.01 * n and last >= q * n - 0.01 * n, (f, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_folders_and_folder_partitions(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = (("review", "review.json", "review"), ("checkin", "checkin.json", "check_in"),
             ("business", "business.json", "business"))
    per = {ds: brute_lines(d, ds, fn) for ds, fn, _ in files}
    bad = {f for ds in per for f, _, r, _ in per[ds] if r}
    present = set.intersection(*({f for f, *_ in per[ds]} for ds in per))
    clean = present - bad
    expected = {t: sum(1 for f, *_ in per[ds] if f in clean) for ds, _, t in files}
    got = {r["table_name"]: r["row_count"] for r in jobs.load_folders(spark, d).collect()}
    assert got == expected

    # every review folder in name order, then the first again; bad folders change nothing
    cols = declared(d)["review"]
    review_bad = {f for f, _, r, _ in per["review"] if r}
    expected_rows = [(f, *(rec.get(c) for c in cols)) for f, _, _, rec in per["review"]
                     if f not in review_bad]
    table = jobs.replace_folder_partition(spark, d)
    assert table.columns == ["folder", *cols]
    assert norm(table.collect()) == norm(expected_rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_to_schema(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["checkin"]
    rows = []
    for f, _, value in parsed_lines(d, "checkin", "checkin.json"):
        if value is None:
            rows.append((f, *(None for _ in cols)))
        elif isinstance(value, dict):
            record = flat_record(value)
            rows.append((f, *(record.get(c) for c in cols)))
    undeclared = any(set(flat_record(v)) - set(cols)
                     for _, _, v in parsed_lines(d, "checkin", "checkin.json") if isinstance(v, dict))
    if undeclared:
        with pytest.raises(Exception):
            jobs.conform_to_schema(spark, d).collect()
    else:
        got = jobs.conform_to_schema(spark, d)
        assert got.columns == ["folder", *cols]
        assert norm(got.collect()) == norm(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_readiness(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    reasons = ("blank", "malformed", "not_object", "undeclared_name")
    per = collections.defaultdict(collections.Counter)
    for ds, fn in (("review", "review.json"), ("checkin", "checkin.json"), ("business", "business.json")):
        for f, _, reason, _ in brute_lines(d, ds, fn):
            per[(ds, f)]["lines"] += 1
            per[(ds, f)][reason] += 1
    expected = [(ds, f, c["lines"], *(c[r] for r in reasons), sum(c[r] for r in reasons) == 0)
                for (ds, f), c in per.items()]
    got = jobs.load_readiness(spark, d)
    assert got.columns == ["dataset", "folder", "lines", *reasons, "loadable"]
    assert norm(got.collect()) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_businesses_earliest_folder(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols = declared(d)["business"]
    lines = brute_lines(d, "business", "business.json")
    first = min(f for f, *_ in lines)
    assert not any(r for f, _, r, _ in lines if f == first)
    expected = [tuple(rec.get(c) for c in cols) for f, _, _, rec in lines if f == first]
    got = jobs.load_businesses(spark, d)
    assert got.columns == cols and len(cols) == 109
    assert all(t == "string" for _, t in got.dtypes)
    assert norm(got.collect()) == norm(expected)


def same(got, expected):
    """Equal rows but for rounding of doubles."""
    key = lambda row: tuple("" if v is None or isinstance(v, float) else str(v) for v in row)
    got, expected = sorted(map(tuple, got), key=key), sorted(map(tuple, expected), key=key)
    assert [key(r) for r in got] == [key(r) for r in expected]
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            assert (x is None) == (y is None) and (not isinstance(y, float) or abs(x - y) < 1e-9), (a, b)


def rated_reviews(d):
    for r in merged_reviews(d):
        yield r, plain_number(r["stars"], r"-?[0-9]+(\.[0-9]+)?", float)


@pytest.mark.parametrize("folder", FOLDERS)
def test_best_in_city(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    stars, groups = collections.defaultdict(list), collections.defaultdict(list)
    for r, s in rated_reviews(d):
        if s is not None:
            stars[r["business_id"]].append(s)
    for b in merged_businesses(d):
        state, city, rated = b["state"], b["city"], stars[b["business_id"]]
        if any(t in (None, "None") or not t.strip() for t in (state, city)) or len(rated) < 2:
            continue
        items = {c.strip() for c in (b["categories"] or "None").split(",")} - {""}
        for category in items if b["categories"] not in (None, "None") else ():
            groups[state, city.strip().lower(), category].append(
                (-sum(rated) / len(rated), -len(rated), b["business_id"], b["name"]))
    expected = [(*place, i + 1, b, name, -n, -mean) for place, found in groups.items()
                for i, (mean, n, b, name) in enumerate(sorted(found, key=lambda x: x[:3])[:3])]
    same(jobs.best_in_city(spark, d, k=3, m=2).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_month_report(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    names = {b["business_id"]: b["name"] for b in merged_businesses(d)}
    reviews, visits = collections.defaultdict(list), collections.Counter()
    for r, s in rated_reviews(d):
        at = wall_clock(r["date"])
        if at and r["business_id"] not in (None, "None"):
            reviews[r["business_id"], at.date().replace(day=1)].append(s)
    for b, text in latest(brute_lines(d, "checkin", "checkin.json"), "business_id", ["business_id", "date"]):
        for item in (text or "").split(","):
            at = wall_clock(item.strip(" "))
            if at and "T" not in item:
                visits[b, at.date().replace(day=1)] += 1
    mean = lambda values: sum(values) / len(values) if values else None
    by_business = collections.defaultdict(list)
    for b, month in {*reviews, *visits}:
        by_business[b].append(month)
    expected = []
    for b, months in by_business.items():
        so_far = []
        for month in sorted(months):
            rated = [s for s in reviews.get((b, month), []) if s is not None]
            so_far += rated
            expected.append((b, month, names.get(b), len(reviews.get((b, month), [])), mean(rated), mean(so_far),
                             visits[b, month]))
    same(jobs.business_month_report(spark, d).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_history(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    chosen = {}
    for f, line, reason, record in brute_lines(d, "business", "business.json"):
        if reason is None and record.get("business_id") not in (None, "None"):
            line = line[:-1] if line.endswith("\r") else line
            k = record["business_id"], f
            if k not in chosen or line > chosen[k][0]:
                chosen[k] = line, record
    states = collections.defaultdict(list)
    for (b, f), (_, record) in sorted(chosen.items(), key=lambda x: x[0]):
        if not states[b] or states[b][-1][1] != record:
            states[b].append((f, record))
    expected = {(b, i + 1): (f, s[i + 1][0] if i + 1 < len(s) else None, record)
                for b, s in states.items() for i, (f, record) in enumerate(s)}
    rows = jobs.business_history(spark, d).collect()
    assert {(r["business_id"], r["version"]): (r["valid_from"], r["valid_to"], r["record"]) for r in rows} == expected
    assert len(rows) == len(expected)


def test_publish_folder(spark, sf_dir):
    rows = jobs.publish_folder(spark, sf_dir, database="published_reviews").collect()
    for dataset, table_name in (("review", "review"), ("checkin", "check_in"), ("business", "business")):
        lines = brute_lines(sf_dir, dataset, f"{dataset}.json")
        records = [r for f, _, _, r in lines if f == min(x[0] for x in lines)]
        expected = [(table_name, i + 1, c, len(records), sum(c in r for r in records))
                    for i, c in enumerate(declared(sf_dir)[dataset])]
        assert norm(r for r in rows if r["table_name"] == table_name) == norm(expected)
        assert spark.newSession().table(f"published_reviews.{table_name}").count() == len(records)
