"""Reports that join, search or iterate, each against a plain statement of the same result."""

from __future__ import annotations

import collections
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from flatload import jobs
from flatload.plans import audience, duplicates, influence, nearby, totals


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_reviews_with_record_then(spark, folder):
    versions = collections.defaultdict(list)
    for r in jobs.business_history(spark, folder).collect():
        versions[r["business_id"]].append(r)
    found = {r["review_id"]: r for r in jobs.reviews_with_record_then(spark, folder).collect()}
    typed = jobs.typed_reviews(spark, folder).collect()
    assert len(found) == len(typed)
    assert any(r["version"] and r["version"] > 1 for r in found.values())
    for review in typed:
        month = review["review_time"] and review["review_time"].strftime("%Y-%m")
        then = [v for v in versions[review["business_id"]] if month and v["valid_from"] <= month < (v["valid_to"] or "~")]
        stars = then and then[0]["record"].get("stars")
        expected = (then[0]["version"], then[0]["record"].get("name"), then[0]["record"].get("city"), float(stars) if stars not in (None, "None") else None) if then else (None,) * 4
        row = found[review["review_id"]]
        assert (row["business_id"], row["month"], tuple(row[3:])) == (review["business_id"], month, expected)


def test_rating_totals_equal_a_recount_after_every_folder(spark, folder):
    source, datasets = jobs.open_tables(spark, folder)
    store = jobs.new_warehouse(spark)
    folders = jobs.delivered_folders(source, datasets["review"])
    for name in folders[:3] + folders[2:]:  # one folder is applied twice
        totals.apply_folder(store, source, datasets["review"], name)
    changes = sorted(tuple(r) for r in totals.changes_by_folder(store).collect())
    assert len({c[:2] for c in changes}) == len(changes)
    kept, seen = {}, {}
    for name in folders:
        before = dict(seen)
        seen |= {c[1]: c[2:] for c in changes if c[0] == name}
        assert all(before.get(b) != v for b, v in seen.items() if (name, b) in {c[:2] for c in changes})
        if name in (folders[0], folders[5], folders[-1]):
            kept[name] = {b: v for b, v in seen.items() if v != (0, 0.0)}
    from flatload.plans import analytics, loads
    for name, own in kept.items():
        merged = loads.merge_all(source, datasets["review"], "review_id", [f for f in folders if f <= name], analytics.TYPED_REVIEW_COLUMNS)
        rated = analytics.typed_reviews(merged).where("stars IS NOT NULL AND business_id <> 'None'")
        assert {r[0]: tuple(r[1:]) for r in rated.groupBy("business_id").agg(F.count("*"), F.sum("stars")).collect()} == own


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("block", [3, 200])
def test_no_similar_listing_is_missed(spark, block):
    # made-up listings: short and long names, a chain on one street, exact copies
    pick = random.Random(1)
    rows = [(f"c{i}", "Corner Coffee", f"{pick.randrange(3000)} Main St", "Riga", "LV") for i in range(60)]
    for i in range(150):
        name = "".join(pick.choices("abc", k=pick.choice([1, 2, 3, 7, 8, 9, 10])))
        rows.append((f"n{i}", name, "".join(pick.choices("12 ", k=5)) + "x", pick.choice(["Riga", " RIGA ", "Oslo"]), "LV"))
    rows += [(f"e{i}", "Same", "Same 1", "Oslo", "NO") for i in range(5)] + [("z", "Alone", "Nowhere 77", "Oslo", "NO")]
    plain = {r[0]: (r[1].lower().strip(), r[2].lower().strip(), r[3].lower().strip(), r[4]) for r in rows}
    group = {i: i for i in plain}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, x in plain.items():
        for b, y in plain.items():
            if a < b and x[2:] == y[2:] and distance(x[0], y[0]) <= 2 and distance(x[1], y[1]) <= 2:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    tops = {i: top(i) for i in group}
    sizes = collections.Counter(tops.values())
    table = spark.createDataFrame(rows, "listing_id string, name string, address string, city string, state string")
    found = duplicates.same_business_candidates(table, block).collect()
    assert len(found) == len({r[0] for r in found})
    assert {r[0]: r[1] for r in found} == {i: t for i, t in tops.items() if sizes[t] > 1}


def test_nearest_businesses_are_exact_everywhere(spark):
    # made-up positions: a city, its copies at one point, lone places, both poles and the 180th meridian
    pick = random.Random(2)
    rows = [(f"c{i}", str(56.9 + pick.gauss(0, .02)), str(24.1 + pick.gauss(0, .03))) for i in range(150)]
    rows += [(f"s{i:02}", "10.5", "-0.0" if i % 2 else "0") for i in range(40)] + [(f"d{i}", "10.50001", "1e-05") for i in range(4)]
    rows += [("p1", "90", "17"), ("p2", "89.9999", "-163"), ("q", "-90", "0"), ("m1", "0", "179.999"), ("m2", "0", "-179.999"), ("far", "-45", "100")]
    rows += [("x1", None, "1"), ("x2", "None", "1"), ("x3", "91", "1"), ("x4", "1", "-181"), ("x5", "NaN", "1"), ("x6", "1 ", "1")]
    at = {i: (math.radians(float(a)), math.radians(float(o))) for i, a, o in rows if i[0] != "x"}

    def metres(p, q):
        a = math.sin((q[0] - p[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((q[1] - p[1]) / 2) ** 2
        return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(a, 1))) + .5)

    placed = nearby.positions(spark.createDataFrame(rows, "business_id string, latitude string, longitude string"))
    found = collections.defaultdict(list)
    for r in nearby.nearby_businesses(placed, 5).orderBy("business_id", "rank").collect():
        found[r["business_id"]].append((r["rank"], r["distance_m"], r["neighbour_id"]))
    for own, p in at.items():
        nearest = sorted((metres(p, q), other) for other, q in at.items() if other != own)[:5]
        assert found[own] == [(rank, *n) for rank, n in enumerate(nearest, 1)]
    assert len(found) == len(at)
    few = nearby.nearby_businesses(placed.where("business_id IN ('q', 'far')"), 5).collect()
    assert sorted((r["business_id"], r["rank"], r["neighbour_id"]) for r in few) == [("far", 1, "q"), ("q", 1, "far")]


def test_positions_looked_up_in_27_cubes_are_not_broadcast(spark):
    # made-up positions, few enough for Spark to broadcast either side
    placed = spark.range(50).select(F.col("id").cast("string").alias("business_id"), (F.col("id") / 1000).alias("lat"), F.lit(0.0).alias("lon"))
    found = nearby.within_reach(placed.select("lat", "lon"), placed, 400)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.where("distance_m = 111").count() == 98


def test_audience_estimates_are_close(spark, folder):
    typed = jobs.typed_reviews(spark, folder)
    people, reviews = collections.defaultdict(set), collections.Counter()
    for r in typed.where("review_time IS NOT NULL AND business_id <> 'None' AND user_id <> 'None'").collect():
        for period in jobs.PERIODS:
            if period[0] <= r["review_time"].strftime("%Y-%m") <= period[1]:
                people[(*period, r["business_id"])].add(r["user_id"])
                reviews[(*period, r["business_id"])] += 1
    found = {tuple(r[:3]): (r["reviews"], r["reviewers"]) for r in jobs.audience_by_period(spark, folder).collect()}
    assert {k: v[0] for k, v in found.items()} == reviews
    assert all(abs(found[k][1] - len(own)) <= max(1, .05 * len(own)) for k, own in people.items())
    # made-up reviewers of one busy business, half of whom come again the next month
    many = spark.range(60_000).select(F.lit("b").alias("business_id"), (F.col("id") % 40_000).cast("string").alias("user_id"),
                                      F.when(F.col("id") < 30_000, F.lit("2026-01-05")).otherwise(F.lit("2026-02-05")).cast("timestamp_ntz").alias("review_time"))
    row = audience.audience_by_period(audience.monthly_audience(many), [("2026-01", "2026-02")]).first()
    assert row["reviews"] == 60_000 and abs(row["reviewers"] - 40_000) <= 2_000


def test_reviewer_ranking_equals_plain_steps(spark, sf_dir):
    links = {(("user", r["user_id"]), ("business", r["business_id"])) for r in jobs.typed_reviews(spark, sf_dir).collect()
             if "None" not in (r["user_id"], r["business_id"]) and None not in (r["user_id"], r["business_id"])}
    beside = collections.defaultdict(list)
    for a, b in links:
        beside[a].append(b)
        beside[b].append(a)
    score = dict.fromkeys(beside, 1 / len(beside))
    for _ in range(150):
        score = {n: .15 / len(beside) + .85 * sum(score[o] / len(beside[o]) for o in own) for n, own in beside.items()}
    found = jobs.reviewer_ranking(spark, sf_dir).collect()
    assert len(found) == len(score) and abs(sum(r["score"] for r in found) - 1) < 1e-3
    assert all(abs(r["score"] / score[r["kind"], r["id"]] - 1) < 1e-3 for r in found)
    for kind in ("user", "business"):
        own = sorted((r for r in found if r["kind"] == kind), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(own, own[1:], strict=False))


def test_a_walk_without_links_has_no_nodes(spark):
    assert influence.walk_shares(spark.createDataFrame([], "node string, other string")).count() == 0
