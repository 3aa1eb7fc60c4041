"""Streaming loads over made-up delivery files landing one after another."""

from __future__ import annotations

import os
import time

from flatload.datasets import Dataset
from flatload.sources.tables import TableStore
from flatload.streaming import drops, ingest, matching

CHECKIN = Dataset("checkin", "checkin.json", "check_in", ("business_id", "date"))
REVIEW = Dataset("review", "review.json", "review", ("review_id", "business_id", "stars", "date"))
ONCE = {"availableNow": True}


def land(landing, folder, lines, age, name="checkin.json"):
    """Write ``<landing>/<folder>/<name>``; larger ``age`` means it arrived earlier."""
    os.makedirs(os.path.join(landing, folder), exist_ok=True)
    path = os.path.join(landing, folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    stamp = time.time() - age
    os.utime(path, (stamp, stamp))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_append_load_is_exactly_once_across_restarts(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    land(landing, "2026-01", ['{"business_id":"a","date":"d1"}', "{bad", ""], age=300)
    run(ingest.start_append_load(spark, landing, CHECKIN, sink, ckpt, trigger=ONCE))
    # a restart with nothing new adds nothing
    run(ingest.start_append_load(spark, landing, CHECKIN, sink, ckpt, trigger=ONCE))
    land(landing, "2026-02", ['{"business_id":"b","date":null}', '{"business_id":"b","x":1}'], age=200)
    run(ingest.start_append_load(spark, landing, CHECKIN, sink, ckpt, trigger=ONCE))
    loaded = sorted(tuple(r) for r in ingest.loaded_rows(spark, sink, CHECKIN).collect())
    assert loaded == [("2026-01", "a", "d1"), ("2026-02", "b", "None")]
    rejected = sorted((r["folder"], r["reason"]) for r in ingest.rejected_rows(spark, sink, CHECKIN).collect())
    assert rejected == [("2026-01", "blank"), ("2026-01", "malformed"), ("2026-02", "undeclared_name")]


def test_merge_stream_keeps_the_latest_folder_even_when_files_land_late(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = TableStore(spark, f"file://{scratch}/wh")
    land(landing, "2026-02", ['{"business_id":"a","date":"new"}', '{"business_id":"b","date":"b2"}'], age=300)
    run(ingest.start_merge(spark, landing, CHECKIN, "business_id", store, "latest", ckpt, trigger=ONCE))
    # the older folder lands afterwards: it adds c but never overrides a or b
    land(landing, "2026-01", ['{"business_id":"a","date":"old"}', '{"business_id":"c","date":"c1"}',
                              "not json"], age=100)
    run(ingest.start_merge(spark, landing, CHECKIN, "business_id", store, "latest", ckpt, trigger=ONCE))
    got = sorted(tuple(r) for r in store.read("latest").collect())
    assert got == [("a", "new"), ("b", "b2"), ("c", "c1")]
    assert [r["line"] for r in store.read("latest_rejected").collect()] == ["not json"]


def test_key_census_counts_each_file_once(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = TableStore(spark, f"file://{scratch}/wh")
    land(landing, "2026-01", ['{"business_id":"a","date":null}', '{"business_id":"a","Date":"x"}'], age=300)
    run(ingest.start_key_census(spark, landing, {"checkin": CHECKIN}, store, "census", ckpt, trigger=ONCE))
    land(landing, "2026-02", ['{"business_id":"b"}'], age=100)
    run(ingest.start_key_census(spark, landing, {"checkin": CHECKIN}, store, "census", ckpt, trigger=ONCE))
    got = sorted(tuple(r) for r in store.read("census").collect())
    assert got == [("checkin", "Date", 1, 0, False), ("checkin", "business_id", 3, 0, True),
                   ("checkin", "date", 1, 1, True)]


def test_parts_that_arrive_together_make_one_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(3):
        land(landing, "2026-01/checkin.json", [f'{{"business_id":"b{i}"}}', "{bad"], age=300 - i, name=f"part-{i}")
    run(ingest.start_append_load(spark, landing, CHECKIN, f"{scratch}/sink", f"{scratch}/append", trigger=ONCE))
    assert ingest.loaded_rows(spark, f"{scratch}/sink", CHECKIN).count() == ingest.rejected_rows(spark, f"{scratch}/sink", CHECKIN).count() == 3
    store = TableStore(spark, f"file://{scratch}/wh")
    run(ingest.start_key_census(spark, landing, {"checkin": CHECKIN}, store, "census", f"{scratch}/census", trigger=ONCE))
    assert [tuple(r) for r in store.read("census").collect()] == [("checkin", "business_id", 3, 0, True)]
    for checkpoint in ("append", "census"):
        assert [f for f in os.listdir(f"{scratch}/{checkpoint}/commits") if f.isdigit()] == ["0"]


def test_matching_takes_one_batch_per_arrival_and_leaves_out_late_lines(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    # made-up deliveries: a visit, its review two months later, then a review that comes too late
    for folder, name, line in (("2026-01", "checkin.json", '{"business_id":"a","date":"2026-01-05 12:00:00"}'),
                               ("2026-03", "review.json", '{"review_id":"r1","business_id":"a","date":"2026-01-05 10:00:00"}'),
                               ("2026-04", "checkin.json", '{"business_id":"c","date":"2026-04-05 12:00:00"}'),
                               ("2026-01", "review.json", '{"review_id":"late","business_id":"a","date":"2026-01-05 10:00:00"}')):
        land(landing, folder, [line], 1, name)
        run(matching.start_matching(spark, landing, REVIEW, CHECKIN, sink, ckpt, trigger=ONCE))
    assert [r["review_id"] for r in matching.matched_visits(spark, sink).collect()] == ["r1"]
    assert sorted(f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()) == ["0", "1", "2", "3"]


def test_reviews_meet_visits_of_their_day(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"

    def arrive(folder, reviews=(), visits=()):
        land(landing, folder, [f'{{"review_id":"{r}","business_id":"{b}","date":"{d} 10:00:00"}}' for r, b, d in reviews], 1, "review.json")
        land(landing, folder, [f'{{"business_id":"{b}","date":"{", ".join(f"{d} 12:00:00" for d in days)}"}}' for b, *days in visits], 1)
        run(matching.start_matching(spark, landing, REVIEW, CHECKIN, sink, ckpt, trigger=ONCE))

    arrive("2026-01", [("r1", "a", "2026-01-05"), ("r2", "b", "2026-01-05"), ("None", "a", "2026-01-05")], [("a", "2026-01-05", "2026-01-05", "2026-01-06")])
    # the newer list names the old visit again; b's visit is told two months later, c's review comes first
    arrive("2026-03", [("r3", "c", "2026-03-01")], [("a", "2026-01-05"), ("b", "2026-01-05")])
    arrive("2026-06", [("r4", "a", "2026-01-06")], [("c", "2026-03-01")])  # three and more months apart
    assert sorted((r["folder"], r["review_id"], r["visit"].day) for r in matching.matched_visits(spark, sink).collect()) == [("2026-01", "r1", 5), ("2026-01", "r2", 5)]


def test_a_drop_is_reported_once(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    store = TableStore(spark, f"file://{scratch}/wh")

    def arrive(folder, *stars, day="05"):
        lines = [f'{{"review_id":"{folder}-{i}","business_id":"a","stars":{s},"date":"{folder}-{day} 10:00:00"}}' for i, s in enumerate(stars)]
        land(landing, folder, lines + lines[:1] + ["{bad"], 1, "review.json")
        for _ in range(2):  # a restart with nothing new changes nothing
            run(drops.start_drop_reports(spark, landing, REVIEW, store, ckpt, trigger=ONCE))

    arrive("2025-12", 5, 5)
    arrive("2026-01", 4)
    assert drops.rating_drops(store).isEmpty()
    arrive("2026-02", 3, 4, 4)
    arrive("2025-11", 1, 1, 1, 1)  # late: later months have arrived
    assert [tuple(r) for r in drops.rating_drops(store).collect()] == [("a", "2026-02", 3, 11 / 3, 14 / 3)]
    arrive("2026-03", 1, 1)  # too few
    assert drops.rating_drops(store).count() == 1
    assert drops.months_before("2026-02", 3) == ["2026-01", "2025-12", "2025-11"]
