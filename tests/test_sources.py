"""Line sources over made-up delivery files on disk."""

from __future__ import annotations

import os

from flatload.datasets import Dataset
from flatload.plans import loads
from flatload.sources.lines import DeliveryFiles, scan_json_lines
from flatload.sources.tables import TableStore

REVIEW = Dataset("review", "review.json", "review", ("review_id", "stars"))


def deliver(base, folder, name, text):
    os.makedirs(os.path.join(base, folder), exist_ok=True)
    with open(os.path.join(base, folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def make_deliveries(base):
    deliver(base, "2026-01", "review.json",
            '{"review_id":"r1","stars":4.0}\r\n\n   \n{"review_id":"r2","stars":5}\n{"review_id":"a\\rb"}\r\n')
    deliver(base, "2026-02", "review.json", '{"review_id":"r3","stars":1e-05}')
    deliver(base, "2026-02", "review.json.tmp", '{"review_id":"half written"}\n')
    deliver(base, "2026-03", "checkin.json", '{"business_id":"b"}\n')


def test_scan_splits_on_line_feeds_only_and_drops_one_trailing_cr(spark, scratch):
    base = f"{scratch}/deliveries"
    make_deliveries(base)
    deliver(base, "2026-04", "review.json", 'x\ry\r\r\nlast')
    got = [r["value"] for r in scan_json_lines(spark, f"{base}/2026-04/review.json").collect()]
    assert got == ["x\ry\r", "last"]
    got = [r["value"] for r in scan_json_lines(spark, f"{base}/2026-01/review.json").collect()]
    assert got == ['{"review_id":"r1","stars":4.0}', "", "   ", '{"review_id":"r2","stars":5}',
                   '{"review_id":"a\\rb"}']


def test_delivery_files_read_only_canonical_files_of_the_given_folders(spark, scratch):
    base = f"{scratch}/deliveries"
    make_deliveries(base)
    source = DeliveryFiles(spark, base)
    rows = sorted((r["folder"], r["file_name"], r["line"]) for r in source.lines(REVIEW).collect())
    assert [f for f, _, _ in rows] == ["2026-01"] * 5 + ["2026-02"]
    assert all(n == "review.json" for _, n, _ in rows)
    assert not any("half written" in line for _, _, line in rows)
    assert source.lines(REVIEW, ["2026-03"]).count() == 0
    assert source.lines(REVIEW, ["2026-09"]).columns == ["folder", "file_name", "line"]


def test_load_from_delivery_files(spark, scratch):
    base = f"{scratch}/deliveries"
    make_deliveries(base)
    store = TableStore(spark, f"file://{scratch}/wh")
    loads.load_table(store, DeliveryFiles(spark, base), REVIEW, ["2026-02"])
    assert [tuple(r) for r in store.read("review").collect()] == [("r3", "1e-05")]


def test_lines_are_spread_only_on_request(spark):
    from flatload.sources.lines import SPREAD_SETTING, spread

    lines = spark.range(10, numPartitions=1)
    assert spread(lines).rdd.getNumPartitions() == 1
    spark.conf.set(SPREAD_SETTING, "5")
    try:
        assert spread(lines).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(SPREAD_SETTING)


def test_folder_names_come_back_as_written(spark, scratch):
    for name in ("2026 02", "a+b", "50%"):
        os.makedirs(f"{scratch}/in/{name}")
        with open(f"{scratch}/in/{name}/review.json", "w") as f:
            f.write("{}\n")
    rows = DeliveryFiles(spark, f"{scratch}/in").lines(REVIEW).collect()
    assert sorted(r["folder"] for r in rows) == ["2026 02", "50%", "a+b"]


def test_a_delivered_file_may_be_a_folder_of_parts(spark, scratch):
    base = f"{scratch}/deliveries"
    make_deliveries(base)
    deliver(base, "2026-05/review.json", "part-1.txt", '{"review_id":"r5"}\n{"review_id":"r6"}\n')
    deliver(base, "2026-05/review.json", "part-2.txt", '{"review_id":"r7"}\n')
    assert scan_json_lines(spark, f"{base}/2026-05/review.json").count() == 3
    rows = DeliveryFiles(spark, base).lines(REVIEW, ["2026-01", "2026-05"]).groupBy("folder").count().collect()
    assert {r["folder"]: r["count"] for r in rows} == {"2026-01": 5, "2026-05": 3}
