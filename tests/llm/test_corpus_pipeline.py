"""The stages of the corpus pipeline on made-up documents, odd ones included."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, N_LINES int, size int, `other.name` string"
SHARED = "this line stands in every one of these documents"


def documents():
    r = random.Random(5)
    words = [a + b + c for a in "bklmn" for b in "aeiou" for c in ("ran", "tis", "vel", "dor", "pim")]
    text = lambda: " ".join(r.choice(words) for _ in range(80)) + "\n" + SHARED
    rows = [(i, text(), ("en", None)[i % 2], ("a", "b", None)[i % 3]) for i in range(40)]
    rows += [(40, rows[7][1].split("\n")[0], "en", "a"), (41, None, "en", "a"), (42, "", None, None), (43, "too short", "en", "b"),
             (44, "again and again " * 50, "en", "b"), (None, text(), "en", "a"), rows[3]]
    return [(*row, len(row[1] or ""), f"k{row[0]}", 7, None, "o") for row in rows]


def test_each_stage_does_its_part_and_carries_other_columns(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name == "best_fit_packing":
            break
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = docs.collect()
        assert all((r["kept"], r["N_LINES"], r["size"], r["other.name"]) == (f"k{r['doc_id']}", 7, None, "o") for r in rows)
        assert all(r["n_chars"] == len(r["text"]) for r in rows)
        ids.append(sorted(r["doc_id"] for r in rows if r["doc_id"] is not None))
        if name == "line_dedup":
            assert [r["doc_id"] for r in rows if r["doc_id"] is not None and SHARED in r["text"]] == [39]
    good, _, single, mixed = ids
    assert good == sorted([*range(41), 3])
    assert single == sorted([*range(40), 3])
    assert set(mixed) <= set(single) and len(set(mixed)) > 25
    pieces = out.collect()
    assert sorted(r["doc_id"] for r in pieces if r["doc_id"] is not None) == mixed
    # the document without an id is mixed and packed like the others
    assert sum(r["doc_id"] is None for r in pieces) == sum(r["doc_id"] is None for r in rows) > 0
    assert max(r["offset"] + r["length"] for r in pieces) <= 4096


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (1, None, None, None, None), (1, "", None, None, 0)]])
def test_nothing_worth_keeping_gives_no_sequences(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
