"""The dataset manifest against a plain recursive tree over made-up rows."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from flatload.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], proofs: list[list[str]]) -> str:
    """Root of ``nodes``; each node's siblings are added to its proof."""
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for own in under[i]:
                    proofs[own].extend(nodes[j] for j in run if j != i)
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0]


def by_hand(rows: list[tuple]) -> list[tuple]:
    """Sorted ``(id, leaf, subroot, root, proof digest)``."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    parts, subroots = [], []
    for _, own in groupby(rows, key=lambda r: r[1]):
        own = list(own)
        proofs = [[] for _ in own]
        subroots.append(tree([leaf(r) for r in own], proofs))
        parts.append((own, proofs))
    outer = [[] for _ in parts]
    root = tree(list(subroots), outer)
    return sorted(((r[0], leaf(r), subroot, root, digest(*proof, *above))
                   for (own, proofs), subroot, above in zip(parts, subroots, outer, strict=True)
                   for r, proof in zip(own, proofs, strict=True)), key=str)


@pytest.fixture()
def rows() -> list[tuple]:
    # made up for the test: a large group, small ones, one row alone, null and repeated values
    made = [(i, "en", f"text {i} é") for i in range(77)] + [(i, "de", None if i % 2 else "") for i in range(100, 105)]
    return made + [(200, "ü", "alone"), (201, None, "x" * 5000), (None, None, "no id"), (300, "", "a"), (300, "", "a"), (300, "", "b")]


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_a_plain_tree(spark, rows, levels):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("Leaf", F.lit(1)).repartition(5)
    found = merkle.manifest(docs, COLUMNS, with_proofs=True, levels=levels).collect()
    assert sorted((tuple(r[:5]) for r in found), key=str) == by_hand(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] == merkle.fold(r["leaf"], r["proof"]) for r in found)


def test_changed_rows_are_found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    changed = F.when(F.col("doc_id") == 7, F.lit("changed")).otherwise(F.col("text"))
    found = merkle.manifest(docs, COLUMNS, presented=merkle.record_digest([F.col("doc_id"), F.col("lang"), changed])).collect()
    assert [r["doc_id"] for r in found if not r["verified"]] == [7]
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


def test_an_empty_table_has_no_manifest_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, lang string, text string"), COLUMNS).count() == 0
