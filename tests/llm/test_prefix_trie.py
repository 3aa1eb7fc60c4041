"""The trie of conversation prefixes against a plain dictionary of prefixes."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flatload.llm.prefix_trie import prefix_trie


def by_hand(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in own if len(convs[c]) == len(node))
        out.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def convs() -> dict[int, list[tuple[str, str]]]:
    # made-up chat turns: few different ones, so that prefixes often repeat
    pick = random.Random(5)
    made = {c: [(pick.choice(["user", ""]), pick.choice(["hi", "a  b\tc", ""])) for _ in range(pick.randrange(6))] for c in range(100)}
    made |= {c: [("user", "hi"), ("assistant", "same words")] for c in range(200, 260)}
    made[300] = [("user", f"turn {i}") for i in range(400)]
    return made


@pytest.mark.parametrize("most_bits", [4, 24])  # a sketch that is full, and one that is nearly empty
def test_every_node_equals_the_plain_trie(spark, convs, most_bits):
    rows = [(c, t, r or None, x or None) for c, own in convs.items() for t, (r, x) in enumerate(own)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id")], "conv_id long, turn long, role string, text string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefix_trie(turns.withColumn("P1", F.lit(0)), ids, most_bits=most_bits).collect()
    assert sorted((tuple(r) for r in found), key=str) == by_hand(convs)


def test_null_and_repeated_turn_numbers(spark):
    rows = [(1, None, "user", "a"), (1, 3, "user", "c"), (1, 3, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "c"), (2, 1, "user", "b")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r["depth"], r["n_convs"]) for r in found.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
