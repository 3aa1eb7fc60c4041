"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of one group, such as a language, form a binary tree in the
order of their ids, and the groups' roots form another one on top. A node that has no partner
is hashed alone, and hashing ends when one node remains.

Trees are cut into superblocks of a few thousand neighbouring nodes. On the way up, each
superblock is reduced on its own, so a tree of any size takes few rounds. On the way down, nodes
meet the path above their superblock in one cogroup, which finishes their proofs and folds them.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.window import Window

from flatload.llm.common import settle

#: Tree levels that one superblock holds: up to 4,096 nodes.
LEVELS = 12
#: A node's place: its tree, its number there, and how many nodes the tree has on that level.
NODE = "tree string, at long, n long, digest string"
#: What lies above a node: the siblings up to the top, the root of its own tree and of all trees.
OUTER = "tree string, at long, path string, subroot string, root string"


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` plus their number within ``tree`` and the tree's size, however large one tree is.

    Rows are sorted across all tasks; each task's rows then only need the counts of the tasks before.
    """
    by = ["tree", *order]
    row = F.monotonically_increasing_id()  # the task's number above 33 bits for the row
    ordered = settle(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", row), "ordered-nodes")
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    tasks = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    return ordered.join(tasks, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _levels(rows: pd.DataFrame, most: int) -> list[list[str]]:
    """A superblock's nodes level by level, at most ``most`` levels above its own."""
    row, size = rows["digest"].tolist(), int(rows["n"].iloc[0])
    levels = [row]
    while size > 1 and len(levels) <= most:
        row = [_digest("".join(row[i:i + 2])) for i in range(0, len(row), 2)]
        levels.append(row)
        size = -(-size // 2)
    return levels


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of every superblock, as nodes of the next round."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "at": rows["at"].iloc[:1] // 2 ** most,
                             "n": -(-rows["n"].iloc[:1] // 2 ** most), "digest": _levels(rows, most)[-1]})

    return settle(nodes.select("tree", "at", "n", "digest").groupBy("tree", F.shiftright("at", most)).applyInPandas(reduce, NODE), "tree-tops")


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the superblocks' tops above them, until every tree has one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("n")).first()[0] or 0) > 1:
        rounds.append(_tops(rounds[-1], most))
    return rounds


def _siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    """What stands left and right of node ``i`` and of those above it; both are empty for a lone node."""
    found = []
    for row in levels[:-1]:
        found.append((row[i - 1], "") if i % 2 else ("", row[i + 1] if i + 1 < len(row) else ""))
        i //= 2
    return found


def _written(steps: list[tuple[str, str]]) -> str:
    return "".join(f"{left}|{right} " for left, right in steps)


def _read(path: str) -> list[tuple[str, str]]:
    return [tuple(step.split("|")) for step in path.split()]


def fold(digest: str, path: str) -> str:
    """The root that a leaf's digest and its proof lead to."""
    for left, right in _read(path):
        digest = _digest(left + digest + right)
    return digest


def _descend(nodes: DataFrame, outer: DataFrame, most: int) -> DataFrame:
    """The path above each of ``nodes``, given the paths above their superblocks."""

    def extend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        levels = _levels(rows, most)
        paths = [_written(_siblings(levels, i)) + above["path"].iloc[0] for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "path": paths,
                             "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0]})

    return _meeting(nodes.select("tree", "at", "n", "digest"), outer, most).applyInPandas(extend, OUTER)


def _meeting(nodes: DataFrame, outer: DataFrame, most: int) -> PandasCogroupedOps:
    """Every superblock's nodes together with the path above them."""
    blocks = nodes.withColumn("block", F.shiftright("at", most)).groupBy("tree", "block")
    return blocks.cogroup(outer.withColumnRenamed("at", "block").groupBy("tree", "block"))


def manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", tree_col: str = "lang",
             presented: Column | None = None, with_proofs: bool = False, levels: int = LEVELS) -> DataFrame:
    """Rows ``(id_col, leaf, subroot, root, proof_sha256, folded_root, verified[, proof])``, one per row of ``docs``.

    ``leaf`` is the digest of the row's ``columns``. ``presented`` is the digest of the row as somebody
    holds it now, by default the leaf itself; folded with the proof it gives ``folded_root``, and
    ``verified`` tells whether that is the root. ``proof`` lists the siblings from the leaf to the root
    as ``left|right`` steps for :func:`fold`; it grows with the number of levels. Null values have
    digests of their own, null groups and null ids come first, and rows that share an id follow in the
    order of their digests. An empty table gives no rows.
    A superblock holds ``levels`` levels, which changes no result.
    """
    leaf = record_digest([F.col(f"`{c}`") for c in columns])
    # a mark before the name keeps the null group apart, and before all others
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree_col}`").cast("string")), F.lit(""))
    kind = docs.schema[id_col].dataType
    leaves = settle(docs.select(F.col(f"`{id_col}`").alias("id"), tree.alias("tree"), leaf.alias("digest"), (leaf if presented is None else presented).alias("presented")), "leaves")
    own = _climb(settle(_numbered(leaves, ["id", "digest"]), "numbered-leaves"), levels)
    subroots = own[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    shared = _climb(settle(_numbered(subroots, ["name"]), "subroots"), levels)
    outer = shared[-1].select("tree", F.lit(0).cast("long").alias("at"), F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(shared[:-1]):
        outer = _descend(nodes, outer, levels)
    named = shared[0].select("at", "name", F.col("digest").alias("subroot"))
    outer = outer.drop("subroot", "tree").join(named, "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", "subroot", "root")
    for nodes in reversed(own[1:-1]):
        outer = _descend(nodes, outer, levels)

    def prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        nodes = _levels(rows, levels)
        path, root = above["path"].iloc[0], above["root"].iloc[0]
        beyond, roots, proofs, folded = "".join(map("".join, _read(path))), {}, [], []
        hashes = []
        for i, digest in enumerate(rows["presented"]):
            steps = _siblings(nodes, i)
            for left, right in steps:
                digest = _digest(left + digest + right)
            if digest not in roots:  # rows that fold to the same top share the rest of the way
                roots[digest] = fold(digest, path)
            folded.append(roots[digest])
            hashes.append(_digest("".join(map("".join, steps)) + beyond))
            if with_proofs:
                proofs.append(_written(steps) + path)
        out = pd.DataFrame({"id": rows["id"], "leaf": rows["digest"], "subroot": above["subroot"].iloc[0], "root": root,
                            "proof_sha256": hashes, "folded_root": folded, "verified": [f == root for f in folded]})
        return out.assign(proof=proofs) if with_proofs else out

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    leaves = own[0].withColumn("id", F.col("id").cast("string"))
    proven = _meeting(leaves, settle(outer, "outer-nodes"), levels).applyInPandas(prove, schema + ", proof string" * with_proofs)
    return proven.select(F.col("id").cast(kind).alias(id_col), *proven.columns[1:])
