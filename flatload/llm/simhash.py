"""Near-duplicate documents by SimHash, joined with themselves over a binary trie.

A fingerprint is cut into one block more than ``max_bits``. If two fingerprints differ in at most
``max_bits`` bits, there is a block from which, going round, they never differ in more bits than
blocks have been completed: in none within the first block, one within the second, and so on. So
the trie is walked once from every block, and this allowance prunes it.

Spark deals the upper levels: every fingerprint goes, once for each starting block, to the node of
its first bits. Inside a task, pairs of nodes are walked together level by level, differing bits
add up, and a pair of nodes is dropped as soon as it exceeds its allowance. What is left is
compared in full. A node with very many fingerprints is split into parts that meet in pairs.
Equal fingerprints are one leaf, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import components, free_name, local_forest, map_arrow, read_table, settle

#: Levels are dealt until nodes hold about this many fingerprints, or the first block ends.
NODE_FINGERPRINTS = 16_384
#: A node with more fingerprints than this is split into parts.
PART_FINGERPRINTS = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: the majority of each bit over its word shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    reach = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[:reach].tolist(), ends[-reach:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in pairs), np.uint64, reach)
    bits = np.zeros(64, np.int64)
    for at in range(0, reach, 4096):
        part = hashes[at:at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > reach).tobytes(), "big")


def block_starts(max_bits: int) -> list[int]:
    """First bits of the blocks from which the trie is walked."""
    return [block * 64 // (max_bits + 1) for block in range(max_bits + 1)]


def _walk(a: np.ndarray, b: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted fingerprints within ``max_bits`` that keep to the allowance of every block."""
    shortest = 64 // (max_bits + 1)
    # a frontier of node pairs: ranges in a and in b, the level reached and the bits that differ so far
    first = np.array([[0, len(a), 0, len(b)]], np.int64)
    todo = [(0, first, np.zeros(1, np.int8))]
    while todo:
        level, nodes, spent = todo.pop()
        if len(nodes) > 1 << 16:
            half = len(nodes) // 2
            todo += [(level, nodes[:half], spent[:half]), (level, nodes[half:], spent[half:])]
            continue
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= 16 if level < 64 else np.ones(len(nodes), bool)
        for part in np.array_split(nodes[small], max(1, int(small.sum()) >> 14)):
            if len(part):
                yield _compare(a, b, part, max_bits)
        nodes, spent = nodes[~small], spent[~small]
        if not len(nodes):
            continue
        bit = np.uint64(1 << (63 - level))
        above = np.uint64((0xFFFFFFFFFFFFFFFF << (64 - level)) & 0xFFFFFFFFFFFFFFFF)
        cut_a = np.searchsorted(a, (a[nodes[:, 0]] & above) | bit)
        cut_b = np.searchsorted(b, (b[nodes[:, 2]] & above) | bit)
        zero_a, one_a = (nodes[:, 0], cut_a), (cut_a, nodes[:, 1])
        zero_b, one_b = (nodes[:, 2], cut_b), (cut_b, nodes[:, 3])
        ways = [(zero_a, zero_b, 0), (one_a, one_b, 0), (zero_a, one_b, 1), (one_a, zero_b, 1)]
        after = np.concatenate([np.stack([*x, *y], 1) for x, y, _ in ways])
        bits = np.concatenate([spent + more for _, _, more in ways]).astype(np.int8)
        alive = (after[:, 0] < after[:, 1]) & (after[:, 2] < after[:, 3]) & (bits <= min(max_bits, level // shortest))
        todo.append((level + 1, after[alive], bits[alive]))


def _compare(a: np.ndarray, b: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of small (or wholly equal) node pairs, checked on their full fingerprints."""
    wide = nodes[:, 3] - nodes[:, 2]
    count = (nodes[:, 1] - nodes[:, 0]) * wide
    of = np.repeat(np.arange(len(nodes)), count)
    at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    i, j = nodes[of, 0] + at // wide[of], nodes[of, 2] + at % wide[of]
    near = np.bitwise_count(a[i] ^ b[j]) <= max_bits
    return i[near], j[near]


def _join_parts(max_bits: int):
    """Two parts of a trie node, or one with itself: a spanning forest of the links between them."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        turned, node, part = rows["turned"].to_numpy().view(np.uint64), rows["node"].to_numpy(), rows["part"].to_numpy()
        order = np.argsort(turned, kind="stable")
        turned, node, part = turned[order], node[order], part[order]
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        label = np.arange(len(turned))
        if len(left) and len(right):
            for i, j in _walk(turned[left], turned[right], max_bits):
                i, j = left[i], right[j]
                open_ = label[i] != label[j]
                if open_.any():
                    label = local_forest(len(label), np.concatenate([i[open_], np.arange(len(label))]), np.concatenate([j[open_], label]))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": node[linked], "b": node[label[linked]]})

    return run


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Rows ``(fingerprint, component)`` for rows ``(id, fingerprint)``: the smallest id reachable."""
    leaves = settle(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprints")
    levels = min(64 // (max_bits + 1), max(0, -(-leaves.count() // NODE_FINGERPRINTS) - 1).bit_length())
    turns = [F.struct(F.lit(start).alias("start"), F.expr(f"shiftleft(fingerprint, {start}) | shiftrightunsigned(fingerprint, {64 - start})" if start else "fingerprint").alias("turned"))
             for start in block_starts(max_bits)]
    turned = leaves.select("node", F.explode(F.array(*turns)).alias("x")).select("node", "x.*")
    turned = turned.withColumn("prefix", F.shiftrightunsigned("turned", 64 - levels) if levels else F.lit(0).cast("long"))
    # one row for each node of the dealt level: a few thousand for every block, however many documents
    parts = turned.groupBy("start", "prefix").agg(F.ceil(F.count("*") / PART_FINGERPRINTS).cast("int").alias("parts"))
    dealt = (turned.join(F.broadcast(parts), ["start", "prefix"]).withColumn("part", F.expr("CAST(pmod(xxhash64(node), parts) AS INT)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .selectExpr("start", "prefix", "least(part, other) AS low", "greatest(part, other) AS high", "part", "turned", "node"))
    links = dealt.groupBy("start", "prefix", "low", "high").applyInArrow(_join_parts(max_bits), "a long, b long")
    roots = components(links)
    return leaves.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component"))


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Rows ``(id_col, fingerprint, component_id)``, one per row of ``docs``.

    ``fingerprint`` is a signed 64-bit integer. Documents link when their fingerprints differ in
    at most ``max_bits`` bits; ``component_id`` is the smallest id reachable through links. Texts
    without a word (null and empty ones too) have fingerprint zero and link like any other; a text
    shorter than a shingle is one shingle. Ids are integers; a null id takes part in no component
    of its own but gets the component of its fingerprint, null if no other row shares it.
    """

    def prints(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary"))
    found = settle(map_arrow(texts, prints, "id long, fingerprint long"), "document-fingerprints")
    groups = _groups(found.where("id IS NOT NULL"), max_bits)
    return found.join(groups, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", F.col("component").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document, the smallest id, of every group of near copies.

    Rows without an id stay; repeated rows of a kept id all stay.
    """
    own = free_name(docs, "near_copy_id")
    linked = link_near_copies(docs, id_col, text_col, shingle_words, max_bits)
    copies = linked.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(own)).distinct()
    return docs.join(copies, F.col(id_col).cast("long") == F.col(own), "left_anti")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    linked = link_near_copies(read_table(spark, folder, "documents"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
