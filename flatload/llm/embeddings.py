"""Near-duplicate vectors through a pivot-permutation index.

A bounded sample of vectors serves as reference points, or pivots. They keep a distance from
each other: else a large group of near copies would hold many of them, and its members would
have different nearest pivots and never meet. Every vector is described by its nearest pivots; near neighbours have most of them in common. Inverted lists name the vectors
of every pivot. Two vectors that share at least ``SHARED`` of their ``near`` pivots also share
one among the first ``near - SHARED + 1`` in a fixed order, so only those lists are filled: a
pair with the wanted shared-pivot count meets in them without counting pairs. Every pair that
meets is verified by cosine in double precision, once, in the list of its first common pivot.

Equal vectors are one entry with a weight. Lists longer than a block are compared block by
block, each pair of blocks a task's group; what leaves a group is one row per vector, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import components, local_forest, read_table, settle

#: Pivots: this many times the root of the number of vectors, so ten billion have 150,000.
PIVOTS_PER_ROOT, MIN_PIVOTS = 1.5, 16
#: Nearest pivots that describe a vector.
NEAR = 12
#: Pivots lie further apart than this many times the angle of a link.
APART = 1.5
SHARED = 3
BLOCK = 2048
#: Cosines between vectors and pivots that a task holds at once.
CELLS = 1 << 22


def _unit(values: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision, padded with zeros to ``width``."""
    lengths = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def spread_out(unit: np.ndarray, min_cosine: float) -> np.ndarray:
    """The rows of ``unit``, less those that lie too close to a row kept before them."""
    limit = np.cos(min(APART * np.arccos(np.clip(min_cosine, -1, 1)), np.pi))
    kept = unit[:0]
    for at in range(0, len(unit), 256):
        part = unit[at:at + 256]
        part = part[(part @ kept.T < limit).all(1)]
        close, own = part @ part.T >= limit, []
        for i in range(len(part)):
            if not close[i, own].any():
                own.append(i)
        kept = np.concatenate([kept, part[own]])
    return kept


def _links(width: int, min_cosine: float):
    """Links within one block of a pivot's list, or between two blocks."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        pivot, low, high = (k.as_py() for k in key[:3])
        rows = rows.combine_chunks()
        unit = _unit(rows["vector"].chunk(0) if rows["vector"].num_chunks else pa.array([], rows["vector"].type), width)
        node, weight, block, size = (rows[c].to_numpy() for c in ("node", "weight", "block", "size"))
        cells = np.stack(rows["cells"].to_numpy(), 0)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked, label = np.zeros(len(node), np.int64), np.arange(len(node))
        for at in range(0, len(left), 256):
            part = left[at:at + 256]
            i, j = np.nonzero(unit[part] @ unit[right].T >= min_cosine)
            i, j = part[i], right[j]
            keep = (size[i] == size[j]) & ((i < j) if low == high else True)
            i, j = i[keep], j[keep]
            if not len(i):
                continue
            # cells are sorted: the first common one is the list in which this pair counts
            common = (cells[i][:, :, None] == cells[j][:, None, :]).any(2)
            mine = cells[i, common.argmax(1)] == pivot
            i, j = i[mine], j[mine]
            np.add.at(linked, i, weight[j])
            np.add.at(linked, j, weight[i])
            label = local_forest(len(node), np.concatenate([i, np.arange(len(node))]), np.concatenate([j, label]))
        found = np.flatnonzero(linked)
        return pa.table({"node": node[found], "links": linked[found], "root": node[label[found]]})

    return run


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9) -> DataFrame:
    """Rows ``(id_col, n_links, component_id, kept)``, one per row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``;
    ``component_id`` is the smallest id reachable through links, itself included. Vectors that
    are null, empty or zero, or hold a null or non-finite number, link with nothing, nor do
    vectors of different lengths. Ids are integers; rows without an id link with nothing and
    are not kept. The index finds pairs at the limit with a recall of 0.94 and more, closer
    ones nearly always; every link it reports is exact.
    """
    vector = F.col(vector_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf"))
    usable = (F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    every = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable & F.col(id_col).isNotNull(), vector).alias("vector"))
    entries = settle(every.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("weight")), "vectors")
    count, width = entries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return _result(every, id_col, None, None)
    wanted = int(max(PIVOTS_PER_ROOT * count ** 0.5, MIN_PIVOTS))
    sample = entries.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").toArrow()["vector"].combine_chunks()
    pivots = spread_out(_unit(sample, width), min_cosine)
    near = min(len(pivots), NEAR)
    lists = max(1, near - SHARED + 1)
    rows = max(1, CELLS // len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                close = _unit(part.column(0), width) @ pivots.T
                cells = np.sort(np.argpartition(-close, near - 1, axis=1)[:, :near], axis=1)[:, :lists].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells), pa.list_(pa.int32()))], ["vector", "node", "weight", "cells"])

    kind = entries.schema["vector"].dataType.simpleString()
    described = settle(entries.mapInArrow(describe, f"vector {kind}, node long, weight long, cells array<int>"), "pivot-lists")
    posted = described.withColumn("pivot", F.explode("cells"))
    # one row per pivot: how many blocks its list fills
    blocks = posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = (posted.join(F.broadcast(blocks), "pivot").withColumn("block", F.expr("CAST(pmod(xxhash64(node), blocks) AS INT)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .selectExpr("pivot", "least(block, other) AS low", "greatest(block, other) AS high", "block", "vector", "node", "weight", "cells", "size(vector) AS size"))
    found = settle(dealt.groupBy("pivot", "low", "high").applyInArrow(_links(width, min_cosine), "node long, links long, root long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.selectExpr("node AS a", "root AS b"))
    grouped = entries.join(links, "node", "left").join(roots, "node", "left").selectExpr(
        "vector", "weight - 1 + coalesce(links, 0) AS links", "coalesce(root, node) AS root")
    return _result(every, id_col, grouped, "vector")


def _result(every: DataFrame, id_col: str, grouped: DataFrame | None, on: str | None) -> DataFrame:
    joined = every.join(grouped, on, "left") if grouped is not None else every.withColumns({"links": F.lit(None).cast("long"), "root": F.lit(None).cast("long")})
    root = F.coalesce("root", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         root.alias("component_id"), F.coalesce(root == F.col("id"), F.lit(False)).alias("kept"))


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
