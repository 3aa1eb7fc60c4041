"""The trie of conversation prefixes: what logged conversations share from their start.

Conversations that begin alike share work: a model can keep its state for the common turns. Each
node of the trie is a distinct sequence of first turns, named by two running hashes.

Most prefixes belong to one conversation only. A count-min sketch over all prefix hashes finds
them: an estimate of one is a proof, as estimates are never too low. What follows such a prefix
is emitted where it lies; only prefixes that may be shared are shuffled and grouped exactly. The
sketch has a fixed greatest size. When it fills up, more rows are shuffled, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatload.llm.common import map_arrow, settle

#: The sketch has two rows of up to 2 ** MOST_BITS counters; one bit of each, 4 MB, reaches every task.
MOST_BITS = 24
#: Counters that travel together when the tasks' sketches are added up.
SLICE = 1 << 16
#: A prefix is very common if it has more than one in so many of the rows.
COMMON = 1_000
NOTHING = sha256(b"").hexdigest()


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one too: its hashes ``p1, p2`` and its parent's ``q1, q2``.

    A turn's hash also covers its place, so the exclusive or of the hashes so far names the sequence.
    """
    root = ids.select("conv", F.lit(False).alias("said"), *(F.lit(None).cast(t).alias(c) for c, t in turns.dtypes if c in ("turn", "role", "text")))
    rows = turns.select("conv", F.lit(True).alias("said"), "turn", "role", "text").unionByName(root)
    hashed = rows.select("conv", "said", "turn", F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(7), "text", "role").alias("h2"),
                         F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("words"))
    in_order = Window.partitionBy("conv").orderBy("said", "turn", "h1", "h2")
    placed = hashed.withColumns({"depth": (F.row_number().over(in_order) - 1).cast("long"), "last": F.lead("said").over(in_order).isNull()})

    def running(seed: int, end: int) -> Column:
        own = F.when(F.col("said"), F.xxhash64(F.lit(seed), "depth", "h1", "h2")).otherwise(0)
        return F.coalesce(F.bit_xor(own).over(in_order.rowsBetween(Window.unboundedPreceding, end)), F.lit(0))

    return placed.select("conv", "depth", "last", "words", running(1, 0).alias("p1"), running(2, 0).alias("p2"), running(1, -1).alias("q1"), running(2, -1).alias("q2"))


def _cells(one: pa.Array, two: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The counters of prefixes in the sketch's two rows."""
    mask = (1 << bits) - 1
    return one.to_numpy() & mask, (two.to_numpy() & mask) + (1 << bits)


def _added(counts: np.ndarray, cells: np.ndarray) -> None:
    found, times = np.unique(cells, return_counts=True)
    counts[found] = np.minimum(counts[found] + times, 2)


def _sketch(prefixes: DataFrame, bits: int) -> np.ndarray:
    """Per counter of the count-min sketch, whether it is above one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << bits, np.uint8)
        for batch in batches:
            for cells in _cells(batch.column(0), batch.column(1), bits):
                _added(counts, cells)
        yield from _slices(dict(enumerate(counts.reshape(-1, min(SLICE, 2 << bits)))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, once, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.unpackbits(np.frombuffer(once, np.uint8)) + np.unpackbits(np.frombuffer(more, np.uint8))
                sums[at] = np.minimum(sums[at] + counts, 2) if at in sums else counts
        yield from _slices(sums)

    schema = "slice long, once binary, more binary"
    rows = prefixes.select("p1", "p2").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).select("slice", "more").collect()
    shared = np.zeros((-(-(2 << bits) // SLICE), min(SLICE, 2 << bits)), bool)
    for row in rows:
        shared[row["slice"]] = np.unpackbits(np.frombuffer(row["more"], np.uint8))
    return shared.reshape(-1)


def _slices(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at, own in counts.items():
        if own.any():
            yield pa.RecordBatch.from_pydict({"slice": [at], "once": [np.packbits(own > 0).tobytes()], "more": [np.packbits(own > 1).tobytes()]})


def _screened(prefixes: DataFrame, most_bits: int) -> DataFrame:
    """``prefixes`` plus ``open``: whether the prefix before each may belong to several conversations."""
    bits = min(most_bits, max(10, (8 * prefixes.count()).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(np.packbits(_sketch(prefixes, bits)))

    def screen(rows: pa.RecordBatch) -> pa.RecordBatch:
        estimates = [sketch.value[cells >> 3] >> (7 - (cells & 7)) & 1 for cells in _cells(rows["q1"], rows["q2"], bits)]
        may = (estimates[0] & estimates[1]).astype(bool) | (rows["depth"].to_numpy() == 0)
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(may)], [*rows.schema.names, "open"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return settle(map_arrow(prefixes, screen, f"{kinds}, open boolean"), "screened-prefixes")


def _ends(rows: DataFrame) -> DataFrame:
    """Per prefix: the digest of the ids of the conversations that end there, ascending and joined by commas.

    Thousands of ids become one text before they meet, so that many equal conversations don't
    burden a task; the texts then pass through the digest one by one.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            p1, p2, conv = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (p1[1:] != p1[:-1]) | (p2[1:] != p2[:-1])])
            texts = [",".join(map(str, own.tolist())) for own in np.split(conv, starts[1:])]
            yield pa.RecordBatch.from_pydict({"p1": p1[starts], "p2": p2[starts], "first": conv[starts], "ids": texts})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for p1, p2, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (p1, p2) == key:
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (p1, p2), sha256()
                state.update(ids.encode())
            yield _digests(done)
        if key:
            yield _digests([(*key, state.hexdigest())])

    kind = rows.schema["conv"].dataType.simpleString()
    by = ["p1", "p2", "conv"]
    texts = rows.select(*by).repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(join, f"p1 long, p2 long, first {kind}, ids string")
    return (texts.repartition("p1", "p2").sortWithinPartitions("p1", "p2", "first").select("p1", "p2", "ids")
            .mapInArrow(digest, "p1 long, p2 long, ends_sha256 string"))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["p1", "p2", "ends_sha256"])


def _joined(rows: DataFrame, nodes: DataFrame, name: list[str]) -> DataFrame:
    """``rows`` with their node. Those of very common prefixes, such as the empty one, aren't shuffled.

    No more than ``COMMON`` nodes can each hold that part of all rows, so these can go to every task.
    """
    common = F.broadcast(nodes.where(F.col("n") * COMMON >= rows.count()))
    return rows.join(common, name).unionByName(rows.join(common, name, "left_anti").join(nodes, name))


def _grouped(rows: DataFrame) -> DataFrame:
    """The nodes of prefixes that may be shared.

    A node belongs to its smallest conversation. Each conversation adds up what its own nodes are
    worth from each of its prefixes on; the sum over a node's members then covers its whole subtree,
    however deep, without a round per level. Where a row is missing, the conversation is alone.
    """
    name = ["p1", "p2"]
    nodes = rows.groupBy(*name).agg(F.min("conv").alias("first"), F.count("*").alias("n"), F.bool_and("last").alias("childless"))
    rows = _joined(rows, settle(nodes, "shared-nodes"), name).withColumn("own", F.col("first") == F.col("conv"))
    path = Window.partitionBy("conv").orderBy("depth")
    rows = rows.withColumns({"before": F.lag(F.struct("depth", "first")).over(path), "after": F.lead(F.struct("depth", "own")).over(path)})
    parent = F.when(F.col("before.depth") == F.col("depth") - 1, F.col("before.first")).when(F.col("depth") > 0, F.col("conv"))
    child = F.when(F.col("last"), False).when(F.col("after.depth") == F.col("depth") + 1, F.col("after.own")).otherwise(True)
    leaf = F.when(F.col("after").isNotNull(), False).when(F.col("last"), F.col("own") & F.col("childless")).otherwise(True)
    saved = F.when(F.col("own"), (F.col("n") - 1) * F.col("words")).otherwise(0)
    rows = rows.select(*name, "conv", "depth", "n", F.when(F.col("own"), parent).alias("parent"), child.cast("long").alias("child"), leaf.cast("long").alias("leaf"), saved.alias("saved"))

    def from_here(column: str) -> Column:
        so_far = F.sum(column).over(path.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return F.sum(column).over(path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - so_far + F.col(column)

    return rows.withColumns({"leaf": from_here("leaf"), "saved": from_here("saved")}).groupBy(*name).agg(
        F.min("conv").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent_conv_id"), F.max("n").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text", most_bits: int = MOST_BITS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one too.

    ``conv_id`` (the smallest conversation that starts so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below, or the node itself), ``saved_tokens`` (words that
    need no second reading, below and in the node) and ``ends_sha256`` (digest of the ids that end here).

    Turns follow by number, null first, and by content where numbers repeat. A null role or text is
    empty. ``ids`` names conversations that may have no turns, under ``id_col``. Rows without an id
    are left out; ids must be integers. An empty table has no nodes.
    """
    turns = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
                                                          *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    ids = turns.select("conv") if ids is None else ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv")).union(turns.select("conv"))
    rows = _screened(settle(_prefixes(turns, ids.distinct()), "prefixes"), most_bits)
    shared, alone = rows.where("open"), rows.where("NOT open")
    nodes = _grouped(shared).join(_ends(shared.where("last")), ["p1", "p2"], "left").drop("p1", "p2")
    nodes = nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
    one = F.lit(1).cast("long")
    tails = alone.select(F.col("conv").alias("conv_id"), "depth", F.col("conv").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
                         one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(F.lit(NOTHING)).alias("ends_sha256"))
    return nodes.unionByName(tails)
