"""Drop lines that many documents share, found through a sharded minimal perfect hash.

1. Every document names the 128-bit digests of its distinct lines; Spark counts documents
   per digest and remembers the largest document id.
2. Digests that reach the limit are dealt to shards of bounded size. Each shard builds a
   minimal perfect hash and, at its slots, compact arrays: fingerprint, document count, keeper.
3. Documents probe the arrays: their digests are dealt to the shards and looked up in
   batches. A shard's probes are split into slices of bounded size, each with a copy of the
   arrays. No line text is joined, only the digests to drop return to a document.

A digest that would crowd one shard is answered before the probes are dealt: at most
``HEAVY`` digests can each have 1/``HEAVY`` of all occurrences, so that table is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from flatload.llm.common import SPACES, free_name, read_table, settle, without

HEAVY = 4096
SHARD_KEYS = 200_000
SLICE_PROBES = 500_000
_SPACES = SPACES.encode()


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's key (spaces stripped, A-Z lower-cased); None when the key is short."""
    key = line.strip(_SPACES).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: one bit table per level.

    A level keeps the keys that fall alone on a bit; the others go to the next level.
    A key's slot is the number of set bits before its own, over all levels.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.ranks = [np.concatenate([[0], np.cumsum(t)]) for t in tables]
        self.starts = np.concatenate([[0], np.cumsum([r[-1] for r in self.ranks])]).astype(np.int64)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        tables: list[np.ndarray] = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls._place(keys, len(tables), size)
            alone = np.bincount(at, minlength=size) == 1
            tables.append(alone)
            keys = keys[~alone[at]]
        return cls(tables)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key; an unknown key gets any slot, or -1."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, table in enumerate(self.tables):
            at = self._place(keys[open_], level, len(table))
            hit = table[at]
            out[open_[hit]] = self.starts[level] + self.ranks[level][at[hit]]
            open_ = open_[~hit]
        return out

    def dump(self) -> bytes:
        sizes = np.array([len(self.tables), *map(len, self.tables)], np.int64)
        return sizes.tobytes() + b"".join(np.packbits(t).tobytes() for t in self.tables)

    @classmethod
    def load(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, np.int64, 1)[0])
        sizes = np.frombuffer(data, np.int64, count, 8)
        at, tables = 8 * (count + 1), []
        for size in sizes:
            width = (int(size) + 7) // 8
            tables.append(np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=int(size)).astype(bool))
            at += width
        return cls(tables)


def _digests(min_chars: int, skip: frozenset[bytes] = frozenset()):
    """Per document, the distinct digests of its long lines, less those in ``skip``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for text in batch.column(1).to_pylist():
                own = {line_digest(line, min_chars) for line in (text or b"").split(b"\n")} - skip
                own.discard(None)
                found.extend(own)
                counts.append(len(own))
            pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc", "hi", "lo"])

    return run


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    """One shard's perfect hash and the arrays at its slots."""
    hi = rows["hi"].to_numpy().view(np.uint64)
    lo = rows["lo"].to_numpy()
    # keys that agree in the hashed half would never separate: mix in the other half
    index = PerfectHash.build(hi ^ (lo.view(np.uint64) >> np.uint64(1)))
    slots = index.slots(hi ^ (lo.view(np.uint64) >> np.uint64(1)))
    arrays = np.empty((4, len(hi)), np.int64)
    for row, values in enumerate((hi.view(np.int64), lo, rows["docs"].to_numpy(), rows["keeper"].to_numpy())):
        arrays[row, slots] = values
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "index": pa.array([index.dump()], pa.binary()),
                     "arrays": pa.array([arrays.tobytes()], pa.binary())})


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by shard, a shard's arrays before its probes: yield (doc, digest) to drop."""
    shard, index, arrays = None, None, None
    for batch in batches:
        shards = batch.column(0).to_numpy()
        doc, hi, lo = (batch.column(i).to_numpy() for i in (1, 2, 3))
        cuts = np.flatnonzero(np.concatenate([[True], (shards[1:] != shards[:-1])])) if len(shards) else []
        for start, end in zip(cuts, [*cuts[1:], len(shards)], strict=True):
            first = batch.column(4)[int(start)].as_py()
            if first is not None:
                shard, index = shards[start], PerfectHash.load(first)
                arrays = np.frombuffer(batch.column(5)[int(start)].as_py(), np.int64).reshape(4, -1)
                start += 1
            if start == end or shards[start] != shard:
                continue  # a shard without any repeated line
            h, l = hi[start:end], lo[start:end]
            slot = index.slots(h.view(np.uint64) ^ (l.view(np.uint64) >> np.uint64(1)))
            known = np.flatnonzero(slot >= 0)
            at = slot[known]
            mine = doc[start:end][known]
            drop = (arrays[0, at] == h[known]) & (arrays[1, at] == l[known]) & (arrays[3, at] != mine)
            known, mine = known[drop], mine[drop]
            pairs = np.stack([h[known], l[known]], 1).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(mine), pa.array([pairs[i:i + 16] for i in range(0, len(pairs), 16)], pa.binary())], ["doc", "digest"])


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3,
                slice_probes: int = SLICE_PROBES) -> DataFrame:
    """``docs`` with repeated lines removed from ``text_col``, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and occurs in at least ``min_docs``
    documents stays only in the largest id that holds it, there in every place. Ids are integers.
    Null or empty text counts as one empty line and comes back empty; rows without an id are
    neither counted nor changed; rows sharing an id count as one document. Columns already
    named ``n_lines`` or ``n_dropped`` are replaced; all others pass through.
    """
    docs = without(docs, ["n_lines", "n_dropped"])
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    found = texts.mapInArrow(_digests(min_chars), "doc long, hi long, lo long")
    # documents decide whether a line goes, rows how many probes its digest causes
    repeated = settle(found.groupBy("hi", "lo", "doc").agg(F.count("*").alias("rows"))
                      .groupBy("hi", "lo").agg(F.count("*").alias("docs"), F.sum("rows").alias("rows"), F.max("doc").alias("keeper"))
                      .where(F.col("docs") >= min_docs), "repeated-lines")
    keys, total = repeated.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    heavy = {np.array([r["hi"], r["lo"]], np.int64).tobytes(): r["keeper"]
             for r in repeated.where(F.col("rows") > total / HEAVY).collect()}

    shards = max(1, -(-keys // SHARD_KEYS))
    text = F.col(text_col).cast("string")
    lines = docs.agg(F.sum(1 + F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))))).first()[0] or 0
    slices = 1 + lines // (shards * slice_probes)
    index = repeated.where(F.col("rows") <= total / HEAVY).select(F.expr(f"pmod(hi, {shards})").alias("shard"), "hi", "lo", "docs", "keeper").groupBy("shard").applyInArrow(
        _build_shard, "shard long, index binary, arrays binary").withColumn("shard", F.explode(F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda i: F.col("shard") * slices + i)))
    shard = F.expr(f"pmod(hi, {shards}) * {slices} + pmod(xxhash64(doc), {slices})").alias("shard")
    probes = texts.mapInArrow(_digests(min_chars, frozenset(heavy)), "doc long, hi long, lo long").select(
        shard, "doc", "hi", "lo", F.lit(None).cast("binary").alias("index"), F.lit(None).cast("binary").alias("arrays"))
    none = F.lit(0).cast("long")  # not null: the columns stay integers in Python
    dealt = index.select("shard", none.alias("doc"), none.alias("hi"), none.alias("lo"), "index", "arrays").unionAll(probes)
    drops = (dealt.repartition("shard").sortWithinPartitions("shard", F.col("index").isNull())
             .mapInArrow(_probe, "doc long, digest binary").groupBy("doc").agg(F.collect_set("digest").alias("digests")))

    doc, digests = free_name(docs, "doc_of_drops"), free_name(docs, "digests_to_drop")
    joined = docs.join(drops.select(F.col("doc").alias(doc), F.col("digests").alias(digests)), F.col(id_col).cast("long") == F.col(doc), "left").drop(doc)
    fields = [StructField(f.name, StringType() if f.name == text_col else f.dataType) for f in docs.schema]
    schema = StructType([*fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for own, text, gone in zip(batch.column(id_at).to_pylist(), batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                rows = (text or b"").split(b"\n")
                gone = set(gone or ())
                if own is None or not (gone or heavy):
                    kept = rows
                else:
                    kept = [r for r in rows if (d := line_digest(r, min_chars)) is None or not (d in gone or heavy.get(d, own) != own)]
                texts.append(b"\n".join(kept))
                lines.append(len(rows))
                dropped.append(len(rows) - len(kept))
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], schema.names)

    binary = joined.withColumn(text_col, F.col(text_col).cast(BinaryType()))
    return binary.mapInArrow(rewrite, schema)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of every document once shared lines are dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
