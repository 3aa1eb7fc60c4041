"""Remove long passages that occur more than once, through a logarithmic family of suffix arrays.

A string of ``length`` bytes that repeats need not be looked for at every byte. In each such
window one suffix is sampled: the one whose first bytes hash lowest among the window's first
``REACH`` starts. Equal windows sample equal suffixes at equal places, so only sampled suffixes
are indexed, about one in sixty. An index level is a table of them, sorted by the digest of the
bytes that all their windows share (``common``) and of the whole stretch these windows cover
(``stretch``), with their counts.

The corpus is indexed in batches. A new batch is scanned together with all existing levels, in
which its long matches lie, and becomes a level itself; where a level of the same size exists, both
are merged and carried on, as in binary addition, so there are never more than logarithmically
many. Every batch of a corpus is as large as all before it. So their number follows the logarithm
of the corpus, and scans and merges together handle each suffix about twice. A scan finds:

* a stretch that occurs twice: all its windows repeat;
* a ``common`` part that occurs in different stretches: only some of their windows repeat, and
  these few stretches are compared window by window;
* everything else is unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import read_table, settle

REACH = 128
#: Window starts that are handled at once; a longer text is read in overlapping sections.
SECTION = 1 << 19
#: Documents in the first batch; the second has as many, and each later one twice as many as the one before.
FIRST_BATCH = 1 << 15
_LOW = (1 << 20) - 1


def sample(data: bytes, length: int, reach: int = REACH) -> Iterator[tuple[int, int, int]]:
    """For runs of window starts with the same sampled suffix: first start, last start, suffix."""
    for at in range(0, len(data) - length + 1, SECTION):
        part = data[at:at + SECTION + length - 1]
        windows = len(part) - length + 1
        raw = np.frombuffer(part, np.uint8).astype(np.uint64)
        starts = windows + reach - 1
        order = np.zeros(starts, np.uint64)
        for k in range(8):
            order = (order << np.uint64(8)) | raw[k:k + starts]
        order *= np.uint64(0x9E3779B97F4A7C15)
        order ^= order >> np.uint64(29)
        order *= np.uint64(0xBF58476D1CE4E5B9)
        # the low bits hold the place: of equal hashes the leftmost is sampled
        order = (order & np.uint64(~_LOW & 0xFFFFFFFFFFFFFFFF)) | np.arange(starts, dtype=np.uint64)
        wide = 1
        while 2 * wide <= reach:
            order = np.minimum(order[:-wide], order[wide:])
            wide *= 2
        if wide < reach:
            order = np.minimum(order[:windows], order[reach - wide:reach - wide + windows])
        suffix = (order[:windows] & np.uint64(_LOW)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(suffix)) + 1
        first = np.concatenate([[0], cuts])
        last = np.concatenate([cuts, [windows]]) - 1
        yield from zip((at + first).tolist(), (at + last).tolist(), (at + suffix[first]).tolist(), strict=True)



def _suffixes(length: int):
    """Sampled suffixes of every text: ``(doc, version, batch, first, last, common, stretch)``."""
    shared = length - REACH + 1
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, hashes = [], [], []
            for text in batch.column(0).to_pylist():
                before = len(hashes)
                for first, last, suffix in sample(text, length):
                    places.append((first, last))
                    hashes.append((digest(text[suffix:suffix + shared]), digest(text[first:last + length])))
                counts.append(len(hashes) - before)
            place = np.array(places, np.int64).reshape(-1, 2)
            value = np.array(hashes, np.uint64).reshape(-1, 2).view(np.int64)
            of = np.repeat(np.arange(batch.num_rows), counts)
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(of)) for c in batch.columns[1:]), *(pa.array(np.ascontiguousarray(c)) for c in (*place.T, *value.T))],
                                             ["doc", "version", "batch", "first", "last", "common", "stretch"])

    return run


SUFFIXES = "doc long, version long, batch int, first long, last long, common long, stretch long"


class SuffixFamily:
    """Index levels of sampled suffixes; level k holds 2**k times the smallest batch, or nothing."""

    def __init__(self) -> None:
        self.levels: list[DataFrame | None] = []

    @staticmethod
    def _merged(levels: list[DataFrame]) -> DataFrame:
        """One level from several: equal stretches meet and add up."""
        return reduce(DataFrame.unionAll, levels).groupBy("common", "stretch").agg(F.sum("n").alias("n"), F.sum("added").alias("added"))

    def add(self, suffixes: DataFrame, size: int = 0) -> DataFrame:
        """Index a batch of 2**size times the smallest one; return the long matches it takes part in.

        Rows ``(common, stretch, n, kinds)``: ``n`` is how often the stretch occurs so far, in this
        batch and all earlier ones, ``kinds`` how many stretches share its common part.
        """
        # "added" counts the copies that the newest batch brought
        carried, at = [suffixes.select("common", "stretch", F.lit(1).cast("long").alias("n"), F.lit(1).cast("long").alias("added"))], size
        self.levels += [None] * (size + 1 - len(self.levels))
        while at < len(self.levels) and self.levels[at] is not None:
            carried.append(self.levels[at])
            self.levels[at] = None
            at += 1
        others = [level for level in self.levels if level is not None]
        newest = settle(self._merged(carried).sortWithinPartitions("common", "stretch"), f"suffix-level-{at}")
        self.levels += [None] * (at + 1 - len(self.levels))
        self.levels[at] = newest.withColumn("added", F.lit(0).cast("long"))
        rows = self._merged([newest, *others]) if others else newest
        kinds = rows.groupBy("common").agg(F.count("*").alias("kinds"), F.max("n").alias("most"), F.sum("added").alias("new"))
        return rows.drop("added").join(kinds.where("new > 0 AND (kinds > 1 OR most > 1)").select("common", "kinds"), "common")


def _windows(length: int):
    """Digests of all windows of some stretches: ``(stretch, place, window)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = [(w["stretch"], at - w["first"], digest(text[at:at + length], w["common"] & 0xFFFFFFFFFFFFFFFF)) for w in wanted for at in range(w["first"], w["last"] + 1)]
                stretch, place, window = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(stretch, pa.int64()), pa.array(place, pa.int16()), pa.array(np.array(window, np.uint64).view(np.int64))], ["stretch", "place", "window"])

    return run


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the spans."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    at = np.flatnonzero(new)
    return list(zip(starts[at].tolist(), reach[np.concatenate([at[1:] - 1, [len(starts) - 1]])].tolist(), strict=True))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    return texts.withColumn("version", F.xxhash64("text"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, first_batch: int = FIRST_BATCH) -> DataFrame:
    """Rows ``(doc, version, first, last)``: window starts of ``length`` bytes that also start elsewhere.

    Texts are UTF-8 bytes; matches never cross documents. Ids are integers; ``version`` is a digest
    of the text and tells rows that share an id apart.
    """
    doublings = max(0, -(-docs.count() // first_batch) - 1).bit_length()
    texts = _texts(docs, id_col, text_col).where((F.length("text") >= length) & F.col("doc").isNotNull())
    place = F.pmod(F.xxhash64("doc"), F.lit(1 << doublings))
    batch = F.when(place == 0, 0).otherwise(F.length(F.bin(place)))
    suffixes = settle(texts.select("text", "doc", "version", batch.alias("batch")).mapInArrow(_suffixes(length), SUFFIXES), "suffixes", "batch")
    family = SuffixFamily()
    found = [settle(family.add(suffixes.where(F.col("batch") == b), max(0, b - 1)), "long-matches") for b in range(doublings + 1)]
    # a match is reported again whenever it grows
    matches = settle(reduce(DataFrame.unionAll, found).groupBy("common", "stretch").agg(F.max("n").alias("n"), F.max("kinds").alias("kinds")), "all-matches")

    found = suffixes.join(matches, ["common", "stretch"])
    whole = settle(found.where("n > 1").select("doc", "version", "first", "last"), "whole-stretches")
    # of a stretch that occurs once, the windows it shares with other stretches of its group
    places = suffixes.groupBy("common", "stretch").agg(F.min(F.struct("doc", "version", "first", "last")).alias("at"))
    unlike = places.join(matches.where("kinds > 1"), ["common", "stretch"])
    unlike = settle(unlike.select("common", "stretch", "n", "at.*"), "unlike-stretches")
    wanted = unlike.groupBy("doc", "version").agg(F.collect_list(F.struct("stretch", "common", "first", "last")).alias("wanted"))
    windows = settle(texts.join(wanted, ["doc", "version"]).select("text", "wanted").mapInArrow(_windows(length), "stretch long, place short, window long"), "windows")
    twice = settle(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    shared = windows.join(twice, "window").select("stretch", "place")
    some = unlike.where("n = 1").join(shared, "stretch").groupBy("doc", "version", "first").agg(F.sort_array(F.collect_list("place")).alias("places"))
    # runs of neighbouring places are one span
    ends = lambda step: F.filter("places", lambda p, i: F.coalesce(F.get("places", i + step) != p + step, F.lit(True)))
    some = some.select("doc", "version", "first", F.explode(F.arrays_zip(ends(-1).alias("a"), ends(1).alias("b"))).alias("run"))
    return whole.unionAll(settle(some.selectExpr("doc", "version", "first + run.a", "first + run.b"), "shared-windows"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, first_batch: int = FIRST_BATCH) -> DataFrame:
    """Rows ``(id_col, n_bytes, n_removed, n_spans, kept)``, one per row of ``docs``.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else goes, in all
    its places; ``kept`` holds the other bytes, which need not be valid text where a cut falls
    within a character. Null texts are empty; a row without an id stays whole.
    Rows that share an id are texts of their own.
    """
    spans = repeated_spans(docs, id_col, text_col, length, first_batch).groupBy("doc", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    texts = _texts(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                text, kept, at, gone = text or b"", [], 0, []
                if spans:
                    pairs = np.array([(s["first"], s["last"] + length) for s in spans], np.int64)
                    gone = _merge_spans(pairs[:, 0], pairs[:, 1])
                for first, end in gone:
                    kept.append(text[at:first])
                    at = end
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), len(gone), kept))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                                             [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, ["doc", "version"], "left").select("doc", "text", "spans").mapInArrow(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of 400 bytes found elsewhere, and a digest of the rest."""
    return drop_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
