"""Pack tokenised documents into as few fixed-length sequences as possible: best-two-fit.

Documents longer than a sequence are cut into full pieces; every other piece stays whole.
Pieces are dealt at random to groups of bounded size, and each group is packed on its own:
a sequence is filled greedily with the longest piece that fits, then its smallest piece is
exchanged for two waiting ones that fill the widened gap more tightly. A group of thousands
of pieces leaves no more than a few sequences open, so groups cost next to nothing.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import free_name, read_table, settle

SEQUENCE = 4096
GROUP_PIECES = 16_384
#: Distinct words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 400_000


class WordEncoder:
    """Token ids of texts for a BPE tokenizer that drops white space and lower-cases.

    Nothing joins across white space, so a word's ids are found once and remembered. Arrow
    parts the texts and numbers their distinct words; only these are looked up one by one. A
    word of Latin letters goes straight to the merge table, less its capitals and closing
    punctuation, which encode apart; everything else takes the tokenizer's full path.
    """

    CLOSING = ".,;:!?%$&#*)\"-"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        # byte-level BPE shows printable bytes as themselves and the others from U+0100 on
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in shown]
        self.shown = {b: 256 + i for i, b in enumerate(hidden)}

    def letters(self, low: str) -> bytes | None:
        """Ids of a lower-case word of Latin letters; None if it isn't one."""
        if not low.isalpha() or not low.isascii() and max(low) > "\u024f":
            return None
        if (found := self.known.get(low)) is None:
            plain = low if low.isascii() else low.encode().decode("latin-1").translate(self.shown)
            ids = [t.id for t in self.merges.tokenize(plain)]
            found = self.known[low] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def whole(self, word: str) -> bytes:
        if (found := self.known.get(word)) is None:
            found = self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return found

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        own = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = own.flatten().dictionary_encode()
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        distinct, bases = (c.to_numpy(zero_copy_only=False) for c in (words.dictionary, pc.utf8_rtrim(words.dictionary, self.CLOSING)))
        found = []
        for word, base in zip(distinct, bases, strict=True):
            ids = self.letters(base.lower())
            found.append(self.whole(word) if ids is None else ids + self.whole(word[len(base):]))
        ends = np.cumsum([0, *map(len, found)]) // 4
        placed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(found), "<u4")).take(words.indices)
        cuts = placed.offsets.to_numpy()[own.offsets.to_numpy()]
        return np.split(placed.flatten().to_numpy(), cuts[1:-1])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
             length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``(id_col, piece, start, length, ids_crc32[, ids])``.

    Every document ends with ``end_id``; a null or empty text is that one token. Only longer
    documents are cut. ``ids_crc32`` is over little-endian unsigned 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = []
                for own, ids in zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        cut = ids[start:start + length]
                        rows.append((own, piece, start, len(cut), zlib.crc32(cut.tobytes()), cut.tolist() if with_ids else None))
                columns = list(zip(*rows, strict=True))[:5 + with_ids]
                types = [part.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=False)],
                                                 [id_col, "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return docs.select(id_col, text_col).mapInArrow(run, schema)


class Waiting:
    """Lengths of unpacked pieces, as counts and as the bits of two integers."""

    def __init__(self, counts: list[int]):
        self.counts = counts
        self.top = len(counts)
        self.up = sum(1 << n for n, c in enumerate(counts) if c)
        self.down = sum(1 << (self.top - n) for n, c in enumerate(counts) if c)

    def change(self, n: int, by: int) -> None:
        before = self.counts[n]
        self.counts[n] += by
        if bool(before) != bool(self.counts[n]):
            self.up ^= 1 << n
            self.down ^= 1 << (self.top - n)

    def best(self, gap: int) -> int:
        """Longest waiting length up to ``gap``, or 0."""
        return max(0, (self.up & ((1 << (gap + 1)) - 1)).bit_length() - 1)

    def best_two(self, gap: int, over: int) -> tuple[int, int] | None:
        """Two waiting lengths whose sum comes closest to ``gap`` and exceeds ``over``."""
        for total in range(gap, over, -1):
            # bit n of the shifted mirror is set where length total - n waits
            both = self.up & (self.down >> (self.top - total) if total <= self.top else self.down << (total - self.top))
            while both:
                n = (both & -both).bit_length() - 1
                if 2 * n != total or self.counts[n] > 1:
                    return n, total - n
                both &= both - 1
        return None


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length (1 to ``room``)."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=room + 1)
    following = (np.cumsum(counts) - counts).tolist()
    waiting = Waiting(counts.tolist())
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while waiting.up:
        gap, own = room, []
        while n := waiting.best(gap):
            own.append(n)
            waiting.change(n, -1)
            gap -= n
        if gap and (two := waiting.best_two(gap + own[-1], own[-1])):
            waiting.change(own.pop(), 1)
            for n in two:
                own.append(n)
                waiting.change(n, -1)
        at = 0
        for n in own:
            item = order[following[n]]
            following[n] += 1
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``; lengths must be 1 to ``length``.

    A sequence has no gap before its last token. ``pieces`` is read twice: settle it first.
    """
    groups = max(1, -(-pieces.where(F.col("length") < length).count() // GROUP_PIECES))
    group = free_name(pieces, "packing_group")
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*(c for c in pieces.columns if c != "ids")), F.lit(groups)))
    columns = pieces.columns

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        bins, offsets = best_two_fit(rows["length"].to_numpy(), length)
        out = rows.select(columns)
        return out.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    partial = dealt.where(F.col("length") < length).groupBy(group).applyInArrow(run, f"{kinds}, sequence_id long, offset long")
    # a full piece is a sequence by itself
    full = pieces.where(F.col("length") >= length).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return partial.unionAll(full)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``; ``tokenizer`` defaults to the word BPE file in ``$TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(settle(tokenize(docs, tokenizer), "pieces"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
