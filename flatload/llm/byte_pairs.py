"""Encode texts with a byte-pair vocabulary, and decode them again.

The distinct words of a batch form a trie. One depth-first walk gives every node the last
token of its prefix's encoding, so what words share is encoded once. Two facts make that state
enough: an encoding is right exactly if each neighbouring pair of its tokens is, and a prefix's
encoding less its last token is the encoding of a shorter prefix.

Words never cross white space, and each task handles its own rows: nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import map_arrow, read_table

#: Marks the last symbol of a word in the vocabulary.
WORD_END = "</w>"
#: Distinct strings and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 500_000
NEVER = 1 << 40


class PairRules:
    """Which tokens may stand side by side in an encoding."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.ids = vocabulary
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.made_of[vocabulary[left + right]] = (*pair, rank)
        self.edges: tuple[dict, dict] = ({}, {})
        self.allowed: dict[tuple[int, int], bool] = {}
        self.real = {t: self.stands(t) for t in vocabulary.values()}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at the token's left (0) or right (1) edge while it is built, and the merge that ends it."""
        if (found := self.edges[side].get(token)) is None:
            found, part, until = [], token, NEVER
            while True:
                found.append((part, until))
                if part not in self.made_of:
                    break
                *parts, until = self.made_of[part]
                part = parts[side]
            self.edges[side][token] = found
        return found

    def meets(self, left: int, right: int, whole: int = NEVER) -> bool:
        """Whether a merge across the border comes before both tokens, or ``whole``, are complete."""
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                rank = self.rank.get((a, b), NEVER)
                # of equal merges the leftmost comes first: within the left token, then across
                if rank < a_until and rank <= b_until and rank < whole:
                    return True
        return False

    def stands(self, token: int) -> bool:
        """Whether the token's own text is encoded as this token."""
        if token not in self.made_of:
            return True
        left, right, rank = self.made_of[token]
        return self.stands(left) and self.stands(right) and not self.meets(left, right, rank)

    def may_follow(self, left: int, right: int) -> bool:
        pair = left, right
        if (found := self.allowed.get(pair)) is None:
            if len(self.allowed) > REMEMBERED:
                self.allowed.clear()
            found = self.allowed[pair] = not self.meets(left, right)
        return found


class TrieEncoder:
    """Token ids of texts, for a tokenizer file whose words never cross white space."""

    CLOSING = ".,;:!?%$&#*)\"-"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.rules = PairRules(vocabulary, (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]))
        self.endings: dict[str, int | None] = {}
        for token, i in vocabulary.items():
            plain, closes = token.removesuffix(WORD_END), token.endswith(WORD_END) * WORD_END
            for start in range(1, len(plain)):
                self.endings.setdefault(plain[start:] + closes, None)
            if self.rules.real[i]:
                self.endings[token] = i
        self.packed = {i: i.to_bytes(4, "little") for i in vocabulary.values()}
        # byte-level vocabularies show printable bytes as themselves and the others from U+0100 on
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self.shown = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.known: dict[str, bytes] = {"": b""}
        self.spelled: dict[str, bytes] = {}

    def state(self, text: str, closes: str, states: list[tuple[int, bytes]]) -> tuple[int, bytes]:
        """Last token and whole encoding of ``text``, given the same of its proper prefixes.

        ``closes`` is the mark of a word's end, or empty within a word.
        """
        endings, start, fitting = self.endings, len(text) - 1, []
        while start >= 0 and (ending := text[start:] + closes) in endings:
            if (token := endings[ending]) is not None:
                fitting.append((start, token))
            start -= 1
        for start, token in reversed(fitting):
            if not start:
                return token, self.packed[token]
            before, ids = states[start - 1]
            if self.rules.may_follow(before, token):
                return token, ids + self.packed[token]
        raise ValueError(f"the vocabulary can't spell {text!r}")

    def spell(self, words: Iterable[str]) -> None:
        """Find the ids of every word; words in order visit their trie depth-first."""
        path, states = "", []
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word) - 1)
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del states[shared:]
            path = word[:-1]
            for end in range(shared + 1, len(word)):
                states.append(self.state(word[:end], "", states))
            self.spelled[word] = self.state(word, WORD_END, states)[1]

    def words(self, text: str) -> list[str | int]:
        """The words of a text without spaces, in the vocabulary's letters, and ids of special tokens."""
        base = text.rstrip(self.CLOSING)
        low = base.lower()
        if low.isalpha() and max(low) <= "\u024f":
            own = [low if low.isascii() else low.encode().decode("latin-1").translate(self.shown)]
            return own + [text[len(base):]] if len(base) < len(text) else own
        found: list[str | int] = []
        for part in self.at_special.split(text):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                found += [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
        return found

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) + len(self.spelled) > REMEMBERED:
            self.known, self.spelled = {"": b""}, {}
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = {part: self.words(part) for part in set().union(*split).difference(self.known)}
        self.spell({w for own in new.values() for w in own if isinstance(w, str)}.difference(self.spelled))
        for part, own in new.items():
            self.known[part] = b"".join([self.spelled[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in own])
        known = self.known
        return [b"".join([known[part] for part in own]) for own in split]


@lru_cache(maxsize=2)
def _encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, str]:
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    return {i: t for t, i in described["model"]["vocab"].items()} | {t["id"]: t["content"] for t in described["added_tokens"]}


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, ids)``: each text's token ids, as little-endian unsigned 32-bit integers in one binary value.

    A null or empty text has no ids. Every row gives one row, repeated or not; other columns are
    left out. Special tokens written out in a text become their ids.
    """

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(_encoder(tokenizer)(rows.column(1).to_pylist()), pa.binary())], [id_col, "ids"])

    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` plus the text of its ids: tokens as the vocabulary writes them, special ones too, parted by spaces.

    Null ids give an empty text. A column of the name ``text_col`` is replaced.
    """
    kept = [c for c in encoded.columns if c.lower() != text_col.lower()]

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        token = _tokens(tokenizer)
        texts = [" ".join([token[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]) for ids in rows[ids_col].to_pylist()]
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*kept, text_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name in kept)
    return map_arrow(encoded.select([F.col(f"`{c}`") for c in kept]), run, f"{schema}, `{text_col}` string")


def encoding_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: how many tokens, and digests of the ids and of the decoded text.

    ``tokenizer`` defaults to the word BPE file in ``$TOKENIZER_DIR``. Digests let two
    installations compare their encodings without exchanging texts.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode(encode(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
