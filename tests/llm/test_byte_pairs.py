"""Byte-pair encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatload.llm import byte_pairs


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


#: Made-up texts with the cases that word splitting and merging may get wrong.
TEXTS = [None, "", " ", "\n\n", "aaaaaaa aaaab aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "Straße ÉÉé é", "it's I'LL don't 'tis 12345 1.5e-3",
         "İstanbul ŉ ǅ ſ ª.º", "日本語 テスト　x y\r\n\tz\x1cq\x85r", "a<|endoftext|>b <|startoftext|><|STARTOFTEXT|> <|end",
         "\U0001f600\U0001f600 !!!???... --- __init__ $100,000.00", "ΣΤΣ Σ", "long " * 60_000, "x" * 3_000]


def test_encoding_and_decoding_equal_the_library(spark, tokenizer_file, library, data_root):
    pick = random.Random(3)
    letters = "aeinorstéü'. \n"
    texts = TEXTS + ["".join(pick.choices(letters, k=200)) for _ in range(300)]
    texts += [r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("IDS", F.lit(1)).repartition(4)
    found = byte_pairs.decode(byte_pairs.encode(docs, tokenizer_file), tokenizer_file).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_every_token_and_pair_of_common_tokens(tokenizer_file, library):
    encode = byte_pairs.TrieEncoder(tokenizer_file)
    words = [t.removesuffix("</w>") for t in library.get_vocab() if t.isascii() and t.endswith("</w>") and t[0].isalpha()]
    words += [a + b for a in words[:150] for b in words[150:300]]
    for word, ids in zip(words, encode(words), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_digests_of_a_table(spark, sf_dir, tokenizer_file, library):
    found = {r["doc_id"]: r for r in byte_pairs.encoding_digests(spark, sf_dir, tokenizer_file).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for doc in docs:
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        row = found[doc["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
