"""Prepare training sequences from a table of documents, stage by stage.

Each stage gets the documents its predecessor kept, as written, and returns the documents it
keeps with the same columns; the last one returns the packed pieces. Null and empty texts fail
the quality rules. Repeated rows go as near copies do, except that rows sharing one id stay or
go together. Null languages and sources are groups of their own. Rows without an id take part
in the mix like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import read_table, settle
from flatload.llm.line_dedup import dedup_lines
from flatload.llm.mixing import take_mix
from flatload.llm.packing import pack_documents
from flatload.llm.quality import judge, measure
from flatload.llm.simhash import drop_near_copies


#: Columns that the stages read; others are carried along.
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def with_others_aside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage`` while all other columns wait in one: their names can't clash with those it adds."""
    others = [c for c in docs.columns if c.lower() not in KNOWN]
    if not others:
        return stage(docs).select(*docs.columns)
    aside = F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")
    back = [F.col("other_columns")[c].alias(c) if c in others else F.col(c) for c in docs.columns]
    return stage(docs.select(*KNOWN, aside)).select(*back)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return with_others_aside(docs, lambda d: judge(settle(measure(d), "measured")).where("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; lengths follow the text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return with_others_aside(docs, lambda d: dedup_lines(d).withColumn("n_chars", length))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in the packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
