"""Render logged conversations once, without the snapshots that longer logs contain.

Chat services often log a conversation again after every turn. A rolling hash over a
conversation's turns identifies each of its prefixes; a conversation whose whole hash is a
prefix of a longer one is a snapshot and goes. Of equal conversations the smallest id stays.
All steps are built-in Spark functions, and only hashes take part in the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatload.llm.common import read_table, settle


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: the hash of the conversation up to it, and whether it is the last.

    Each turn's hash also covers its place, so the exclusive or of the hashes so far
    identifies the sequence; two hashes with different seeds make 128 bits.
    """
    in_order = Window.partitionBy("conv").orderBy("turn", "h1", "h2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select("conv", "turn", F.xxhash64("role", "text", F.isnull("role")).alias("h1"), F.xxhash64(F.lit(7), F.isnull("text"), "text", "role").alias("h2"))
    placed = placed.withColumns({"place": F.row_number().over(in_order), "next": F.lead("h1").over(in_order)})
    return placed.select("conv", "place", F.isnull("next").alias("last"),
                         F.bit_xor(F.xxhash64("place", "h1", "h2")).over(so_far).alias("p1"), F.bit_xor(F.xxhash64("h2", "place", "h1")).over(so_far).alias("p2"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, n_turns, n_snapshots, text)``: every maximal conversation, rendered in turn order.

    ``n_snapshots`` counts the equal conversations it stands for besides itself. Turns with the
    same number follow in a fixed order of their content; null turn numbers come first, null
    roles render as ``unknown`` and null texts as empty. Rows without a conversation id are
    left out, as they can't be put together.
    """
    named = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    prefixes = settle(_prefixes(named), "turn-prefixes")
    whole = prefixes.where("last").groupBy("p1", "p2").agg(F.min("conv").alias("conv"), F.max("place").alias("n_turns"), F.count("*").alias("n"))
    longer = prefixes.where("NOT last").select("p1", "p2").distinct()
    maximal = whole.join(longer, ["p1", "p2"], "left_anti").select("conv", "n_turns", (F.col("n") - 1).alias("n_snapshots"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.xxhash64("role", "text", F.isnull("role")).alias("h1"), F.xxhash64(F.lit(7), F.isnull("text"), "text", "role").alias("h2"), "role", "text")))
    return (named.join(maximal, "conv").groupBy("conv", "n_turns", "n_snapshots")
            .agg(F.array_join(F.transform(ordered, _rendered), "").alias("text"))
            .select(F.col("conv").alias(id_col), F.col("n_turns").cast("long").alias("n_turns"), "n_snapshots", "text"))


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as training text."""
    return format_chats(read_table(spark, folder, "conversations"))
