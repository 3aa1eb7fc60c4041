"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a reproducible shuffled order, run through up to
``max_repeats`` times. A document's virtual finish time is the number of words its source has
sent by then, divided by the source's target. The mix is the global order by that time, cut
where the total budget is spent, which is at time one for all sources at once. A document that
the cut meets is taken in part.

Running sums are taken in two steps, so that a source with a large share of all rows never
meets in one task: shuffled order is a hash, its leading bits name a slice, slices are summed,
and only within a slice do rows form a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatload.llm.common import free_name, read_table, settle, without

WEIGHTS = (3, 1, 2)
SLICE_ROWS = 8192
ADDED = ("size", "source_size", "target", "taken", "finish_time")


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null counts zero."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, budget_share: float = 1.5, max_repeats: int = 2) -> dict[str | None, float]:
    """Words to take from each source.

    Sources by code point, null last, take the weights in turn. A source's target stops at
    ``max_repeats`` times its size; what is over goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(names)}
    left, open_, out = budget_share * sum(sizes.values()), list(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] >= max_repeats * sizes[s]]
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = float(max_repeats * sizes[s])
            left -= out[s]
        open_ = [s for s in open_ if s not in out]
    return out


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, budget_share: float = 1.5, max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` less the text, plus ``size, source_size, target, taken, finish_time``.

    Sizes are words. ``taken`` is how many words the mix takes, repeats counted: 0 to
    ``max_repeats`` times the size. ``finish_time`` is when the document has been sent in the
    first pass (above one: not within the budget); rows come in that order. Documents without
    a word take nothing. Null sources are one source; equal rows are told apart by their order
    in a slice. Columns of the added names are replaced. The number of sources is taken to fit
    the driver: one size per source is collected, no document is.
    """
    docs = without(docs, ADDED)
    order, part = free_name(docs, "shuffled_at"), free_name(docs, "slice")
    before, within = free_name(docs, "before_slice"), free_name(docs, "within_slice")
    source = F.col(source_col)
    # rows without an id are shuffled by their text
    shuffled = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), F.col(text_col))).otherwise(F.xxhash64(F.lit(seed), F.col(id_col)))
    sized = settle(docs.withColumns({"size": word_count(F.col(text_col)), order: shuffled}).drop(text_col), "sized")
    totals = {r[0]: (r[1], r[2]) for r in sized.groupBy(source.cast("string")).agg(F.sum("size"), F.count("*")).collect()}
    goal = targets({s: n for s, (n, _) in totals.items()}, weights, budget_share, max_repeats)
    rows = [(s, n, goal[s], max(0, -(-count // SLICE_ROWS) - 1).bit_length()) for s, (n, count) in totals.items()]
    own, bits = free_name(docs, "of_source"), free_name(docs, "slice_bits")
    known = docs.sparkSession.createDataFrame(rows, f"`{own}` string, source_size long, target double, `{bits}` int")
    joined = sized.join(F.broadcast(known), source.cast("string").eqNullSafe(F.col(own)))
    # an unsigned order: the slice is the leading bits of the hash with its sign turned
    joined = joined.withColumn(part, F.when(F.col(bits) == 0, F.lit(0)).otherwise(
        F.expr(f"shiftrightunsigned(`{order}` ^ CAST(-9223372036854775808 AS BIGINT), 64 - `{bits}`)")).cast("long"))
    slices = joined.groupBy(own, part).agg(F.sum("size").alias(within))
    slices = slices.select(F.col(own).alias(f"{own}2"), F.col(part).alias(f"{part}2"), (F.sum(within).over(Window.partitionBy(own).orderBy(part)) - F.col(within)).alias(before))
    rows_before = Window.partitionBy(own, part).orderBy(order, id_col, "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = joined.withColumn(within, F.sum("size").over(rows_before)).join(
        slices, F.col(own).eqNullSafe(F.col(f"{own}2")) & (F.col(part) == F.col(f"{part}2")))
    finish = F.col(before) + F.col(within)
    taken = F.lit(0)
    for again in range(max_repeats):
        start = finish - F.col("size") + again * F.col("source_size")
        taken += F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
    out = queued.withColumn("taken", taken.cast("long")).withColumn("finish_time", F.when(F.col("target") > 0, finish / F.col("target")))
    return out.select(*(f"`{c}`" for c in docs.columns if c != text_col), *ADDED).orderBy("finish_time", F.col(id_col).asc_nulls_last())


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a document taken twice is there twice.

    A document that the cut meets comes whole if at least half of it is taken, else not. Every
    row counts by itself, whether its id is null, shared or its own.
    """
    row, copies = free_name(docs, "mixed_row"), free_name(docs, "copies")
    # written, so that a row has the same key in the mix and in the join
    docs = settle(docs.withColumn(row, F.monotonically_increasing_id()), "rows-to-mix")
    mixed = mix(docs.select(id_col, text_col, source_col, row), id_col, text_col, source_col, **settings)
    wanted = mixed.where("taken > 0").select(row, F.round(F.col("taken") / F.col("size")).cast("int").alias(copies))
    return (docs.join(wanted.where(F.col(copies) > 0), row)
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(row, copies))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix(read_table(spark, folder, "documents").select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken", "finish_time")
