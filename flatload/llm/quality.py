"""Quality rules whose limits follow the corpus: quantile sketches per language and source.

Every document gets a few counts, all from built-in Spark functions. Their shares are
summarised in KLL quantile sketches per (language, source). Sketches merge, so the limits of
a source, of a language and of the whole corpus come from the same small rows. The fewer
documents a group has, the more its limits lean on those of the next larger one. Documents are
then joined with their limits.

Junk lies at the upper end of every measure, so limits come from the lower end alone: up to
about three quarters of a source can be junk without raising its limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import free_name, read_table, settle

SYMBOLS = "[#*$%&|<>]"
#: A group of so many documents sets half of its limits itself; the larger it is, the more.
HALF_GROUP = 200
#: Per measure: the least distance between a group's first quartile and its limit, so that a
#: group of near-identical documents does not reject harmless ones. It decides wherever most
#: documents have none of what is measured, as is usual for symbols and repeats in prose.
LEAST_SPREAD = {"symbol_share": 0.05, "repeat_share": 0.2, "dup_line_share": 0.3, "word_length": 6.0}
#: A limit lies this many spreads (first decile to first quartile) above the first quartile.
SPREADS = 12.0


def _counts(text: Column) -> dict[str, Column]:
    """Counts over whole texts; words are runs of anything but ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    return {
        "words": F.array_remove(F.split(text, r"[ \x09-\x0D]+", -1), ""),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "lines": F.filter(F.split(text, "\n", -1), lambda line: F.length(F.trim(line, F.lit(" \t\x0b\f\r"))) > 0),
    }


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (longs).

    ``n_repeat_words`` counts the words that lie in a five-word window found twice or more in
    the text. Null and empty texts count zero everywhere.
    """
    names = {k: free_name(docs, f"of_text_{k}") for k in ("words", "lines", "hashes", "windows", "starts")}
    words, lines, hashes, windows, starts = (F.col(names[k]) for k in ("words", "lines", "hashes", "windows", "starts"))
    counts = _counts(F.col(text_col))
    out = docs.withColumns({names["words"]: counts["words"], names["lines"]: counts["lines"], "n_symbols": counts["n_symbols"]})
    out = out.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        names["hashes"]: F.transform(words, lambda w: F.xxhash64(w)),
    })
    window = lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, 5)))
    out = out.withColumn(names["windows"], F.when(F.size(hashes) >= 5, F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 4, F.lit(0))), window)))
    # sorted by hash, a repeated window has an equal neighbour; most texts have none and stop here
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn(names["starts"], F.when(repeats, ordered))
    equal = lambda x, at: F.coalesce(F.get(starts, at)["h"] == x["h"], F.lit(False))
    found = F.sort_array(F.transform(F.filter(starts, lambda x, i: equal(x, i - 1) | equal(x, i + 1)), lambda x: x["i"]))
    out = out.withColumn(names["starts"], found)
    # a start covers five words, or as many as lie before the next start
    covered = F.aggregate(F.transform(starts, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(starts, i + 1) - p, F.lit(5)))), F.lit(0), lambda a, b: a + b)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(*names.values())


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
    }


def limits(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per language and source: the largest accepted value of every measure."""
    shares = _shares()
    cells = measured.groupBy(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(v).alias(k) for k, v in shares.items()))
    merged = cells.groupingSets([["lang", "source"], ["lang"], []], "lang", "source").agg(
        F.grouping_id("lang", "source").alias("level"), F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in shares))
    limit = {}
    for k in shares:
        least, low = F.kll_sketch_get_quantile_double(k, F.lit(0.1)), F.kll_sketch_get_quantile_double(k, F.lit(0.25))
        limit[k] = low + F.greatest(SPREADS * (low - least), F.lit(LEAST_SPREAD[k]))
    merged = merged.select("lang", "source", "level", "n", F.struct(*(v.alias(k) for k, v in limit.items())).alias("limit"))
    own = merged.where("level = 0").select("lang", "source", "n", F.col("limit").alias("own"))
    by_lang = merged.where("level = 1").select(F.col("lang").alias("l"), F.col("n").alias("lang_n"), F.col("limit").alias("lang_limit"))
    whole = merged.where("level = 3").select(F.col("limit").alias("all_limit"))

    def blend(documents: str, near: str, far: str) -> Column:
        own_part = F.col(documents) / (F.col(documents) + HALF_GROUP)
        return F.struct(*((own_part * F.col(near)[k] + (1 - own_part) * F.col(far)[k]).alias(k) for k in shares))

    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).join(F.broadcast(whole))
            .withColumn("lang_limit", blend("lang_n", "lang_limit", "all_limit"))
            .select("lang", "source", blend("n", "own", "lang_limit").alias("limit")))


def judge(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``measure`` plus ``base_failed`` and ``kept``; they are read twice, so settle them first.

    ``base_failed``: fewer than ten words, or more than a fifth of the words repeat. ``kept``:
    the base passed and no share exceeds its group's limit. Null languages and sources are
    groups of their own. Columns of those names are replaced.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    names = {k: free_name(measured, f"limit_{k}") for k in ("lang", "source", "limit")}
    found = limits(measured, lang_col, source_col).select(*(F.col(k).alias(v) for k, v in names.items()))
    joined = measured.join(F.broadcast(found), F.col(lang_col).eqNullSafe(F.col(names["lang"])) & F.col(source_col).eqNullSafe(F.col(names["source"])), "left")
    within = F.lit(True)
    for k, v in _shares().items():
        within &= v <= F.col(names["limit"])[k]
    return joined.withColumn("kept", ~F.col("base_failed") & within).drop(*names.values())


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    measured = measure(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("text")
    return judge(settle(measured, "quality-counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
