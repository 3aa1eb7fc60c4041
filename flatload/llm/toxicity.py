"""Toxicity of texts by a weighted pattern grammar over clauses.

Five small transducers read the words of a clause: insults, threats, targets, negations and
reported speech. Their outputs are composed into the clause's weight: an insult or threat
counts its learned weight, more when it is aimed at somebody, less when it is negated or
quoted. A text's score comes from the weights of its clauses, however long it is.

Function words of the four languages are listed below. Insult and threat stems are learned:
Spark counts, over the labelled rows, in how many toxic and clean texts every word beginning
occurs, and the beginnings that set them apart become the patterns.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import map_arrow, read_table

TARGETS = frozenset("you your yours he she they them him her du dich dir dein ihr euch sie er tu toi te ton vous votre il elle tú ti usted ustedes él ella".split())
NEGATIONS = frozenset("not no never nobody isn't aren't wasn't nicht kein keine keiner nie non pas jamais aucun aucune nunca jamás ningún ninguna".split())
REPORTS = frozenset("said says wrote claimed called quoted sagte schrieb nannte zitierte disait écrit appelé cité dijo escribió llamó citó".split())
#: Verbs of violence, each in all its forms.
THREAT = re.compile("(?:kill|hurt|beat|destroy|burn)(?:s|ed|t|en|ing)?|töte[nt]?|schlag(?:e|en|t)|schlägt|verletz(?:e|en|t)|tue[rsz]?|frapp(?:er|e|es|ez|erai)|brûl(?:er|e|es|ez|erai)|mat(?:ar|o|aré)|golpe(?:ar|o|aré)|quem(?:ar|o|aré)")
#: Who a threat is aimed at: named after the verb in English, mostly before it in the other languages.
AIMED_AFTER, AIMED_BEFORE = frozenset("you him her them toi ti".split()), frozenset("dich dir euch te vous".split())
#: Weight of an aimed threat: one is enough to call a text toxic, unless it is negated or reported.
THREAT_WEIGHT = 2.0

#: Beginnings of words tried as patterns, shortest first; a whole word is written with a final space.
STEM_LENGTHS = (4, 5, 6, 7)
#: A pattern needs this share of all toxic texts, and this many of them. With the bound on
#: labelled rows this also bounds how many patterns there can be.
MIN_SHARE, MIN_TEXTS = 0.003, 3
#: Texts of average toxicity that every pattern's counts are mixed with, and the least log odds ratio then.
PRIOR_TEXTS, MIN_WEIGHT = 5.0, 2.2
#: Clean texts that may hold a pattern for each toxic one.
CLEAN_PER_TOXIC = 0.15
#: Labelled rows that the patterns are learned from, picked by a hash of their id.
LABELLED_ROWS = 30_000

CLAUSE = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def learn_patterns(docs: DataFrame, text_col: str = "text", label_col: str = "toxic") -> dict[str, float]:
    """Weights of insult patterns from labelled rows: how much they raise the log odds of a toxic text.

    All labelled rows count; rows with a null label are left out, and only patterns come to the
    driver. In toxic texts a word also counts its different predecessors, and the lower count
    holds: the words of one toxic text that was copied a thousand times don't become insults.
    """
    labelled = docs.where(F.col(label_col).isNotNull()).select(F.lower(F.col(text_col)).alias("text"), (F.col(label_col) > 0).alias("toxic"))
    toxic, every = labelled.agg(F.count_if("toxic"), F.count("*")).first()
    if toxic in (0, every):
        return {}
    words = F.regexp_extract_all("text", F.lit(r"(\p{L}{3,})"), 1)
    # predecessor 0 stands for the text as a whole
    alone = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("after")))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.coalesce(F.hash(F.get("words", i - 1)), F.lit(1)).alias("after")))
    seen = (labelled.select("toxic", words.alias("words"))
            .select("toxic", F.explode(F.when(F.col("toxic"), F.concat(alone, F.array_distinct(pairs))).otherwise(alone)).alias("x"))
            .groupBy("toxic", "x.word", "x.after").count())
    by_word = seen.groupBy("word").agg(
        F.sum(F.when(F.col("toxic") & (F.col("after") == 0), F.col("count"))).alias("toxic"),
        F.count_if(F.col("toxic") & (F.col("after") != 0)).alias("uses"),
        F.coalesce(F.sum(F.when(~F.col("toxic"), F.col("count"))), F.lit(0)).alias("clean"))
    stems = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS]
    by_pattern = (by_word.select(F.explode(F.array_compact(F.array(F.concat("word", F.lit(" ")), *stems))).alias("pattern"), "toxic", "uses", "clean")
                  .groupBy("pattern").agg(F.least(F.sum("toxic"), F.sum("uses")).alias("t"), F.sum("clean").alias("c")))
    usual = toxic / every
    weight = F.log((F.col("t") + PRIOR_TEXTS * usual) / (F.col("c") + PRIOR_TEXTS * (1 - usual))) - math.log(usual / (1 - usual))
    strong = by_pattern.where(F.col("t") >= max(MIN_TEXTS, MIN_SHARE * toxic)).withColumn("weight", weight).where(
        (F.col("weight") >= MIN_WEIGHT) & (F.col("c") <= CLEAN_PER_TOXIC * F.col("t")))
    return {r["pattern"]: r["weight"] for r in strong.collect()}


class Grammar:
    """The composed transducers over one text."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.known: dict[str, tuple[float, str]] = {}

    def read(self, word: str) -> tuple[float, str]:
        """What the transducers emit for one word: a weight and a mark."""
        weight = self.insults.get(word + " ", 0.0)
        for n in STEM_LENGTHS:
            weight = max(weight, self.insults.get(word[:n], 0.0) if len(word) >= n else 0.0)
        mark = "negation" if word in NEGATIONS else "report" if word in REPORTS else "target" if word in TARGETS else "threat" if THREAT.fullmatch(word) else ""
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[word] = weight, mark
        return weight, mark

    def clause(self, words: list[str]) -> float:
        """Weight of one clause; most clauses emit nothing and end at once."""
        known = self.known
        out = [known.get(w) or self.read(w) for w in words]
        marks = {m for _, m in out}
        hits = [(i, w) for i, (w, _) in enumerate(out) if w]
        if "threat" in marks and "target" in marks:
            hits += [(i, THREAT_WEIGHT) for i, (_, m) in enumerate(out) if m == "threat"
                     and (AIMED_AFTER.intersection(words[i + 1:i + 4]) or AIMED_BEFORE.intersection(words[max(0, i - 4):i]))]
        total = 0.0
        for at, weight in hits:
            if any(m == "negation" for _, m in out[max(0, at - 3):at]):
                weight *= 0.7
            if any(m == "report" for _, m in out[:at]):
                weight *= 0.7
            total += weight * (1.2 if "target" in marks else 1.0)
        return total

    def score(self, text: str | None) -> float:
        """0 to 1; 0.3 and more means toxic. Without a match, 0."""
        total = sum(self.clause(words) for part in CLAUSE.split((text or "").lower()) if (words := WORD.findall(part)))
        return 1.0 - math.exp(-total / 6.0)


def score_texts(docs: DataFrame, patterns: dict[str, float], text_col: str = "text") -> DataFrame:
    """``docs`` less the text, plus ``score`` (a column of that name is replaced); null and empty texts score 0."""
    kept = [f for f in docs.schema if f.name.lower() not in (text_col.lower(), "score")]
    grammar = Grammar(patterns)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [grammar.score(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], [*(f.name for f in kept), "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"])
    return map_arrow(docs.select(*(f"`{f.name}`" for f in kept), F.col(text_col)), run, schema)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document; at most ``LABELLED_ROWS`` labels are learned from, a quarter of the ids never."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # so few ids and labels fit every task: no text is shuffled to meet its label
    labels = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    scored = score_texts(docs, learn_patterns(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
