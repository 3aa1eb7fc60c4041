"""Shared pieces of the corpus operators: written intermediates, components, Arrow helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatload.session import ensure_importable, scratch_path

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    ensure_importable(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: With this setting Spark removes an execution's shuffle files as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and several later steps can use the rows without computing them again. The
    shuffle files behind the rows have then done their work and are removed. Rows lie in
    a folder for each value of the columns ``folders``, so a step can read some of them alone.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, purpose), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.partitionBy(*folders).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``rows`` to every Arrow batch, a few hundred rows at a time to bound what Python holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                yield rows(batch.slice(at, 512))

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` less the columns that an operator is about to add."""
    lowered = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered])


def local_forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and links a[i]-b[i]: each node's smallest reachable node."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while True:
            jumped = label[label]
            if (jumped == label).all():
                break
            label = jumped
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: rows ``(node, root)`` with the smallest node as root.

    Alternates the large-star and small-star steps until the links no longer change.
    Every step is a minimum per node and a join back, so a node with very many links
    is combined before the shuffle and split by the skew join. Nodes that are their own
    root are left out.
    """
    edges = settle(links.where("a <> b").selectExpr("greatest(a, b) AS hi", "least(a, b) AS lo").distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.selectExpr("hi AS u", "lo AS v").unionAll(edges.selectExpr("lo AS u", "hi AS v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
        large = both.where("v > u").join(least, "u").selectExpr("v AS hi", "m AS lo").distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").selectExpr("lo AS hi", "m AS lo")
        edges = settle(small.unionAll(least.selectExpr("hi", "m AS lo")).distinct(), "links")
    return edges.selectExpr("hi AS node", "lo AS root")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.selectExpr("count(*)", "bit_xor(xxhash64(hi, lo))", "bit_xor(xxhash64(lo, hi, 1))").first())
