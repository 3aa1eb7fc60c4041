"""Load deliveries whose records bring new names: each becomes a further text column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.operators.parse import LOADABLE, with_string_record
from flatload.operators.validate import undeclared_names
from flatload.plans.loads import REJECTED
from flatload.sources.tables import TableStore

_CASE = "spark.sql.caseSensitive"
REPORT = "table_name string, position int, column_name string, added_by string, filled_rows bigint"


def new_names(records: DataFrame, dataset: Dataset) -> list[tuple[str, str]]:
    """``(name, folder)`` of every undeclared name and the first folder that brings it, in that order.

    This becomes the table's schema, so it has to fit the driver; every task adds up its own names first.
    """
    names = records.select("folder", F.explode(undeclared_names(F.col("record"), dataset)).alias("name"))
    first = names.groupBy("name").agg(F.min("folder").alias("folder"))
    return [(r["name"], r["folder"]) for r in first.orderBy("folder", "name").collect()]


def _load(store: TableStore, records: DataFrame, dataset: Dataset) -> list[tuple]:
    """Write one table with all its columns; report them with the rows that fill each."""
    columns = [(c, None) for c in dataset.columns] + new_names(records, dataset)
    rows = records.where(F.col("status").isin(*LOADABLE)).select(*[F.col("record").getItem(c).alias(c) for c, _ in columns])
    written = store.replace(dataset.table_name, rows)
    # plain names: delivered ones may differ in case only, or hold any character
    plain = [f"c{i}" for i in range(len(columns))]
    filled = written.toDF(*plain).agg(*[F.count(c) for c in plain]).first()
    return [(dataset.table_name, i, c, folder, n) for i, ((c, folder), n) in enumerate(zip(columns, filled, strict=True), 1)]


def load_with_new_columns(store: TableStore, source, datasets: Mapping[str, Dataset]) -> DataFrame:
    """Load every folder's files into their tables, which grow by the names they bring.

    New columns follow the declared ones, by the folder that first brings them and then by
    name. Names compare exactly; ``spark.sql.caseSensitive`` must be on to read a table in which
    two differ in case only. Lines that are no record go to ``rejected`` with the reason.
    Returns ``table_name, position, column_name, added_by, filled_rows`` of every column. Lines
    are parsed once; their records are kept, on disk as needed, until all tables are written.
    """
    spark = store.spark
    before = spark.conf.get(_CASE)
    spark.conf.set(_CASE, "true")
    records = {n: with_string_record(source.lines(d).select("folder", "line")).persist(StorageLevel.MEMORY_AND_DISK)
               for n, d in datasets.items()}
    try:
        report = [row for n, d in datasets.items() for row in _load(store, records[n], d)]
        bad = [r.where(~F.col("status").isin(*LOADABLE)).select(F.lit(n).alias("dataset"), "folder", "line", F.col("status").alias("reason"))
               for n, r in records.items()]
        store.replace(REJECTED, reduce(DataFrame.unionByName, bad))
    finally:
        for r in records.values():
            r.unpersist()
        spark.conf.set(_CASE, before)
    return spark.createDataFrame(report, REPORT)
