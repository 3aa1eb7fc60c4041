"""Write merged rows as a delivery folder of their own."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.functions import sql
from flatload.operators.flatten import stringify_values
from flatload.plans.loads import merge_all, run_together
from flatload.sources.lines import DeliveryFiles


def snapshot_folder(spark: SparkSession, source, datasets: Mapping[str, Dataset], keys: Mapping[str, str], base: str, folder: str) -> DataFrame:
    """Write every dataset's latest rows into the new folder ``<base>/<folder>``; return its records.

    Each row becomes one line: an object of its flattened names and texts, without those that are
    NULL. Such a text never is a dict literal, so loading the folder gives the same rows. A file
    that exists already fails the run. Returns ``table_name, id, record``, read from the files.
    """
    def write(dataset: Dataset) -> None:
        rows = merge_all(source, dataset, keys[dataset.name])
        line = F.to_json(F.expr(sql.struct_of(dataset.columns)), {"ignoreNullFields": "true"})
        rows.select(line.alias("value")).write.option("lineSep", "\n").text(f"{base}/{folder}/{dataset.file_name}")

    run_together([lambda d=d: write(d) for d in datasets.values()])
    written = DeliveryFiles(spark, base)
    return reduce(DataFrame.unionByName, [
        stringify_values(written.lines(d, [folder]), keep=()).select(
            F.lit(d.table_name).alias("table_name"), F.col("record")[keys[d.name]].alias("id"), "record")
        for d in datasets.values()])
