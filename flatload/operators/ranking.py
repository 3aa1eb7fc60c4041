"""Number rows in order without one task that sorts them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatload.session import settle


def numbered(rows: DataFrame, within: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rows`` plus their place from 1 on among those of equal ``within``, in the given order.

    Rows are range-partitioned, so each task numbers its own and only adds how many came before.
    """
    by = [F.col(within), *order]
    # the id counts a task's rows below bit 33 and names the task above it
    placed = settle(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()), "in-order")
    placed = placed.withColumn("_task", F.shiftright("_row", 33))
    tasks = placed.groupBy(within, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select(within, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(tasks, [within, "_task"]).withColumn(name, (F.col("_row") + F.col("_shift")).cast("int")).drop("_row", "_task", "_shift")
