"""Lay ragged string records onto a dataset's declared columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.functions import sql
from flatload.operators.parse import fail_unless
from flatload.operators.validate import undeclared_names


def declared_columns(record: Column, dataset: Dataset) -> list[Column]:
    """One STRING column per declared name: its text, or NULL when absent."""
    return [record.getItem(name).alias(name) for name in dataset.columns]


def project_declared(df: DataFrame, dataset: Dataset, keep: Sequence[str] = (),
                     record_col: str = "record") -> DataFrame:
    """``keep`` plus one column per declared name looked up in ``record_col``.

    Written as one ``selectExpr`` so a wide declaration costs one call.
    """
    return df.selectExpr(*[sql.ident(k) for k in keep], *sql.lookups(record_col, dataset.columns))


def conform_to_schema(records: DataFrame, dataset: Dataset, keep: Sequence[str] = (),
                      record_col: str = "record", fail_on_undeclared: bool = True) -> DataFrame:
    """Project each record onto ``keep`` plus the declared columns, in order.

    Absent names give NULL. A record holding a name outside the declaration
    (exact, case-sensitive) fails the whole job unless ``fail_on_undeclared``
    is false.
    """
    record = F.col(record_col)
    if fail_on_undeclared:
        extra = undeclared_names(record, dataset)
        records = records.filter(fail_unless(
            F.size(extra) == 0,
            F.concat(F.lit(f"undeclared names for {dataset.table_name}: "),
                     F.array_join(extra, ", "))))
    return project_declared(records, dataset, keep, record_col)
