"""Dataset configuration: which file feeds which table over which columns.

A delivery folder holds one JSON-lines file per dataset. Each dataset loads
into a target table whose columns are all nullable STRING, in a declared
order. The declaration comes from a small configuration table with columns
``dataset, file_name, table_name, position, column_name``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.functions import sql

REVIEW = "review"
CHECKIN = "checkin"
BUSINESS = "business"


@dataclass(frozen=True)
class Dataset:
    """One dataset: its file in every delivery folder and its target table."""

    name: str
    file_name: str
    table_name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    def declared_array(self):
        """The declared names as a literal array column, for membership tests."""
        return F.expr(sql.text_array(self.columns))


def read_declared(declared: DataFrame) -> dict[str, Dataset]:
    """Build the dataset map from a declared-columns table, in declared order."""
    rows = declared.select("dataset", "file_name", "table_name", "position", "column_name").collect()
    grouped: dict[str, list] = {}
    for row in rows:
        grouped.setdefault(row["dataset"], []).append(row)
    datasets = {}
    for name, items in grouped.items():
        items.sort(key=lambda r: r["position"])
        files = {r["file_name"] for r in items}
        tables = {r["table_name"] for r in items}
        if len(files) != 1 or len(tables) != 1:
            raise ValueError(f"dataset {name} names more than one file or table")
        columns = tuple(r["column_name"] for r in items)
        if len(set(columns)) != len(columns):
            raise ValueError(f"dataset {name} declares a column twice")
        datasets[name] = Dataset(name, files.pop(), tables.pop(), columns)
    return datasets
