"""Named tables in the session's catalog, replaced as a whole or partition by partition.

Spark's own writers put rows into a new folder of their own; only then does one change in the
catalog point the name to that folder. So a failed or killed write leaves the old rows in place
and needs no cleanup, and any session that shares the catalog can query the tables by name.

A table that is replaced as a whole is a view of its newest folder: no session keeps an outdated
list of its files. A partitioned table is an external one whose partitions each name their folder,
so a filter on the partition reads only that one. Earlier folders stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.functions import sql


class TableStore:
    """The tables of one catalog database, with their files under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or f"flatload_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql.ident(self.database)}")

    def name(self, table: str) -> str:
        """The table's full name, quoted for SQL."""
        return f"{sql.ident(self.database)}.{sql.ident(table)}"

    def _written(self, table: str, df: DataFrame) -> str:
        path = f"{self.location}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace all rows of ``table`` by ``df``, creating it if missing.

        Returns the rows written, which stay readable after later replaces.
        """
        path = self._written(table, df)
        columns = ", ".join(map(sql.ident, df.columns))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS SELECT {columns} FROM parquet.{sql.ident(path)}")
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_partition(self, table: str, df: DataFrame, column: str, value: str) -> None:
        """Replace the rows whose ``column`` is ``value`` by ``df``, which holds only such rows."""
        if not value:
            raise ValueError(f"an empty {column} can't name a partition")
        path, name = self._written(table, df.drop(column)), self.name(table)
        columns = ", ".join(f"{sql.ident(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                       f"PARTITIONED BY ({sql.ident(column)}) LOCATION {sql.text(f'{self.location}/{table}')}")
        partition = f"PARTITION ({sql.ident(column)} = {sql.text(value)})"
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION {sql.text(path)}")
        self.spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {sql.text(path)}")

    def partitions(self, table: str) -> list[str]:
        """The names of a partitioned table's partitions, empty ones too."""
        shown = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [unquote(r["partition"].split("=", 1)[1]) for r in shown]

    def drop_partitions(self, table: str, column: str, values: Iterable[str]) -> None:
        """Take partitions out of the table; their files stay."""
        for value in values:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({sql.ident(column)} = {sql.text(value)})")

    def define(self, table: str, query: str) -> None:
        """Give a query over other tables a name of its own."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS {query}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        """The table's rows as of now."""
        return self.spark.table(self.name(table))


def row_counts(store: TableStore, names: list[str]) -> DataFrame:
    """``table_name, row_count`` of each table, read back after a run."""
    counts = [store.read(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = counts[0]
    for one in counts[1:]:
        out = out.unionByName(one)
    return out
