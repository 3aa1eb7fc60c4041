"""Keep the latest version of each key across deliveries.

A version is one loadable line laid onto the declared columns, tagged with
its delivery folder. Folder names sort in time order, so the greatest folder
wins; arrival time is ignored and a late file never overrides a later
folder. Within one folder the greatest raw line (trailing CR removed, code
point order) wins.

A merged table is a named query over its steps, which hold the latest version
of each key that a step delivered. A step writes only its own rows; readers choose
among the steps. Both choices are an aggregation with ``max_by`` over a struct, so
each task combines its own rows before the shuffle: a key delivered many
times costs one row per task, not one row per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.functions import sql

FOLDER = "_folder"
LINE = "_line"
STEP = "_step"


def _chosen(columns: Sequence[str], key: str, within: str) -> tuple[str, list[str]]:
    """SQL for a key's greatest version as ``_v``, and for the columns taken from it."""
    value = sql.struct_of([c for c in columns if c != key])
    return (f"max_by({value}, {sql.struct_of([FOLDER, within])})",
            [sql.ident(c) if c == key else f"_v.{sql.ident(c)} AS {sql.ident(c)}" for c in columns])


def latest_per_key(versions: DataFrame, key: str, columns: Sequence[str], within: str = LINE) -> DataFrame:
    """One row per non-NULL ``key``: ``columns`` and ``_folder`` of its greatest version.

    The greatest folder wins, then the greatest text in ``within``: the raw
    line of delivered versions, the step of rows stored in a merged table.
    """
    greatest, taken = _chosen([*columns, FOLDER], key, within)
    return (versions.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.expr(greatest).alias("_v")).selectExpr(*taken))


def latest_query(table: str, key: str, columns: Sequence[str]) -> str:
    """SQL for the latest version of every key over the steps of a merged table."""
    greatest, taken = _chosen(columns, key, STEP)
    return f"SELECT {', '.join(taken)} FROM (SELECT {sql.ident(key)}, {greatest} AS _v FROM {table} GROUP BY {sql.ident(key)})"
