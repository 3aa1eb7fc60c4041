"""Why a line cannot be loaded.

Reasons, first match wins: ``blank`` (empty or white space only),
``malformed`` (not exactly one JSON value, white space around it allowed),
``not_object`` (a JSON value other than an object or ``null``) and
``undeclared_name`` (its string record has a name that is not a declared
column of the dataset, compared exactly). Good lines get NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.functions import sql
from flatload.functions.pyvalues import UNDECLARED
from flatload.functions.records import declared_values
from flatload.operators.parse import fail_unless

# How the message of a run that met a bad line begins.
BAD_LINE = "bad line in"


def undeclared_names(record: Column, dataset: Dataset) -> Column:
    """The record's names that the dataset does not declare, in record order."""
    return F.array_except(F.map_keys(record), dataset.declared_array())


def checked_rows(lines: DataFrame, dataset: Dataset, columns: Sequence[str] | None = None,
                 keep: Sequence[str] = ("folder", "line")) -> DataFrame:
    """``keep`` and ``reason`` of every line, plus its texts under the given declared columns.

    Without ``columns`` all declared ones are returned. ``reason`` is NULL for a good line.
    """
    columns = dataset.columns if columns is None else columns
    parsed = lines.select(*keep, declared_values("line", dataset.columns, columns).alias("_parsed"))
    return parsed.selectExpr(*[sql.ident(c) for c in keep], "_parsed.reason AS reason",
                             *[f"_parsed.c{i} AS {sql.ident(c)}" for i, c in enumerate(columns)])


def require_good(checked: DataFrame, dataset: Dataset) -> DataFrame:
    """Pass rows through, failing the job at the first bad line.

    Used inside a write, so a bad line stops the job before anything is
    committed and the target keeps its previous rows.
    """
    message = F.concat(F.lit(f"{BAD_LINE} {dataset.file_name} of folder "),
                       F.coalesce(F.col("folder"), F.lit("?")), F.lit(": "),
                       F.col("reason"))
    return checked.filter(fail_unless(F.col("reason").isNull(), message))


def bad_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """``dataset, folder, line, reason`` for every bad line, repeats kept."""
    return (checked_rows(lines, dataset, ())
            .filter(F.col("reason").isNotNull())
            .select(F.lit(dataset.name).alias("dataset"), "folder", "line", "reason"))
