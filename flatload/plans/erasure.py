"""Erase people's lines from delivered files and from the table merged from them.

Only files that hold such a line are written anew; a later rebuild reads those in
place of the delivered ones. No intermediate result is stored, since it would keep
what has to go: the lines are parsed once to count and again where a file is rewritten.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.functions.pyvalues import OBJECT
from flatload.functions.records import leaf_text
from flatload.plans import loads
from flatload.sources.lines import LineTables, spread
from flatload.sources.tables import TableStore

FILE = ["folder", "file_name"]
ERASURES = "erasures"


def mark_lines(lines: DataFrame, ids: Collection[str], name: str = "user_id") -> DataFrame:
    """``lines`` plus ``erased``: whether a line belongs to one of the ``ids``.

    An object belongs to the id that its record has under ``name``; an id mentioned
    elsewhere in it does not count, and a null is nobody's. A line that isn't an object,
    such as a truncated one, can't be told apart and belongs to every id in its text.
    """
    ids = sorted(set(ids))
    if not ids or "" in ids:
        raise ValueError("ids to erase must be given and not be empty")
    parsed = lines.withColumn("_user", leaf_text("line", name))
    mentioned = F.exists(F.lit(ids), lambda i: F.contains("line", i))
    erased = F.when(F.col("_user.status") == OBJECT, F.col("_user.text").isin(ids)).otherwise(mentioned)
    return parsed.withColumn("erased", F.coalesce(erased, F.lit(False))).drop("_user")


def _rewritten(dataset: Dataset) -> str:
    return f"{dataset.name}_lines_rewritten"


def what_is_left(store: TableStore, source: LineTables, dataset: Dataset) -> LineTables:
    """``source`` with the files that an erasure has rewritten in ``store`` in place of the delivered ones."""
    if not store.exists(_rewritten(dataset)):
        return source
    stored, lines = store.read(_rewritten(dataset)), source.all_lines(dataset.name)
    kept = lines.join(stored.where("line IS NULL").select(*FILE), FILE, "left_anti").select(*lines.columns)
    return LineTables({**source.tables, dataset.name: kept.unionByName(stored.where("line IS NOT NULL"))})


def erase_lines(store: TableStore, source: LineTables, dataset: Dataset, ids: Collection[str], key: str,
                table_name: str, name: str = "user_id") -> LineTables:
    """Erase the lines of ``ids`` from every file of a line table; return the source that is left.

    All files count, those that no load reads included. Writes three tables: ``erasures``
    (``folder, file_name, kept_lines, erased_lines`` of every file), ``<dataset>_lines_rewritten`` with
    the files written anew, and the merged table ``table_name`` over ``key``. :func:`what_is_left` reads
    the rewritten files in any later session. Folders that these tables no longer name stay until their
    operator removes them, and so do the delivered files.
    """
    lines = what_is_left(store, source, dataset).all_lines(dataset.name)
    counts = mark_lines(spread(lines.select(*FILE, "line")), ids, name).groupBy(*FILE).agg(
        F.count_if(~F.col("erased")).alias("kept_lines"), F.count_if("erased").alias("erased_lines"))
    # one row per file: small beside the lines, and Spark broadcasts it where it fits
    affected = store.replace(ERASURES, counts).where("erased_lines > 0").select(*FILE)
    rewritten = mark_lines(spread(lines.join(affected, FILE, "left_semi")), ids, name).where("NOT erased").select(*lines.columns)
    # a row without a line names a rewritten file, of which nothing may be left
    marks = affected.select([F.col(c) if c in FILE else F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in lines.columns])
    stored = rewritten.unionByName(marks)
    if store.exists(_rewritten(dataset)):
        stored = stored.unionByName(store.read(_rewritten(dataset)).join(affected, FILE, "left_anti").select(*lines.columns))
    store.replace(_rewritten(dataset), stored)
    left = what_is_left(store, source, dataset)
    loads.rebuild_merged(store, left, dataset, key, table_name)
    return left


def busiest(source: LineTables, dataset: Dataset, name: str = "user_id") -> str:
    """The id with most lines in the dataset's own files, the smallest of several."""
    found = source.lines(dataset).select(leaf_text("line", name).alias("_user")).where("_user.text <> ''")
    first = found.groupBy("_user.text").count().orderBy(F.desc("count"), "text").first()
    if first is None:
        raise ValueError(f"no line of {dataset.file_name} has a {name}")
    return first["text"]
