"""Loads: delivery files into all-text tables.

Each load is one Spark job per table with no shuffle: scan the file's lines,
parse and flatten them in an Arrow UDF, check every line, project the
declared columns and write them to a new folder. A bad line fails the job
before the table's name points there, so the table keeps its previous rows; a
killed run leaves a folder that nothing names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.datasets import Dataset
from flatload.functions.records import strip_cr
from flatload.operators import merge
from flatload.functions import sql
from flatload.operators.validate import BAD_LINE, checked_rows, require_good
from flatload.sources.tables import TableStore, row_counts

REJECTED = "rejected"


def _declared(df: DataFrame, dataset: Dataset, keep=()) -> DataFrame:
    return df.selectExpr(*[sql.ident(c) for c in (*keep, *dataset.columns)])


def load_table(store: TableStore, source, dataset: Dataset,
               folders: Iterable[str], table_name: str | None = None) -> DataFrame:
    """Replace ``dataset``'s table with one row per line of its file in ``folders``.

    Repeats and re-deliveries are kept; nothing is merged by id. Any bad
    line fails the run and the table keeps its previous rows. Returns the
    rows written.
    """
    rows = require_good(checked_rows(source.lines(dataset, list(folders)), dataset), dataset)
    return store.replace(table_name or dataset.table_name, _declared(rows, dataset))


def load_folder(store: TableStore, source, datasets: Mapping[str, Dataset],
                folder: str) -> DataFrame:
    """Refresh every dataset's table from one delivery folder.

    Returns ``table_name, row_count`` read back from the tables. A bad line
    in any file fails the run; that file's table keeps its previous rows.
    A folder that lacks a file, or has no line in it, fails before any
    table changes: a mistyped name must not empty them.
    """
    missing = [d.file_name for d in datasets.values() if source.lines(d, [folder]).isEmpty()]
    if missing:
        raise FileNotFoundError(f"folder {folder!r} lacks {', '.join(missing)}")
    return load_folders(store, source, datasets, [folder])


def load_folders(store: TableStore, source, datasets: Mapping[str, Dataset],
                 folders: Iterable[str]) -> DataFrame:
    """Rebuild every dataset's table from the files of several folders together.

    The tables are independent, so their loads run as concurrent Spark jobs:
    the small files' tasks fill cores the largest file leaves idle. Every
    load runs to its end; then the first failure, if any, is raised. A
    failed table keeps its previous rows, the others are replaced.
    """
    folders = sorted(set(folders))
    if not folders:
        raise ValueError("at least one folder is needed")
    run_together([lambda d=d: load_table(store, source, d, folders) for d in datasets.values()])
    return row_counts(store, [d.table_name for d in datasets.values()])


def run_together(steps: list) -> list:
    """Run independent steps as concurrent Spark jobs from driver threads.

    Every step runs to its end; then the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        pending = [pool.submit(step) for step in steps]
    errors = [f.exception() for f in pending if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in pending]


def load_folder_with_quarantine(store: TableStore, source, datasets: Mapping[str, Dataset],
                                folder: str) -> DataFrame:
    """Load the good lines of one folder and replace ``rejected`` with the bad ones.

    Each file is parsed once: its checked rows are persisted (spilling to
    disk as needed) and split into the table rows and the reject rows. The
    three tables are written by concurrent jobs.
    """
    checked = {name: checked_rows(source.lines(d, [folder]), d).persist(StorageLevel.MEMORY_AND_DISK)
               for name, d in datasets.items()}
    try:
        run_together([
            lambda name=name, dataset=dataset: store.replace(
                dataset.table_name, _declared(checked[name].filter(F.col("reason").isNull()), dataset))
            for name, dataset in datasets.items()])
        rejected = None
        for name, rows in checked.items():
            part = (rows.filter(F.col("reason").isNotNull())
                    .select(F.lit(name).alias("dataset"), "folder", "line", "reason"))
            rejected = part if rejected is None else rejected.unionByName(part)
        store.replace(REJECTED, rejected)
    finally:
        for rows in checked.values():
            rows.unpersist()
    return row_counts(store, [d.table_name for d in datasets.values()] + [REJECTED])


def load_folder_partition(store: TableStore, source, dataset: Dataset, folder: str,
                          table_name: str) -> None:
    """Replace only ``folder``'s rows of a table partitioned by folder.

    The rows follow :func:`load_table` for that one folder, with a leading
    ``folder`` column. A bad line fails the step and no partition changes.
    """
    rows = require_good(checked_rows(source.lines(dataset, [folder]), dataset), dataset)
    store.replace_partition(table_name, _declared(rows, dataset, ("folder",)), "folder", folder)


def load_partitions(store: TableStore, source, dataset: Dataset, folders: Iterable[str],
                    table_name: str) -> list[tuple[str, str | None]]:
    """Load folders one after another into a table partitioned by folder.

    Returns ``(folder, error)`` per step; a failed step is reported and
    skipped, and leaves every partition as it was.
    """
    outcome = []
    for folder in folders:
        try:
            load_folder_partition(store, source, dataset, folder, table_name)
            outcome.append((folder, None))
        except Exception as exc:
            if BAD_LINE not in str(exc):
                raise  # only a bad line is a fault of the folder alone
            outcome.append((folder, str(exc).splitlines()[0][:200]))
    return outcome


def delivered_versions(lines: DataFrame, dataset: Dataset, key: str,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Good lines as versions of ``key``: declared columns, ``_folder``, ``_line``.

    Bad lines and records whose key is absent or null are skipped. Given
    ``columns``, the key among them, only those are carried.
    """
    return good_versions(checked_rows(lines, dataset, columns), key)


def good_versions(checked: DataFrame, key: str) -> DataFrame:
    """The rows of :func:`checked_rows` that are versions of some ``key``."""
    return (checked.filter(F.col("reason").isNull() & F.col(key).isNotNull() & (F.col(key) != "None"))
            .withColumn("line", strip_cr("line")).drop("reason")
            .withColumnsRenamed({"folder": merge.FOLDER, "line": merge.LINE}))


def merge_folder(store: TableStore, source, dataset: Dataset, folder: str, key: str,
                 table_name: str) -> None:
    """Upsert one folder's versions into a table keyed by ``key``.

    Only the folder's own rows are read and written, whatever the table
    holds. Applying a folder twice, or an older folder after a newer one,
    changes nothing. ``table_name`` reads as the latest version of every key.
    """
    delivered = delivered_versions(source.lines(dataset, [folder]), dataset, key)
    merge_step(store, table_name, delivered, dataset, key, folder)


def _steps(table_name: str) -> str:
    return f"{table_name}_steps"


def merge_step(store: TableStore, table_name: str, delivered: DataFrame, dataset: Dataset, key: str,
               step: str) -> None:
    """Add delivered versions to a merged table as the step of that name, replacing its earlier run."""
    _store_step(store, table_name, merge.latest_per_key(delivered, key, dataset.columns), dataset, key, step)


def _store_step(store: TableStore, table_name: str, latest: DataFrame, dataset: Dataset, key: str, step: str) -> None:
    store.replace_partition(_steps(table_name), latest.withColumn(merge.STEP, F.lit(step)), merge.STEP, step)
    if not store.exists(table_name):
        store.define(table_name, merge.latest_query(store.name(_steps(table_name)), key, dataset.columns))


def compact(store: TableStore, table_name: str, dataset: Dataset, key: str) -> None:
    """Fold the steps of a merged table into one, which makes reading it cheaper.

    Steps written in the meantime stay as they are. Until the old ones are taken out, readers
    find some versions twice and choose the same.
    """
    steps = store.partitions(_steps(table_name))
    stored = store.read(_steps(table_name)).where(F.col(merge.STEP).isin(steps))
    latest = merge.latest_per_key(stored, key, dataset.columns, merge.STEP)
    _store_step(store, table_name, latest, dataset, key, _folded())
    store.drop_partitions(_steps(table_name), merge.STEP, steps)


def _folded() -> str:
    """A new name for folded steps, which sorts before those of folders and batches."""
    return f"!{uuid.uuid4().hex[:12]}"


def rebuild_merged(store: TableStore, source, dataset: Dataset, key: str, table_name: str) -> None:
    """Replace a merged table, with all its steps, by the latest versions of what ``source`` holds now."""
    steps = store.partitions(_steps(table_name)) if store.exists(_steps(table_name)) else []
    merge_step(store, table_name, delivered_versions(source.lines(dataset), dataset, key), dataset, key, _folded())
    store.drop_partitions(_steps(table_name), merge.STEP, steps)


def withdraw_folder(store: TableStore, dataset: Dataset, key: str, folder: str, table_name: str) -> DataFrame:
    """Take a folder's versions back out of a merged table; return ``table_name, id, change`` of the rows that differ.

    A key that only this folder delivered is ``removed``, one with an earlier version is ``restored``
    to it. The folder's step leaves the table, no other row is written, and merging the folder again
    brings it back. Steps that were folded by :func:`compact` no longer hold earlier versions, so a
    folder among them raises an error; :func:`rebuild_merged` makes such a table anew.
    """
    steps = store.read(_steps(table_name))
    of_folder = F.col(merge.FOLDER) == folder
    if not steps.where(of_folder & (F.col(merge.STEP) != folder)).isEmpty():
        raise ValueError(f"folder {folder!r} was folded into other steps of {table_name}")
    own = steps.where(F.col(merge.STEP) == folder).select(key)
    latest = merge.latest_per_key(steps.join(own, key, "left_semi"), key, dataset.columns, merge.STEP)
    was = store.replace(f"{table_name}_withdrawn", latest.where(of_folder).drop(merge.FOLDER))
    store.drop_partitions(_steps(table_name), merge.STEP, [folder])
    record = F.expr(sql.struct_of(dataset.columns))
    now = store.read(table_name).select(F.col(key).alias("id"), record.alias("now"))
    return (was.select(F.col(key).alias("id"), record.alias("was")).join(now, "id", "left").where("NOT was <=> now")
            .select(F.lit(dataset.table_name).alias("table_name"), "id", F.when(F.col("now").isNull(), "removed").otherwise("restored").alias("change")))


def merge_all(source, dataset: Dataset, key: str, folders: Iterable[str] | None = None,
              columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of every key over all folders, in one aggregation.

    Equals applying :func:`merge_folder` to each folder in name order. Given
    ``columns``, only those and the key are carried.
    """
    if columns is not None:
        columns = [c for c in dataset.columns if c == key or c in columns]
    delivered = delivered_versions(source.lines(dataset, folders), dataset, key, columns)
    return merge.latest_per_key(delivered, key, columns or dataset.columns).drop(merge.FOLDER)
