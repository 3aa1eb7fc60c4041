"""Flattening views of parsed lines: names, values and embedded dicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatload.functions import pyvalues as pv
from flatload.functions.records import member_record, object_entries
from flatload.operators.parse import LOADABLE, with_string_record


def stringify_values(lines: DataFrame, keep: Sequence[str] = ("folder", "line")) -> DataFrame:
    """``keep`` columns plus ``record``: each loadable line's string record.

    Lines that are neither an object nor ``null`` are skipped.
    """
    parsed = with_string_record(lines)
    return parsed.filter(F.col("status").isin(*LOADABLE)).select(*keep, "record")


def flatten_nested(lines: DataFrame, keep: Sequence[str] = ("folder", "line")) -> DataFrame:
    """One row per object line and flattened name: ``keep, name, value``.

    Only real JSON objects expand; a string holding a dict literal stays a
    leaf. Lines that are not objects are skipped.
    """
    parsed = with_string_record(lines, expand_literals=False)
    return (parsed.filter(F.col("status") == pv.OBJECT)
            .select(*keep, F.explode("record").alias("name", "value")))


def flatten_with_prefix(lines: DataFrame, key: str, prefix: str, names: Sequence[str],
                        id_name: str) -> DataFrame:
    """Flatten only the value under ``key`` into fixed columns ``prefix_<name>``.

    An object or dict-literal string gives its children; null, absent and
    any other value give an empty record, so every column is NULL. The
    result has ``folder``, ``id_name`` (from the line's string record) and
    one column per entry of ``names``; other children are ignored.
    """
    parsed = lines.select("folder", member_record(F.col("line"), key, prefix, id_name).alias("_m"))
    cols = [F.col("_m.record").getItem(f"{prefix}_{n}").alias(f"{prefix}_{n}") for n in names]
    return (parsed.filter(F.col("_m.status") == pv.OBJECT)
            .select("folder", F.col("_m.id").alias(id_name), *cols))


def detect_embedded_dicts(lines: DataFrame, parent: str, id_name: str) -> DataFrame:
    """Per string value of the object under ``parent``: is it a dict literal?

    Returns ``folder, id_name, attribute, is_dict``. Parents that are null,
    absent or not an object give no rows.
    """
    parsed = lines.select("folder", object_entries(F.col("line"), [(parent,)], id_name).alias("_e"))
    return (parsed.filter(F.col("_e.status") == pv.OBJECT)
            .select("folder", F.col("_e.id").alias(id_name),
                    F.explode(F.col("_e.levels")[0]).alias("e"))
            .filter(F.col("e.kind") == pv.KIND_STRING)
            .select("folder", id_name, F.col("e.key").alias("attribute"),
                    F.col("e.is_dict_literal").alias("is_dict")))


def expand_embedded_dicts(lines: DataFrame, parent: str, id_name: str) -> DataFrame:
    """String-record names under ``parent``: ``folder, id_name, name, value``.

    Real objects and dict-literal strings are both replaced by their
    children, recursively, so one row per resulting name.
    """
    parsed = with_string_record(lines)
    return (parsed.filter(F.col("status") == pv.OBJECT)
            .select("folder", F.col("record").getItem(id_name).alias(id_name),
                    F.explode("record").alias("name", "value"))
            .filter(F.col("name").startswith(parent)))
