"""Column functions that turn raw JSON lines into records.

The parse and the Python-literal rules run in Arrow-batched UDFs (one call
per batch of lines, never per row through pickling). Each UDF returns a
struct whose ``status`` is ``object``, ``null``, ``blank``, ``malformed`` or
``not_object``, so callers can branch on it with native expressions.
Everything around the UDFs (line masks, CR handling, typed columns) is a
native Spark expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatload.functions import pyvalues as pv

RECORD_MAP = T.MapType(T.StringType(), T.StringType())

RECORD_STRUCT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("record", RECORD_MAP),
])

ENTRY_STRUCT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_dict_literal", T.BooleanType()),
    T.StructField("size", T.IntegerType()),
])

MEMBER_STRUCT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("record", RECORD_MAP),
])

ENTRIES_STRUCT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("levels", T.ArrayType(T.ArrayType(ENTRY_STRUCT))),
])

DEPTH_STRUCT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])

_PA_MAP = pa.map_(pa.string(), pa.string())
_PA_ENTRY = pa.struct([
    ("key", pa.string()),
    ("kind", pa.string()),
    ("text", pa.string()),
    ("is_dict_literal", pa.bool_()),
    ("size", pa.int32()),
])

# Characters Python's str.strip() removes that Java's Unicode \s does not.
_BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"


def _texts(values: list[str | None]) -> pa.Array:
    """Strings as Arrow text; only if some can't be stored as UTF-8 are they repaired."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        return pa.array([pv.repair_text(v) for v in values], pa.string())


def _status_array(statuses: list[str]) -> pa.Array:
    return pa.array(statuses, type=pa.string())


class _MapBuilder:
    """Collects one ordered string map per row straight into Arrow buffers."""

    def __init__(self):
        self.offsets = [0]
        self.nulls: list[bool] = []
        self.keys: list[str] = []
        self.values: list[str] = []

    def add(self, pairs: list[tuple[str, str]] | None) -> None:
        self.nulls.append(pairs is None)
        for k, v in pairs or ():
            self.keys.append(k)
            self.values.append(v)
        self.offsets.append(len(self.keys))

    def finish(self) -> pa.Array:
        try:
            keys = pa.array(self.keys, pa.string())
        except UnicodeEncodeError:
            return self._repaired().finish()
        return pa.MapArray.from_arrays(pa.array(self.offsets, pa.int32()), keys,
                                       _texts(self.values), mask=pa.array(self.nulls, pa.bool_()))

    def _repaired(self) -> "_MapBuilder":
        """The same maps with storable names; of names that become equal the later value stays."""
        out = _MapBuilder()
        for null, start, end in zip(self.nulls, self.offsets, self.offsets[1:]):
            pairs = {pv.repair_text(k): v for k, v in zip(self.keys[start:end], self.values[start:end])}
            out.add(None if null else list(pairs.items()))
        return out


def _lists(offsets: list[int], nulls: list[bool], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values,
                                    mask=pa.array(nulls, pa.bool_()))


def _records(lines: pa.Array, expand_literals: bool) -> pa.Array:
    statuses, maps = [], _MapBuilder()
    for line in lines.to_pylist():
        status, obj = pv.parse_line(line)
        statuses.append(status)
        if obj is None:
            maps.add(None)
            continue
        maps.add(pv.string_record(obj, "", expand_literals))
    return pa.StructArray.from_arrays([_status_array(statuses), maps.finish()],
                                      names=["status", "record"])


def _declared_values(lines: pa.Array, declared: frozenset[str], wanted: tuple[str, ...]) -> pa.Array:
    reasons, columns = [], [[] for _ in wanted]
    for line in lines.to_pylist():
        status, obj = pv.parse_line(line)
        record = {} if obj is None else dict(pv.string_record(obj))
        if obj is None:
            reasons.append(status)
        else:
            reasons.append(None if declared.issuperset(record) else pv.UNDECLARED)
        for name, values in zip(wanted, columns):
            values.append(record.get(name))
    return pa.StructArray.from_arrays([_status_array(reasons), *[_texts(c) for c in columns]],
                                      names=["reason", *[f"c{i}" for i in range(len(wanted))]])


def _id_text(obj: dict | None, id_name: str | None) -> str | None:
    return dict(pv.string_record(obj)).get(id_name) if obj and id_name else None


def _leaf_texts(lines: pa.Array, name: str) -> pa.Array:
    statuses, texts = [], []
    for line in lines.to_pylist():
        status, obj = pv.parse_line(line)
        value = pv.flatten_into({}, obj).get(name) if obj else None
        statuses.append(status)
        texts.append(None if value is None else pv.render(value))
    return pa.StructArray.from_arrays([_status_array(statuses), _texts(texts)], names=["status", "text"])


def _unquoted_texts(rows: pa.Array) -> pa.Array:
    texts = rows.flatten().to_pylist()
    found = _texts([None if t == "None" else pv.unquoted(t) for t in texts])
    offsets = np.concatenate(([0], np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False)))).astype("int32")
    return pa.ListArray.from_arrays(pa.array(offsets), found)


def _member_records(lines: pa.Array, key: str, prefix: str, id_name: str) -> pa.Array:
    statuses, ids, maps = [], [], _MapBuilder()
    for line in lines.to_pylist():
        status, obj = pv.parse_line(line)
        statuses.append(status)
        ids.append(_id_text(obj, id_name))
        maps.add(None if obj is None else pv.member_record(obj, key, prefix))
    return pa.StructArray.from_arrays([_status_array(statuses), _texts(ids), maps.finish()],
                                      names=["status", "id", "record"])


def _entries(lines: pa.Array, paths: tuple[tuple[str, ...], ...], id_name: str | None) -> pa.Array:
    statuses, ids = [], []
    columns: tuple[list, ...] = ([], [], [], [], [])
    inner_offsets, inner_nulls = [0], []
    outer_offsets, outer_nulls = [0], []
    for line in lines.to_pylist():
        status, obj = pv.parse_line(line)
        statuses.append(status)
        ids.append(_id_text(obj, id_name))
        outer_nulls.append(obj is None)
        if obj is not None:
            for path in paths:
                node = pv.object_at(obj, path)
                inner_nulls.append(node is None)
                for key, kind, text, lit, size in pv.entries(node) if node is not None else ():
                    columns[0].append(key)
                    columns[1].append(kind)
                    columns[2].append(text)
                    columns[3].append(lit)
                    columns[4].append(size)
                inner_offsets.append(len(columns[0]))
        outer_offsets.append(len(inner_nulls))
    values = pa.StructArray.from_arrays(
        [_texts(columns[0]), pa.array(columns[1], pa.string()),
         _texts(columns[2]), pa.array(columns[3], pa.bool_()),
         pa.array(columns[4], pa.int32())],
        fields=list(_PA_ENTRY))
    levels = _lists(outer_offsets, outer_nulls, _lists(inner_offsets, inner_nulls, values))
    return pa.StructArray.from_arrays([_status_array(statuses), _texts(ids), levels],
                                      names=["status", "id", "levels"])


def _depths(lines: pa.Array) -> pa.Array:
    statuses, depths = [], []
    for line in lines.to_pylist():
        status, obj = pv.parse_line(line)
        statuses.append(status)
        depths.append(None if obj is None else pv.record_depth(obj))
    return pa.StructArray.from_arrays(
        [_status_array(statuses), pa.array(depths, type=pa.int32())], names=["status", "depth"]
    )


def _udf(fn, return_type):
    """An Arrow UDF that Catalyst keeps in place.

    The UDFs are deterministic, but marking them otherwise stops the
    optimizer from copying a UDF into filters that it pushes below a
    repartition, which would parse every line twice.
    """
    return F.arrow_udf(fn, return_type).asNondeterministic()


def string_record(line: Column | str, expand_literals: bool = True) -> Column:
    """``struct<status, record map<string,string>>`` of each raw line.

    With ``expand_literals`` false only real JSON objects are flattened and
    dict-literal strings stay leaves.
    """
    if expand_literals:
        fn = _udf(lambda a: _records(a, True), RECORD_STRUCT)
    else:
        fn = _udf(lambda a: _records(a, False), RECORD_STRUCT)
    return fn(_col(line))


def declared_values(line: Column | str, declared: Sequence[str], wanted: Sequence[str]) -> Column:
    """``struct<reason, c0, c1, ...>``: why a line is bad, and its texts of the ``wanted`` names.

    Names outside ``declared`` make a line bad. Only what is wanted leaves the Python worker.
    """
    names, columns = frozenset(declared), tuple(wanted)
    result = T.StructType([T.StructField(n, T.StringType())
                           for n in ("reason", *[f"c{i}" for i in range(len(columns))])])
    return _udf(lambda a: _declared_values(a, names, columns), result)(_col(line))


def leaf_text(line: Column | str, name: str) -> Column:
    """``struct<status, text>``: the text that a line's record has under ``name``.

    Unlike in the record, a null value is NULL, so it differs from the text ``None``.
    """
    result = T.StructType([T.StructField(n, T.StringType()) for n in ("status", "text")])
    return _udf(lambda a: _leaf_texts(a, name), result)(_col(line))


def unquoted_texts(texts: Column | str) -> Column:
    """An array of texts with quoted Python strings replaced by what they hold, and ``None`` by NULL."""
    return _udf(_unquoted_texts, T.ArrayType(T.StringType()))(_col(texts))


def member_record(line: Column | str, key: str, prefix: str, id_name: str) -> Column:
    """Record of only the top-level value under ``key``, named under ``prefix``.

    ``id`` is the text that the whole line's record has under ``id_name``.
    """
    fn = _udf(lambda a: _member_records(a, key, prefix, id_name), MEMBER_STRUCT)
    return fn(_col(line))


def object_entries(line: Column | str, paths: Sequence[Sequence[str]], id_name: str | None = None) -> Column:
    """Entries of the objects at each key path (``()`` is the top level).

    ``levels[i]`` lists ``(key, kind, text, is_dict_literal, size)`` for the
    real JSON object at ``paths[i]``, or is NULL when that value is not one.
    ``id`` is the text that the line's record has under ``id_name``.
    """
    frozen = tuple(tuple(p) for p in paths)
    fn = _udf(lambda a: _entries(a, frozen, id_name), ENTRIES_STRUCT)
    return fn(_col(line))


def nesting_depth(line: Column | str) -> Column:
    """``struct<status, depth>``: how deep each line nests, literals included."""
    fn = _udf(_depths, DEPTH_STRUCT)
    return fn(_col(line))


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of white space only (a lone CR included)."""
    return _col(line).rlike(_BLANK_PATTERN)


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing CR, as an LF-only reader of CRLF text gives."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - F.lit(1))).otherwise(c)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
