"""SQL text for wide projections.

Building one Column object per declared column costs several calls into the
JVM each; a table with a hundred columns then spends seconds on the driver
before any task runs. Wide projections are therefore written as SQL
expression strings and handed to ``selectExpr`` in a single call.
"""

from __future__ import annotations

from collections.abc import Sequence


def ident(name: str) -> str:
    """A column name quoted for SQL: ``attributes_DietaryRestrictions_dairy-free``."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(values: Sequence[str]) -> str:
    """An array literal of strings; ``array()`` typed as strings when empty."""
    if not values:
        return "CAST(array() AS ARRAY<STRING>)"
    return "array(" + ", ".join(text(v) for v in values) + ")"


def lookups(map_column: str, names: Sequence[str]) -> list[str]:
    """``map['name'] AS name`` for each name: NULL when the map lacks it."""
    return [f"{ident(map_column)}[{text(n)}] AS {ident(n)}" for n in names]


def struct_of(names: Sequence[str]) -> str:
    """``named_struct('a', a, 'b', b, ...)`` over the named columns."""
    return "named_struct(" + ", ".join(f"{text(n)}, {ident(n)}" for n in names) + ")"

