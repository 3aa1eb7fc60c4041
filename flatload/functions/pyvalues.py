"""Python value rules for turning one JSON line into a flat string record.

A delivered line is one JSON object. Its string record is built like this:

* keys are walked in document order; a key repeated within one object keeps
  its last value at its first position (plain ``dict`` semantics);
* a real object, or a string whose first character is ``{`` and which is a
  Python dict literal, is replaced by its children, named ``parent_child``
  (no separator under an empty parent name), recursively;
* every other value is a leaf rendered by Python's ``str()``: strings
  verbatim, ``True``/``False``, ``None``, shortest float form (``1e-05``),
  Python list form for arrays;
* when two paths give one name, the later one wins at the first position.

Only these per-value rules live here, as plain functions over one line. They
run inside Arrow-batched UDFs (see :mod:`flatload.functions.records`); Spark
splits the lines into partitions and does all grouping, joining and writing.
"""

from __future__ import annotations

import ast
import functools
import json
import re
import sys

# Line statuses. The first three are the reasons a line cannot be loaded.
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
OBJECT = "object"
NULL = "null"
# Why a line that parses to an object may still not be loaded.
UNDECLARED = "undeclared_name"

# JSON kinds of a value, as reported by the profiling jobs.
KIND_OBJECT = "object"
KIND_ARRAY = "array"
KIND_STRING = "string"
KIND_INTEGER = "integer"
KIND_FLOAT = "float"
KIND_BOOLEAN = "boolean"
KIND_NULL = "null"

# Data decides how long numbers are and how deeply objects nest: lift the
# interpreter's guards, which would turn such lines into errors.
sys.set_int_max_str_digits(0)
sys.setrecursionlimit(max(sys.getrecursionlimit(), 100_000))


# One quoted Python string without bare line breaks, in which a backslash escapes what follows.
_QUOTED = re.compile(r"""u?('([^'\\\r\n]|\\.)*'|"([^"\\\r\n]|\\.)*")""", re.DOTALL)


def parse_line(text: str | None) -> tuple[str, dict | None]:
    """Parse one raw line; return its status and, for objects, the dict.

    The line ``null`` is an empty record. Surrounding JSON white space,
    including a trailing CR, is allowed; anything else around the single
    JSON value makes the line malformed. ``NaN`` and ``Infinity`` are numbers.
    """
    if text is None or not text.strip():
        return BLANK, None
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return MALFORMED, None
    if value is None:
        return NULL, {}
    if not isinstance(value, dict):
        return NOT_OBJECT, None
    return OBJECT, value


def dict_literal(value) -> dict | None:
    """Return the dict a string spells as a Python literal, else ``None``.

    Only strings whose very first character is ``{`` qualify, so a leading
    space, JSON ``true``/``null``, sets and the empty string stay text. Any
    string that cannot be evaluated as a literal also stays text. The caller
    must not modify the returned dict: results are shared through a cache,
    since the same attribute literals recur on many lines.
    """
    if not isinstance(value, str) or not value or value[0] != "{":
        return None
    return _evaluate_literal(value)


@functools.lru_cache(maxsize=8192)
def _evaluate_literal(value: str) -> dict | None:
    try:
        parsed = ast.literal_eval(value)
    except Exception:
        return None
    return parsed if isinstance(parsed, dict) else None


@functools.lru_cache(maxsize=8192)
def unquoted(text: str | None) -> str | None:
    """The string that a text spells as one quoted Python string, else the text itself.

    A leading ``u`` may come before the quotes. Two strings side by side are not one.
    """
    if text is None or not _QUOTED.fullmatch(text):
        return text
    try:
        return ast.literal_eval(text)
    except Exception:
        return text


def _child_object(value, expand_literals: bool) -> dict | None:
    if isinstance(value, dict):
        return value
    if expand_literals:
        return dict_literal(value)
    return None


def flatten_into(out: dict, obj: dict, prefix: str = "", expand_literals: bool = True) -> dict:
    """Flatten ``obj`` into ``out`` under ``prefix``; later names win in place."""
    for key, value in obj.items():
        if prefix == "":
            name = key if type(key) is str else f"{key}"
        else:
            name = f"{prefix}_{key}"
        kind = type(value)
        if kind is dict:
            flatten_into(out, value, name, expand_literals)
            continue
        if expand_literals and kind is str and value[:1] == "{":
            child = dict_literal(value)
            if child is not None:
                flatten_into(out, child, name, expand_literals)
                continue
        out[name] = value
    return out


def render(value) -> str:
    """Render a leaf the way Python's ``str()`` does."""
    return value if type(value) is str else str(value)


def string_record(obj: dict, prefix: str = "", expand_literals: bool = True) -> list[tuple[str, str]]:
    """The ordered (name, text) entries of a record's flat string form."""
    flat = flatten_into({}, obj, prefix, expand_literals)
    return [(name, value if type(value) is str else str(value)) for name, value in flat.items()]


def member_record(obj: dict, key: str, prefix: str) -> list[tuple[str, str]]:
    """Flatten only the value under ``key``, named under ``prefix``.

    An object or dict-literal string gives its children; null, an absent key
    and any other value give an empty record.
    """
    child = _child_object(obj.get(key), True)
    if not child:
        return []
    return string_record(child, prefix)


def value_kind(value) -> str:
    """JSON kind of a parsed value; bool is checked before int."""
    if value is None:
        return KIND_NULL
    if isinstance(value, bool):
        return KIND_BOOLEAN
    if isinstance(value, int):
        return KIND_INTEGER
    if isinstance(value, float):
        return KIND_FLOAT
    if isinstance(value, str):
        return KIND_STRING
    if isinstance(value, dict):
        return KIND_OBJECT
    return KIND_ARRAY


def value_text(value) -> str | None:
    """Text of a top-level value: strings as is, NULL for containers."""
    if isinstance(value, (dict, list)):
        return None
    return render(value)


def value_depth(value) -> int:
    """Nesting depth: 1 for a leaf, 1 + deepest child for a non-empty object.

    Objects and dict-literal strings both count as objects. An object whose
    children all have depth 0 (including the empty object) has depth 0.
    """
    child = _child_object(value, True)
    if child is None:
        return 1
    deepest = max((value_depth(v) for v in child.values()), default=0)
    return deepest + 1 if deepest else 0


def record_depth(obj: dict) -> int:
    """Depth of a whole line: the deepest of its top-level values."""
    return max((value_depth(v) for v in obj.values()), default=0)


def object_at(obj: dict, path: tuple[str, ...]) -> dict | None:
    """The real JSON object reached by following ``path`` keys, else None."""
    node = obj
    for key in path:
        if not isinstance(node, dict):
            return None
        node = node.get(key)
    return node if isinstance(node, dict) else None


def entries(obj: dict) -> list[tuple]:
    """Per key: (key, kind, text, is_dict_literal, size) of one object level."""
    out = []
    for key, value in obj.items():
        kind = value_kind(value)
        is_literal = kind == KIND_STRING and dict_literal(value) is not None
        size = len(value) if kind == KIND_OBJECT else None
        out.append((f"{key}", kind, value_text(value), is_literal, size))
    return out


def repair_text(text: str | None) -> str | None:
    """Replace lone surrogates by U+FFFD so the text can be stored as UTF-8."""
    if text is None:
        return None
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
