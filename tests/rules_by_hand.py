"""A second, independent statement of the value rules, kept short on purpose.

Tests compare the library with these few lines of plain Python.
"""

from __future__ import annotations

import ast


def literal_dict(value):
    if not isinstance(value, str) or value[:1] != "{":
        return None
    try:
        parsed = ast.literal_eval(value)
    except Exception:
        return None
    return parsed if isinstance(parsed, dict) else None


def flat_record(obj, prefix="", expand=True, out=None):
    out = {} if out is None else out
    for key, value in obj.items():
        name = f"{key}" if prefix == "" else f"{prefix}_{key}"
        child = value if isinstance(value, dict) else (literal_dict(value) if expand else None)
        if child is not None:
            flat_record(child, name, expand, out)
        else:
            out[name] = value if isinstance(value, str) else str(value)
    return out


def depth(value):
    child = value if isinstance(value, dict) else literal_dict(value)
    if child is None:
        return 1
    deepest = max((depth(v) for v in child.values()), default=0)
    return deepest + 1 if deepest else 0
