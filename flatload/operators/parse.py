"""Parse raw lines into string records and per-key facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatload.functions import pyvalues as pv
from flatload.functions.records import object_entries, string_record

# Statuses that make a line impossible to load, in the order they are checked.
SYNTAX_REASONS = (pv.BLANK, pv.MALFORMED, pv.NOT_OBJECT)
LOADABLE = (pv.OBJECT, pv.NULL)


def with_string_record(lines: DataFrame, line_col: str = "line",
                       expand_literals: bool = True) -> DataFrame:
    """Add ``status`` and ``record`` (ordered ``map<string,string>``) columns.

    ``record`` is NULL unless the line is an object or ``null``; ``null``
    gives an empty map.
    """
    parsed = lines.select("*", string_record(F.col(line_col), expand_literals).alias("_parsed"))
    return parsed.select(*[c for c in lines.columns],
                         F.col("_parsed.status").alias("status"),
                         F.col("_parsed.record").alias("record"))


def fail_unless(condition: Column, message: Column) -> Column:
    """A filter predicate that is always true but fails the job when
    ``condition`` is false for some row.

    It must sit in a filter: Spark prunes an unused ``assert_true`` column.
    """
    return F.assert_true(condition, message).isNull()


def parse_json_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per line and top-level key: ``line, key, kind, text``.

    ``kind`` is object, array, string, integer, float, boolean or null;
    ``text`` is the string itself, NULL for objects and arrays, and Python's
    rendering for other scalars. A blank, malformed or non-object line fails
    the job; the line ``null`` gives no rows.
    """
    parsed = lines.select(F.col(line_col).alias("line"),
                          object_entries(F.col(line_col), [()]).alias("_e"))
    checked = parsed.filter(fail_unless(
        F.col("_e.status").isin(*LOADABLE),
        F.concat(F.lit("unparsable JSON line ("), F.col("_e.status"), F.lit("): "),
                 F.substring(F.col("line"), 1, 200))))
    return (checked
            .select("line", F.explode(F.col("_e.levels")[0]).alias("e"))
            .select("line", F.col("e.key").alias("key"), F.col("e.kind").alias("kind"),
                    F.col("e.text").alias("text")))
