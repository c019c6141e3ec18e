"""Generic line parsers: typed delimited fields and whole-line regex
columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions.numbers import java_double, java_float, strict_long
from linecraft.functions.regex import whole

# Converters from field text to each supported type; a text that does not
# convert gives NULL.
_CONVERT = {
    "string": lambda c: c,
    "long": strict_long,
    "bigint": strict_long,
    "int": lambda c: strict_long(c).try_cast("int"),
    "float": java_float,
    "double": java_double,
}


def delimited_fields(lines: DataFrame, fields, sep: str = "\t", line_col: str = "line",
                     keep=()) -> DataFrame:
    """Typed columns from ``sep``-separated lines.

    ``fields`` lists ``(name, type)`` pairs (types: string, long, int,
    float, double).  Field ``i`` of a line fills column ``i``; empty,
    missing or unconvertible fields are NULL and fields beyond the list are
    ignored.
    """
    parts = F.split(F.col(line_col), re.escape(sep))
    cols: list[Column] = []
    for i, (name, typ) in enumerate(fields):
        if typ not in _CONVERT:
            raise ValueError(f"unsupported field type {typ!r}")
        text = F.nullif(F.get(parts, i), F.lit(""))
        cols.append(_CONVERT[typ](text).alias(name))
    return lines.select(*keep, *cols)


def regex_columns(lines: DataFrame, pattern: str, names, line_col: str = "line",
                  keep=()) -> DataFrame:
    """String columns from the capture groups of ``pattern``, which must
    match the whole line; group ``i`` fills ``names[i-1]``.  A line that does
    not match gives NULL in every column; a group that takes no part in the
    match gives the empty string."""
    line = F.col(line_col)
    full = whole(pattern)
    matched = line.rlike(full)
    return lines.select(*keep, *[F.when(matched, F.regexp_extract(line, full, i)).alias(n)
                                 for i, n in enumerate(names, start=1)])
