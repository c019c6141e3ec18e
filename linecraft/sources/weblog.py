"""Web server access logs, in two views.

*Raw rows* follow a permissive whole-line grammar with brackets and quotes
kept: every line gives one row, and a line that does not fit the grammar
gives nine NULLs.  *Parsed rows* follow the Apache combined format with
brackets and quotes removed, and lines that do not fit are dropped.

Both views extract columns with Spark's Java regular expressions, anchored so
that the whole line (a trailing carriage return included) must match.
Column pruning drops the extraction of any column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.regex import whole

# Raw-log grammar: host, identity and user are space-free; time is "-" or a
# bracketed text; request is a quoted or space-free text; status and size are
# "-" or digits; an optional tail holds referer and agent (quoted or
# space-free).
RAW_LOG_PATTERN = (
    r'([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) ([^ "]*|"[^"]*") (-|[0-9]*) (-|[0-9]*)'
    r'(?: ([^ "]*|"[^"]*") ([^ "]*|"[^"]*"))?'
)

RAW_COLUMNS = ("host", "identity", "user", "time", "request",
               "status", "size", "referer", "agent")

# The same grammar with the optional tail captured as group 8, so that an
# absent tail (NULL referer and agent) can be told from an empty one.
_RAW_EXTRACT = whole(RAW_LOG_PATTERN.replace("(?: (", "( (", 1))

# Apache combined format: remote address, logname, user, [time],
# "method uri protocol", status, bytes, "referer", "user agent".  The URI
# group is lazy so it takes the shortest text that lets the rest match.
COMBINED_LOG_PATTERN = (
    r'(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (.+?) (HTTP[^"]+)" (\S+) (\S+) '
    r'"([^"]*)" "(.*)"'
)

PARSED_COLUMNS = ("remote_addr", "remote_logname", "user", "time", "method",
                  "uri", "proto", "status", "bytes", "referer", "user_agent")

_COMBINED_EXTRACT = whole(COMBINED_LOG_PATTERN)

# In a line that matches the combined format as a whole, the first four
# groups are fixed by the start of the line alone: each of the first three
# fields ends at the next space (\S cannot cross one) and the time runs to
# the first "]".  This anchored prefix pattern therefore yields the same four
# groups without the backtracking of the full pattern; it is only used on
# lines already known to match.
_COMBINED_PREFIX = r"^(\S+) (\S+) (\S+) \[([^\]]+)\]"


def _combined_group(line: Column, i: int) -> Column:
    if i <= 4:
        return F.regexp_extract(line, _COMBINED_PREFIX, i)
    return F.regexp_extract(line, _COMBINED_EXTRACT, i)


def _raw_columns(line: Column) -> list[Column]:
    matched = line.rlike(_RAW_EXTRACT)
    tail = F.regexp_extract(line, _RAW_EXTRACT, 8) != ""
    cols = [F.when(matched, F.regexp_extract(line, _RAW_EXTRACT, i)).alias(name)
            for i, name in enumerate(RAW_COLUMNS[:7], start=1)]
    for i, name in ((9, "referer"), (10, "agent")):
        cols.append(F.when(matched & tail, F.regexp_extract(line, _RAW_EXTRACT, i)).alias(name))
    return cols


def raw_rows(lines: DataFrame, keep=(), line_col: str = "line") -> DataFrame:
    """One raw row per input row: the nine raw columns, preceded by the
    input columns named in ``keep``.  Group 8 of the extraction pattern is
    the optional tail: when it is empty, referer and agent are NULL."""
    return lines.select(*keep, *_raw_columns(F.col(line_col)))


def parsed_rows(lines: DataFrame, keep=(), line_col: str = "line") -> DataFrame:
    """The eleven parsed columns of each row whose line is in combined
    format, preceded by the input columns named in ``keep``; other rows are
    dropped."""
    line = F.col(line_col)
    return (lines.filter(line.rlike(_COMBINED_EXTRACT))
            .select(*keep, *[_combined_group(line, i).alias(name)
                             for i, name in enumerate(PARSED_COLUMNS, start=1)]))


def parsed_rows_with_flag(lines: DataFrame, keep=(), line_col: str = "line") -> DataFrame:
    """Every input row with a ``parsed`` flag and the eleven parsed columns
    (NULL when the line is not in combined format).  Used to split good rows
    from quarantined ones in one pass."""
    line = F.col(line_col)
    ok = line.rlike(_COMBINED_EXTRACT)
    return lines.select(
        *keep, ok.alias("parsed"),
        *[F.when(ok, _combined_group(line, i)).alias(name)
          for i, name in enumerate(PARSED_COLUMNS, start=1)])


def _sql_literal(text: str) -> str:
    if "'" in text:
        raise ValueError("pattern must not contain a single quote")
    return "r'" + text + "'"


def raw_log_select_sql(source: str, line_col: str = "line") -> str:
    """SQL that derives the nine raw columns from ``source``."""
    pat = _sql_literal(_RAW_EXTRACT)
    matched = f"{line_col} RLIKE {pat}"
    tail = f"regexp_extract({line_col}, {pat}, 8) <> ''"
    cols = [f"CASE WHEN {matched} THEN regexp_extract({line_col}, {pat}, {i}) END AS `{name}`"
            for i, name in enumerate(RAW_COLUMNS[:7], start=1)]
    cols += [f"CASE WHEN {matched} AND {tail} THEN regexp_extract({line_col}, {pat}, {i}) END AS `{name}`"
             for i, name in ((9, "referer"), (10, "agent"))]
    return "SELECT " + ",\n       ".join(cols) + f"\nFROM {source}"


def register_raw_log_table(spark: SparkSession, path: str, name: str = "access_log",
                           fmt: str = "parquet") -> DataFrame:
    """Make a log folder queryable as the view ``name`` of nine raw columns.

    Nothing is copied: the view is SQL over the folder itself, so every query
    lists the folder again and files added later are seen without redefining
    the view.  ``fmt`` is ``parquet`` for line tables (a ``line`` column) or
    ``text`` for plain log files (one line per row).
    """
    if "`" in path:
        raise ValueError("path must not contain a backtick")
    line_col = "line" if fmt == "parquet" else "value"
    source = f"{fmt}.`{path}`"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS\n"
              + raw_log_select_sql(source, line_col))
    return spark.table(name)
