"""Whole-value regular-expression matching.

Spark's ``rlike`` searches for a match anywhere and Java's ``$`` also matches
before a final line terminator, so a trailing carriage return would slip
through.  ``whole`` anchors a pattern at the absolute start and end of the
value, which is what "the whole line must match" means.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole(pattern: str) -> str:
    """Anchor ``pattern`` so that it must match the entire value."""
    return r"\A(?:" + pattern + r")\z"


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole of ``col`` matches ``pattern``; NULL for NULL."""
    return col.rlike(whole(pattern))


def extract_or_null(col: Column, pattern: str, group: int) -> Column:
    """Capture ``group`` of the first match of ``pattern`` (a search, not a
    whole match), or NULL when there is no match at all.

    ``regexp_extract`` alone returns the empty string on a miss.
    """
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))
