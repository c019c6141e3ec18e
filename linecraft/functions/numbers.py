"""Strict text-to-number conversions.

Spark's casts are more lenient than the formats the jobs accept (they trim
white space and read ``nan`` or ``inf``), so each conversion first checks the
shape of the text and only then casts.  ``try_cast`` keeps the conversion from
failing under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecraft.functions.regex import full_match

# Shape of a Java floating-point literal: optional padding by characters up
# to U+0020, an optional sign, then NaN, Infinity or something starting with a
# digit or a point.  The cast itself rejects the rest ("1,000", "0x10").
JAVA_FLOAT_SHAPE = r"[\x00-\x20]*[+-]?(?:NaN|Infinity|[0-9.].*)[\x00-\x20]*"

# A 64-bit integer written as an optional sign and ASCII digits only.
SIGNED_DIGITS = r"[+-]?[0-9]+"

# Unsigned ASCII digits only.
DIGITS = r"[0-9]+"

# A plain decimal number: digits with an optional fractional part.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def java_double(text: Column) -> Column:
    """The nearest double to a Java double literal, else NULL."""
    return F.when(full_match(text, JAVA_FLOAT_SHAPE), text.try_cast("double"))


def java_float(text: Column) -> Column:
    """The nearest 32-bit float to a Java float literal, else NULL."""
    return F.when(full_match(text, JAVA_FLOAT_SHAPE), text.try_cast("float"))


def strict_long(text: Column) -> Column:
    """A signed 64-bit integer from sign-and-digits text, else NULL."""
    return F.when(full_match(text, SIGNED_DIGITS), text.try_cast("bigint"))


def digits_long(text: Column) -> Column:
    """A 64-bit integer from ASCII digits only, else NULL."""
    return F.when(full_match(text, DIGITS), text.try_cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """A double from a plain decimal number such as ``12`` or ``3.5``, else
    NULL (``-`` and exponent forms are not plain decimals)."""
    return F.when(full_match(text, PLAIN_DECIMAL), text.try_cast("double"))
