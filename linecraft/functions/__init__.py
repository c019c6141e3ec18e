"""Column -> Column helpers built only from Spark's own expressions."""

from linecraft.functions.numbers import (
    digits_long,
    java_double,
    java_float,
    plain_decimal,
    strict_long,
)
from linecraft.functions.text import (
    DELIMITER_TOKEN_PATTERN,
    WORD_PATTERN,
    delimiter_tokens,
    first_field,
    word_tokens,
    words_lower,
)
from linecraft.functions.logtime import (
    apache_epoch_seconds,
    apache_timestamp,
    civil_days,
    iso_date,
    truncate_seconds,
    utc_date_of_seconds,
    utc_day_number,
)
from linecraft.functions.regex import extract_or_null, full_match, whole

__all__ = [
    "DELIMITER_TOKEN_PATTERN",
    "WORD_PATTERN",
    "apache_epoch_seconds",
    "apache_timestamp",
    "civil_days",
    "delimiter_tokens",
    "digits_long",
    "extract_or_null",
    "first_field",
    "full_match",
    "iso_date",
    "java_double",
    "java_float",
    "plain_decimal",
    "strict_long",
    "truncate_seconds",
    "utc_date_of_seconds",
    "utc_day_number",
    "whole",
    "word_tokens",
    "words_lower",
]
