"""Tokenizers for word and token counts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore; every other
# character, accented letters included, separates words.
WORD_PATTERN = "[A-Za-z0-9_]+"

# A token is a maximal run of characters other than space, double quote,
# comma, left and right parenthesis and star.
DELIMITER_TOKEN_PATTERN = '[^ ",()*]+'


def word_tokens(line: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of ``line`` in order, case kept."""
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def words_lower(line: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of ``line`` in lower case.

    Only A-Z change: lower-casing the whole line would turn some non-ASCII
    capitals (dotted I, Kelvin sign) into ASCII letters.
    """
    return word_tokens(F.translate(line, ascii_uppercase, ascii_lowercase), pattern)


def delimiter_tokens(text: Column) -> Column:
    """Array of the non-empty tokens between delimiters, case kept."""
    return F.regexp_extract_all(text, F.lit(DELIMITER_TOKEN_PATTERN), 0)


def first_field(line: Column, sep: str = "\t") -> Column:
    """Text before the first ``sep`` (the whole value when there is none)."""
    return F.substring_index(line, sep, 1)
