"""Readers that turn line tables and text files into typed DataFrames."""

from linecraft.sources.lines import (
    LINE_SCHEMA,
    distinct_places,
    read_line_table,
    read_text_files,
)
from linecraft.sources.delimited import delimited_fields, regex_columns
from linecraft.sources.weblog import (
    COMBINED_LOG_PATTERN,
    PARSED_COLUMNS,
    RAW_COLUMNS,
    RAW_LOG_PATTERN,
    parsed_rows,
    parsed_rows_with_flag,
    raw_rows,
    register_raw_log_table,
)

__all__ = [
    "COMBINED_LOG_PATTERN",
    "LINE_SCHEMA",
    "PARSED_COLUMNS",
    "RAW_COLUMNS",
    "RAW_LOG_PATTERN",
    "delimited_fields",
    "distinct_places",
    "parsed_rows",
    "parsed_rows_with_flag",
    "raw_rows",
    "read_line_table",
    "read_text_files",
    "regex_columns",
    "register_raw_log_table",
]
