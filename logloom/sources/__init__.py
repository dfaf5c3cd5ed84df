"""Readers for typed tables and delivered text files, and text sinks."""

from logloom.sources.tables import read_table, SEARCH_COLUMNS, ACCESS_COLUMNS
from logloom.sources.text import read_text_lines, number_lines, read_tagged_lines, tag_by_suffix
from logloom.sources.logs import (
    classify_arity,
    parse_search_lines,
    parse_access_lines,
    parse_lookup_lines,
    parse_delimited_lines,
    latest_lookup_lines,
)
from logloom.sources.sinks import write_lines, write_tsv

__all__ = [
    "read_table",
    "SEARCH_COLUMNS",
    "ACCESS_COLUMNS",
    "read_text_lines",
    "number_lines",
    "read_tagged_lines",
    "tag_by_suffix",
    "classify_arity",
    "parse_search_lines",
    "parse_access_lines",
    "parse_lookup_lines",
    "parse_delimited_lines",
    "latest_lookup_lines",
    "write_lines",
    "write_tsv",
]
