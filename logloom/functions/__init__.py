"""Column expressions shared by the operators. Everything here is a built-in Spark expression."""

from logloom.functions.hashing import unit_interval_hash, keep_fraction, stable_order_key
from logloom.functions.text import (
    clean_line,
    strip_bom,
    split_fields,
    parse_int,
    parse_long,
    parse_compact_timestamp,
    parse_iso_timestamp,
    format_timestamp_text,
    tab_join,
)
from logloom.functions.urls import URL_LIKE_PATTERN, is_url_like, host_of

__all__ = [
    "unit_interval_hash",
    "keep_fraction",
    "stable_order_key",
    "clean_line",
    "strip_bom",
    "split_fields",
    "parse_int",
    "parse_long",
    "parse_compact_timestamp",
    "parse_iso_timestamp",
    "format_timestamp_text",
    "tab_join",
    "URL_LIKE_PATTERN",
    "is_url_like",
    "host_of",
]
