"""Parsers for delivered log lines.

Each parser takes a DataFrame with a cleaned ``line`` column (no line ending, no byte-order mark)
plus any identifying columns, such as ``path`` and ``line_no`` or a ``line_id``. Identifying
columns are carried through unchanged in front of the parsed fields. Lines are kept or rejected
by their number of fields only; unparsable numbers and times become null and the row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import (
    parse_compact_timestamp,
    parse_int,
    parse_iso_timestamp,
    parse_long,
    split_fields,
)

SEARCH_FIELDS = 6
ACCESS_FIELDS = 11


def _carry(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c not in ("line", "_parts", "fields")]


def _with_parts(lines: DataFrame, sep: str, drop_trailing_empty: bool) -> DataFrame:
    parts = split_fields("line", sep, drop_trailing_empty)
    return lines.withColumn("_parts", parts).withColumn("fields", F.size("_parts"))


def classify_arity(lines: DataFrame, n: int = SEARCH_FIELDS, sep: str = "\t", drop_trailing_empty: bool = False) -> DataFrame:
    """Every line with its number of fields (empty ones included) and whether it has exactly ``n``."""
    carry = _carry(lines)
    parts = split_fields("line", sep, drop_trailing_empty)
    return lines.select(*carry, F.size(parts).cast("int").alias("fields"), (F.size(parts) == n).alias("valid"))


def _field(i: int):
    return F.get(F.col("_parts"), i)


def _split_valid(lines: DataFrame, n: int, sep: str, drop_trailing_empty: bool, typed) -> tuple[DataFrame, DataFrame]:
    carry = _carry(lines)
    staged = _with_parts(lines, sep, drop_trailing_empty)
    valid = staged.where(F.col("fields") == n).select(*carry, *typed)
    rejected = staged.where(F.col("fields") != n).select(*carry, F.col("fields").cast("int").alias("fields"), "line")
    return valid, rejected


def parse_search_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed search rows from six-field tab-separated lines, and the rejected lines.

    Fields: time ``yyyyMMddHHmmss``, uid, keyword, rank, click order, clicked URL. Text fields are
    kept exactly as delivered.
    """
    typed = [
        parse_compact_timestamp(_field(0)).alias("qtime"),
        _field(1).alias("uid"),
        _field(2).alias("keyword"),
        parse_int(_field(3)).alias("rank"),
        parse_int(_field(4)).alias("click_order"),
        _field(5).alias("url"),
    ]
    return _split_valid(lines, SEARCH_FIELDS, "\t", False, typed)


def parse_access_lines(lines: DataFrame, drop_trailing_empty: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed requests from eleven-field tab-separated lines, and the rejected lines.

    Fields: uri, client ip, time ``yyyy-MM-ddTHH:mm:ss``, uid, method, status, bytes, referer,
    agent, session, trace. With ``drop_trailing_empty`` trailing empty fields are removed before
    counting, so a line that ends in an empty field is rejected.
    """
    typed = [
        _field(0).alias("uri"),
        _field(1).alias("client_ip"),
        parse_iso_timestamp(_field(2)).alias("ts"),
        _field(3).alias("uid"),
        _field(4).alias("method"),
        parse_int(_field(5)).alias("status"),
        parse_long(_field(6)).alias("bytes"),
        _field(7).alias("referer"),
        _field(8).alias("agent"),
        _field(9).alias("session"),
        _field(10).alias("trace"),
    ]
    return _split_valid(lines, ACCESS_FIELDS, "\t", drop_trailing_empty, typed)


def parse_lookup_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``uid``, ``info`` and ``extra`` fields from tab-separated lookup lines, and skipped lines.

    Trailing empty fields are dropped; a line left with fewer than two fields is skipped.
    """
    carry = _carry(lines)
    staged = _with_parts(lines, "\t", True)
    ok = F.col("fields") >= 2
    parsed = staged.where(ok).select(
        *carry,
        _field(0).alias("uid"),
        _field(1).alias("info"),
        F.slice("_parts", 3, F.greatest(F.col("fields") - 2, F.lit(0))).alias("extra"),
    )
    skipped = staged.where(~ok).select(*carry, F.col("fields").cast("int").alias("fields"), "line")
    return parsed, skipped


def latest_lookup_lines(parsed: DataFrame, order_col: str = "line_id") -> DataFrame:
    """One row per uid: the parsed lookup line with the largest ``order_col``."""
    latest = parsed.groupBy("uid").agg(
        F.max_by(F.struct("info", "extra", order_col), F.col(order_col)).alias("_last")
    )
    return latest.select("uid", "_last.info", "_last.extra", F.col(f"_last.{order_col}").alias(order_col))


def parse_delimited_lines(lines: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Named text columns from unquoted delimited lines.

    Trailing empty fields are dropped, lines with fewer fields than ``columns`` are dropped and
    surplus fields are ignored. No quote handling or trimming: ``"12"`` keeps its quotes.
    """
    carry = _carry(lines)
    staged = _with_parts(lines, sep, True)
    return staged.where(F.col("fields") >= len(columns)).select(
        *carry, *[_field(i).alias(name) for i, name in enumerate(columns)]
    )
