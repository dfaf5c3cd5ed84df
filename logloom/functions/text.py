"""Expressions for delimited text lines: cleaning, splitting, parsing and rendering.

Delivered log lines are split with ``split(..., -1)`` so empty fields survive, numbers are
parsed only when the whole field is a base-10 integer, and timestamps are assembled from
their digits with ``try_make_timestamp_ntz`` so no time zone is involved. Every parser
returns null instead of failing, which keeps ANSI mode on without losing rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"\A-?[0-9]+\z"
_COMPACT_TS_TEXT = r"\A[0-9]{14}\z"
_ISO_TS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(sep: str) -> str:
    """A Java regex that matches ``sep`` literally."""
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def strip_bom(line: Column | str, line_no: Column | str) -> Column:
    """Remove a leading U+FEFF byte-order mark from line 1 of a file."""
    text = _col(line)
    return F.when(_col(line_no) == 1, F.regexp_replace(text, "\\A\ufeff", "")).otherwise(text)


def clean_line(line: Column | str, line_no: Column | str | None = None) -> Column:
    """Remove one trailing carriage return and, on line 1 of a file, a leading U+FEFF."""
    text = F.regexp_replace(_col(line), "\r\\z", "")
    if line_no is None:
        return text
    return strip_bom(text, line_no)


def split_fields(line: Column | str, sep: str = "\t", drop_trailing_empty: bool = False) -> Column:
    """Split on a literal separator, keeping empty fields unless they trail the line."""
    text = _col(line)
    if drop_trailing_empty:
        text = F.regexp_replace(text, "(?:" + _quoted(sep) + ")+\\z", "")
    return F.split(text, _quoted(sep), -1)


def parse_int(text: Column | str) -> Column:
    """A 32-bit integer when the whole text is an optionally negative decimal number in range."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def parse_long(text: Column | str) -> Column:
    """A 64-bit integer when the whole text is an optionally negative decimal number in range."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def _make_ntz(text: Column, starts: tuple[int, int, int, int, int, int]) -> Column:
    y, mo, d, h, mi, s = (F.substring(text, p, 4 if i == 0 else 2).cast("int") for i, p in enumerate(starts))
    # Second 60 would roll over to the next minute; a log field with it is malformed.
    return F.when(s < 60, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_compact_timestamp(text: Column | str) -> Column:
    """``yyyyMMddHHmmss`` as TIMESTAMP_NTZ, null when the text is not a valid time."""
    t = _col(text)
    return F.when(t.rlike(_COMPACT_TS_TEXT), _make_ntz(t, (1, 5, 7, 9, 11, 13)))


def parse_iso_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as TIMESTAMP_NTZ, null when the text is not a valid time."""
    t = _col(text)
    return F.when(t.rlike(_ISO_TS_TEXT), _make_ntz(t, (1, 6, 9, 12, 15, 18)))


def format_timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, followed by ``.ffffff`` only when the microseconds are not zero."""
    stored = _col(ts).cast("string")
    micros = F.split_part(stored, F.lit("."), F.lit(2))
    return F.concat(
        F.substring(stored, 1, 19),
        F.when(micros != "", F.concat(F.lit("."), F.rpad(micros, 6, "0"))).otherwise(F.lit("")),
    )


def compact_timestamp_text(ts: Column | str) -> Column:
    """``yyyyMMddHHmmss`` of the stored time, whatever the session's time zone."""
    return F.regexp_replace(F.substring(_col(ts).cast("string"), 1, 19), "[^0-9]", "")


def iso_timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of the stored time, whatever the session's time zone."""
    return F.translate(F.substring(_col(ts).cast("string"), 1, 19), " ", "T")


def tab_join(*cols: Column | str) -> Column:
    """Join values with tabs, writing null as an empty field so later fields never shift."""
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
