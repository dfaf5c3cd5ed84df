"""Text sinks: one line per row, written as is.

Spark's CSV writer quotes, escapes and may trim values, which would change log text. These sinks
build each line with expressions and write it with the text source, so leading quotes, spaces and
non-ASCII text survive a write and a re-read unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from logloom.functions.text import tab_join


def write_lines(df: DataFrame, path: str, line_col: str | Column = "line", overwrite: bool = False) -> None:
    """Write one text line per row. Without ``overwrite`` an existing folder makes the write fail."""
    out = df.select(df[line_col] if isinstance(line_col, str) else line_col)
    out.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None, overwrite: bool = False) -> None:
    """Write the columns as unquoted tab-separated lines, null written as an empty field."""
    cols = list(columns or df.columns)
    write_lines(df.select(tab_join(*cols).alias("line")), path, overwrite=overwrite)
