"""Repeatable samples.

A row is kept when a hash of the seed and the row's stable key falls below the fraction. The
decision needs nothing but the row itself, so it runs inside the scan stage with no shuffle, gives
the same rows under any partitioning or file layout, and keeps a row from any subset that
contains it. Different seeds give unrelated samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.hashing import keep_fraction

DEFAULT_FRACTION = 1.0 / 97.0


def keyed_sample(df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0, key: str | Sequence[str] = "row_id") -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by ``seed`` and ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.where(keep_fraction(fraction, seed, *keys))


def sorted_sample(lines: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = 0, key: str | Sequence[str] = "line_id") -> DataFrame:
    """A keyed sample of text lines, in line-text order (UTF-8 byte order), duplicates kept.

    ``lines`` has ``line`` and the key columns. The order is a distributed range sort, so writing
    the result produces files that are sorted one after another.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = keyed_sample(lines, fraction, seed, keys)
    return kept.select(*keys, "line").orderBy(F.col("line").asc(), *[F.col(k).asc() for k in keys])
