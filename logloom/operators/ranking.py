"""Top-k with a ``place`` column.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps its own k best rows
and only those reach the final task, so no full sort or shuffle of the input happens. Places are
numbered afterwards over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, place_col: str = "place") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``place_col``."""
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    best = df.orderBy(*order).limit(k)
    # Over at most k rows; the single-partition window is deliberate and bounded by k.
    numbered = best.withColumn(place_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(place_col, *df.columns)
