"""Joins that spread a hot key over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def spread_join(log: DataFrame, keys: DataFrame, on: str, how: str = "inner", parts: int = PARTS) -> DataFrame:
    """Join ``log`` with ``keys``, which has one row per key, dealing each key's rows into ``parts``.

    Spark splits a skewed join only between two plain shuffles, and ``keys`` is mostly an
    aggregate. So rows of ``log`` take turns among the parts, and ``keys`` is repeated in each.
    """
    dealt = log.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int"))
    repeated = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [on, "_part"], how).drop("_part")
