"""Keyed pseudo-random numbers that do not depend on how data is partitioned.

``DataFrame.sample`` draws from a per-partition generator, so the same seed keeps different
rows when the input is split differently. Hashing a stable key with the seed instead gives
every row its own fixed number in [0, 1), which makes samples and "random" choices
repeatable across file layouts, partition counts and reruns, and consistent on subsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def unit_interval_hash(seed: int, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined only by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def keep_fraction(fraction: float, seed: int, *keys: Column | str) -> Column:
    """True for about ``fraction`` of all key values, each decided independently."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return unit_interval_hash(seed, *keys) < F.lit(float(fraction))


def stable_order_key(seed: int, *keys: Column | str) -> Column:
    """A 64-bit value for ordering keys in a repeatable but unbiased order."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *keys)
