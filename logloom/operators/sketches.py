"""Approximate answers in bounded memory, from Spark's built-in mergeable sketches.

* Distinct users: an HLL sketch per group (``hll_sketch_agg``). Small groups stay in the sketch's
  exact list mode; large ones use 2**14 registers, a relative standard error near 0.8 %.
* Frequent keywords: a frequent-items sketch (``approx_top_k_accumulate``) built in one pass.
  With m tracked items the count error is at most 3.5 N / m.
* Rank quantiles: a KLL sketch (``kll_sketch_agg_bigint``), whose rank error falls with k.

Sketches are built per task and merged, so memory per group stays fixed however many rows it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14
KLL_K = 2000
MAX_TRACKED_ITEMS = 1_000_000


def _bounded_estimate(sketch: Column, rows: Column) -> Column:
    """An HLL estimate clamped to the facts: at least one value and at most one per row."""
    return F.least(F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)), rows).cast("bigint")


def _rows_and_distinct(df: DataFrame, keys: Sequence[Column | str], counted: str, rows_name: str, est_name: str) -> DataFrame:
    # The sketch skips empty strings, but an empty value is one too, so all get a first letter.
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(counted)), HLL_LG_K).alias("_sketch"),
    )
    return grouped.withColumn(est_name, _bounded_estimate(F.col("_sketch"), F.col(rows_name))).drop("_sketch")


def approx_uv_per_uri(access: DataFrame) -> DataFrame:
    """``uri, pv, uv_estimate``: exact views and estimated distinct visitors per URI."""
    return _rows_and_distinct(access, ["uri"], "uid", "pv", "uv_estimate")


def approx_users_per_keyword(search: DataFrame) -> DataFrame:
    """``keyword, searches, users_estimate``: exact searches and estimated distinct users per keyword."""
    return _rows_and_distinct(search, ["keyword"], "uid", "searches", "users_estimate")


def approx_daily_users(search: DataFrame) -> DataFrame:
    """``day, searches, users_estimate`` per calendar day of the search time as stored."""
    return _rows_and_distinct(search, [F.to_date("qtime").alias("day")], "uid", "searches", "users_estimate")


def tracked_items_for(support: float, max_error: float) -> int:
    """Items a frequent-items sketch must track so every count is off by less than
    ``min(max_error, support / 2)`` of all rows, which keeps every keyword at or above the support
    and none below half of it. Raises an error when the largest sketch cannot keep that."""
    bound = min(max_error, support / 2.0)
    tracked = 2 ** math.ceil(math.log2(3.5 / bound))
    if tracked > MAX_TRACKED_ITEMS:
        raise ValueError(f"an error of {bound:g} needs {tracked} tracked items; at most {MAX_TRACKED_ITEMS} are possible")
    return tracked


def approx_top_keywords(search: DataFrame, support: float = 0.001, max_error: float = 0.0005) -> DataFrame:
    """``keyword, searches_estimate`` for keywords whose share of searches may reach ``support``.

    One pass builds the row count and a frequent-items sketch together. Reported are the tracked
    keywords whose estimate reaches ``support`` times the rows.
    """
    if not 0.0 < support <= 1.0:
        raise ValueError(f"support must lie in (0, 1], got {support}")
    tracked = tracked_items_for(support, max_error)
    summary = search.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k_accumulate(keyword, {tracked})").alias("_sketch"),
    )
    items = summary.select(
        "_n", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {tracked})")).alias("_item")
    )
    reported = items.where(F.col("_item.count") >= F.col("_n") * F.lit(support))
    return reported.select(
        F.col("_item.item").alias("keyword"),
        F.greatest(F.col("_item.count"), F.lit(0)).cast("bigint").alias("searches_estimate"),
    )


def approx_rank_quantiles(search: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """``q, rank``: an approximate rank quantile for each probability; no rows without ranks."""
    probs = [float(p) for p in probabilities]
    if any(not 0.0 <= p <= 1.0 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    ranked = search.where(F.col("rank").isNotNull())
    summary = ranked.agg(
        F.count(F.lit(1)).alias("_n"),
        F.kll_sketch_agg_bigint(F.col("rank").cast("bigint"), KLL_K).alias("_sketch"),
    ).where(F.col("_n") > 0)
    qs = F.array(*[F.lit(p) for p in probs])
    values = summary.select(
        F.arrays_zip(qs.alias("q"), F.kll_sketch_get_quantile_bigint("_sketch", qs).alias("rank")).alias("_z")
    )
    rows = values.select(F.explode("_z").alias("_r"))
    return rows.select(F.col("_r.q").cast("double").alias("q"), F.col("_r.rank").cast("int").alias("rank"))


def daily_visitors(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """``day, requests, visitors``: one small summary per day, from which any period can be answered.

    ``visitors`` is a sketch of at most 16 KB (at 14) that knows the distinct uids of its day. It
    would pass over an empty uid, so it takes hashes.
    """
    return log.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg(F.xxhash64("uid"), lg_k).alias("visitors")
    )


def visitors_by_period(daily: DataFrame) -> DataFrame:
    """``first_day, last_day, requests, visitors_estimate`` for every period between two days of ``daily``.

    A visitor of several days counts once. Days without a date belong to no period.
    """
    days = daily.where("day is not null")
    later = days.select(F.col("day").alias("last_day"), "requests", "visitors")
    periods = days.select(F.col("day").alias("first_day")).join(later, F.col("first_day") <= F.col("last_day"))
    # Each period is the one a day shorter, with one more sketch merged in.
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select(
        "first_day",
        "last_day",
        F.sum("requests").over(so_far).alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(so_far)).alias("visitors_estimate"),
    )
