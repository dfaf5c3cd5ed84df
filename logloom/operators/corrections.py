"""Spelling corrections for keywords, from what other users typed.

Two keywords are one slip apart if one character was inserted, left out or replaced, or two
neighbours were swapped. Instead of comparing all keywords, each is entered under the hashes of its
shortened forms. Only the most popular keyword of an entry can correct the others, so no pairs are
formed within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(text: Column) -> Column:
    """96 bits that stand for a text of any length."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def keyword_corrections(log: DataFrame, min_length: int = 4, ratio: float = 2) -> DataFrame:
    """``keyword, users, correction, correction_users`` for keywords that are probably mistyped.

    The correction is one slip away and has at least ``ratio`` (more than 1) times the users; of
    several, the one with the most users, then the smallest text. Keywords compare exactly, and
    only those of ``min_length`` characters are corrected. Chains are not followed.
    """
    pairs = log.select("keyword", "uid").distinct()
    words = pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("users")).withColumn("size", F.length("keyword"))
    before = lambda i: F.substring(F.col("keyword"), F.lit(1), i)
    after = lambda i: F.substring(F.col("keyword"), i + 1, F.col("size"))
    places = F.when(F.col("size") > 0, F.sequence(F.lit(1), F.col("size"))).otherwise(F.array().cast("array<int>"))
    shorter = words.select("keyword", "users", F.explode(places).alias("i"))
    shorter = shorter.withColumn("size", F.length("keyword"))
    shorter = shorter.withColumn("key", _key(F.concat(before(F.col("i") - 1), after(F.col("i")))))
    best = F.min(F.struct((-F.col("users")).alias("rank"), F.col("keyword").alias("correction"))).alias("best")
    whole = words.select(_key(F.col("keyword")).alias("key"), F.col("keyword").alias("correction"), (-F.col("users")).alias("rank"))
    wanted = words.where(F.col("size") >= min_length)

    # One character replaced: the same is left without it, at the same place.
    replaced = shorter.groupBy("key", "i").agg(best)
    found = shorter.where(F.col("size") >= min_length).join(replaced, ["key", "i"]).select("keyword", "users", "best.*")
    # One character too many, or one too few.
    found = found.union(shorter.where(F.col("size") >= min_length).join(whole, "key").select("keyword", "users", "rank", "correction"))
    longer = shorter.groupBy("key").agg(best)
    found = found.union(wanted.withColumn("key", _key(F.col("keyword"))).join(longer, "key").select("keyword", "users", "best.*"))
    # Two neighbours swapped.
    swaps = wanted.where("size >= 2").withColumn("i", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    swapped = F.concat(before(F.col("i") - 1), F.substring("keyword", F.col("i") + 1, F.lit(1)), F.substring("keyword", F.col("i"), F.lit(1)), after(F.col("i") + 1))
    found = found.union(swaps.withColumn("key", _key(swapped)).join(whole, "key").select("keyword", "users", "rank", "correction"))

    good = found.where((-F.col("rank") >= ratio * F.col("users")) & (F.col("correction") != F.col("keyword")))
    chosen = good.groupBy("keyword", "users").agg(F.min(F.struct("rank", "correction")).alias("best"))
    return chosen.select("keyword", "users", "best.correction", (-F.col("best.rank")).alias("correction_users"))
