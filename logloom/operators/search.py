"""Questions about the search log.

Input is a search-log DataFrame with ``row_id, qtime, uid, keyword, rank, click_order, url``.
Users are exact ``uid`` values (the empty string is a user), keywords are compared exactly, and
every row counts, repeated rows included.

Scale notes. Every per-user or per-keyword count aggregates partially inside each task before the
shuffle, so a crawler holding a tenth of all rows adds one row per task to the exchange, not its
raw rows. Questions that need "all rows of some users" find the users from those counts first and
then filter the log with a semi-join, which adaptive execution turns into a broadcast when the user
set is small at run time. Exact distinct counts plan as two aggregations, the first keyed by the
pair (for example user and keyword), so a hot user spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.hashing import stable_order_key
from logloom.functions.urls import host_of, is_url_like
from logloom.operators.ranking import top_k
from logloom.operators.spread import spread_join

# A game title; the default search term of the term questions.
TERM = "仙剑奇侠传"

SEARCH_COLUMNS = ["row_id", "qtime", "uid", "keyword", "rank", "click_order", "url"]
_RECORD = ["row_id", "qtime", "keyword", "rank", "click_order", "url"]


def _rows(log: DataFrame) -> DataFrame:
    return log.select(*SEARCH_COLUMNS)


# ---------------------------------------------------------------- user activity


def searches_per_user(log: DataFrame) -> DataFrame:
    """``uid, searches``: rows per user."""
    return log.groupBy("uid").agg(F.count(F.lit(1)).alias("searches"))


def heavy_users(log: DataFrame, more_than: int = 10) -> DataFrame:
    """``uid, searches`` of users with strictly more than ``more_than`` rows."""
    return searches_per_user(log).where(F.col("searches") > more_than)


def heavy_user_count(log: DataFrame, more_than: int = 10) -> DataFrame:
    """One row: ``heavy_users``, users with strictly more than ``more_than`` rows (0 when none)."""
    return searches_per_user(log).agg(F.count_if(F.col("searches") > more_than).alias("heavy_users"))


def heavy_user_share(log: DataFrame, more_than: int = 10) -> DataFrame:
    """One row: ``heavy_users, users, share`` with share a fraction, null when there are no users."""
    per_user = searches_per_user(log)
    totals = per_user.agg(
        F.count_if(F.col("searches") > more_than).alias("heavy_users"),
        F.count(F.lit(1)).alias("users"),
    )
    return totals.withColumn("share", F.try_divide(F.col("heavy_users").cast("double"), F.col("users")))


def heavy_user_rows(log: DataFrame, more_than: int = 10) -> DataFrame:
    """Every row of users with strictly more than ``more_than`` rows, columns unchanged."""
    users = heavy_users(log, more_than).select("uid")
    return _rows(spread_join(log, users, "uid", "left_semi"))


def _first_record_per_user(log: DataFrame) -> Column:
    return F.min_by(F.struct(*_RECORD), F.col("row_id")).alias("_first")


def _expand_first(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_first.row_id").alias("row_id"),
        F.col("_first.qtime").alias("qtime"),
        "uid",
        *[F.col(f"_first.{c}").alias(c) for c in _RECORD[2:]],
    )


def first_row_per_user(log: DataFrame) -> DataFrame:
    """Each user's row with the smallest ``row_id`` (arrival order, not search time)."""
    return _expand_first(log.groupBy("uid").agg(_first_record_per_user(log)))


def _chosen_order(seed: int) -> list[Column]:
    return [stable_order_key(seed, F.col("uid")), F.col("uid")]


def heavy_user_examples(log: DataFrame, more_than: int = 10, k: int = 10, seed: int = 0) -> DataFrame:
    """One record (the earliest-arriving) for each of up to ``k`` heavy users.

    The users shown are the first ``k`` in an order fixed by hashing uid with ``seed``, so they are
    the same on every run. They are chosen from counts alone; only their rows are then compared.
    """
    return first_row_per_user(heavy_user_histories(log, more_than, k, seed))


def heavy_user_histories(log: DataFrame, more_than: int = 10, k: int = 10, seed: int = 0) -> DataFrame:
    """Every row of up to ``k`` heavy users chosen in a repeatable order fixed by ``seed``.

    The chosen set has at most ``k`` uids, so it is broadcast to filter the log without a shuffle.
    """
    chosen = heavy_users(log, more_than).orderBy(*_chosen_order(seed)).limit(k).select("uid")
    return _rows(log.join(F.broadcast(chosen), "uid", "left_semi"))


def distinct_keywords_per_user(log: DataFrame) -> DataFrame:
    """``uid, keywords``: number of different exact keywords per user."""
    return log.groupBy("uid").agg(F.count_distinct("keyword").alias("keywords"))


def top_keyword_per_user(log: DataFrame) -> DataFrame:
    """``uid, keyword, searches``: each user's most frequent keyword, ties to the smaller keyword."""
    pairs = log.groupBy("uid", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    best = pairs.groupBy("uid").agg(F.min(F.struct((-F.col("searches")).alias("neg"), "keyword")).alias("_b"))
    return best.select("uid", F.col("_b.keyword").alias("keyword"), (-F.col("_b.neg")).alias("searches"))


def user_search_profile(log: DataFrame, term: str = TERM) -> DataFrame:
    """Per user: searches, distinct keywords, URL-like and term searches, first and last search time."""
    return log.groupBy("uid").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("keyword").alias("keywords"),
        F.count_if(is_url_like("keyword")).alias("url_searches"),
        F.count_if(F.col("keyword").contains(term)).alias("term_searches"),
        F.min("qtime").alias("first_qtime"),
        F.max("qtime").alias("last_qtime"),
    )


def dedupe_search_log(log: DataFrame) -> DataFrame:
    """One row per group of copies (equal in every column but ``row_id``, null equal to null).

    Keeps the copy with the smallest ``row_id``. Grouping aggregates partially in each task, so a
    group of copies holding a large share of the log is reduced before the shuffle.
    """
    keys = [c for c in SEARCH_COLUMNS if c != "row_id"]
    kept = log.groupBy(*keys).agg(F.min("row_id").alias("row_id"))
    return _rows(kept)


# ---------------------------------------------------------------- keywords and terms


def term_searches(log: DataFrame, term: str = TERM) -> DataFrame:
    """Rows whose keyword contains ``term`` exactly (case, spaces and Unicode form matter)."""
    return _rows(log.where(F.col("keyword").contains(term)))


def keyword_counts(log: DataFrame, term: str = TERM) -> DataFrame:
    """``keyword, searches`` for each exact keyword containing ``term``."""
    return term_searches(log, term).groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))


def top_term_keywords(log: DataFrame, term: str = TERM, k: int = 2) -> DataFrame:
    """``place, keyword, searches``: the ``k`` most frequent keywords containing ``term``."""
    counts = keyword_counts(log, term)
    return top_k(counts, [F.col("searches").desc(), F.col("keyword").asc()], k)


def top_keywords_overall(log: DataFrame, k: int = 10) -> DataFrame:
    """``place, keyword, searches``: the ``k`` most searched keywords."""
    counts = log.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))
    return top_k(counts, [F.col("searches").desc(), F.col("keyword").asc()], k)


def frequent_term_users(log: DataFrame, term: str = TERM, at_least: int = 10) -> DataFrame:
    """``uid, searches`` for users with at least ``at_least`` searches containing ``term``.

    Only term searches are counted; a user's other searches do not help it qualify.
    """
    counts = term_searches(log, term).groupBy("uid").agg(F.count(F.lit(1)).alias("searches"))
    return counts.where(F.col("searches") >= at_least)


def term_users(log: DataFrame, term: str = TERM) -> DataFrame:
    """``uid`` of every user with at least one search containing ``term``."""
    return log.where(F.col("keyword").contains(term)).select("uid").distinct()


def users_per_keyword(log: DataFrame) -> DataFrame:
    """``keyword, searches, users`` for every exact keyword."""
    return log.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("uid").alias("users")
    )


# ---------------------------------------------------------------- URL-like keywords


def url_searches(log: DataFrame) -> DataFrame:
    """Rows whose whole keyword looks like a URL or host name."""
    return _rows(log.where(is_url_like("keyword")))


def url_searches_clicked(log: DataFrame) -> DataFrame:
    """URL-like rows whose clicked URL contains the keyword as a case-sensitive substring."""
    return _rows(log.where(is_url_like("keyword") & F.col("url").contains(F.col("keyword"))))


def url_search_count(log: DataFrame) -> DataFrame:
    """One row: ``url_searches``."""
    return log.agg(F.count_if(is_url_like("keyword")).alias("url_searches"))


def url_search_share(log: DataFrame) -> DataFrame:
    """One row: ``url_searches, searches, share``; share is null for an empty log."""
    totals = log.agg(F.count_if(is_url_like("keyword")).alias("url_searches"), F.count(F.lit(1)).alias("searches"))
    return totals.withColumn("share", F.try_divide(F.col("url_searches").cast("double"), F.col("searches")))


def _percent(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double") * F.lit(100.0), F.col(whole))


def url_click_rate(log: DataFrame) -> DataFrame:
    """One row: ``url_searches, matched, percent`` where matched clicks contain the keyword."""
    totals = log.where(is_url_like("keyword")).agg(
        F.count(F.lit(1)).alias("url_searches"),
        F.count_if(F.col("url").contains(F.col("keyword"))).alias("matched"),
    )
    return totals.withColumn("percent", _percent("matched", "url_searches"))


def url_domain_rate(log: DataFrame) -> DataFrame:
    """One row: ``url_searches, matched, percent`` where matched clicks are on the keyword's host."""
    totals = log.where(is_url_like("keyword")).agg(
        F.count(F.lit(1)).alias("url_searches"),
        F.count_if(host_of("keyword") == host_of("url")).alias("matched"),
    )
    return totals.withColumn("percent", _percent("matched", "url_searches"))


def navigational_hosts(log: DataFrame) -> DataFrame:
    """``host, searches, same_host, percent`` per host typed as a URL-like search."""
    typed = log.where(is_url_like("keyword")).select(
        host_of("keyword").alias("host"), host_of("url").alias("clicked")
    )
    per_host = typed.groupBy("host").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("clicked") == F.col("host")).alias("same_host"),
    )
    return per_host.withColumn("percent", _percent("same_host", "searches"))


def top_clicked_hosts(log: DataFrame, k: int = 20) -> DataFrame:
    """``place, host, clicks, users``: the ``k`` hosts with the most clicks (empty URLs left out)."""
    clicks = log.where(F.col("url") != "").select(host_of("url").alias("host"), "uid")
    per_host = clicks.groupBy("host").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("uid").alias("users"))
    return top_k(per_host, [F.col("clicks").desc(), F.col("host").asc()], k)


# ---------------------------------------------------------------- click ranks
#
# Rank questions aggregate to one row per distinct rank before any window, so the running sums
# run over a handful of rows however large the log is.


def _rank_counts(log: DataFrame) -> DataFrame:
    return log.where(F.col("rank").isNotNull()).groupBy("rank").agg(F.count(F.lit(1)).alias("n"))


def _running(counts: DataFrame) -> Column:
    return F.sum("n").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))


def rank_running_count(log: DataFrame) -> DataFrame:
    """``rank, cumulative``: rows with rank at most each rank present (null ranks ignored)."""
    counts = _rank_counts(log)
    return counts.select("rank", _running(counts).cast("bigint").alias("cumulative"))


def _cdf(counts: DataFrame, max_rank: int, total: int | None) -> DataFrame:
    whole = F.sum("n").over(Window.partitionBy()) if total is None else F.lit(float(total))
    shares = counts.select(
        "rank",
        F.try_divide(_running(counts).cast("double"), whole.cast("double")).alias("share"),
    )
    return shares.where(F.col("rank") <= max_rank)


def rank_cdf(log: DataFrame, max_rank: int = 10, total: int | None = None) -> DataFrame:
    """``rank, share``: share of ranked rows with rank at most r, for each present r <= ``max_rank``.

    The denominator is every row with a rank (ranks above ``max_rank`` included) or ``total``.
    """
    return _cdf(_rank_counts(log), max_rank, total)


def rank_within_share(log: DataFrame, max_rank: int = 10, total: int | None = None) -> DataFrame:
    """One row: ``within`` (ranked rows with rank <= ``max_rank``) and its ``share`` of all ranked rows."""
    totals = log.agg(F.count_if(F.col("rank") <= max_rank).alias("within"), F.count("rank").alias("_n"))
    denominator = F.col("_n") if total is None else F.lit(total)
    return totals.select("within", F.try_divide(F.col("within").cast("double"), denominator).alias("share"))


def rank_url_mix(log: DataFrame) -> DataFrame:
    """``rank, searches, url_searches, share`` per present rank."""
    per_rank = log.where(F.col("rank").isNotNull()).groupBy("rank").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(is_url_like("keyword")).alias("url_searches")
    )
    return per_rank.withColumn("share", F.try_divide(F.col("url_searches").cast("double"), F.col("searches")))


def rank_cdf_heavy_users(log: DataFrame, more_than: int = 10, max_rank: int = 10) -> DataFrame:
    """``rank, share`` as in ``rank_cdf``, over the rows of users with more than ``more_than`` rows.

    Rows are first counted per user and rank, so users are selected from those counts and the log
    itself is never shuffled by user.
    """
    per_user_rank = log.groupBy("uid", "rank").agg(F.count(F.lit(1)).alias("n"))
    user_total = F.sum("n").over(Window.partitionBy("uid"))
    heavy = per_user_rank.withColumn("_searches", user_total).where(F.col("_searches") > more_than)
    counts = heavy.where(F.col("rank").isNotNull()).groupBy("rank").agg(F.sum("n").alias("n"))
    return _cdf(counts, max_rank, None)


def keyword_click_depth(log: DataFrame, page_size: int = 10) -> DataFrame:
    """``keyword, ranked, mean_rank, max_rank, beyond_first_page`` per keyword with ranked clicks.

    How far down the result list users go for each query: the mean and deepest clicked rank and
    the share of clicks below the first ``page_size`` results. Rows without a rank are left out.
    """
    ranked = log.where(F.col("rank").isNotNull())
    per_keyword = ranked.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("ranked"),
        F.avg("rank").alias("mean_rank"),
        F.max("rank").alias("max_rank"),
        F.count_if(F.col("rank") > page_size).alias("_deep"),
    )
    return per_keyword.select(
        "keyword", "ranked", "mean_rank", "max_rank",
        (F.col("_deep").cast("double") / F.col("ranked")).alias("beyond_first_page"),
    )
