"""Queries over the search log (``search_log`` under ``data_dir``), with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import sampling, search, sketches
from logloom.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


# Shared SQL fragments: the URL-like test, the host of a URL and per-user counts.
URL_LIKE_SQL = r"regexp_full_match(keyword, '(https?://)?([A-Za-z]+\.)?[A-Za-z0-9]+(\.[A-Za-z]+)+')"


def host_sql(col: str) -> str:
    return rf"regexp_extract(lower({col}), '^(?:https?://)?(?:www\.)?([^/:?#]*)', 1)"


def searches_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches made by each user."""
    return search.searches_per_user(_log(spark, data_dir))


SEARCHES_PER_USER_SQL = "SELECT uid, count(*)::BIGINT AS searches FROM search_log GROUP BY uid"


def heavy_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than 10 searches."""
    return search.heavy_user_count(_log(spark, data_dir))


HEAVY_USER_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE searches > 10)::BIGINT AS heavy_users FROM ({SEARCHES_PER_USER_SQL})
"""


def heavy_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users with more than 10 searches."""
    return search.heavy_user_share(_log(spark, data_dir))


HEAVY_USER_SHARE_SQL = f"""
SELECT heavy_users, users, CASE WHEN users > 0 THEN heavy_users / users END AS share
FROM (SELECT count(*) FILTER (WHERE searches > 10)::BIGINT AS heavy_users, count(*)::BIGINT AS users
      FROM ({SEARCHES_PER_USER_SQL}))
"""


def heavy_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search of users with more than 10 searches."""
    return search.heavy_user_rows(_log(spark, data_dir))


HEAVY_USER_ROWS_SQL = f"""
SELECT s.* FROM search_log s
WHERE s.uid IN (SELECT uid FROM ({SEARCHES_PER_USER_SQL}) WHERE searches > 10)
"""


def heavy_user_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest search of each of up to 10 users with more than 10 searches."""
    return search.heavy_user_examples(_log(spark, data_dir))


def heavy_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """All searches of up to 10 users chosen among those with more than 10 searches."""
    return search.heavy_user_histories(_log(spark, data_dir))


def first_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's earliest-arriving search."""
    return search.first_row_per_user(_log(spark, data_dir))


FIRST_ROW_PER_USER_SQL = """
SELECT * FROM search_log QUALIFY row_number() OVER (PARTITION BY uid ORDER BY row_id) = 1
"""


def term_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches containing the default term."""
    return search.term_searches(_log(spark, data_dir))


TERM_SEARCHES_SQL = "SELECT * FROM search_log WHERE contains(keyword, '仙剑奇侠传')"


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per whole keyword containing the default term."""
    return search.keyword_counts(_log(spark, data_dir))


KEYWORD_COUNTS_SQL = f"SELECT keyword, count(*)::BIGINT AS searches FROM ({TERM_SEARCHES_SQL}) GROUP BY keyword"


def top_term_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent keywords containing the default term."""
    return search.top_term_keywords(_log(spark, data_dir))


TOP_TERM_KEYWORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY searches DESC, keyword))::INTEGER AS place, keyword, searches
FROM ({KEYWORD_COUNTS_SQL}) ORDER BY searches DESC, keyword LIMIT 2
"""


def top_keywords_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched keywords."""
    return search.top_keywords_overall(_log(spark, data_dir))


TOP_KEYWORDS_OVERALL_SQL = """
SELECT (row_number() OVER (ORDER BY searches DESC, keyword))::INTEGER AS place, keyword, searches
FROM (SELECT keyword, count(*)::BIGINT AS searches FROM search_log GROUP BY keyword)
ORDER BY searches DESC, keyword LIMIT 10
"""


def frequent_term_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 10 searches containing the default term."""
    return search.frequent_term_users(_log(spark, data_dir))


FREQUENT_TERM_USERS_SQL = f"""
SELECT uid, count(*)::BIGINT AS searches FROM ({TERM_SEARCHES_SQL}) GROUP BY uid HAVING count(*) >= 10
"""


def term_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users who searched for the default term."""
    return search.term_users(_log(spark, data_dir))


TERM_USERS_SQL = f"SELECT DISTINCT uid FROM ({TERM_SEARCHES_SQL})"


def users_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct users per keyword."""
    return search.users_per_keyword(_log(spark, data_dir))


USERS_PER_KEYWORD_SQL = """
SELECT keyword, count(*)::BIGINT AS searches, count(DISTINCT uid)::BIGINT AS users
FROM search_log GROUP BY keyword
"""


def distinct_keywords_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different keywords per user."""
    return search.distinct_keywords_per_user(_log(spark, data_dir))


DISTINCT_KEYWORDS_PER_USER_SQL = """
SELECT uid, count(DISTINCT keyword)::BIGINT AS keywords FROM search_log GROUP BY uid
"""


def top_keyword_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent keyword."""
    return search.top_keyword_per_user(_log(spark, data_dir))


TOP_KEYWORD_PER_USER_SQL = """
SELECT uid, keyword, searches FROM (
  SELECT uid, keyword, count(*)::BIGINT AS searches FROM search_log GROUP BY uid, keyword)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY searches DESC, keyword) = 1
"""


def user_search_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user volume, variety, URL-like and term searches, and time range."""
    return search.user_search_profile(_log(spark, data_dir))


USER_SEARCH_PROFILE_SQL = f"""
SELECT uid, count(*)::BIGINT AS searches, count(DISTINCT keyword)::BIGINT AS keywords,
       count(*) FILTER (WHERE {URL_LIKE_SQL})::BIGINT AS url_searches,
       count(*) FILTER (WHERE contains(keyword, '仙剑奇侠传'))::BIGINT AS term_searches,
       min(qtime) AS first_qtime, max(qtime) AS last_qtime
FROM search_log GROUP BY uid
"""


def dedupe_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search log without repeated records, earliest copy kept."""
    return search.dedupe_search_log(_log(spark, data_dir))


DEDUPE_SEARCH_LOG_SQL = """
SELECT min(row_id) AS row_id, qtime, uid, keyword, rank, click_order, url
FROM search_log GROUP BY ALL
"""


def url_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches whose keyword is a URL or host name."""
    return search.url_searches(_log(spark, data_dir))


URL_SEARCHES_SQL = f"SELECT * FROM search_log WHERE {URL_LIKE_SQL}"


def url_searches_clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-like searches whose click contains the keyword."""
    return search.url_searches_clicked(_log(spark, data_dir))


URL_SEARCHES_CLICKED_SQL = f"SELECT * FROM search_log WHERE {URL_LIKE_SQL} AND contains(url, keyword)"


def url_search_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of URL-like searches."""
    return search.url_search_count(_log(spark, data_dir))


URL_SEARCH_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {URL_LIKE_SQL})::BIGINT AS url_searches FROM search_log"


def url_search_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of searches that are URL-like."""
    return search.url_search_share(_log(spark, data_dir))


URL_SEARCH_SHARE_SQL = f"""
SELECT url_searches, searches, CASE WHEN searches > 0 THEN url_searches / searches END AS share
FROM (SELECT count(*) FILTER (WHERE {URL_LIKE_SQL})::BIGINT AS url_searches, count(*)::BIGINT AS searches
      FROM search_log)
"""


def url_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of URL-like searches whose click contains the keyword."""
    return search.url_click_rate(_log(spark, data_dir))


URL_CLICK_RATE_SQL = f"""
SELECT url_searches, matched, CASE WHEN url_searches > 0 THEN 100.0 * matched / url_searches END AS percent
FROM (SELECT count(*)::BIGINT AS url_searches, count(*) FILTER (WHERE contains(url, keyword))::BIGINT AS matched
      FROM search_log WHERE {URL_LIKE_SQL})
"""


def url_domain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of URL-like searches whose click is on the keyword's host."""
    return search.url_domain_rate(_log(spark, data_dir))


URL_DOMAIN_RATE_SQL = f"""
SELECT url_searches, matched, CASE WHEN url_searches > 0 THEN 100.0 * matched / url_searches END AS percent
FROM (SELECT count(*)::BIGINT AS url_searches,
             count(*) FILTER (WHERE {host_sql('keyword')} = {host_sql('url')})::BIGINT AS matched
      FROM search_log WHERE {URL_LIKE_SQL})
"""


def navigational_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed host, how often the click went to that host."""
    return search.navigational_hosts(_log(spark, data_dir))


NAVIGATIONAL_HOSTS_SQL = f"""
SELECT host, count(*)::BIGINT AS searches, count(*) FILTER (WHERE clicked = host)::BIGINT AS same_host,
       100.0 * count(*) FILTER (WHERE clicked = host) / count(*) AS percent
FROM (SELECT {host_sql('keyword')} AS host, {host_sql('url')} AS clicked FROM search_log WHERE {URL_LIKE_SQL})
GROUP BY host
"""


def top_clicked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 hosts with the most clicks and their distinct users."""
    return search.top_clicked_hosts(_log(spark, data_dir))


TOP_CLICKED_HOSTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY clicks DESC, host))::INTEGER AS place, host, clicks, users FROM (
  SELECT {host_sql('url')} AS host, count(*)::BIGINT AS clicks, count(DISTINCT uid)::BIGINT AS users
  FROM search_log WHERE url <> '' GROUP BY 1)
ORDER BY clicks DESC, host LIMIT 20
"""


def rank_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of searches by ascending click rank."""
    return search.rank_running_count(_log(spark, data_dir))


RANK_RUNNING_COUNT_SQL = """
SELECT rank, (sum(n) OVER (ORDER BY rank))::BIGINT AS cumulative
FROM (SELECT rank, count(*) AS n FROM search_log WHERE rank IS NOT NULL GROUP BY rank)
"""


def rank_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative share of ranked searches at or above each rank up to 10."""
    return search.rank_cdf(_log(spark, data_dir))


RANK_CDF_SQL = """
SELECT rank, share FROM (
  SELECT rank, (sum(n) OVER (ORDER BY rank)) / (sum(n) OVER ()) AS share
  FROM (SELECT rank, count(*) AS n FROM search_log WHERE rank IS NOT NULL GROUP BY rank))
WHERE rank <= 10
"""


def rank_within_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ranked searches with rank at most 10."""
    return search.rank_within_share(_log(spark, data_dir))


RANK_WITHIN_SHARE_SQL = """
SELECT within, CASE WHEN n > 0 THEN within / n END AS share
FROM (SELECT count(*) FILTER (WHERE rank <= 10)::BIGINT AS within, count(rank) AS n FROM search_log)
"""


def rank_url_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rank, searches and the URL-like share."""
    return search.rank_url_mix(_log(spark, data_dir))


RANK_URL_MIX_SQL = f"""
SELECT rank, count(*)::BIGINT AS searches, count(*) FILTER (WHERE {URL_LIKE_SQL})::BIGINT AS url_searches,
       count(*) FILTER (WHERE {URL_LIKE_SQL}) / count(*) AS share
FROM search_log WHERE rank IS NOT NULL GROUP BY rank
"""


def rank_cdf_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative rank shares over the searches of users with more than 10 searches."""
    return search.rank_cdf_heavy_users(_log(spark, data_dir))


RANK_CDF_HEAVY_USERS_SQL = f"""
SELECT rank, share FROM (
  SELECT rank, (sum(n) OVER (ORDER BY rank)) / (sum(n) OVER ()) AS share
  FROM (SELECT rank, count(*) AS n FROM ({HEAVY_USER_ROWS_SQL}) WHERE rank IS NOT NULL GROUP BY rank))
WHERE rank <= 10
"""


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of about one search in 97."""
    return sampling.keyed_sample(_log(spark, data_dir))


def approx_users_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and estimated distinct users per keyword."""
    return sketches.approx_users_per_keyword(_log(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords holding at least 0.1 % of searches, with estimated counts."""
    return sketches.approx_top_keywords(_log(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the click rank."""
    return sketches.approx_rank_quantiles(_log(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and estimated distinct users per day."""
    return sketches.approx_daily_users(_log(spark, data_dir))


def keyword_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, mean and deepest clicked rank and the share of clicks past the first page."""
    return search.keyword_click_depth(_log(spark, data_dir))


KEYWORD_CLICK_DEPTH_SQL = """
SELECT keyword, count(*)::BIGINT AS ranked, avg(rank) AS mean_rank, max(rank) AS max_rank,
       count(*) FILTER (WHERE rank > 10) / count(*) AS beyond_first_page
FROM search_log WHERE rank IS NOT NULL GROUP BY keyword
"""
