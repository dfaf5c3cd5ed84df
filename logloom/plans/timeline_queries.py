"""Queries on what users do one thing after another, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import timelines
from logloom.sources.tables import read_table


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's searches, split at pauses of more than 30 minutes."""
    return timelines.search_sessions(read_table(spark, data_dir, "search_log"))


SEARCH_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN qtime - lag(qtime) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM search_log WINDOW w AS (PARTITION BY uid ORDER BY qtime, row_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY qtime, row_id ROWS UNBOUNDED PRECEDING) AS no FROM marked)
SELECT uid, no::BIGINT AS session_no, min(qtime) AS start_qtime, max(qtime) AS end_qtime,
       count(*)::BIGINT AS searches, count(DISTINCT keyword)::BIGINT AS keywords
FROM numbered GROUP BY uid, no
"""


def burst_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than 10 searches within an hour."""
    return timelines.burst_searchers(read_table(spark, data_dir, "search_log"))


BURST_SEARCHERS_SQL = """
WITH opened AS (
  SELECT uid, qtime, count(*) OVER (PARTITION BY uid ORDER BY qtime
           RANGE BETWEEN CURRENT ROW AND INTERVAL 3599999999 MICROSECONDS FOLLOWING) AS n
  FROM search_log)
SELECT uid, count(*)::BIGINT AS searches, max(n)::BIGINT AS peak_searches,
       arg_min(qtime, (-n, qtime)) AS peak_start
FROM opened GROUP BY uid HAVING max(n) > 10
"""


def next_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five keywords that most users search right after each keyword."""
    return timelines.next_keywords(read_table(spark, data_dir, "search_log"))


NEXT_KEYWORDS_SQL = """
WITH moves AS (
  SELECT uid, keyword, lead(keyword) OVER w AS next_keyword, lead(qtime) OVER w - qtime AS pause
  FROM search_log WINDOW w AS (PARTITION BY uid ORDER BY qtime, row_id)),
pairs AS (
  SELECT keyword, next_keyword, count(DISTINCT uid)::BIGINT AS users FROM moves
  WHERE next_keyword <> keyword AND pause <= INTERVAL 30 MINUTE GROUP BY keyword, next_keyword)
SELECT keyword, (row_number() OVER (PARTITION BY keyword ORDER BY users DESC, next_keyword))::INTEGER AS place,
       next_keyword, users
FROM pairs QUALIFY place <= 5
"""


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keywords whose searches rose most over the day before, for each day."""
    return timelines.trending_keywords(read_table(spark, data_dir, "search_log"))


TRENDING_KEYWORDS_SQL = """
WITH counts AS (
  SELECT qtime::DATE AS day, keyword, count(*)::BIGINT AS searches FROM search_log GROUP BY ALL),
rises AS (
  SELECT c.day, c.keyword, c.searches, coalesce(b.searches, 0)::BIGINT AS searches_before
  FROM counts c LEFT JOIN counts b ON b.keyword = c.keyword AND b.day = c.day - 1
  WHERE c.day > (SELECT min(day) FROM counts))
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY searches - searches_before DESC, keyword))::INTEGER AS place,
       keyword, searches, searches_before, searches - searches_before AS rise
FROM rises WHERE searches > searches_before QUALIFY place <= 10
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new users search again on later days."""
    return timelines.user_retention(read_table(spark, data_dir, "search_log"))


USER_RETENTION_SQL = """
WITH firsts AS (SELECT uid, min(qtime::DATE) AS first_day FROM search_log GROUP BY uid),
active AS (
  SELECT first_day, (qtime::DATE - first_day)::INTEGER AS days_after, count(DISTINCT uid)::BIGINT AS active_users
  FROM search_log JOIN firsts USING (uid) GROUP BY ALL)
SELECT first_day, days_after, new_users, active_users, active_users / new_users AS share
FROM active JOIN (SELECT first_day, count(*)::BIGINT AS new_users FROM firsts GROUP BY first_day) USING (first_day)
"""


def session_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URIs of each site session, in the order requested."""
    return timelines.session_trails(read_table(spark, data_dir, "access_log"))


SESSION_TRAILS_SQL = """
SELECT session, count(*)::BIGINT AS requests, string_agg(uri, '#' ORDER BY ts, row_id) AS trail,
       date_diff('microsecond', min(ts), max(ts)) / 1000000 AS seconds
FROM access_log GROUP BY session
"""


def hourly_uri_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per URI for each hour."""
    return timelines.hourly_uri_views(read_table(spark, data_dir, "access_log"))


HOURLY_URI_VIEWS_SQL = """
SELECT date_trunc('hour', ts) AS hour, uri, count(*)::BIGINT AS views FROM access_log GROUP BY ALL
"""


def uri_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and failure rate of every URI."""
    return timelines.uri_errors(read_table(spark, data_dir, "access_log"))


URI_ERRORS_SQL = """
SELECT uri, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) / nullif(count(status), 0) AS error_share
FROM access_log GROUP BY uri
"""


def visits_after_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search made up to 30 minutes before each site request by the same user."""
    return timelines.visits_after_search(
        read_table(spark, data_dir, "access_log"), read_table(spark, data_dir, "search_log")
    )


VISITS_AFTER_SEARCH_SQL = """
SELECT a.row_id AS request_row_id, a.uri, s.row_id AS search_row_id, s.keyword,
       date_diff('microsecond', s.qtime, a.ts) / 1000000 AS seconds
FROM access_log a JOIN search_log s
  ON s.uid = a.uid AND s.qtime <= a.ts AND s.qtime >= a.ts - INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY s.qtime DESC, s.row_id DESC) = 1
"""
