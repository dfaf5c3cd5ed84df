"""Queries over the access log and the user lookup, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import access, joins, sketches
from logloom.sources.tables import read_table


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def _search(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


COMPLETE_REQUESTS_SQL = "SELECT * FROM access_log WHERE trace IS NOT NULL AND trace <> ''"
LATEST_LABELS_SQL = """
SELECT uid, arg_max(info, row_id) AS info FROM user_info WHERE info IS NOT NULL AND info <> '' GROUP BY uid
"""


def visits_per_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URI."""
    return access.visits_per_uri(_access(spark, data_dir))


VISITS_PER_URI_SQL = "SELECT uri, count(*)::BIGINT AS visits FROM access_log GROUP BY uri"


def top_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most visited URIs."""
    return access.top_uris(_access(spark, data_dir))


TOP_URIS_SQL = f"""
SELECT (row_number() OVER (ORDER BY visits DESC, uri))::INTEGER AS place, uri, visits
FROM ({VISITS_PER_URI_SQL}) ORDER BY visits DESC, uri LIMIT 10
"""


def top_visit_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One URI for each of the ten highest visit counts."""
    return access.top_visit_levels(_access(spark, data_dir))


TOP_VISIT_LEVELS_SQL = f"""
SELECT visits, max(uri) AS uri FROM ({VISITS_PER_URI_SQL}) GROUP BY visits ORDER BY visits DESC LIMIT 10
"""


def pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, distinct visitors and repeat views per URI."""
    return access.pv_uv(_access(spark, data_dir))


PV_UV_SQL = f"""
SELECT uri, count(*)::BIGINT AS pv, count(DISTINCT uid)::BIGINT AS uv,
       (count(*) - count(DISTINCT uid))::BIGINT AS repeats
FROM ({COMPLETE_REQUESTS_SQL}) GROUP BY uri
"""


def top_uris_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed URIs with views and distinct visitors."""
    return access.top_uris_pv_uv(_access(spark, data_dir))


TOP_URIS_PV_UV_SQL = """
SELECT (row_number() OVER (ORDER BY pv DESC, uri))::INTEGER AS place, uri, pv, uv FROM (
  SELECT uri, count(*)::BIGINT AS pv, count(DISTINCT uid)::BIGINT AS uv FROM access_log GROUP BY uri)
ORDER BY pv DESC, uri LIMIT 10
"""


def labelled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-URI report lines with labelled views and visitors."""
    return access.labelled_report(_access(spark, data_dir))


LABELLED_REPORT_SQL = f"""
SELECT uri, uri || chr(9) || 'pv: ' || pv::VARCHAR || chr(9) || 'uv：' || uv::VARCHAR AS line
FROM ({PV_UV_SQL})
"""


def user_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's URIs in log order, joined by '#'."""
    return access.user_trails(_access(spark, data_dir))


USER_TRAILS_SQL = "SELECT uid, string_agg(uri, '#' ORDER BY row_id) AS trail FROM access_log GROUP BY uid"


def approx_uv_per_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and estimated distinct visitors per URI."""
    return sketches.approx_uv_per_uri(_access(spark, data_dir))


def last_info_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest lookup record of each user id."""
    return joins.latest_per_user(_users(spark, data_dir))


LAST_INFO_PER_USER_SQL = """
SELECT uid, row_id, info, extra FROM user_info
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY row_id DESC) = 1
"""


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests enriched with their user's latest label from a broadcast lookup."""
    return joins.lookup_join(_access(spark, data_dir), _users(spark, data_dir))


LOOKUP_JOIN_SQL = f"""
SELECT a.row_id, a.uri, a.client_ip, a.ts, a.uid, a.method, a.status, a.bytes, a.referer, a.agent,
       a.session, a.trace, l.info
FROM access_log a JOIN ({LATEST_LABELS_SQL}) l ON a.uid = l.uid
"""


def shuffle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a complete request and a lookup record of the same user."""
    return joins.shuffle_join(_access(spark, data_dir), _users(spark, data_dir))


SHUFFLE_JOIN_SQL = f"""
SELECT a.uid, a.row_id AS log_row_id, a.uri, a.client_ip, a.ts, a.method, a.status, a.bytes, a.referer,
       a.agent, a.session, a.trace, u.row_id AS info_row_id, u.info, u.extra
FROM ({COMPLETE_REQUESTS_SQL}) a JOIN user_info u ON a.uid = u.uid
"""


def uri_pv_by_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct users per user label."""
    return joins.uri_pv_by_info(_access(spark, data_dir), _users(spark, data_dir))


URI_PV_BY_INFO_SQL = f"""
SELECT l.info, count(*)::BIGINT AS pv, count(DISTINCT a.uid)::BIGINT AS uv
FROM access_log a JOIN ({LATEST_LABELS_SQL}) l ON a.uid = l.uid GROUP BY l.info
"""


def term_users_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who searched for the default term, with their latest label."""
    return joins.term_users_info(_search(spark, data_dir), _users(spark, data_dir))


TERM_USERS_INFO_SQL = f"""
SELECT t.uid, l.info
FROM (SELECT DISTINCT uid FROM search_log WHERE contains(keyword, '仙剑奇侠传')) t
LEFT JOIN ({LATEST_LABELS_SQL}) l ON t.uid = l.uid
"""


def searcher_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and site requests of users present in both logs."""
    return joins.searcher_visits(_search(spark, data_dir), _access(spark, data_dir))


SEARCHER_VISITS_SQL = """
SELECT s.uid, s.searches, a.visits
FROM (SELECT uid, count(*)::BIGINT AS searches FROM search_log GROUP BY uid) s
JOIN (SELECT uid, count(*)::BIGINT AS visits FROM access_log GROUP BY uid) a ON s.uid = a.uid
"""


def heavy_user_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site trails of users with more than 10 searches."""
    return joins.heavy_user_trails(_search(spark, data_dir), _access(spark, data_dir))


HEAVY_USER_TRAILS_SQL = """
SELECT uid, string_agg(uri, '#' ORDER BY row_id) AS trail FROM access_log
WHERE uid IN (SELECT uid FROM search_log GROUP BY uid HAVING count(*) > 10)
GROUP BY uid
"""


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and lookup records in one keyed, tagged bag."""
    return joins.tagged_union(_access(spark, data_dir), _users(spark, data_dir))


TAGGED_UNION_SQL = r"""
SELECT uid, '0' AS tag, row_id,
       concat_ws(chr(9), coalesce(uri, ''), coalesce(client_ip, ''),
                 coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S') ||
                          CASE WHEN microsecond(ts) % 1000000 <> 0
                               THEN '.' || lpad((microsecond(ts) % 1000000)::VARCHAR, 6, '0') ELSE '' END, ''),
                 coalesce(method, ''), coalesce(status::VARCHAR, ''), coalesce(bytes::VARCHAR, ''),
                 coalesce(referer, ''), coalesce(agent, ''), coalesce(session, ''), coalesce(trace, '')) AS payload
FROM access_log
UNION ALL
SELECT uid, '1' AS tag, row_id,
       CASE WHEN len(extra) > 0
            THEN coalesce(info, '') || chr(9) || array_to_string(list_transform(extra, lambda x: coalesce(x, '')), chr(9))
            ELSE coalesce(info, '') END AS payload
FROM user_info
"""


def referer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 hosts referring the most requests, with distinct visitors."""
    return access.referer_hosts(_access(spark, data_dir))


REFERER_HOSTS_SQL = r"""
SELECT (row_number() OVER (ORDER BY requests DESC, host))::INTEGER AS place, host, requests, visitors FROM (
  SELECT regexp_extract(lower(referer), '^(?:https?://)?(?:www\.)?([^/:?#]*)', 1) AS host,
         count(*)::BIGINT AS requests, count(DISTINCT uid)::BIGINT AS visitors
  FROM access_log WHERE referer IS NOT NULL AND referer NOT IN ('', '-') GROUP BY 1)
WHERE host <> ''
ORDER BY requests DESC, host LIMIT 20
"""
