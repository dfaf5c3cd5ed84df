"""Questions about the site's access log.

Input is an access-log DataFrame with ``row_id, uri, client_ip, ts, uid, method, status, bytes,
referer, agent, session, trace``. URIs and uids compare exactly: case, a trailing slash and
percent-encoding all make a difference.

The page-view reports follow the site's log line format, in which a request whose last field
(the trace) is empty ends in an empty field and is not counted; ``complete_requests`` applies that
rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.urls import host_of
from logloom.operators.ranking import top_k

ACCESS_COLUMNS = [
    "row_id", "uri", "client_ip", "ts", "uid", "method", "status", "bytes",
    "referer", "agent", "session", "trace",
]

# Rows of one user are concatenated in slices of this many consecutive row ids before the slices
# are joined, so one very active user is spread over many tasks.
TRAIL_SLICE_ROWS = 1 << 20


def complete_requests(log: DataFrame) -> DataFrame:
    """Requests whose trace is present, i.e. whose log line does not end in an empty field."""
    return log.where(F.col("trace").isNotNull() & (F.col("trace") != ""))


def visits_per_uri(log: DataFrame) -> DataFrame:
    """``uri, visits``: requests per exact URI."""
    return log.groupBy("uri").agg(F.count(F.lit(1)).alias("visits"))


def top_k_visits(counts: DataFrame, k: int = 10) -> DataFrame:
    """``place, uri, visits`` from per-URI counts: most visits first, ties by the smaller URI."""
    return top_k(counts, [F.col("visits").desc(), F.col("uri").asc()], k)


def top_uris(log: DataFrame, k: int = 10) -> DataFrame:
    """``place, uri, visits``: the ``k`` most visited URIs, ties by the smaller URI; ties are kept."""
    return top_k_visits(visits_per_uri(log), k)


def top_visit_levels(log: DataFrame, k: int = 10) -> DataFrame:
    """``visits, uri`` for each of the ``k`` highest distinct visit counts.

    One URI stands for each count: the greatest in byte order, as a map keyed by count keeps the
    last URI it sees in sorted input. Other URIs with that count are dropped.
    """
    levels = visits_per_uri(log).groupBy("visits").agg(F.max("uri").alias("uri"))
    return levels.orderBy(F.col("visits").desc()).limit(k)


def _pv_uv(log: DataFrame) -> DataFrame:
    # count(DISTINCT uid) plans as an aggregation keyed by (uri, uid) and then by uri, so a URI
    # visited by everyone (the home page) is spread over tasks by visitor before it is counted.
    return log.groupBy("uri").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("uid").alias("uv"))


def pv_uv(log: DataFrame) -> DataFrame:
    """``uri, pv, uv, repeats`` over complete requests: views, distinct visitors, repeat views."""
    counts = _pv_uv(complete_requests(log))
    return counts.withColumn("repeats", F.col("pv") - F.col("uv"))


def top_uris_pv_uv(log: DataFrame, k: int = 10) -> DataFrame:
    """``place, uri, pv, uv``: the ``k`` most viewed URIs over every request."""
    return top_k(_pv_uv(log), [F.col("pv").desc(), F.col("uri").asc()], k)


def labelled_report(log: DataFrame) -> DataFrame:
    """``uri, line`` with line = ``uri<TAB>pv: n<TAB>uv：m`` (a full-width colon after uv)."""
    counts = pv_uv(log)
    line = F.concat(
        F.col("uri"), F.lit("\tpv: "), F.col("pv").cast("string"), F.lit("\tuv："), F.col("uv").cast("string")
    )
    return counts.select("uri", line.alias("line"))


def user_trails(log: DataFrame, sep: str = "#", slice_rows: int = TRAIL_SLICE_ROWS) -> DataFrame:
    """``uid, trail``: each user's URIs in ``row_id`` order joined by ``sep``, repeats kept.

    Built in two steps: each slice of ``slice_rows`` consecutive row ids of a user is concatenated
    where it lies, then the slices are joined in order. A crawler's millions of requests are thus
    concatenated by many tasks; only the final string, which must be whole, is assembled in one.
    """
    sliced = log.select("uid", "uri", "row_id", _slice_of(log, slice_rows).alias("_slice"))
    parts = sliced.groupBy("uid", "_slice").agg(
        F.expr(f"listagg(uri, '{_sql_string(sep)}') WITHIN GROUP (ORDER BY row_id)").alias("_part")
    )
    return parts.groupBy("uid").agg(
        F.expr(f"listagg(_part, '{_sql_string(sep)}') WITHIN GROUP (ORDER BY _slice)").alias("trail")
    )


def _slice_of(log: DataFrame, slice_rows: int):
    """Consecutive row ids share a slice. A ``row_id`` of (path, line_no), as read from delivered
    files, is sliced by line number within each file; slices order like the rows they hold."""
    kind = log.schema["row_id"].dataType.typeName()
    if kind == "struct":
        return F.struct(F.col("row_id.path"), F.floor(F.col("row_id.line_no") / F.lit(slice_rows)))
    return F.floor(F.col("row_id") / F.lit(slice_rows))


def _sql_string(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def referer_hosts(log: DataFrame, k: int = 20) -> DataFrame:
    """``place, host, requests, visitors``: the ``k`` hosts referring the most requests.

    Only referers that name a host count (not null, "", "-" or a path); the host is taken as for clicks.
    Shows where the site's traffic comes from, including its own pages.
    """
    referred = log.where(F.col("referer").isNotNull() & ~F.col("referer").isin("", "-"))
    per_host = referred.select(host_of("referer").alias("host"), "uid").where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("uid").alias("visitors")
    )
    return top_k(per_host, [F.col("requests").desc(), F.col("host").asc()], k)
