"""Questions about what users do one thing after another.

Rows are placed by their own time, so late arrivals count where they belong, and times are read as
stored, whatever the session's time zone.

Scale notes. A crawler can hold a large share of all rows, so no question sorts a user's whole
history in one task. Time is cut into slices as long as the pause or window asked about. What a row
is compared with then lies in its own slice or the one beside it, so work is dealt out by user and
slice, and rows are copied into one neighbouring slice. Where only slice totals matter, they are
counted inside each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000


def micros(time: str) -> Column:
    """A TIMESTAMP_NTZ column as microseconds since 1970, free of any time zone."""
    since = F.col(time) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def _length(minutes: int) -> int:
    if minutes <= 0:
        raise ValueError(f"minutes must be positive, got {minutes}")
    return minutes * MINUTE


def _slice(at: str, length: int) -> Column:
    return F.floor(F.col(at) / F.lit(length))


def _with_neighbour(rows: DataFrame, length: int, step: int) -> DataFrame:
    """Each row in its own slice (``_own``) and copied into the slice ``step`` away."""
    own = F.struct(_slice("_at", length).alias("slice"), F.lit(True).alias("own"))
    copy = F.struct((_slice("_at", length) + step).alias("slice"), F.lit(False).alias("own"))
    placed = rows.withColumn("_placed", F.explode(F.array(own, copy)))
    return placed.select(*rows.columns, F.col("_placed.slice").alias("_slice"), F.col("_placed.own").alias("_own"))


# ---------------------------------------------------------------- searches


def search_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``uid, session_no, start_qtime, end_qtime, searches, keywords``: searches without a long pause.

    A pause of more than ``gap_minutes`` starts a new session. Searches in one slice of that length
    always belong together, so sessions are found from slice totals.
    """
    gap = _length(gap_minutes)
    rows = log.select("uid", "keyword", "qtime", micros("qtime").alias("_at"))
    pairs = rows.groupBy("uid", _slice("_at", gap).alias("_slice"), "keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.min("_at").alias("_from"), F.max("_at").alias("_to"),
        F.min("qtime").alias("start_qtime"), F.max("qtime").alias("end_qtime"),
    )
    slices = pairs.groupBy("uid", "_slice").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    in_time = Window.partitionBy("uid").orderBy("_slice")
    starts = F.coalesce(F.col("_from") - F.lag("_to").over(in_time) > gap, F.lit(True))
    numbered = slices.withColumn("_starts", starts.cast("bigint")).select(
        "uid", "_slice", F.sum("_starts").over(in_time).alias("session_no")
    )
    return pairs.join(numbered, ["uid", "_slice"]).groupBy("uid", "session_no").agg(
        F.min("start_qtime").alias("start_qtime"), F.max("end_qtime").alias("end_qtime"),
        F.sum("searches").alias("searches"), F.count_distinct("keyword").alias("keywords"),
    )


def burst_searchers(log: DataFrame, more_than: int = 10, minutes: int = 60) -> DataFrame:
    """``uid, searches, peak_searches, peak_start`` of users with a burst of searches.

    Every search opens a window of ``minutes``; users with more than ``more_than`` searches in one
    of them are returned with their fullest window, the earliest of equals.
    """
    length = _length(minutes)
    rows = _with_neighbour(log.select("uid", "qtime", micros("qtime").alias("_at")), length, -1)
    ahead = Window.partitionBy("uid", "_slice").orderBy("_at").rangeBetween(0, length - 1)
    opened = rows.withColumn("_searches", F.count(F.lit(1)).over(ahead)).where("_own")
    peak = F.max(F.struct(F.col("_searches"), (-F.col("_at")).alias("_early"), F.col("qtime")))
    users = opened.groupBy("uid").agg(F.count(F.lit(1)).alias("searches"), peak.alias("_peak"))
    return users.where(F.col("_peak._searches") > more_than).select(
        "uid", "searches", F.col("_peak._searches").alias("peak_searches"), F.col("_peak.qtime").alias("peak_start")
    )


def next_keywords(log: DataFrame, k: int = 5, gap_minutes: int = 30) -> DataFrame:
    """``keyword, place, next_keyword, users``: what most users search right after a keyword.

    Counts each user once per pair. Only a different keyword at most ``gap_minutes`` later counts.
    """
    gap = _length(gap_minutes)
    rows = _with_neighbour(log.select("uid", "keyword", "row_id", micros("qtime").alias("_at")), gap, -1)
    in_time = Window.partitionBy("uid", "_slice").orderBy("_at", "row_id")
    moves = rows.select(
        "uid", "keyword", "_own", F.lead("keyword").over(in_time).alias("next_keyword"),
        (F.lead("_at").over(in_time) - F.col("_at")).alias("_pause"),
    ).where(F.col("_own") & (F.col("_pause") <= gap) & (F.col("keyword") != F.col("next_keyword")))
    users = moves.groupBy("keyword", "next_keyword").agg(F.count_distinct("uid").alias("users"))
    return _best_in_each(users, "keyword", [F.col("users").desc(), F.col("next_keyword")], k).select(
        "keyword", "place", "next_keyword", "users"
    )


def trending_keywords(log: DataFrame, k: int = 10) -> DataFrame:
    """``day, place, keyword, searches, searches_before, rise``: keywords that rose most in a day.

    The first day of the log has no day before it and is left out.
    """
    counts = log.groupBy(F.col("qtime").cast("date").alias("day"), "keyword").agg(F.count(F.lit(1)).alias("n"))
    today = counts.select("day", "keyword", F.col("n").alias("searches"), F.lit(0).cast("bigint").alias("before"))
    tomorrow = counts.select(F.date_add("day", 1).alias("day"), "keyword", F.lit(0).cast("bigint"), "n")
    both = today.union(tomorrow).groupBy("day", "keyword").agg(
        F.sum("searches").alias("searches"), F.sum("before").alias("searches_before")
    )
    first_day = log.select(F.min(F.col("qtime").cast("date"))).scalar()
    rising = both.withColumn("rise", F.col("searches") - F.col("searches_before")).where(
        (F.col("rise") > 0) & (F.col("day") > first_day)
    )
    return _best_in_each(rising, "day", [F.col("rise").desc(), F.col("keyword")], k).select(
        "day", "place", "keyword", "searches", "searches_before", "rise"
    )


def _best_in_each(rows: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group; tasks keep only their own first ``k`` before the shuffle."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= k)


def user_retention(log: DataFrame) -> DataFrame:
    """``first_day, days_after, new_users, active_users, share``: how many new users come back."""
    days = log.select("uid", F.col("qtime").cast("date").alias("day")).distinct()
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("uid")))
    active = seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # One row per pair of days; all users of a first day are active on it.
    new_users = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return active.select(
        "first_day", "days_after", new_users.alias("new_users"), "active_users",
        (F.col("active_users") / new_users).alias("share"),
    )


# ---------------------------------------------------------------- site requests


def session_trails(log: DataFrame, sep: str = "#", slice_minutes: int = 60) -> DataFrame:
    """``session, requests, trail, seconds``: each session's URIs in the order requested.

    URIs are joined slice by slice, then the slices in order, so that a very long session is put
    together by many tasks.
    """
    rows = log.select("session", "uri", "row_id", micros("ts").alias("_at"))
    slices = rows.groupBy("session", _slice("_at", _length(slice_minutes)).alias("_slice")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("_at").alias("_from"), F.max("_at").alias("_to"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_at", "row_id", "uri"))), lambda r: r["uri"]), sep
        ).alias("_part"),
    )
    parts = F.array_sort(F.collect_list(F.struct("_slice", "_part")))
    return slices.groupBy("session").agg(
        F.sum("requests").alias("requests"),
        F.array_join(F.transform(parts, lambda p: p["_part"]), sep).alias("trail"),
        ((F.max("_to") - F.min("_from")) / 1_000_000).alias("seconds"),
    )


def hourly_uri_views(log: DataFrame) -> DataFrame:
    """``hour, uri, views``: requests per URI in each clock hour."""
    counts = log.groupBy(F.window("ts", "1 hour").alias("_hour"), "uri").agg(F.count(F.lit(1)).alias("views"))
    return counts.select(F.col("_hour.start").alias("hour"), "uri", "views")


def uri_errors(log: DataFrame) -> DataFrame:
    """``uri, requests, client_errors, server_errors, error_share``: how often each URI fails.

    Requests without a status count in ``requests`` only.
    """
    counts = log.groupBy("uri").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count("status").alias("_known"),
    )
    share = F.try_divide((F.col("client_errors") + F.col("server_errors")).cast("double"), F.col("_known"))
    return counts.select("uri", "requests", "client_errors", "server_errors", share.alias("error_share"))


def visits_after_search(requests: DataFrame, searches: DataFrame, within_minutes: int = 30) -> DataFrame:
    """``request_row_id, uri, search_row_id, keyword, seconds``: the search that led to each request.

    That is the same user's latest search up to ``within_minutes`` before the request. Searches and
    requests are stacked and read in order of time, so nothing is paired that is not returned.
    """
    length = _length(within_minutes)
    found = searches.select("uid", micros("qtime").alias("_at"), "row_id", "keyword")
    found = _with_neighbour(found, length, 1).select(
        "uid", "_slice", "_at", F.lit(0).alias("_kind"), "row_id", F.lit(None).cast("string").alias("uri"),
        F.struct("_at", "row_id", "keyword").alias("_search"),
    )
    asked = requests.select("uid", micros("ts").alias("_at"), "row_id", "uri").select(
        "uid", _slice("_at", length).alias("_slice"), "_at", F.lit(1).alias("_kind"), "row_id", "uri",
        F.lit(None).cast(found.schema["_search"].dataType).alias("_search"),
    )
    # At equal times searches come before requests.
    so_far = Window.partitionBy("uid", "_slice").orderBy("_at", "_kind", "row_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    led = found.union(asked).withColumn("_search", F.last("_search", ignorenulls=True).over(so_far))
    since = F.col("_at") - F.col("_search._at")
    return led.where((F.col("_kind") == 1) & (since <= length)).select(
        F.col("row_id").alias("request_row_id"), "uri", F.col("_search.row_id").alias("search_row_id"),
        F.col("_search.keyword").alias("keyword"), (since / 1_000_000).alias("seconds"),
    )
