"""Streaming jobs over made-up rows landing in batches, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import os

from logloom.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _land(spark, rows, schema, source, name):
    staging = f"{source}-staging-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(source, exist_ok=True)
    (part,) = [f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet")]
    os.rename(os.path.join(staging, part), os.path.join(source, f"{name}.parquet"))


def _search(row_id, uid, minutes):
    return (row_id, T0 + dt.timedelta(minutes=minutes), uid, "kw", 1, 1, "http://a.example/")


def _access(row_id, uri, uid, trace="t"):
    return (row_id, uri, "192.0.2.1", T0, uid, "GET", 200, 1, "-", "agent", "s", trace)


def test_search_streams_across_restart(spark, scratch):
    source = os.path.join(scratch, "search")
    # Made-up searches: a hot user, the empty uid and a cold user.
    first = [_search(i, "hot", i) for i in range(1, 8)] + [_search(8, "", 5), _search(9, "cold", 61)]
    # The second batch holds a row two days late and the rows that push "hot" past ten.
    second = [_search(i, "hot", i) for i in range(10, 15)] + [_search(15, "cold", -2 * 24 * 60)]
    results = {}
    for name, run, read in [
        ("users", jobs.run_searches_per_user, jobs.current_searches_per_user),
        ("hours", jobs.run_hourly_searches, jobs.current_hourly_searches),
        ("alerts", jobs.run_heavy_user_alerts, jobs.all_alerts),
    ]:
        src = source + "-" + name
        sink, checkpoint = os.path.join(scratch, name, "sink"), os.path.join(scratch, name, "chk")
        _land(spark, first, jobs.SEARCH_SCHEMA, src, "b1")
        run(spark, src, sink, checkpoint).awaitTermination()
        _land(spark, second, jobs.SEARCH_SCHEMA, src, "b2")
        run(spark, src, sink, checkpoint).awaitTermination()
        # A third start with nothing new must not change or repeat anything.
        run(spark, src, sink, checkpoint).awaitTermination()
        results[name] = read(spark, sink).collect()

    assert sorted((r.uid, r.searches) for r in results["users"]) == [("", 1), ("cold", 2), ("hot", 12)]
    hours = sorted((r.window_start, r.searches) for r in results["hours"])
    assert hours == [
        (T0 - dt.timedelta(days=2), 1),
        (T0, 13),
        (T0 + dt.timedelta(hours=1), 1),
    ]
    alerts = [(r.uid, r.crossing_row_id, r.crossing_qtime) for r in results["alerts"]]
    # hot has rows 1-7, then 10-14: its eleventh row is row 13.
    assert alerts == [("hot", 13, T0 + dt.timedelta(minutes=13))]


def test_access_streams_count_visitors_once(spark, scratch):
    src = os.path.join(scratch, "access")
    # Made-up requests; row 4 has an empty trace and is not a complete request.
    first = [_access(1, "/a", "u1"), _access(2, "/a", "u1"), _access(3, "/b", "u2"), _access(4, "/a", "u3", "")]
    second = [_access(5, "/a", "u1"), _access(6, "/a", "u2"), _access(7, "/c", ""), _access(8, "/c", "")]
    sink, checkpoint = os.path.join(scratch, "pvuv"), os.path.join(scratch, "pvuv-chk")
    top_sink, top_checkpoint = os.path.join(scratch, "top"), os.path.join(scratch, "top-chk")
    for rows, name in [(first, "b1"), (second, "b2")]:
        _land(spark, rows, jobs.ACCESS_SCHEMA, src, name)
        jobs.run_pv_uv(spark, src, sink, checkpoint).awaitTermination()
        jobs.run_top_uris(spark, src, top_sink, top_checkpoint, k=2).awaitTermination()
    got = sorted((r.uri, r.pv, r.uv, r.repeats) for r in jobs.current_pv_uv(spark, sink).collect())
    assert got == [("/a", 4, 2, 2), ("/b", 1, 1, 0), ("/c", 2, 1, 1)]
    top = sorted((r.place, r.uri, r.visits) for r in jobs.current_top_uris(spark, top_sink).collect())
    assert top == [(1, "/a", 5), (2, "/c", 2)]
