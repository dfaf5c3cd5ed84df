"""Sketch answers stay within their stated error bounds; samples are repeatable and unbiased."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logloom.operators import sampling, search, sketches
from logloom.plans import access_queries as aq
from logloom.plans import line_queries as lq
from logloom.plans import search_queries as sq
from logloom.sources.tables import read_table
from tests.helpers import duck_rows


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_uv_per_uri_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.uri: (r.pv, r.uv_estimate) for r in aq.approx_uv_per_uri(spark, data_dir).collect()}
    exact = duck_rows(data_dir, "SELECT uri, count(*), count(DISTINCT uid) FROM access_log GROUP BY uri")
    assert len(got) == len(exact)
    for uri, pv, uv in exact:
        est_pv, est = got[uri]
        assert est_pv == pv
        assert 1 <= est <= pv
        assert _within(est, uv)


def test_approx_users_per_keyword_bounds(spark, sf001):
    got = {r.keyword: (r.searches, r.users_estimate) for r in sq.approx_users_per_keyword(spark, sf001).collect()}
    exact = duck_rows(sf001, "SELECT keyword, count(*), count(DISTINCT uid) FROM search_log GROUP BY keyword")
    assert len(got) == len(exact)
    for keyword, n, users in exact:
        assert got[keyword][0] == n
        assert 1 <= got[keyword][1] <= n
        assert _within(got[keyword][1], users)


def test_approx_daily_users_bounds(spark, sf001):
    got = {r.day: (r.searches, r.users_estimate) for r in sq.approx_daily_users(spark, sf001).collect()}
    exact = duck_rows(sf001, "SELECT CAST(qtime AS DATE), count(*), count(DISTINCT uid) FROM search_log GROUP BY 1")
    assert len(got) == len(exact)
    for day, n, users in exact:
        assert got[day][0] == n and _within(got[day][1], users)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_top_keywords_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    support = 0.001
    got = {r.keyword: r.searches_estimate for r in sq.approx_top_keywords(spark, data_dir).collect()}
    exact = dict((k, n) for k, n in duck_rows(data_dir, "SELECT keyword, count(*) FROM search_log GROUP BY keyword"))
    total = sum(exact.values())
    for keyword, n in exact.items():
        if n >= support * total:
            assert keyword in got
    for keyword, est in got.items():
        assert exact[keyword] >= support * total / 2
        assert est >= 0 and abs(est - exact[keyword]) <= 0.0005 * total


def test_approx_top_keywords_on_skewed_input(spark):
    # Made-up keywords: one hot value, a few warm ones and a long tail of singletons.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(20) for _ in range(40)] + [(f"t{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "keyword string").repartition(7)
    got = {r.keyword: r.searches_estimate for r in sketches.approx_top_keywords(df, support=0.004).collect()}
    total = len(rows)
    assert abs(got["hot"] - 3000) <= 0.0005 * total
    assert all(f"warm{i}" in got for i in range(20))
    assert not any(k.startswith("t") for k in got)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_rank_quantiles_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ranks = sorted(r[0] for r in duck_rows(data_dir, "SELECT rank FROM search_log WHERE rank IS NOT NULL"))
    n = len(ranks)
    got = sorted((r.q, r.rank) for r in sq.approx_rank_quantiles(spark, data_dir).collect())
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    present = set(ranks)
    for q, value in got:
        assert value in present
        below = sum(1 for x in ranks if x < value) / n
        at_most = sum(1 for x in ranks if x <= value) / n
        assert below <= q + 0.01 and at_most >= q - 0.01
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_approx_rank_quantiles_empty(spark):
    df = spark.createDataFrame([("u", None)], "uid string, rank int")
    assert sketches.approx_rank_quantiles(df).count() == 0


def test_keyed_sample_is_repeatable_and_sized(spark, sf001):
    log = read_table(spark, sf001, "search_log")
    first = {r.row_id for r in sq.keyed_sample(spark, sf001).collect()}
    again = {r.row_id for r in sampling.keyed_sample(log.repartition(13)).collect()}
    assert first == again
    subset = {r.row_id for r in sampling.keyed_sample(log.where(F.col("row_id") % 2 == 0)).collect()}
    assert subset == {r for r in first if r % 2 == 0}
    n, p = log.count(), 1 / 97
    assert abs(len(first) - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    other_seed = {r.row_id for r in sampling.keyed_sample(log, seed=7).collect()}
    assert other_seed != first


def test_sorted_sample_order_and_size(spark, sf001):
    df = lq.sorted_sample(spark, sf001)
    rows = df.collect()
    lines = [r.line for r in rows]
    assert lines == sorted(lines, key=lambda s: s.encode("utf-8"))
    n = read_table(spark, sf001, "raw_lines").count()
    p = 1 / 97
    assert abs(len(rows) - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_heavy_user_examples_and_histories(spark, sf001):
    log = read_table(spark, sf001, "search_log")
    counts = dict(duck_rows(sf001, "SELECT uid, count(*) FROM search_log GROUP BY uid"))
    firsts = {u: r for u, r in duck_rows(sf001, "SELECT uid, min(row_id) FROM search_log GROUP BY uid")}
    examples = search.heavy_user_examples(log, more_than=10, k=10).collect()
    heavy = [u for u, n in counts.items() if n > 10]
    assert len(examples) == min(10, len(heavy))
    assert len({r.uid for r in examples}) == len(examples)
    for r in examples:
        assert counts[r.uid] > 10 and r.row_id == firsts[r.uid]
    again = search.heavy_user_examples(log.repartition(5), more_than=10, k=10).collect()
    assert sorted(r.uid for r in again) == sorted(r.uid for r in examples)

    histories = search.heavy_user_histories(log, more_than=10, k=10).collect()
    chosen = {r.uid for r in histories}
    assert len(chosen) == min(10, len(heavy))
    for uid in chosen:
        assert sum(1 for r in histories if r.uid == uid) == counts[uid]
