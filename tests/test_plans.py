"""Physical plans: broadcasts where promised, no full sorts for top-k, no Python in batch plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from logloom.plans import access_queries as aq
from logloom.plans import line_queries as lq
from logloom.plans import search_queries as sq


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def test_lookup_join_broadcasts_and_keeps_log_in_place(spark, sf001):
    plan = plan_text(aq.lookup_join(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_takes_ordered_without_full_sort(spark, sf001):
    for query in (aq.top_uris, aq.top_uris_pv_uv, sq.top_term_keywords, sq.top_keywords_overall):
        plan = plan_text(query(spark, sf001))
        assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(sq.term_searches(spark, sf001))
    assert "StringContains(keyword" in plan
    pv = plan_text(aq.pv_uv(spark, sf001))
    assert "ReadSchema: struct<uri:string,uid:string,trace:string>" in pv


def test_heavy_histories_broadcast_bounded_choice(spark, sf001):
    plan = plan_text(sq.heavy_user_histories(spark, sf001))
    assert "BroadcastExchange" in plan


def test_rank_cdf_heavy_users_never_shuffles_raw_rows_by_user(spark, sf001):
    plan = plan_text(sq.rank_cdf_heavy_users(spark, sf001))
    assert "Join" not in plan
    assert "partial_count" in plan


QUERIES = [
    getattr(module, name)
    for module in (sq, aq, lq)
    for name in dir(module)
    if not name.startswith("_") and name.islower() and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in ("host_sql",)
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_batch_plans(spark, sf001, query):
    plan = plan_text(query(spark, sf001), "simple")
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
