"""Small hand-built inputs with hand-worked answers, sitting on the boundaries of each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from logloom.functions.urls import host_of, is_url_like
from logloom.operators import access, search

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
TERM = "仙剑奇侠传"

# Made-up searches: (repeat count, uid, keyword, rank, url), expanded in order.
SEARCH_SMALL = [
    (11, "u1", "仙剑奇侠传", 1, "http://game.example.com/"),
    (10, "u2", "仙剑奇侠传3", 2, "http://game.example.com/3"),
    (9, "u3", "仙剑奇侠传5", 2, "http://game.example.com/5"),
    (3, "u3", "weather", 10, "http://example.org/w"),
    (1, "u4", "仙剑奇侠传5", 11, "http://game.example.com/5"),
    (2, "u4", "www.example.com", 1, "http://www.example.com/a"),
    (1, "u5", "example.com", 1, "http://notexample.com/"),
    (2, "u5", "http://example.net", 4, "https://example.net/"),
    (1, "", "www.example.com/a", 12, ""),
]


@pytest.fixture(scope="module")
def search_small(spark):
    rows, row_id = [], 0
    for n, uid, keyword, rank, url in SEARCH_SMALL:
        for _ in range(n):
            row_id += 1
            rows.append((row_id, T0 + dt.timedelta(minutes=row_id), uid, keyword, rank, 1, url))
    schema = "row_id bigint, qtime timestamp_ntz, uid string, keyword string, rank int, click_order int, url string"
    return spark.createDataFrame(rows, schema).repartition(3)


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_filters(search_small):
    assert search.term_searches(search_small, TERM).count() == 31
    assert search.url_searches(search_small).count() == 5
    assert search.url_searches_clicked(search_small).count() == 3


def test_user_counts(search_small):
    assert _pairs(search.searches_per_user(search_small), "uid", "searches") == [
        ("", 1), ("u1", 11), ("u2", 10), ("u3", 12), ("u4", 3), ("u5", 3)
    ]
    assert search.heavy_user_count(search_small).first().heavy_users == 2
    share = search.heavy_user_share(search_small).first()
    assert (share.heavy_users, share.users) == (2, 6)
    assert share.share == pytest.approx(2 / 6)
    assert search.heavy_user_rows(search_small).count() == 23


def test_first_rows_and_examples(search_small):
    assert sorted(r.row_id for r in search.first_row_per_user(search_small).collect()) == [1, 12, 22, 34, 37, 40]
    assert sorted(r.row_id for r in search.heavy_user_examples(search_small).collect()) == [1, 22]
    assert search.heavy_user_histories(search_small).count() == 23


def test_url_shares(search_small):
    assert search.url_search_count(search_small).first().url_searches == 5
    assert search.url_search_share(search_small).first().share == pytest.approx(0.125)
    rate = search.url_click_rate(search_small).first()
    assert (rate.url_searches, rate.matched, rate.percent) == (5, 3, pytest.approx(60.0))
    domain = search.url_domain_rate(search_small).first()
    assert (domain.url_searches, domain.matched, domain.percent) == (5, 4, pytest.approx(80.0))


def test_terms(search_small):
    assert _pairs(search.frequent_term_users(search_small), "uid", "searches") == [("u1", 11), ("u2", 10)]
    assert sorted(r.uid for r in search.term_users(search_small).collect()) == ["u1", "u2", "u3", "u4"]
    top = search.top_term_keywords(search_small).orderBy("place").collect()
    assert [(r.place, r.keyword, r.searches) for r in top] == [(1, "仙剑奇侠传", 11), (2, "仙剑奇侠传3", 10)]


def test_ranks(search_small):
    assert _pairs(search.rank_running_count(search_small), "rank", "cumulative") == [
        (1, 14), (2, 33), (4, 35), (10, 38), (11, 39), (12, 40)
    ]
    cdf = _pairs(search.rank_cdf(search_small), "rank", "share")
    assert [r for r, _ in cdf] == [1, 2, 4, 10]
    assert [s for _, s in cdf] == pytest.approx([0.35, 0.825, 0.875, 0.95])
    assert search.rank_within_share(search_small).first().share == pytest.approx(0.95)
    assert search.rank_within_share(search_small, total=5_000_000).first().share == pytest.approx(38 / 5_000_000)


def test_null_ranks_and_empty_inputs(spark):
    schema = "row_id bigint, qtime timestamp_ntz, uid string, keyword string, rank int, click_order int, url string"
    rows = [(1, T0, "a", "x.example", None, None, "http://x.example/"), (2, T0, "a", "y", 3, 1, "")]
    log = spark.createDataFrame(rows, schema)
    assert _pairs(search.rank_running_count(log), "rank", "cumulative") == [(3, 1)]
    assert search.searches_per_user(log).first().searches == 2
    empty = spark.createDataFrame([], schema)
    assert search.heavy_user_count(empty).first().heavy_users == 0
    assert search.heavy_user_share(empty).first().share is None
    assert search.url_click_rate(empty).first().percent is None
    assert search.rank_cdf(empty).count() == 0
    assert search.rank_within_share(empty).first().share is None


@pytest.mark.parametrize(
    "keyword,expected",
    [
        ("www.example.com", True), ("http://example.com", True), ("https://www.163.com", True),
        ("163.com", True), ("readme.txt", True), ("a.b.c.d", True), ("A.EXAMPLE", True), ("x.mp3", False), ("song.mp3", False),
        ("www.example.com/", False), ("my-site.com", False), ("HTTP://example.com", False),
        ("10.0.0.1", False), ("a.b.163.com", False), ("example.com:80", False), ("example", False),
        ("", False), (" example.com", False), ("example.com ", False), ("example.com\n", False),
    ],
)
def test_url_like(spark, keyword, expected):
    df = spark.createDataFrame([(keyword,)], "keyword string")
    assert df.select(is_url_like("keyword").alias("u")).first().u is expected


@pytest.mark.parametrize(
    "text,host",
    [
        ("a.example", "a.example"), ("http://www.A.example/x", "a.example"), ("https://b.test:8080/p", "b.test"),
        ("WWW.C.EXAMPLE?q=1", "c.example"), ("nota.example#f", "nota.example"), ("", ""), ("https://", ""),
    ],
)
def test_host(spark, text, host):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(host_of("t").alias("h")).first().h == host


# Made-up requests: (uri, uid, trace); the seventh has an empty trace.
ACCESS_SMALL = [
    ("/a", "u1", "x"), ("/b", "u1", "x"), ("/a", "u1", "x"), ("/a", "u2", "x"),
    ("/b", "u3", "x"), ("/c", "u2", "x"), ("/c", "u3", ""), ("/d", "u4", "x"),
]
INFO_SMALL = [("u1", "old"), ("u2", "bee"), ("u1", "new"), ("u3", "sea"), ("u9", "unused")]


@pytest.fixture(scope="module")
def access_small(spark):
    rows = [
        (i + 1, uri, "192.0.2.1", T0, uid, "GET", 200, 10, "-", "agent", "s", trace)
        for i, (uri, uid, trace) in enumerate(ACCESS_SMALL)
    ]
    schema = (
        "row_id bigint, uri string, client_ip string, ts timestamp_ntz, uid string, method string, status int, "
        "bytes bigint, referer string, agent string, session string, trace string"
    )
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def info_small(spark):
    rows = [(i + 1, uid, info, []) for i, (uid, info) in enumerate(INFO_SMALL)]
    return spark.createDataFrame(rows, "row_id bigint, uid string, info string, extra array<string>")


def test_uri_counts(access_small):
    assert _pairs(access.visits_per_uri(access_small), "uri", "visits") == [("/a", 3), ("/b", 2), ("/c", 2), ("/d", 1)]
    top = access.top_uris(access_small).orderBy("place").collect()
    assert [(r.uri, r.visits) for r in top] == [("/a", 3), ("/b", 2), ("/c", 2), ("/d", 1)]
    assert _pairs(access.top_visit_levels(access_small), "visits", "uri") == [(1, "/d"), (2, "/c"), (3, "/a")]


def test_pv_uv_and_trails(access_small):
    assert _pairs(access.pv_uv(access_small), "uri", "pv", "uv", "repeats") == [
        ("/a", 3, 2, 1), ("/b", 2, 2, 0), ("/c", 1, 1, 0), ("/d", 1, 1, 0)
    ]
    expected = [("u1", "/a#/b#/a"), ("u2", "/a#/c"), ("u3", "/b#/c"), ("u4", "/d")]
    assert _pairs(access.user_trails(access_small), "uid", "trail") == expected
    # Slices of two row ids: the slices of one user are joined in order.
    assert _pairs(access.user_trails(access_small, slice_rows=2), "uid", "trail") == expected


def test_dedupe_and_top_keyword(spark):
    schema = "row_id bigint, qtime timestamp_ntz, uid string, keyword string, rank int, click_order int, url string"
    rows = [
        (5, T0, "u", "b", None, 1, ""), (2, T0, "u", "b", None, 1, ""), (9, T0, "u", "a", 1, 1, ""),
        (7, T0, "u", "a", 1, 1, ""), (8, T0, "v", "z", 2, 1, "x"),
    ]
    log = spark.createDataFrame(rows, schema)
    assert sorted(r.row_id for r in search.dedupe_search_log(log).collect()) == [2, 7, 8]
    # u has two of 'a' and two of 'b': the tie goes to the smaller keyword.
    assert _pairs(search.top_keyword_per_user(log), "uid", "keyword", "searches") == [("u", "a", 2), ("v", "z", 1)]
    assert _pairs(search.distinct_keywords_per_user(log), "uid", "keywords") == [("u", 2), ("v", 1)]
