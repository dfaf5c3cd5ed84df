"""What jobs write, line by line, for small inputs worked out by hand. All records are made up."""

from __future__ import annotations

import os

import pytest

from logloom.plans import jobs


def put(path: str, lines: list[str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))
    return path


def written(spark, path: str) -> list[str]:
    return sorted(r.value for r in spark.read.text(path).collect())


def search(second: int, uid: str, keyword: str, rank: str = "1", url: str = "http://x.example/") -> str:
    return "\t".join([f"202603080230{second:02d}", uid, keyword, rank, "1", url])


@pytest.fixture()
def searches(scratch) -> str:
    """u1 searches 11 times for a game, u2 and u3 once each, u2 for an address."""
    lines = [search(n, "u1", "game guide") for n in range(11)]
    return put(f"{scratch}/log/q.txt", [*lines, search(20, "u2", "shop.example"), search(21, "u3", "the game")])


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        (jobs.heavy_user_examples_job, {}, [search(0, "u1", "game guide")]),
        (jobs.url_search_count_job, {}, ["1"]),
        (jobs.frequent_term_users_job, {"term": "game"}, ["u1\t11"]),
        (jobs.term_users_job, {"term": "game"}, ["u1", "u3"]),
        (jobs.top_term_keywords_job, {"term": "game"}, ["one\tgame guide\t11", "two\tthe game\t1"]),
    ],
)
def test_reports(spark, scratch, searches, job, options, expected):
    assert job(spark, searches, f"{scratch}/out", **options) == len(expected)
    assert written(spark, f"{scratch}/out") == expected


def test_heavy_user_share(spark, scratch):
    lines = [search(n, "u1", "a") for n in range(11)] + [search(n, f"v{n}", "a") for n in range(3)]
    jobs.heavy_user_share_job(spark, put(f"{scratch}/log/q.txt", lines), f"{scratch}/out")
    assert written(spark, f"{scratch}/out") == ["percent\t0.25"]


def test_whole_sample_is_the_sorted_input(spark, scratch):
    path = put(f"{scratch}/in/lines.txt", ["pear", "apple", "", "apple", "fig"])
    assert jobs.sorted_sample_job(spark, path, f"{scratch}/out", fraction=1.0) == 5
    assert written(spark, f"{scratch}/out") == ["", "apple", "apple", "fig", "pear"]


def test_deduplicated_log(spark, scratch, searches):
    log = jobs.load_search(spark, put(f"{scratch}/twice/q.txt", [search(1, "u", "a")] * 2 + [search(2, "u", "a")]), numbered=True)
    jobs.dedupe_search_log_job(log, f"{scratch}/out")
    assert sorted(r.row_id.line_no for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 3]
