"""Batch jobs write the report layouts, read back unchanged, and survive reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logloom.plans import cleaning, jobs
from logloom.sources.tables import read_table
from tests.helpers import duck_rows, rows_of


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_export_search_tsv_round_trip(spark, sf001, scratch):
    log = read_table(spark, sf001, "search_log")
    out = os.path.join(scratch, "export")
    jobs.export_search_tsv_job(log, out)
    expected = sorted(r.line for r in jobs.export_search_tsv(spark, sf001).collect())
    assert sorted(spark.read.option("lineSep", "\n").text(out).rdd.map(lambda r: r.value).collect()) == expected
    assert rows_of(jobs.export_search_tsv(spark, sf001)) == duck_rows(sf001, jobs.EXPORT_SEARCH_TSV_SQL)
    with pytest.raises(Exception):
        jobs.export_search_tsv_job(log, out)


def test_write_search_by_day_rerun(spark, sf001):
    assert rows_of(jobs.write_search_by_day(spark, sf001)) == duck_rows(sf001, jobs.WRITE_SEARCH_BY_DAY_SQL)


def test_top_uris_job_rerun_same_output(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    src = os.path.join(sf001, "access_log.parquet")
    first = jobs.top_uris_job(spark, src, out).orderBy("place").collect()
    lines_first = _lines(spark, out)
    # A stopped run leaves a partial folder behind; the rerun replaces it.
    os.makedirs(os.path.join(out, "_temporary", "0"), exist_ok=True)
    second = jobs.top_uris_job(spark, src, out).orderBy("place").collect()
    assert first == second
    assert _lines(spark, out) == lines_first == [r.uri for r in first]
    assert len(first) == 10


def test_report_layouts(spark, sf001, scratch):
    src = os.path.join(sf001, "search_log.parquet")
    out = os.path.join(scratch, "people")
    jobs.heavy_user_count_job(spark, src, out)
    (n,) = duck_rows(sf001, "SELECT count(*) FROM (SELECT uid FROM search_log GROUP BY uid HAVING count(*) > 10)")[0]
    assert _lines(spark, out) == [f"people\t{n}"]

    out = os.path.join(scratch, "rate")
    jobs.url_click_rate_job(spark, src, out)
    (line,) = _lines(spark, out)
    assert line.startswith("result:\t\t") and line.endswith("%")

    out = os.path.join(scratch, "top2")
    jobs.top_term_keywords_job(spark, src, out)
    got = _lines(spark, out)
    assert [g.split("\t")[0] for g in got] == ["one", "two"]

    out = os.path.join(scratch, "cdf")
    jobs.rank_cdf_job(spark, src, out)
    ranks = [int(g.split("\t")[0]) for g in _lines(spark, out)]
    assert ranks == sorted(ranks)


def test_pv_uv_job_on_delivered_text(spark, scratch):
    # Made-up access lines: the third request ends in an empty trace field and is not counted.
    folder = os.path.join(scratch, "in", "access")
    os.makedirs(folder)
    rows = [
        ["/a", "192.0.2.1", "2026-03-02T00:00:01", "u1", "GET", "200", "5", "-", "ag", "s1", "t1"],
        ["/a", "192.0.2.1", "2026-03-02T00:00:02", "u2", "GET", "200", "5", "-", "ag", "s1", "t2"],
        ["/b", "192.0.2.1", "2026-03-02T00:00:03", "u1", "GET", "200", "5", "-", "ag", "s1", ""],
        ["/a", "192.0.2.1", "2026-03-02T00:00:04", "u1", "GET", "200", "5", "-", "ag", "s1", "t3"],
    ]
    with open(os.path.join(folder, "node-0.log"), "w") as fh:
        fh.write("\n".join("\t".join(r) for r in rows) + "\n")
    out = os.path.join(scratch, "pvuv")
    jobs.pv_uv_job(spark, os.path.join(scratch, "in"), out)
    assert _lines(spark, out) == ["/a\tpv: 3\tuv：2"]


def test_join_jobs_on_delivered_text(spark, scratch):
    # Made-up access and lookup files; u1 has two lookup lines, the later one wins in the lookup join.
    root = os.path.join(scratch, "delivery")
    os.makedirs(os.path.join(root, "access"))
    os.makedirs(os.path.join(root, "lookup"))
    fields = ["/a", "192.0.2.1", "2026-03-02T00:00:01", "u1", "GET", "200", "5", "-", "ag", "s1", "t1"]
    other = fields[:3] + ["u2"] + fields[4:]
    with open(os.path.join(root, "access", "node-0.log"), "w") as fh:
        fh.write("\t".join(fields) + "\n" + "\t".join(other) + "\n")
    with open(os.path.join(root, "lookup", "users.txt"), "w") as fh:
        fh.write("u1\told\nu1\tnew\tcity=x\n")
    out = os.path.join(scratch, "enriched")
    jobs.lookup_join_job(spark, root, os.path.join(root, "lookup"), out)
    assert _lines(spark, out) == ["\t".join(fields) + "\tnew"]
    out = os.path.join(scratch, "pairs")
    jobs.shuffle_join_job(spark, root, os.path.join(root, "lookup"), out)
    assert sorted(_lines(spark, out)) == sorted(
        ["u1\t" + "\t".join(fields) + "\tu1\told", "u1\t" + "\t".join(fields) + "\tu1\tnew\tcity=x"]
    )


def test_user_trails_job_on_delivered_text(spark, scratch):
    # Made-up requests over two files; each user's trail follows its file's line order.
    root = os.path.join(scratch, "trails")
    os.makedirs(os.path.join(root, "access"))
    base = ["192.0.2.1", "2026-03-02T00:00:01"]
    tail = ["GET", "200", "5", "-", "ag", "s1", "t"]
    with open(os.path.join(root, "access", "node-0.log"), "w") as fh:
        for uri, uid in [("/a", "u1"), ("/b", "u1"), ("/c", "u2"), ("/a", "u1")]:
            fh.write("\t".join([uri, *base, uid, *tail]) + "\n")
    out = os.path.join(scratch, "trails-out")
    jobs.user_trails_job(spark, root, out)
    assert sorted(_lines(spark, out)) == ["u1\t/a#/b#/a", "u2\t/c"]


def test_cleaning_accounts_for_every_line(spark, scratch):
    line = lambda minute, uid, keyword="word": f"20260302{minute // 60:02}{minute % 60:02}00\t{uid}\t{keyword}\t1\t1\thttp://a.example/"
    texts = ["short\tline", "", line(0, "a").replace("2026", "then"), line(0, "a"), line(1, "a"), line(0, "a"), line(0, "a", "Word")]
    # Three lines in an hour make a crawler: "fast" has them, "slow" has the third when the hour is over.
    texts += [line(m, "fast") for m in (0, 300, 330, 359)] + [line(m, "slow") for m in (0, 30, 60)]
    texts += [line(m, "") for m in range(5)] + [line(5, "twice")] * 4
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    counts = cleaning.clean_search_lines(lines, f"{scratch}/clean", more_than=2)
    # User "a" has three lines left within an hour.
    assert counts == {"read": len(texts), "kept": 9, "malformed": 3, "repeated": 4, "crawler": 7}
    kept = {r.line_id for r in spark.read.parquet(f"{scratch}/clean/search").collect()}
    dropped = {r.line_id: (r.line, r.reason) for r in spark.read.parquet(f"{scratch}/clean/dropped").collect()}
    assert kept == set(range(11, 20)) and dropped.keys() == set(range(len(texts))) - kept
    assert all(texts[i] == text for i, (text, _) in dropped.items())
    assert {i for i, (_, reason) in dropped.items() if reason == "repeated"} == {5, 20, 21, 22}
    assert cleaning.clean_search_lines(lines.limit(0), f"{scratch}/none")["read"] == 0
