"""Jobs read the files and tables they are given. All log lines are made up for the tests."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from logloom.operators import search
from logloom.operators.sketches import approx_daily_users, tracked_items_for
from logloom.operators.spread import spread_join
from logloom.plans import jobs
from logloom.sources.delivered import Source

REQUEST = ["/a", "192.0.2.1", "2026-03-08T02:30:00", "u1", "GET", "200", "5", "-", "ag", "s1", "t1"]


def put(path: str, lines: list[list[str]], opener=open) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wt", encoding="utf-8") as out:
        out.write("".join("\t".join(fields) + "\n" for fields in lines))
    return path


def written(spark, path: str) -> list[str]:
    return [r.value for r in spark.read.text(path).collect()]


def searches(count: int, uid: str = "u1", keyword: str = "shop.example") -> list[list[str]]:
    return [["20260308023000", uid, keyword, "1", "1", "http://shop.example/"]] * count


def test_search_file_of_any_name(spark, scratch):
    path = put(f"{scratch}/plain/queries.dat", searches(12))
    assert jobs.heavy_user_count_job(spark, path, f"{scratch}/out") == 1
    assert written(spark, f"{scratch}/out") == ["people\t1"]
    jobs.url_search_share_job(spark, f"{scratch}/plain", f"{scratch}/share")
    assert written(spark, f"{scratch}/share") == ["url_search_share:\t\t1.0"]


def test_lookup_and_gzip_log_of_any_name(spark, scratch):
    log = put(f"{scratch}/logs/day.sta.gz", [REQUEST], gzip.open)
    info = put(f"{scratch}/info.txt", [["u1", "old"], ["u1", "gold"]])
    assert jobs.lookup_join_job(spark, log, info, f"{scratch}/out") == 1
    assert written(spark, f"{scratch}/out") == ["\t".join([*REQUEST, "gold"])]


def test_tree_of_several_kinds(spark, scratch):
    put(f"{scratch}/in/search/a.txt", searches(11))
    put(f"{scratch}/in/other/a.txt", searches(11, "u2"))
    jobs.heavy_user_count_job(spark, Source(f"{scratch}/in", tree=True), f"{scratch}/out")
    assert written(spark, f"{scratch}/out") == ["people\t1"]


def test_table_partitioned_by_day(spark, scratch, sf0001):
    log = spark.read.parquet(f"{sf0001}/search_log.parquet")
    jobs.write_search_by_day_job(log, f"{scratch}/days")
    jobs.write_search_by_day_job(log, f"{scratch}/days")
    assert spark.read.parquet(f"{scratch}/days").count() == log.count()
    jobs.heavy_user_count_job(spark, f"{scratch}/days", f"{scratch}/out")
    assert written(spark, f"{scratch}/out") == [f"people\t{search.heavy_user_count(log).first()[0]}"]


def test_no_files_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(FileNotFoundError):
        jobs.load_search(spark, f"{scratch}/empty")


def test_counting_needs_one_text_scan(spark, scratch):
    path = put(f"{scratch}/q.txt", searches(2))
    plan = search.url_search_count(jobs.load_search(spark, path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1


def test_more_keywords_than_names_for_places(spark, scratch):
    path = put(f"{scratch}/q.txt", [row for n in range(12) for row in searches(20 - n, keyword=f"x{n:02d}")])
    jobs.top_term_keywords_job(spark, path, f"{scratch}/out", term="x", k=12)
    lines = written(spark, f"{scratch}/out")
    assert lines[0] == "one\tx00\t20" and lines[-1] == "12\tx11\t9"


def test_hot_user_is_spread(spark):
    log = spark.range(1000).select(F.col("id").alias("row_id"), F.when(F.col("id") < 900, "hot").otherwise(F.col("id").cast("string")).alias("uid"))
    users = spark.createDataFrame([("hot",), ("950",)], "uid string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = spread_join(log, users, "uid", "left_semi")
        held = joined.where("uid = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert joined.count() == 901 and len(held) > 3


def test_sketches_keep_their_promises(spark):
    with pytest.raises(ValueError):
        tracked_items_for(1e-6, 1e-6)
    rows = spark.sql("select timestamp_ntz'2026-03-02 00:00:00' qtime, u uid from values (''), ('a'), ('b'), ('') t(u)")
    assert approx_daily_users(rows).first().users_estimate == 3
