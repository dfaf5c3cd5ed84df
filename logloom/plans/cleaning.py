"""Turning delivered search-log lines into one trusted table, with an account of every line dropped."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.timelines import burst_searchers
from logloom.session import work_root
from logloom.sources import delivered
from logloom.sources.logs import parse_search_lines


def clean_search_lines(lines: DataFrame, output_dir: str, more_than: int = 10, minutes: int = 60) -> dict[str, int]:
    """Write the trusted rows of search-log ``lines`` and the dropped lines; returns the lines per fate.

    ``lines`` has ``line`` and ``line_id``, which is unique and gives the order of delivery. Each
    line has the first fate that applies:

    - ``malformed``: it has not exactly six fields, or no valid time;
    - ``repeated``: an earlier line has the same text;
    - ``crawler``: its user has more than ``more_than`` lines, repeats not counted, within some
      ``minutes``. All lines of that user go. The empty uid stands for unknown users and stays;
    - ``kept``: all others, typed, in ``output_dir/search``.

    ``output_dir/dropped`` has ``line_id``, ``line`` and the reason of all others.
    """
    work_root(lines.sparkSession)
    lines = lines.select("line_id", "line").checkpoint()
    valid, rejected = parse_search_lines(lines.withColumn("text", F.col("line")))
    timed = valid.where("qtime is not null").select("line_id", F.col("text").alias("line"))
    malformed = rejected.select("line_id", "line").union(valid.where("qtime is null").select("line_id", "text"))

    # Texts are grouped before they are typed, so a line repeated very often is never sorted in one task.
    first = timed.groupBy("line").agg(F.min("line_id").alias("line_id")).withColumn("text", F.col("line"))
    rows = parse_search_lines(first)[0].checkpoint()
    repeated = timed.join(rows.select("line_id"), "line_id", "left_anti")
    crawlers = burst_searchers(rows.where("uid <> ''"), more_than, minutes).select("uid").checkpoint()
    crawled = rows.join(crawlers, "uid", "left_semi").select("line_id", F.col("text").alias("line"))

    kept_path, dropped_path = os.path.join(output_dir, "search"), os.path.join(output_dir, "dropped")
    kept = rows.join(crawlers, "uid", "left_anti")
    kept.select("line_id", "qtime", "uid", "keyword", "rank", "click_order", "url").write.parquet(kept_path)
    reasons = {"malformed": malformed, "repeated": repeated, "crawler": crawled}
    for reason, dropped in reasons.items():
        dropped.withColumn("reason", F.lit(reason)).select("line_id", "line", "reason").write.mode("append").parquet(dropped_path)
    spark = lines.sparkSession
    counts = {row.reason: row["count"] for row in spark.read.parquet(dropped_path).groupBy("reason").count().collect()}
    fates = {"kept": spark.read.parquet(kept_path).count(), **{reason: counts.get(reason, 0) for reason in reasons}}
    return {"read": lines.count(), **fates}


def clean_search_files(
    spark: SparkSession, paths: str | Sequence[str], output_dir: str, root: str | None = None, more_than: int = 10, minutes: int = 60
) -> dict[str, int]:
    """``clean_search_lines`` for the search-log files under ``paths``, in order of path and line number.

    A line's id holds its path and number.
    """
    lines = delivered.search_lines(spark, paths, root).withColumn("line_id", F.struct("path", "line_no"))
    return clean_search_lines(lines, output_dir, more_than, minutes)
