"""A daily report of page views and visitors that grows with each delivery of access-log files.

``store`` holds three things: ``visits``, the counts of every run by day, URI and user; ``files``,
the names of the files that finished runs have counted; and ``report``, the current result. A run
writes ``files`` last. If it stops before that, its counts are ignored and its files are read again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.logs import parse_access_lines
from logloom.sources.text import read_plain_lines
from logloom.sources.versions import read_version, write_version

ACCESS_FILES = "*{.log,.gz}"


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def new_files(spark: SparkSession, folder: str, store: str) -> list[str]:
    """Access-log files under ``folder`` that no finished run has counted; only names are read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", ACCESS_FILES)
    files = listing.load(folder).select("path")
    if _exists(spark, f"{store}/files"):
        files = files.join(spark.read.parquet(f"{store}/files").select("path"), "path", "left_anti")
    return sorted(row.path for row in files.collect())


def update_site_report(spark: SparkSession, folder: str, store: str) -> int:
    """Add the new files under ``folder`` to the report in ``store``; returns how many there were.

    A file is known by its path and counted once, so a delivered file must not change. Lines with
    other than eleven fields are left out. One run at a time may update a store.
    """
    files = new_files(spark, folder, store)
    if not files:
        return 0
    run = uuid.uuid4().hex
    # Names are given as patterns, in which these characters would have a meaning.
    lines = read_plain_lines(spark, [re.sub(r"([\[\]{}*?\\])", r"\\\1", name) for name in files])
    requests = parse_access_lines(lines)[0].groupBy(F.to_date("ts").alias("day"), "uri", "uid")
    requests.agg(F.count(F.lit(1)).alias("views")).write.parquet(f"{store}/visits/run={run}")
    visits = spark.read.parquet(f"{store}/visits")
    finished = spark.createDataFrame([(run,)], "run string")
    if _exists(spark, f"{store}/files"):
        finished = finished.union(spark.read.parquet(f"{store}/files").select("run").distinct())
    # Users are counted over all runs, since one may come back in any of them.
    by_user = visits.join(finished, "run", "left_semi").groupBy("day", "uri", "uid").agg(F.sum("views").alias("views"))
    write_version(by_user.groupBy("day", "uri").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("visitors")), f"{store}/report")
    spark.createDataFrame([(name, run) for name in files], "path string, run string").write.mode("append").parquet(f"{store}/files")
    return len(files)


def site_report(spark: SparkSession, store: str) -> DataFrame:
    """``day, uri, views, visitors`` over all files counted so far."""
    return read_version(spark, f"{store}/report")
