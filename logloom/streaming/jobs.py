"""Streaming jobs over the search log, the access log and landing search files.

Table streams read Parquet files from a folder as they appear (``maxFilesPerTrigger`` bounds a
micro-batch). The aggregations keep their state in Spark's state store, keyed so that a hot user
or URI is one state entry, not a growing list:

* running searches per user: ``groupBy(uid).count()`` in update mode
* page views and exact unique visitors per URI: a ``dropDuplicates(uri, uid)`` branch marks first
  visits; views and first visits are summed per URI in one aggregation
* searches per clock hour: ``groupBy(window(qtime, 1 hour))`` with no watermark, so rows late by
  days still count; the state is one row per hour
* alerts: per-user state holding one count, in ``applyInPandasWithState``
* top URIs: per-URI counts in complete mode, the top k taken from each batch's full counts
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from logloom.operators.access import complete_requests, top_k_visits
from logloom.sources.logs import parse_search_lines
from logloom.sources.text import number_lines
from logloom.functions.text import strip_bom
from logloom.streaming import sinks

SEARCH_SCHEMA = "row_id bigint, qtime timestamp_ntz, uid string, keyword string, rank int, click_order int, url string"
ACCESS_SCHEMA = (
    "row_id bigint, uri string, client_ip string, ts timestamp_ntz, uid string, method string, status int, "
    "bytes bigint, referer string, agent string, session string, trace string"
)


def table_stream(spark: SparkSession, source_dir: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of rows from Parquet files landing in ``source_dir``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


# ---------------------------------------------------------------- transformations


def searches_per_user_stream(search: DataFrame) -> DataFrame:
    return search.groupBy("uid").agg(F.count(F.lit(1)).alias("searches"))


def pv_uv_stream(access: DataFrame) -> DataFrame:
    """Running ``pv`` and exact ``uv`` per URI; each visitor counts once per URI across all batches."""
    requests = complete_requests(access).select("uri", "uid")
    views = requests.select("uri", F.lit(1).alias("view"), F.lit(0).alias("first_visit"))
    firsts = requests.dropDuplicates(["uri", "uid"]).select("uri", F.lit(0).alias("view"), F.lit(1).alias("first_visit"))
    counts = views.unionByName(firsts).groupBy("uri").agg(
        F.sum("view").cast("bigint").alias("pv"), F.sum("first_visit").cast("bigint").alias("uv")
    )
    return counts.withColumn("repeats", F.col("pv") - F.col("uv"))


def hourly_searches_stream(search: DataFrame) -> DataFrame:
    hours = search.groupBy(F.window("qtime", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("searches"))
    return hours.select(F.col("w.start").alias("window_start"), "searches")


def visits_stream(access: DataFrame) -> DataFrame:
    return access.groupBy("uri").agg(F.count(F.lit(1)).alias("visits"))


ALERT_SCHEMA = StructType([
    StructField("uid", StringType()),
    StructField("crossing_row_id", LongType()),
    StructField("crossing_qtime", TimestampNTZType()),
])
ALERT_STATE = StructType([StructField("seen", LongType())])


def _alert_function(more_than: int):
    def alert(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        if seen > more_than:
            state.update((seen + sum(len(b) for b in batches),))
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values("row_id", kind="stable")
        if seen + len(rows) > more_than:
            crossing = rows.iloc[more_than - seen]
            yield pd.DataFrame({
                "uid": [key[0]],
                "crossing_row_id": [int(crossing["row_id"])],
                "crossing_qtime": [crossing["qtime"]],
            })
        state.update((seen + len(rows),))

    return alert


def heavy_user_alerts_stream(search: DataFrame, more_than: int = 10) -> DataFrame:
    """One row per user at its (more_than + 1)-th search in arrival order.

    The state per user is one number; once a user has crossed, its later rows are only counted.
    """
    return search.select("uid", "row_id", "qtime").groupBy("uid").applyInPandasWithState(
        _alert_function(more_than), ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout
    )


# ---------------------------------------------------------------- runnable jobs


def run_searches_per_user(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    stream = searches_per_user_stream(table_stream(spark, source_dir, SEARCH_SCHEMA, max_files_per_trigger))
    return sinks.start(stream, sinks.epoch_writer(sink_dir), checkpoint, "update", available_now)


def run_pv_uv(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    stream = pv_uv_stream(table_stream(spark, source_dir, ACCESS_SCHEMA, max_files_per_trigger))
    return sinks.start(stream, sinks.epoch_writer(sink_dir), checkpoint, "update", available_now)


def run_hourly_searches(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    stream = hourly_searches_stream(table_stream(spark, source_dir, SEARCH_SCHEMA, max_files_per_trigger))
    return sinks.start(stream, sinks.epoch_writer(sink_dir), checkpoint, "update", available_now)


def run_heavy_user_alerts(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, more_than: int = 10, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    stream = heavy_user_alerts_stream(table_stream(spark, source_dir, SEARCH_SCHEMA, max_files_per_trigger), more_than)
    return sinks.start(stream, sinks.epoch_writer(sink_dir), checkpoint, "append", available_now)


def run_top_uris(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, k: int = 10, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Replace the top-k after each batch: complete mode hands each batch every URI's count."""
    stream = visits_stream(table_stream(spark, source_dir, ACCESS_SCHEMA, max_files_per_trigger))
    return sinks.start(stream, sinks.epoch_writer(sink_dir, lambda counts: top_k_visits(counts, k)), checkpoint, "complete", available_now)


def _ingest_batch(valid_dir: str, rejected_dir: str, root: str | None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        lines = number_lines(batch, root)
        lines = lines.where(F.concat(F.lit("/"), F.col("path")).contains("/search/"))
        cleaned = lines.select("path", "line_no", strip_bom(F.regexp_replace("line", "\r\\z", ""), "line_no").alias("line"))
        # A batch holds a bounded number of files; it is read and numbered once for both outputs.
        cleaned.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, rejected = parse_search_lines(cleaned)
            valid.write.mode("overwrite").parquet(sinks.epoch_path(valid_dir, epoch_id))
            rejected.write.mode("overwrite").parquet(sinks.epoch_path(rejected_dir, epoch_id))
        finally:
            cleaned.unpersist()

    return write


def run_ingest_search_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest search files (``*.txt`` under a ``search`` folder) as they land in ``landing_dir``.

    Each file is read once; valid rows go to ``output_dir/search``, rejected lines with path, line
    number and field count to ``output_dir/quarantine``.
    """
    raw = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.txt")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("value").alias("line"),
        )
    )
    sink = _ingest_batch(os.path.join(output_dir, "search"), os.path.join(output_dir, "quarantine"), landing_dir)
    return sinks.start(raw, sink, checkpoint, "append", available_now)


# ---------------------------------------------------------------- reading results


def current_searches_per_user(spark: SparkSession, sink_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, sink_dir, ["uid"]).select("uid", "searches")


def current_pv_uv(spark: SparkSession, sink_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, sink_dir, ["uri"]).select("uri", "pv", "uv", "repeats")


def current_hourly_searches(spark: SparkSession, sink_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, sink_dir, ["window_start"]).select("window_start", "searches")


def all_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return sinks.read_epochs(spark, sink_dir).select("uid", "crossing_row_id", "crossing_qtime")


def current_top_uris(spark: SparkSession, sink_dir: str) -> DataFrame:
    return sinks.latest_batch(spark, sink_dir).select("place", "uri", "visits")


def ingested_search_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return sinks.read_epochs(spark, os.path.join(output_dir, "search")).drop(sinks.EPOCH)


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return sinks.read_epochs(spark, os.path.join(output_dir, "quarantine")).drop(sinks.EPOCH)
