"""Batch jobs: read a log, answer one question, write the answer as text lines or a table.

Inputs are either typed Parquet tables or text files of any name (see ``load_search`` and
``load_access``); a ``Source`` states the format or marks a tree with several kinds of files. Text outputs use the established report layouts; ``⇥`` below is a tab:

=====================  ==============================================================
job                    written lines
=====================  ==============================================================
heavy_user_count       ``people⇥n``
heavy_user_share       ``percent⇥fraction``
heavy_user_examples    each chosen record as its tab-separated search line
url_search_count       the bare count
url_search_share       ``url_search_share:⇥⇥fraction``
url_click_rate         ``result:⇥⇥`` then three labelled numbers, the last followed by %
frequent_term_users    ``uid⇥count``
rank_cdf               ``rank⇥fraction`` in rank order
top_term_keywords      ``one⇥keyword⇥count``, ``two⇥keyword⇥count``, ...
term_users             one uid per line
pv_uv                  ``uri⇥pv: n⇥uv：m``
user_trails            ``uid⇥uri#uri#...``
top_uris               the URIs, highest count first
sorted_sample          the kept lines in text order
lookup_join            ``log line⇥info``
shuffle_join           ``uid⇥log line⇥lookup line``
=====================  ==============================================================

Every text job replaces an existing output folder, except ``export_search_tsv``, which refuses to.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import compact_timestamp_text, iso_timestamp_text, tab_join
from logloom.operators import access, joins, sampling, search
from logloom.session import work_dir, work_root
from logloom.sources import delivered
from logloom.sources.delivered import Source
from logloom.sources.logs import parse_access_lines, parse_lookup_lines, parse_search_lines
from logloom.sources.sinks import write_lines
from logloom.sources.tables import read_table
from logloom.sources.text import read_text_lines

# Ordinal labels of the top keyword report.
ORDINALS = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten"]


def _source(path: str | Source) -> Source:
    return path if isinstance(path, Source) else Source(path)


def _ordered(rows: DataFrame, numbered: bool) -> DataFrame:
    # Delivered lines carry no row id; the file path and line number order them within a file.
    line = F.col("line_no") if numbered else F.lit(None).cast("bigint").alias("line_no")
    return rows.withColumn("row_id", F.struct("path", line)).drop("modified")


def load_search(spark: SparkSession, path: str | Source, numbered: bool = False) -> DataFrame:
    """A search log from a Parquet table or from text files of any name.

    For files, ``row_id`` is ``(path, line_no)``. Only with ``numbered`` are lines numbered, which
    orders a file's searches by arrival and costs a second look at the lines.
    """
    source = _source(path)
    if source.is_table(spark):
        return spark.read.parquet(source.path)
    return _ordered(parse_search_lines(source.lines(spark, delivered.search_lines, numbered))[0], numbered)


def load_access(spark: SparkSession, path: str | Source, drop_trailing_empty: bool = False, numbered: bool = False) -> DataFrame:
    """An access log from a Parquet table or from text files (``row_id`` as above)."""
    source = _source(path)
    if source.is_table(spark):
        return spark.read.parquet(source.path)
    lines = source.lines(spark, delivered.access_lines, numbered)
    return _ordered(parse_access_lines(lines, drop_trailing_empty)[0], numbered)


def load_lookup(spark: SparkSession, path: str | Source) -> DataFrame:
    """User lookup records from a Parquet table or from text files.

    ``row_id`` orders them as every job does: a file written later is newer, then the later path,
    then the later line.
    """
    source = _source(path)
    if source.is_table(spark):
        return spark.read.parquet(source.path)
    parsed, _ = parse_lookup_lines(source.lines(spark, delivered.lookup_lines, numbered=True))
    return parsed.select(F.struct("modified", "path", "line_no").alias("row_id"), "uid", "info", "extra")


def _num(c: str) -> Column:
    return F.col(c).cast("string")


def search_line(df: DataFrame) -> Column:
    """A search record as its delivered line: time ``yyyyMMddHHmmss``, then the other fields."""
    return tab_join(compact_timestamp_text("qtime"), "uid", "keyword", "rank", "click_order", "url")


def access_line(df: DataFrame) -> Column:
    """A request as a tab-separated line of its eleven fields."""
    return tab_join(
        "uri", "client_ip", iso_timestamp_text("ts"), "uid", "method", "status", "bytes",
        "referer", "agent", "session", "trace",
    )


# ---------------------------------------------------------------- renderers (DataFrame -> lines)


def render_heavy_user_count(log: DataFrame, more_than: int = 10) -> DataFrame:
    return search.heavy_user_count(log, more_than).select(F.concat(F.lit("people\t"), _num("heavy_users")).alias("line"))


def render_heavy_user_share(log: DataFrame, more_than: int = 10) -> DataFrame:
    share = search.heavy_user_share(log, more_than)
    return share.select(F.concat(F.lit("percent\t"), F.coalesce(_num("share"), F.lit(""))).alias("line"))


def render_heavy_user_examples(log: DataFrame, more_than: int = 10, k: int = 10) -> DataFrame:
    rows = search.heavy_user_examples(log, more_than, k)
    return rows.select(search_line(rows).alias("line"))


def render_url_search_count(log: DataFrame) -> DataFrame:
    return search.url_search_count(log).select(_num("url_searches").alias("line"))


def render_url_search_share(log: DataFrame) -> DataFrame:
    share = search.url_search_share(log)
    return share.select(F.concat(F.lit("url_search_share:\t\t"), F.coalesce(_num("share"), F.lit(""))).alias("line"))


def render_url_click_rate(log: DataFrame) -> DataFrame:
    rate = search.url_click_rate(log)
    line = F.concat(
        F.lit("result:\t\turl_searches: "), _num("url_searches"),
        F.lit("\tmatched: "), _num("matched"),
        F.lit("\tpercent: "), F.coalesce(_num("percent"), F.lit("")), F.lit("%"),
    )
    return rate.select(line.alias("line"))


def render_frequent_term_users(log: DataFrame, term: str = search.TERM, at_least: int = 10) -> DataFrame:
    return search.frequent_term_users(log, term, at_least).select(tab_join("uid", "searches").alias("line"))


def render_rank_cdf(log: DataFrame, max_rank: int = 10, total: int | None = None) -> DataFrame:
    cdf = search.rank_cdf(log, max_rank, total).orderBy("rank")
    return cdf.select(tab_join("rank", "share").alias("line"))


def render_top_term_keywords(log: DataFrame, term: str = search.TERM, k: int = 2) -> DataFrame:
    top = search.top_term_keywords(log, term, k)
    label = F.get(F.array(*[F.lit(o) for o in ORDINALS]), F.col("place") - 1)
    labelled = F.concat_ws("\t", F.coalesce(label, _num("place")), F.col("keyword"), _num("searches"))
    return top.orderBy("place").select(labelled.alias("line"))


def render_term_users(log: DataFrame, term: str = search.TERM) -> DataFrame:
    return search.term_users(log, term).select(F.col("uid").alias("line"))


def render_pv_uv(log: DataFrame) -> DataFrame:
    return access.labelled_report(log).select("line")


def render_user_trails(log: DataFrame) -> DataFrame:
    return access.user_trails(log).select(tab_join("uid", "trail").alias("line"))


def render_top_uris(log: DataFrame, k: int = 10) -> DataFrame:
    return access.top_uris(log, k).orderBy("place").select(F.col("uri").alias("line"))


def render_lookup_join(log: DataFrame, user_info: DataFrame) -> DataFrame:
    joined = joins.lookup_join(log, user_info)
    return joined.select(F.concat_ws("\t", access_line(joined), F.coalesce("info", F.lit(""))).alias("line"))


def render_shuffle_join(log: DataFrame, user_info: DataFrame) -> DataFrame:
    pairs = joins.shuffle_join(log, user_info)
    log_line = tab_join(
        "uri", "client_ip", iso_timestamp_text("ts"), "uid", "method", "status", "bytes",
        "referer", "agent", "session", "trace",
    )
    extra = F.when(F.size("extra") > 0, F.array_join(F.transform("extra", lambda x: F.coalesce(x, F.lit(""))), "\t"))
    lookup_line = F.concat_ws("\t", "uid", F.coalesce("info", F.lit("")), extra)
    return pairs.select(F.concat_ws("\t", "uid", log_line, lookup_line).alias("line"))


# ---------------------------------------------------------------- jobs with input and output paths


def _report(lines: DataFrame, output_path: str) -> int:
    """Write the lines and return their number, counted while they are written."""
    seen = Observation()
    write_lines(lines.observe(seen, F.count(F.lit(1)).alias("lines")), output_path, overwrite=True)
    return seen.get["lines"]


def heavy_user_count_job(spark: SparkSession, input_path: str | Source, output_path: str, more_than: int = 10) -> int:
    return _report(render_heavy_user_count(load_search(spark, input_path), more_than), output_path)


def heavy_user_share_job(spark: SparkSession, input_path: str | Source, output_path: str, more_than: int = 10) -> int:
    return _report(render_heavy_user_share(load_search(spark, input_path), more_than), output_path)


def heavy_user_examples_job(spark: SparkSession, input_path: str | Source, output_path: str, more_than: int = 10, k: int = 10) -> int:
    return _report(render_heavy_user_examples(load_search(spark, input_path, numbered=True), more_than, k), output_path)


def url_search_count_job(spark: SparkSession, input_path: str | Source, output_path: str) -> int:
    return _report(render_url_search_count(load_search(spark, input_path)), output_path)


def url_search_share_job(spark: SparkSession, input_path: str | Source, output_path: str) -> int:
    return _report(render_url_search_share(load_search(spark, input_path)), output_path)


def url_click_rate_job(spark: SparkSession, input_path: str | Source, output_path: str) -> int:
    return _report(render_url_click_rate(load_search(spark, input_path)), output_path)


def frequent_term_users_job(spark: SparkSession, input_path: str | Source, output_path: str, term: str = search.TERM, at_least: int = 10) -> int:
    return _report(render_frequent_term_users(load_search(spark, input_path), term, at_least), output_path)


def rank_cdf_job(spark: SparkSession, input_path: str | Source, output_path: str, max_rank: int = 10, total: int | None = None) -> int:
    return _report(render_rank_cdf(load_search(spark, input_path), max_rank, total).coalesce(1), output_path)


def top_term_keywords_job(spark: SparkSession, input_path: str | Source, output_path: str, term: str = search.TERM, k: int = 2) -> int:
    return _report(render_top_term_keywords(load_search(spark, input_path), term, k).coalesce(1), output_path)


def term_users_job(spark: SparkSession, input_path: str | Source, output_path: str, term: str = search.TERM) -> int:
    return _report(render_term_users(load_search(spark, input_path), term), output_path)


def pv_uv_job(spark: SparkSession, input_path: str | Source, output_path: str) -> int:
    log = load_access(spark, input_path, drop_trailing_empty=True)
    return _report(render_pv_uv(log), output_path)


def user_trails_job(spark: SparkSession, input_path: str | Source, output_path: str) -> int:
    return _report(render_user_trails(load_access(spark, input_path, numbered=True)), output_path)


def top_uris_job(spark: SparkSession, input_path: str | Source, output_path: str, k: int = 10) -> DataFrame:
    """The two-stage top-URI job.

    Stage one counts visits per URI and checkpoints the counts in the session's checkpoint folder
    (a new folder on every run, so nothing of an earlier, stopped run is read). Stage two takes
    the top ``k`` and replaces the output folder, whose commit is all or nothing. Rerunning into
    the same output after a stop therefore gives exactly one complete result. Returns the ranked
    rows (``place, uri, visits``).
    """
    work_root(spark)
    counts = access.visits_per_uri(load_access(spark, input_path)).checkpoint(eager=True)
    ranked = access.top_k_visits(counts, k)
    _report(ranked.orderBy("place").select(F.col("uri").alias("line")).coalesce(1), output_path)
    return ranked


def sorted_sample_job(spark: SparkSession, input_path: str | Source, output_path: str, fraction: float = sampling.DEFAULT_FRACTION, seed: int = 0) -> int:
    """Sample delivered lines (keyed by path and line number) and write them sorted by text."""
    lines = read_text_lines(spark, input_path, root=input_path)
    kept = sampling.sorted_sample(lines, fraction, seed, key=["path", "line_no"])
    return _report(kept.select("line"), output_path)


def lookup_join_job(spark: SparkSession, input_path: str | Source, lookup_path: str | Source, output_path: str) -> int:
    return _report(render_lookup_join(load_access(spark, input_path, numbered=True), load_lookup(spark, lookup_path)), output_path)


def shuffle_join_job(spark: SparkSession, input_path: str | Source, lookup_path: str | Source, output_path: str) -> int:
    log = load_access(spark, input_path, drop_trailing_empty=True, numbered=True)
    return _report(render_shuffle_join(log, load_lookup(spark, lookup_path)), output_path)


def user_activity_job(
    spark: SparkSession, search_path: str | Source, access_path: str | Source, lookup_path: str | Source, output_path: str
) -> DataFrame:
    """Write each user's searches, site requests and membership label as a table, and return it.

    Every user of either log has a row; ``info`` is the latest lookup entry, null without one.
    """
    log = load_search(spark, search_path)
    requests = load_access(spark, access_path)
    joins.user_activity(log, requests, load_lookup(spark, lookup_path)).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def export_search_tsv_job(log: DataFrame, output_path: str) -> None:
    """Write search rows as tab-separated lines into a new folder; fails if it exists."""
    write_lines(log.select(search_line(log).alias("line")), output_path, overwrite=False)


def write_search_by_day_job(log: DataFrame, output_path: str) -> None:
    """Write the search rows as a table partitioned by ``day`` (the stored date of ``qtime``).

    Only the days present in ``log`` are replaced, so a rerun rewrites them without duplicates and
    leaves other days alone. Rows are dealt by day into parts of an even size, so a day has few
    files and a large day is written by several tasks.
    """
    by_day = log.withColumn("day", F.to_date("qtime")).hint("rebalance", "day")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(output_path)


def dedupe_search_log_job(log: DataFrame, output_path: str) -> None:
    """Write the deduplicated search log as a Parquet table."""
    search.dedupe_search_log(log).write.mode("overwrite").parquet(output_path)


# ---------------------------------------------------------------- queries that run a job


def export_search_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search row with its tab-separated export line."""
    log = read_table(spark, data_dir, "search_log")
    return log.select("row_id", search_line(log).alias("line"))


EXPORT_SEARCH_TSV_SQL = """
SELECT row_id, concat_ws(chr(9), strftime(qtime, '%Y%m%d%H%M%S'), uid, keyword, coalesce(rank::VARCHAR, ''),
                         coalesce(click_order::VARCHAR, ''), url) AS line
FROM search_log
"""


def write_search_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search log partitioned by day and count rows per day."""
    out = work_dir(spark, "search-by-day")
    log = read_table(spark, data_dir, "search_log")
    write_search_by_day_job(log, out)
    written = spark.read.parquet(out)
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("searches"))


WRITE_SEARCH_BY_DAY_SQL = "SELECT CAST(qtime AS DATE) AS day, count(*)::BIGINT AS searches FROM search_log GROUP BY 1"


def rerun_top_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable two-stage top-URI job and return the ranked rows."""
    input_path = os.path.join(data_dir, "access_log.parquet")
    out = work_dir(spark, "top-uris")
    return top_uris_job(spark, input_path, out)
