"""Queries over delivered lines kept as a table (``raw_lines``: line_id, path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import clean_line
from logloom.operators import sampling
from logloom.sources.logs import classify_arity
from logloom.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def split_by_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search-file line with its number of tab fields and whether it has exactly six."""
    lines = _lines(spark, data_dir).where(F.col("path").contains("/search/"))
    cleaned = lines.select("line_id", clean_line("line", "line_no").alias("line"))
    return classify_arity(cleaned, 6)


SPLIT_BY_ARITY_SQL = """
SELECT line_id, len(string_split(line, chr(9)))::INTEGER AS fields, len(string_split(line, chr(9))) = 6 AS valid
FROM (SELECT line_id,
             CASE WHEN line_no = 1 AND starts_with(l, chr(65279)) THEN substr(l, 2) ELSE l END AS line
      FROM (SELECT line_id, line_no,
                   CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l
            FROM raw_lines WHERE contains(path, '/search/')))
"""


def sorted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one delivered line in 97, repeatable, sorted by line text."""
    return sampling.sorted_sample(_lines(spark, data_dir).select("line_id", "line"))
