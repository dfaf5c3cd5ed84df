"""Typed tables stored as Parquet, one folder or file per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column order of the typed search log and access log.
SEARCH_COLUMNS = ["row_id", "qtime", "uid", "keyword", "rank", "click_order", "url"]
ACCESS_COLUMNS = [
    "row_id", "uri", "client_ip", "ts", "uid", "method", "status", "bytes",
    "referer", "agent", "session", "trace",
]
LOOKUP_COLUMNS = ["row_id", "uid", "info", "extra"]


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and column choices later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
