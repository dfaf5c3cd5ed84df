"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("search_log", "access_log", "user_info", "raw_lines")


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duck_columns(data_dir: str, sql: str) -> list[str]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [d[0] for d in con.execute(sql).description]
