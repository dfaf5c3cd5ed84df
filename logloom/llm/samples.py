"""Bounded samples of labelled rows, the same for any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.staging import stage


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows: those whose ``key`` has the smallest hashes."""
    place = F.xxhash64(key)
    last = df.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    return df.where(place <= last).limit(rows) if last is not None else df.limit(0)


def labelled_ids(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of a bounded sample; a document labelled twice counts as 1 if either is."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    single = known.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    return stage(hash_sample(single, "doc_id", rows), "labels")
