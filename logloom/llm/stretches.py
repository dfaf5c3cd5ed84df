"""Stretches of words that occur word for word in more than one document, to their exact ends.

A stretch of a wanted length is compared with all others by one hash. So that not every word of a
corpus needs such a hash, texts first meet by anchors: in every stretch, the shorter run of words
with the smallest hash. Equal stretches have equal anchors, so only those around an anchor that two
documents share are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.staging import scratch, stage
from logloom.llm.tokens import Words, hash_runs, slices, words


def _whole(found: Words, size: int) -> np.ndarray:
    """Which words begin a run of ``size`` words within their text."""
    whole = np.zeros(len(found.doc), bool)
    if len(whole) >= size:
        whole[: len(whole) - size + 1] = found.doc[: len(whole) - size + 1] == found.doc[size - 1 :]
    return whole


def _anchors(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the anchors of all stretches of ``size`` words."""
    run = (size + 1) // 2
    begin = np.arange(max(len(found.doc) - run + 1, 0))
    value = hash_runs(found.hash, begin, begin + run)
    start = np.flatnonzero(_whole(found, size))
    best = start.copy()
    for step in range(1, size - run + 1):
        best = np.where(value[start + step] < value[best], start + step, best)
    best = np.unique(best)
    return best, value[best]


def _anchor_places(docs: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = words(part)
                at, value = _anchors(found, size)
                doc = found.doc[at]
                row = pa.array(doc + part.first)
                first = np.searchsorted(found.doc, np.arange(part.count))
                columns = [batch.column("doc_id").take(row), batch.column("text_key").take(row), pa.array(at - first[doc], pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(value.view(np.int64))], ["doc_id", "text_key", "at", "anchor"])

    return docs.mapInArrow(find, "doc_id bigint, text_key bigint, at int, anchor bigint")


def _hashed(docs: DataFrame, size: int) -> DataFrame:
    """Every stretch of ``size`` words that holds one of its text's ``anchors``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = words(part)
                first = np.searchsorted(found.doc, np.arange(part.count))
                own = batch.column("anchors").slice(part.first, part.count)
                anchor = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(first, own.value_lengths().to_numpy(zero_copy_only=False))
                near = np.zeros(len(found.doc) + 1, np.int64)
                np.add.at(near, np.maximum(anchor - size // 2, 0), 1)
                np.add.at(near, anchor + 1, -1)
                at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & _whole(found, size))
                doc = found.doc[at]
                row = pa.array(doc + part.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(row),
                        batch.column("text_key").take(row),
                        pa.array(at - first[doc], pa.int32()),
                        pa.array(found.start[at] - part.offsets[doc], pa.int64()),
                        pa.array(found.end[at + size - 1] - part.offsets[doc], pa.int64()),
                        pa.array(hash_runs(found.hash, at, at + size).view(np.int64)),
                    ],
                    ["doc_id", "text_key", "at", "start", "end", "stretch"],
                )

    return docs.mapInArrow(find, "doc_id bigint, text_key bigint, at int, start bigint, end bigint, stretch bigint")


def anchor_spots(docs: DataFrame, size: int) -> DataFrame:
    """Per text, where the anchors are that another document has as well.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``. Returns ``doc_id``, ``text_key`` and
    ``anchors``, the numbers of their first words.
    """
    places = _anchor_places(docs, size)
    met = places.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    met = stage(met.where("low <> high").select("anchor"), "anchors")
    return places.join(met, "anchor", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("anchors"))


def shared_stretches(docs: DataFrame, size: int) -> DataFrame:
    """All stretches of ``size`` or more words that another document holds too.

    ``docs`` has ``doc_id``, ``text_key``, ``text`` and the ``anchors`` of ``anchor_spots``. Returns
    ``doc_id``, ``text_key``, ``start`` and ``end`` in UTF-8 bytes, ``words``, ``cluster_id`` and
    ``first_doc``. A cluster is a stretch of the first document that holds it. Stretches of
    different clusters can overlap.
    """
    with scratch():
        hashed = stage(_hashed(docs, size), "stretches", keep=True)
    first = F.min(F.struct("doc_id", "text_key", "at")).alias("first")
    origin = hashed.groupBy("stretch").agg(first, F.max("doc_id").alias("high")).where("first.doc_id <> high")
    # Neighbouring places have the same distance to their rank.
    rank = F.dense_rank().over(Window.partitionBy("first.doc_id", "first.text_key").orderBy("first.at"))
    cluster = F.xxhash64("first.doc_id", "first.text_key", F.col("first.at") - rank)
    with scratch():
        origin = stage(origin.select("stretch", F.col("first.doc_id").alias("first_doc"), cluster.alias("cluster_id")), "origins", keep=True)
    rank = F.dense_rank().over(Window.partitionBy("doc_id", "text_key", "cluster_id").orderBy("at"))
    runs = hashed.join(origin, "stretch").withColumn("run", F.col("at") - rank)
    return (
        runs.groupBy("doc_id", "text_key", "cluster_id", "first_doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("at") - F.min("at") + size).cast("bigint").alias("words"))
        .select("doc_id", "text_key", "start", "end", "words", "cluster_id", "first_doc")
    )
