"""Drawing the documents that look most like a target collection.

Texts are bags of hashed features, all runs of one or two words. How much likelier a feature is in
the target than in the documents gives its gain; a document weighs the mean of its gains. Adding
Gumbel noise to the weights and keeping the highest draws documents in proportion to them, without
replacement. Buckets come from the CRC-32 of a feature's bytes, computed for all features of equal
length at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.staging import stage
from logloom.llm.tokens import ALPHANUMERIC, Slice, mix, slices, words

BUCKETS = 10_000
# Features longer than this hardly ever share a length; they go through zlib one by one.
_LONGEST_COLUMNS = 256


def _crc_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1).astype(np.uint32)
    return value


_TABLE = _crc_table()


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes from every ``start`` to its ``end``."""
    size = end - start
    result = np.zeros(len(start), np.uint32)
    order = np.argsort(size, kind="stable")
    lengths, first = np.unique(size[order], return_index=True)
    for length, rows in zip(lengths.tolist(), np.split(order, first[1:])):
        if length > _LONGEST_COLUMNS:
            for row in rows:
                result[row] = zlib.crc32(data[start[row] : end[row]])
            continue
        # One array row per byte position, so that each step reads neighbouring bytes.
        columns = data[np.arange(length)[:, None] + start[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = _TABLE[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        result[rows] = ~crc
    return result


def features(part: Slice, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every feature, and the number of words of every text."""
    found = words(part, ALPHANUMERIC)
    count = np.bincount(found.doc, minlength=part.count)
    if not len(found.doc):
        return found.doc, found.doc, count
    # All words in lower case with one space after each, so that a pair is one run of bytes.
    size = found.end - found.start + 1
    end = np.cumsum(size)
    start = end - size
    source = np.arange(end[-1]) + np.repeat(found.start - start, size)
    clean = part.data[np.minimum(source, len(part.data) - 1)]
    clean = np.where((clean >= 65) & (clean <= 90), clean + 32, clean).astype(np.uint8)
    clean[end - 1] = 32
    pair = np.flatnonzero(found.doc[1:] == found.doc[:-1])
    name = np.concatenate([found.hash, mix(found.hash[pair] * np.uint64(3) + found.hash[pair + 1])])
    _, where, same = np.unique(name, return_index=True, return_inverse=True)
    first, last = np.concatenate([start, start[pair]]), np.concatenate([end, end[pair + 1]]) - 1
    bucket = crc32_spans(clean, first[where], last[where]) % np.uint32(buckets)
    return np.concatenate([found.doc, found.doc[pair]]), bucket.astype(np.int64)[same], count


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often the features of each bucket occur in the whole column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(features(part, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    # At most one row per bucket reaches the driver.
    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    all_documents, all_target, buckets = int(documents.sum()), int(target.sum()), len(documents)
    ratio = [
        (t + 1) * (all_documents + buckets) / ((s + 1) * (all_target + buckets))
        for s, t in zip(documents.tolist(), target.tolist())
    ]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                doc, bucket, count = features(part, len(shared.value))
                n = np.bincount(doc, minlength=part.count)
                # Sums of whole numbers far below 2^53 are exact in doubles.
                total = np.bincount(doc, shared.value[bucket], part.count).astype(np.int64)
                columns = [pa.array(x.astype(np.int64)) for x in (count, n, total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.count), *columns], ["doc_id", "n_words", "n_features", "weight"]
                )

    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rate, schema)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, those like ``target`` most often.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored.
    Returns for every row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` (weight
    plus noise that depends on ``seed`` and ``doc_id`` alone) and ``rank``, which is 1, 2, 3, ... in
    order of score and null for documents not drawn. Ties go to the smaller ``doc_id``, then to
    fewer features. Null and wordless texts weigh 0. Rows without ``doc_id`` have no score and are
    never drawn; rows that repeat are ranked one by one.
    """
    gain = gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = weigh(docs, gain).withColumn("score", F.col("weight") + noise)
    scored = stage(scored.withColumn("able", (F.col("n_words") >= least_words) & F.col("score").isNotNull()), "scores")
    # Scores are whole thousandths, so there are some ten thousand of them whatever the number of documents.
    levels = scored.where("able").groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    wanted = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    levels = levels.select(F.col("score").alias("level"), above.alias("above"), wanted.alias("wanted"))
    place = F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id", "n_features", "weight"))
    rank = F.col("above") + place
    ranked = scored.join(levels, F.col("able") & (F.col("score") == F.col("level")), "left")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("wanted"), rank).alias("rank"))
