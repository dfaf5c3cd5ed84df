"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit one binary classifier, linear in hashed letter
trigrams, tells whether a text's language has that bit. The nearest codeword wins, by the
classifiers' losses weighted with how well each bit was learned, so single wrong bits are outvoted.
A text whose two nearest codewords are almost equally far is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.tokens import Slice, mix, slices

UNDETERMINED = "und"
CELLS = 2048
_TEXTS_AT_ONCE = 512
_SMALLER = np.arange(256, dtype=np.uint64)
_SMALLER[65:91] += np.uint64(32)


class Codes(NamedTuple):
    """Learned languages, their codewords (-1 or 1), and the classifiers' weights."""

    languages: list[str]
    words: np.ndarray
    trust: np.ndarray
    weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """Codewords of ``count`` languages: every way to split few of them, chosen random splits of many."""
    if count <= 7:
        splits = np.arange(1, 2 ** max(count - 1, 0))
        bits = (splits[None, :] >> np.arange(count)[:, None]) & 1
        return 2.0 * bits - 1
    draw, best, widest = np.random.default_rng(7), None, -1
    for _ in range(200):
        words = draw.choice([-1.0, 1.0], (count, 15 * int(np.ceil(np.log2(count)))))
        apart = (words.shape[1] - words @ words.T) / 2 + np.eye(count) * words.shape[1]
        if apart.min() > widest:
            best, widest = words, apart.min()
    return best


def trigram_profiles(part: Slice) -> Iterator[tuple[int, np.ndarray]]:
    """First text and unit-length rows of square-root trigram frequencies, some texts at a time."""
    smaller = _SMALLER[part.data]
    if len(smaller) > 2:
        code = smaller[:-2] | (smaller[1:-1] << np.uint64(8)) | (smaller[2:] << np.uint64(16))
        cell = (mix(code) >> np.uint64(53)).astype(np.int64)
    else:
        cell = np.zeros(0, np.int64)
    for first in range(0, part.count, _TEXTS_AT_ONCE):
        offsets = part.offsets[first : first + _TEXTS_AT_ONCE + 1]
        size = np.maximum(np.diff(offsets) - 2, 0)
        row = np.repeat(np.arange(len(size)), size)
        at = np.repeat(offsets[:-1] - np.cumsum(size) + size, size) + np.arange(len(row))
        counts = np.bincount(row * CELLS + cell[at], minlength=len(size) * CELLS).reshape(-1, CELLS)
        yield first, np.sqrt(counts / np.maximum(size, 1)[:, None], dtype=np.float32)


def learn(docs: DataFrame, train_rows: int = 4000) -> Codes:
    """Fit the bit classifiers on at most ``train_rows`` rows of ``docs`` (doc_id, text, lang).

    Every language of ``docs`` gets an equal share of these rows, or all it has, and counts the same
    in training. Should there be more languages than ``train_rows``, the most frequent are learned.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                for first, rows in trigram_profiles(part):
                    lang = batch.column("lang").slice(part.first + first, len(rows))
                    cells = [x.astype(np.float16).tobytes() for x in rows]
                    yield pa.RecordBatch.from_arrays([lang, pa.array(cells, pa.binary())], ["lang", "cells"])

    sample = _rows_of_each(known, train_rows).mapInArrow(profile, "lang string, cells binary").toArrow()
    names = sample.column("lang").to_pylist()
    languages = sorted(set(names))
    words = codewords(len(languages))
    if not words.size:
        return Codes(languages, words, np.zeros(0), np.zeros((CELLS + 1, 0), np.float32))
    x = np.stack([np.frombuffer(c.as_py(), np.float16) for c in sample.column("cells")]).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    row_of = {name: i for i, name in enumerate(languages)}
    own = np.array([row_of[name] for name in names])
    wanted = words[own].astype(np.float32)
    weight = (1 / np.bincount(own)[own] / len(languages)).astype(np.float32)[:, None]
    weights = np.zeros((CELLS + 1, words.shape[1]), np.float32)
    momentum, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 81):
        slope = -wanted / (1 + np.exp(np.clip(wanted * (x @ weights), -30, 30)))
        change = x.T @ (slope * weight) + 1e-5 * weights
        momentum = 0.9 * momentum + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        weights -= 0.3 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    right = ((np.sign(x @ weights) == wanted) * weight).sum(0)
    trust = np.maximum(2 * right - 1, 0.01)
    return Codes(languages, words, trust / trust.sum(), weights)


def _rows_of_each(known: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows in all: of each language those whose doc_id has the smallest hashes."""
    languages = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(rows).select("lang")
    each = rows // max(languages.count(), 1)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    places = known.select("lang", F.xxhash64("doc_id").alias("place")).join(F.broadcast(languages), "lang")
    last = places.withColumn("number", number).where(F.col("number") <= each).groupBy("lang").agg(F.max("place").alias("last"))
    # One row per language, so at most ``rows``. Rows with one doc_id share a hash and are counted again.
    near = known.withColumn("place", F.xxhash64("doc_id")).join(F.broadcast(last), "lang").where("place <= last")
    return near.withColumn("number", number).where(F.col("number") <= each).select("text", "lang")


def decode(margins: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword, its share of belief, and whether the runner-up is almost as near."""
    losses = np.logaddexp(0, -margins[:, None, :] * codes.words[None])
    # Bits that hold for two languages alike add the same to both, so half of the bits tell them apart.
    belief = np.exp(-2 * len(codes.languages) * (losses * codes.trust).sum(2))
    belief /= np.maximum(belief.sum(1, keepdims=True), 1e-300)
    best = belief.argmax(1)
    score = belief[np.arange(len(best)), best]
    second = np.sort(belief, 1)[:, -2] if belief.shape[1] > 1 else np.zeros(len(best))
    return best, score, score - second < 0.05


def identify(docs: DataFrame, codes: Codes) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row of ``docs``.

    Whole texts are read; ``docs`` needs ``doc_id`` and ``text`` and may have any other columns.
    Null texts and texts without a letter are ``und`` with score 0, as is everything when no
    language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, unsure = _predict(batch.column("text"), batch.column("lettered"), shared.value)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(unsure)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("bigint"), "text", _lettered().alias("lettered")).mapInArrow(predict, schema)


def identified(docs: DataFrame, codes: Codes) -> DataFrame:
    """The rows of ``docs`` whose language is told apart: neither ``und`` nor ambiguous.

    All columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    # Only the text goes through Python, whatever else a row has.
    @F.arrow_udf("boolean")
    def clear(text: pa.Array, lettered: pa.Array) -> pa.Array:
        names, _, unsure = _predict(text, lettered, shared.value)
        return pa.array((names != UNDETERMINED) & ~unsure)

    return docs.where(clear("text", _lettered()))


def _lettered() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _predict(texts: pa.Array, lettered: pa.Array, codes: Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and whether it is ambiguous, per text."""
    names = np.array([*codes.languages, UNDETERMINED], object)
    known = np.array(lettered.to_pylist(), bool)
    best, score, unsure = np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
    if codes.languages:
        for part in slices(texts):
            for first, rows in trigram_profiles(part):
                own = slice(part.first + first, part.first + first + len(rows))
                best[own], score[own], unsure[own] = decode(rows @ codes.weights[:-1] + codes.weights[-1], codes)
    return names[np.where(known, best, -1)], np.where(known, score, 0.0), known & unsure
