"""Document quality with a factorisation machine.

Features are hashed words, statistics of a text's structure and its length. Besides a weight, every
feature has a short vector, and the product of two features counts with the dot product of their
vectors. All pairs are summed in linear time: half of (sum of x v) squared minus the sum of
(x v) squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.samples import labelled_ids
from logloom.llm.tokens import Slice, slices, words

WORD_CELLS = 2048
FACTORS = 8
_TEXTS_AT_ONCE = 512
_char = np.arange(256)
_KINDS = np.stack(
    [
        (_char >= 65) & (_char <= 90),
        (_char >= 48) & (_char <= 57),
        (_char > 32) & (_char < 127) & ~np.array([chr(i).isalnum() or chr(i) in ".,'\"" for i in _char]),
        np.isin(_char, [44, 46]),
        _char == 10,
        _char == 32,
        _char >= 128,
    ]
)
FEATURES = WORD_CELLS + len(_KINDS) + 6


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of features."""
        pairs = ((x @ self.vectors) ** 2 - x**2 @ self.vectors**2).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def features(part: Slice) -> Iterator[tuple[int, np.ndarray]]:
    """First text and feature rows, some texts at a time."""
    found = words(part)
    doc, value = found.doc, found.hash
    count = np.bincount(doc, minlength=part.count)
    many = np.maximum(count, 1)
    length = np.diff(part.offsets)
    same = np.zeros(len(doc), bool)
    same[1:] = (value[1:] == value[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((value, doc))
    again = np.zeros(len(doc), bool)
    again[1:] = (value[order][1:] == value[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    stats = []
    for kind in _KINDS:
        total = np.concatenate(([0], np.cumsum(kind[part.data])))
        stats.append(np.sqrt(np.diff(total[part.offsets]) / np.maximum(length, 1)))
    stats.append(np.bincount(doc, same, minlength=part.count) / many)
    stats.append(np.bincount(doc[order], again, minlength=part.count) / many / np.log2(many + 2))
    stats.append(np.minimum(length / many / 20, 2))
    stats.append(np.log1p(length) / 12)
    stats.append(length == 0)
    stats.append(np.bincount(doc, found.end - found.start > 25, minlength=part.count) / many)
    stats = np.stack(stats, 1).astype(np.float32)
    cell = (value >> np.uint64(53)).astype(np.int64)
    edge = np.concatenate(([0], np.cumsum(count)))
    for first in range(0, part.count, _TEXTS_AT_ONCE):
        last = min(first + _TEXTS_AT_ONCE, part.count)
        own = slice(edge[first], edge[last])
        cells = np.bincount((doc[own] - first) * WORD_CELLS + cell[own], minlength=(last - first) * WORD_CELLS)
        shares = np.sqrt(cells.reshape(-1, WORD_CELLS) / many[first:last, None], dtype=np.float32)
        yield first, np.hstack([shares, stats[first:last]])


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", train_rows: int = 8000) -> Machine:
    """Fit on at most ``train_rows`` labelled documents; without labels every score is a half."""
    chosen = F.broadcast(labelled_ids(labels, label, train_rows))  # bounded by train_rows

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                for first, rows in features(part):
                    own = batch.column("label").slice(part.first + first, len(rows))
                    cells = pa.array([x.astype(np.float16).tobytes() for x in rows], pa.binary())
                    yield pa.RecordBatch.from_arrays([own, cells], ["label", "cells"])

    sample = docs.select(F.col("doc_id").cast("bigint"), "text").join(chosen, "doc_id").select("text", "label")
    sample = sample.limit(train_rows).mapInArrow(gather, "label int, cells binary").toArrow()
    draw = np.random.default_rng(11)
    weights, vectors = np.zeros(FEATURES, np.float32), draw.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32)
    if not len(sample):
        return Machine(0.0, weights, vectors * 0)
    wanted = sample.column("label").to_numpy().astype(np.float32)
    x = np.stack([np.frombuffer(c.as_py(), np.float16) for c in sample.column("cells")])
    share = min(max(float(wanted.mean()), 0.01), 0.99)
    bias = float(np.log(share / (1 - share)))
    squares = [np.full_like(weights, 1e-6), np.full_like(vectors, 1e-6)]
    epochs = max(12, 60_000 // len(x))
    for epoch in range(epochs):
        rate = 0.1 / (1 + 3 * epoch / epochs)
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 100)):
            now = x[rows].astype(np.float32)
            miss = (Machine(bias, weights, vectors).score(now) - wanted[rows]) / len(rows)
            bias -= rate * float(miss.sum())
            # The slope of a pair sum by v is x (sum of x v) - x squared v.
            slopes = now.T @ miss, now.T @ (miss[:, None] * (now @ vectors)) - (now**2).T @ miss[:, None] * vectors
            for held, slope, square in zip((weights, vectors), slopes, squares):
                slope = slope + 1e-5 * held
                square += slope**2
                held -= rate * slope / np.sqrt(square)
    return Machine(bias, weights, vectors)


def rate(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for every row of ``docs``.

    Whole texts are read; ``docs`` needs ``doc_id`` and ``text`` and may have any other columns.
    Null and empty texts are scored by their length alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                for first, rows in features(part):
                    ids = batch.column("doc_id").slice(part.first + first, len(rows))
                    score = pa.array(shared.value.score(rows).astype(np.float64))
                    yield pa.RecordBatch.from_arrays([ids, score], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, "doc_id bigint, score double")
