"""Scoring documents by a masked language model: how well each word follows from both its sides.

A small network sees the two words before and the two after a masked place and predicts the word
there, first its class and then the word within the class by its frequency. The sum of these
conditional log-probabilities is the document's pseudo-likelihood. Every word of the corpus keeps its
own count: tasks hold those of the most frequent words, and the others are joined to the documents.
The network is trained in numpy on every word once, a part of them in each round; each task trains on
its own words, and the results are averaged after every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.staging import stage, summed
from logloom.llm.tokens import Slice, Words, mix, slices, words

KNOWN_WORDS = 8192
KNOWN_CLASSES = 96
RARE_CLASSES = 32
CLASSES = KNOWN_CLASSES + RARE_CLASSES
WIDTH = 32
SIDES = (-2, -1, 1, 2)
ROUNDS = 2
# Words that share a gradient step.
STEP = 256
# Exponentials of outputs up to here can be added up without a shift.
LARGEST = 80
HELD_WORDS = 1 << 18
_KEPT_WORDS = 2_000_000


class Vocabulary(NamedTuple):
    """Frequent words by hash, with their rows of the input table, classes and log shares of their class.

    ``rare_shares`` has, for each class of rare words, the log share of a word that occurs once.
    """

    keys: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    rare_shares: np.ndarray


class Model(NamedTuple):
    """What ``learn`` finds; ``other_counts`` has the words that occur repeatedly but are not in ``known``."""

    known: Vocabulary
    flat: np.ndarray
    other_counts: DataFrame | None


def _merged(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    value, back = np.unique(np.concatenate(values), return_inverse=True)
    return value, np.bincount(back, np.concatenate(counts)).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (by hash) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts, held = [], [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                value, many = np.unique(words(part).hash, return_counts=True)
                values.append(value)
                counts.append(many)
                held += len(value)
                if held > _KEPT_WORDS:
                    value, many = _merged(values, counts)
                    values, counts, held = [value], [many], len(value)
                    if held > _KEPT_WORDS // 2:
                        yield table(value, many)
                        values, counts, held = [], [], 0
        if values:
            yield table(*_merged(values, counts))

    def table(value: np.ndarray, many: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(many)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(texts: DataFrame, held: int = HELD_WORDS) -> tuple[Vocabulary, DataFrame | None]:
    """The most frequent words, at most ``held``, and a table of the others with their counts.

    The first ``KNOWN_WORDS`` are in classes of equal weight; all others in classes by their hash.
    """
    counts = stage(word_counts(texts), "words")
    # Words are taken from the most frequent down, by bands of nearly equal counts.
    band = F.floor(F.log2("n") * 16)
    bands = counts.groupBy(band.alias("band")).agg(F.count("*").alias("words")).toPandas().sort_values("band", ascending=False)
    fits = bands["band"][bands["words"].cumsum() <= held]
    lowest = int(fits.min()) if len(fits) else 1 << 20
    top = counts.where(band >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True])
    keys, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(float)

    own, tail = n[:KNOWN_WORDS], keys % RARE_CLASSES
    kind = np.minimum(np.cumsum(own) / max(own.sum(), 1) * KNOWN_CLASSES, KNOWN_CLASSES - 1).astype(np.int64)
    weight = np.bincount(kind, own, minlength=KNOWN_CLASSES)
    # One more than the rare words of each class, for words never seen.
    rare = 1 - np.bincount(tail[:KNOWN_WORDS], own, minlength=RARE_CLASSES)
    for row in counts.groupBy(F.pmod("word", F.lit(RARE_CLASSES)).alias("c")).agg(F.sum("n").alias("n")).collect():
        rare[row.c] += row.n
    once, tail = -np.log(rare), tail[KNOWN_WORDS:]
    rows = np.append(np.arange(len(own)), KNOWN_WORDS + tail)
    classes = np.append(kind, KNOWN_CLASSES + tail)
    shares = np.append(np.log(own / weight[kind]), np.log(n[KNOWN_WORDS:]) + once[tail])
    order = np.argsort(keys.view(np.uint64))
    known = Vocabulary(keys.view(np.uint64)[order], rows[order], classes[order], shares[order], once)
    others = counts.where((band < lowest) & (F.col("n") > 1))
    return known, others if len(fits) < len(bands) else None


class Network:
    """Input table per side, added up and bent, then one output per class; all in one flat array."""

    ROWS = KNOWN_WORDS + RARE_CLASSES + 1

    def __init__(self, flat: np.ndarray | None = None):
        self.shapes = [(self.ROWS, 16), (len(SIDES), 16, WIDTH), (1, WIDTH), (WIDTH, CLASSES), (1, CLASSES)]
        sizes = np.cumsum([int(np.prod(s)) for s in self.shapes])
        if flat is None:
            flat = np.random.default_rng(3).normal(0, 0.1, sizes[-1]).astype(np.float32)
        self.flat = flat
        self.table, self.sides, self.bend, self.out, self.base = [p.reshape(s) for p, s in zip(np.split(flat, sizes[:-1]), self.shapes)]

    def train(self, near: np.ndarray, wanted: np.ndarray, rate: float = 0.3) -> None:
        """One pass of gradient steps; ``near`` has the input rows of the words at each side."""
        sides, cells = self.sides.reshape(-1, WIDTH), self.table.reshape(-1)
        places = np.arange(cells.size).reshape(self.table.shape)
        # Large arrays are filled again in every step, since new ones would cost more than the sums.
        space = [np.empty((STEP, *shape), kind) for shape, kind in (((CLASSES,), np.float32), ((len(SIDES), 16), np.float32), ((len(SIDES), 16), np.int64))]
        for first in range(0, len(wanted), STEP):
            rows, right = near[first : first + STEP], wanted[first : first + STEP]
            miss, inputs, spots = (s[: len(right)] for s in space)
            inputs = self.table.take(rows, 0, inputs, "clip").reshape(len(right), -1)
            hidden = inputs @ sides
            hidden += self.bend
            np.tanh(hidden, hidden)
            np.matmul(hidden, self.out, miss)
            miss += self.base
            if np.abs(self.out).sum(0).max() + np.abs(self.base).max() > LARGEST:
                miss -= miss.max(1, keepdims=True)
            np.exp(miss, miss)
            step = rate / len(right)
            miss *= (step / _row_sums(miss))[:, None]
            miss[np.arange(len(right)), right] -= step
            back = (miss @ self.out.T) * (1 - hidden**2)
            self.out -= hidden.T @ miss
            self.base -= np.ones(len(right), np.float32) @ miss
            # Rows of the table are seen rarely, so they take larger steps.
            deeper = (16 * back) @ np.ascontiguousarray(sides.T)
            sides -= inputs.T @ back
            self.bend -= back.sum(0)
            np.subtract.at(cells, places.take(rows, 0, spots, "clip").reshape(-1), deeper.reshape(-1))


def _row_sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[1], x.dtype)


def _look_up(part: Slice, known: Vocabulary) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words, with the input row, class and log share of its class of each; and the places of unknown words."""
    found = words(part)
    value = found.hash
    tail = (value.view(np.int64) % RARE_CLASSES).astype(np.int64)
    if not len(known.keys):
        return found, KNOWN_WORDS + tail, KNOWN_CLASSES + tail, known.rare_shares[tail], np.arange(len(value))
    at = np.minimum(np.searchsorted(known.keys, value), len(known.keys) - 1)
    hit = known.keys[at] == value
    return (
        found,
        np.where(hit, known.rows[at], KNOWN_WORDS + tail),
        np.where(hit, known.classes[at], KNOWN_CLASSES + tail),
        np.where(hit, known.shares[at], known.rare_shares[tail]),
        np.flatnonzero(~hit),
    )


def _near(doc: np.ndarray, row: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Input rows of the words at both sides of ``places``; beyond a text's ends the last row."""
    near = np.empty((len(places), len(SIDES)), np.int64)
    for i, side in enumerate(SIDES):
        at = np.clip(places + side, 0, len(doc) - 1)
        inside = (places + side == at) & (doc[at] == doc[places])
        near[:, i] = np.where(inside, row[at], Network.ROWS - 1)
    return near


def _targets(count: int, first: int, turn: int) -> np.ndarray:
    """The words of a slice to train on in a round; every word has its turn once."""
    return np.flatnonzero(mix(np.arange(count, dtype=np.uint64) + np.uint64(first * 4096)) % np.uint64(ROUNDS) == turn)


def learn(texts: DataFrame, held: int = HELD_WORDS) -> Model:
    """Count all words and train the network on each of them in one of the rounds.

    ``held`` bounds the words whose counts every task keeps in memory.
    """
    known, others = vocabulary(texts, held)
    flat = Network().flat
    context = texts.sparkSession.sparkContext
    # Only these have an input row or class that does not follow from their hash.
    own = known.rows < KNOWN_WORDS
    frequent = Vocabulary(*[column[own] for column in known[:4]], known.rare_shares)
    for turn in range(ROUNDS):
        shared = context.broadcast((frequent, flat))

        def train(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> np.ndarray:
            frequent, flat = shared.value
            network, seen = Network(flat.copy()), 0
            for batch in batches:
                for part in slices(batch.column(0)):
                    found, row, kind, *_ = _look_up(part, frequent)
                    places = _targets(len(row), part.first, turn)
                    network.train(_near(found.doc, row, places), kind[places])
                    seen += len(places)
            return np.append(network.flat.astype(np.float64) * seen, seen)

        total = summed(texts.select("text"), train, len(flat) + 1)
        if total[-1]:
            flat = (total[:-1] / total[-1]).astype(np.float32)
    return Model(known, flat, others)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``words``, ``log_likelihood`` (summed) and ``per_word`` for every row of ``docs``.

    Every word of the whole text is predicted from both sides. ``docs`` needs ``doc_id`` and
    ``text`` and may have any other columns. Null and wordless texts have the sum 0 and no mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.known, model.flat))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = shared.value
        network = Network(flat)
        # What each word adds to the hidden layer from each side is looked up instead of computed.
        added = np.einsum("re,seh->srh", network.table, network.sides, optimize=True)
        space = np.empty((STEP, CLASSES), np.float32)
        for batch in batches:
            for part in slices(batch.column("text")):
                found, row, kind, chance, unknown = _look_up(part, known)
                doc = found.doc
                for first in range(0, len(doc), STEP):
                    places = np.arange(first, min(first + STEP, len(doc)))
                    near = _near(doc, row, places)
                    hidden = np.tanh(sum(added[i][near[:, i]] for i in range(len(SIDES))) + network.bend)
                    out = np.matmul(hidden, network.out, space[: len(places)])
                    out += network.base
                    right = out[np.arange(len(places)), kind[places]]
                    # Outputs stay small, so their exponentials need no shift.
                    chance[places] += right - np.log(_row_sums(np.exp(np.minimum(out, LARGEST, out), out)))
                many = np.bincount(doc, minlength=part.count)
                total = np.bincount(doc, chance, minlength=part.count).astype(float)
                ends = np.append(0, np.cumsum(np.bincount(doc[unknown], minlength=part.count))).astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.hash[unknown].view(np.int64)))
                ids = batch.column("doc_id").slice(part.first, part.count)
                yield pa.RecordBatch.from_arrays([ids, pa.array(many.astype(np.int64)), pa.array(total), others], ["doc_id", "words", "total", "others"])

    schema = "doc_id bigint, words bigint, total double, others array<bigint>"
    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, schema)
    if model.other_counts is not None:
        # Numbered where written, so that documents with the same id stay apart.
        found = stage(found.withColumn("row", F.monotonically_increasing_id()), "likelihoods")
        more = found.select("row", F.explode("others").alias("word")).join(model.other_counts, "word")
        more = more.groupBy("row").agg(F.sum(F.log("n")).alias("more"))
        found = found.join(more, "row", "left").withColumn("total", F.col("total") + F.coalesce("more", F.lit(0.0)))
    mean = F.try_divide("total", "words")
    return found.select("doc_id", "words", F.col("total").alias("log_likelihood"), mean.alias("per_word"))
