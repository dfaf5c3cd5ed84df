"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is described by the mean and the deviation of each of its segments, first a few long
segments, then more short ones. From these follows an upper bound of an inner product (a lower
bound of the distance). Candidates whose bound stays below a query's k-th best score are dropped,
coarse to fine, and the exact product is computed for those that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.staging import stage

QUERIES_AT_ONCE = 2048
_ROWS_AT_ONCE = 1024
_PAIRS_AT_ONCE = 1 << 15


def resolutions(dimension: int) -> list[np.ndarray]:
    """Where segments begin and end, coarse to fine.

    The finest has three quarters of the components on their own and the rest in one segment, which
    says more about vectors without any order in their components than many short segments.
    """
    even = [np.unique(np.linspace(0, dimension, min(n, dimension) + 1).astype(int)) for n in (2, 8)]
    return [*even, np.append(np.arange(dimension * 3 // 4 + 1), dimension)]


def segment_statistics(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Means and deviations per segment, scaled so that their dot product bounds that of the vectors."""
    size = np.diff(cuts)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / size
    spread = np.sqrt(np.add.reduceat((x - np.repeat(mean, size, axis=1)) ** 2, cuts[:-1], axis=1))
    return np.hstack([mean * np.sqrt(size), spread[:, size > 1]])


class Best:
    """The k best candidates so far of some queries of one dimension.

    ``compared`` counts the exact products computed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.cuts = resolutions(vectors.shape[1])
        self.levels = [segment_statistics(vectors, cuts) for cuts in self.cuts]
        self.length = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.compared = 0

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        least = self.scores[:, -1]
        if np.isneginf(least).any():
            # Without k candidates for every query there is nothing to drop.
            self.compared += len(self.ids) * len(ids)
            query, row = np.divmod(np.arange(len(self.ids) * len(ids)), len(ids))
            self._keep(query, ids[row], (self.vectors @ x.T).ravel())
            return
        # Rounding must not drop a candidate that reaches the k-th best score exactly.
        needed = least - 1e-9 * (self.length * np.linalg.norm(x, axis=1).max() + np.abs(least))
        query, row = self._survivors(x, needed)
        self.compared += len(query)
        for first in range(0, len(query), _PAIRS_AT_ONCE):
            q, r = query[first : first + _PAIRS_AT_ONCE], row[first : first + _PAIRS_AT_ONCE]
            self._keep(q, ids[r], np.einsum("ij,ij->i", self.vectors[q], x[r]))

    def _survivors(self, x: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and row whose bound reaches what the query needs at every resolution."""
        alive = np.ones((len(needed), len(x)), bool)
        for own, cuts in zip(self.levels, self.cuts):
            queries, rows = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
            if not len(rows):
                break
            bound = own[queries] @ segment_statistics(x[rows], cuts).T
            alive[np.ix_(queries, rows)] &= bound >= needed[queries, None]
        return np.nonzero(alive)

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Enter scored pairs, which come in the order of their queries."""
        least, last = self.scores[query, -1], self.found[query, -1]
        better = np.flatnonzero(((scores > least) | (scores == least) & (ids <= last)) & (ids != self.ids[query]))
        query, ids, scores = query[better], ids[better], scores[better]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        for first, end in zip(starts, np.append(starts[1:], len(query))):
            q = query[first]
            score, found = np.append(self.scores[q], scores[first:end]), np.append(self.found[q], ids[first:end])
            order = np.lexsort((found, -score))[: self.k]
            self.scores[q], self.found[q] = score[order], found[order]


def _by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, grouped by their number of components."""
    ids, column = batch.column(0).to_numpy(), batch.column(1)
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(size)
    for dimension in np.unique(size):
        rows = np.flatnonzero(size == dimension)
        yield ids[rows], flat[(ends[rows] - dimension)[:, None] + np.arange(dimension)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``vector`` (array of whole or real numbers). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Rows with the
    query's own id do not count, nor do rows without an id, null or empty vectors, vectors with a
    null or non-finite component, and vectors of another dimension. A query id that repeats is
    answered once; a candidate that repeats is found as often as it occurs. Queries are taken in blocks of
    a fixed size; a block's matches are written before the next one is read, so the driver holds one.
    """
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = lambda df: df.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad
    )
    rows = usable(vectors)
    spark = vectors.sparkSession
    schema = "query_id bigint, vec_id bigint, score double"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    for block in _blocks(usable(queries).dropDuplicates(["vec_id"])):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = {d: Best(ids, x, k) for d, (ids, x) in shared.value.items()}
            for batch in batches:
                for ids, x in _by_dimension(batch):
                    for first in range(0, len(ids) if x.shape[1] in best else 0, _ROWS_AT_ONCE):
                        best[x.shape[1]].add(ids[first : first + _ROWS_AT_ONCE], x[first : first + _ROWS_AT_ONCE])
            for own in best.values():
                q, at = np.nonzero(np.isfinite(own.scores))
                columns = [own.ids[q], own.found[q, at], own.scores[q, at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        best = rows.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        answers = answers.union(stage(best.select("query_id", "rank", "vec_id", "score"), "matches"))
        shared.destroy()
    return answers


def _blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Blocks of queries, read from the cluster one partition at a time."""

    def grouped(rows: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        sizes = {len(row[1]) for row in rows}
        of = {d: [row for row in rows if len(row[1]) == d] for d in sizes}
        return {d: (np.array([r[0] for r in own]), np.array([r[1] for r in own])) for d, own in of.items()}

    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERIES_AT_ONCE:
            yield grouped(rows)
            rows = []
    if rows:
        yield grouped(rows)
