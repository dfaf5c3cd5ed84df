"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a threshold. A pair that
similar shares one of the first few n-grams of each document, once every set is put in the same
order, rarest first (prefix filter). Pairs that meet in such an n-gram are dropped when

- their set sizes differ too much (length filter),
- too few n-grams follow the shared one to reach the needed overlap (positional filter), or
- the parities of their counts over 512 hash ranges differ in more places than their sets may
  (suffix filter: each differing place needs an n-gram that only one of the two has).

What remains is verified once per pair on the whole sets. Documents with equal sets are joined as
one, and within a group of near copies only pairs that can still connect components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.graph import by_bucket, in_parts, link_in_buckets
from logloom.llm.staging import plain_names, scratch, stage, summed
from logloom.llm.tokens import bounds, mix, shingles, slices, words

# Fixed sizes of the two frequency sketches; they order n-grams and never drop any.
GRAM_CELLS = 1 << 18
WORD_CELLS = 1 << 16
PARITY_WORDS = 8
PAIRS_PER_PART = 5000


def _gram_cells(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(46)).astype(np.int64)


def _word_cells(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(48)).astype(np.int64)


def frequency_sketch(texts: DataFrame, size: int) -> np.ndarray:
    """Counts of n-grams and of words over all texts, by hash cell; a few MB at any data size."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(GRAM_CELLS + WORD_CELLS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found = words(part)
                grams = shingles(found, size, part.count)[2]
                total[:GRAM_CELLS] += np.bincount(_gram_cells(grams), minlength=GRAM_CELLS)
                total[GRAM_CELLS:] += np.bincount(_word_cells(found.hash), minlength=WORD_CELLS)
        return total

    return summed(texts.select("text"), count, GRAM_CELLS + WORD_CELLS)


def _rank_tables(sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Levels 0 to 255 by which n-grams are ordered: that of the n-gram's cell, then of its words.

    A cell counts as frequent only when it stands out from the mean, which unrelated n-grams reach.
    """
    grams, word = sketch[:GRAM_CELLS].astype(float), sketch[GRAM_CELLS:].astype(float)
    mean = grams.mean()
    excess = np.maximum(grams - mean - 6 * np.sqrt(mean) - 1, 0)
    level = lambda x: np.minimum(255, 6 * np.log2(1 + x)).astype(np.uint64)
    return level(excess), level(word)


def document_sets(docs: DataFrame, size: int, percent: int, sketch: np.ndarray) -> DataFrame:
    """Per document: set size, a 128-bit signature of the set, its parities and its prefix."""
    tables = docs.sparkSession.sparkContext.broadcast(_rank_tables(sketch))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_level, word_level = tables.value
        for batch in batches:
            sizes, marks, parities, prefixes = [], [], [], []
            for part in slices(batch.column("text")):
                found = words(part)
                doc, at, value = shingles(found, size, part.count)
                rarity = word_level[_word_cells(found.hash)]
                last = np.minimum(at + size, len(rarity))
                rarest = rarity[at]
                for step in range(1, size):
                    reach = at + step
                    inside = (reach < last) & (found.doc[np.minimum(reach, len(rarity) - 1)] == doc)
                    rarest = np.where(inside, np.minimum(rarest, rarity[np.minimum(reach, len(rarity) - 1)]), rarest)
                rank = (gram_level[_gram_cells(value)] << np.uint64(56)) | (rarest << np.uint64(48)) | (value >> np.uint64(16))
                edge = bounds(doc, part.count)
                for i in range(part.count):
                    own, where = np.unique(value[edge[i] : edge[i + 1]], return_index=True)
                    n = len(own)
                    sizes.append(n)
                    marks.append(np.array([own.sum(), mix(own).sum()], np.uint64).tobytes() if n else None)
                    odd = np.bincount((own >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                    parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    order = np.argsort(rank[edge[i] : edge[i + 1]][where], kind="stable")
                    prefixes.append(own[order[: n - (percent * n + 99) // 100 + 1]].view(np.int64) if n else own.view(np.int64))
            parity = np.stack(parities) if parities else np.zeros((0, PARITY_WORDS), np.int64)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks, pa.binary()),
                    *[pa.array(np.ascontiguousarray(parity[:, j])) for j in range(PARITY_WORDS)],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n", "mark", *[f"p{j}" for j in range(PARITY_WORDS)], "prefix"],
            )

    columns = ", ".join(f"p{j} bigint" for j in range(PARITY_WORDS))
    schema = f"doc_id bigint, n bigint, mark binary, {columns}, prefix array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(prepare, schema)


def _needed(percent: int, x: str, y: str) -> Column:
    """Smallest overlap that gives two sets of these sizes the wanted similarity."""
    return F.ceil((F.col(f"{x}.n") + F.col(f"{y}.n")) * percent / F.lit(100 + percent))


def _fits(percent: int):
    def fits(x: str, y: str) -> Column:
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        length = 100 * F.least(n, m) >= percent * F.greatest(n, m)
        left = F.least(n - F.col(f"{x}.position"), m - F.col(f"{y}.position"))
        differing = sum(F.bit_count(F.col(f"{x}.p{j}").bitwiseXOR(F.col(f"{y}.p{j}"))) for j in range(PARITY_WORDS))
        needed = _needed(percent, x, y)
        return length & (left >= needed) & (differing <= n + m - 2 * needed)

    return fits


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document the sorted hashes of all its n-grams."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                doc, _, value = shingles(words(part), size, part.count)
                edge = bounds(doc, part.count)
                sets = [np.unique(value[edge[i] : edge[i + 1]]).view(np.int64) for i in range(part.count)]
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").slice(part.first, part.count), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["item", "grams"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("item"), "text").mapInArrow(gather, "item bigint, grams array<bigint>")


def _verifier(docs: DataFrame, size: int, percent: int):
    def check(pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs, "pairs")
        ids = stage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ids")
        with scratch():
            sets = _whole_sets(docs.join(ids, "doc_id", "left_semi"), size).dropDuplicates(["item"])
            sets = stage(sets, "sets", keep=True)
        both = F.size(F.array_intersect("x", "y"))
        similar = 100 * both >= percent * (F.size("x") + F.size("y") - both)

        def verified(part: DataFrame, chosen: Column) -> DataFrame:
            a = sets.select(F.col("item").alias("a"), F.col("grams").alias("x"))
            b = sets.select(F.col("item").alias("b"), F.col("grams").alias("y")).where(chosen)
            return part.join(a, "a").join(b, "b").where(similar).select("a", "b")

        return reduce(DataFrame.union, in_parts(pairs, F.xxhash64("b"), PAIRS_PER_PART, verified, "links"))

    return check


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer, naming one document) and ``text``; other columns are
    ignored. Returns a row for each input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest document reachable over links. Null and wordless texts have an
    empty set and stand alone; a text of fewer words than ``size`` is one n-gram; repeated rows get
    the same answer each; a row without ``doc_id`` keeps a null component.
    """
    with scratch():
        return stage(_grouped(docs.select("doc_id", "text"), size, percent), "groups", keep=True)


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    sketch = frequency_sketch(docs, size)
    parity = [f"p{j}" for j in range(PARITY_WORDS)]
    # Prefixes take most of the space, and only those of one document per set are used later on.
    with scratch():
        found = stage(document_sets(docs, size, percent, sketch), "sets")
        classes = found.where("doc_id is not null and mark is not null").groupBy("mark").agg(F.min("doc_id").alias("item"))
        classes = stage(classes, "classes", keep=True)
        firsts = found.join(classes.withColumnRenamed("mark", "_mark"), (F.col("doc_id") == F.col("item")) & (F.col("mark") == F.col("_mark")))
        parities = stage(firsts.select("item", *parity).distinct(), "parities", keep=True)
        members = by_bucket(firsts.select("item", "n", F.posexplode("prefix").alias("position", "bucket")))
        found = stage(found.select("doc_id", "n", "mark"), "marks", keep=True)
    labels = link_in_buckets(members, ["position"], _fits(percent), _verifier(docs, size, percent), parities)
    merged = classes.join(labels, "item", "left").select("mark", F.coalesce("component", "item").alias("component"))
    return found.join(stage(merged, "classes"), "mark", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest document of every group of similar ones, all columns kept.

    Of rows that repeat a ``doc_id`` one stays. Rows without ``doc_id`` all stay.
    """
    groups = similar_documents(docs, size, percent)
    plain, doc_id = plain_names(docs, "doc_id")
    named = lambda df: df.select(F.col("doc_id").alias(doc_id))
    copies = stage(named(groups.where("component_id <> doc_id")).distinct(), "copies")
    kept = plain.join(copies, doc_id, "left_anti")
    repeated = stage(named(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")), "repeated")
    if not repeated.isEmpty():
        single = kept.join(repeated, doc_id, "left_anti").select(plain.columns)
        kept = single.union(kept.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id]).select(plain.columns))
    return kept.select(plain.columns).toDF(*docs.columns)
