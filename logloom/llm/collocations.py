"""Phrases whose words stand together far more often than chance would have it.

Every run of words has a fingerprint, the difference of two prefix polynomials (Rabin-Karp), so
texts need no strings while they are counted. Fingerprints are summed up with a document that holds
them. A run can only be frequent if its parts are, so longer ones are counted only where all pairs
of neighbours were frequent. The text of what remains is then read from those documents and must
agree with a second checksum over all occurrences; where two phrases share a fingerprint, they are
counted again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.staging import stage
from logloom.llm.tokens import FOLDED, NOT_SPACE, Slice, Words, hash_runs, hash_spans, mix, slices, words

# Sentences and their parts end at these bytes; words end there and at spaces and tabs.
BREAKS = np.zeros(256, bool)
BREAKS[[10, 11, 12, 13, *b".,;:!?"]] = True
_INSIDE = NOT_SPACE & ~BREAKS
_SECOND = mix(FOLDED)

LONGEST = 5
# Frequent fingerprints are marked in 2^27 bits (16 MB). With more of them than fit, more runs are
# counted than needed, but none is lost.
FILTER_BITS = 27
CHECK_BITS = 20
_SLICE_BYTES = 4 << 20


class Texts(NamedTuple):
    """The words of a slice, the language key of each, and the piece of text that it stands in."""

    words: Words
    lang: np.ndarray
    piece: np.ndarray
    second: np.ndarray


def _texts(part: Slice, lang: np.ndarray) -> Texts:
    found = words(part, _INSIDE)
    breaks = np.concatenate(([0], np.cumsum(BREAKS[part.data])))
    new = np.diff(breaks[found.start], prepend=0).astype(bool) | np.diff(found.doc, prepend=0).astype(bool)
    return Texts(found, lang[found.doc].view(np.uint64), np.cumsum(new), hash_spans(part.data, found.start, found.end, _SECOND))


def _runs(texts: Texts, size: int) -> np.ndarray:
    """First words of all runs of ``size`` words within a piece."""
    piece = texts.piece
    return np.flatnonzero(piece[: max(len(piece) - size + 1, 0)] == piece[size - 1 :]) if size > 1 else np.arange(len(piece))


def _keys(texts: Texts, at: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Fingerprints of runs, different in each language. Size 0 stands for any word."""
    run = hash_runs(texts.words.hash, at, at + size) if size else np.zeros(len(at), np.uint64)
    return mix(run + mix(texts.lang[at])) >> np.uint64(64 - bits)


def _checks(texts: Texts, at: np.ndarray, size: int) -> np.ndarray:
    return hash_runs(texts.second, at, at + size) >> np.uint64(64 - CHECK_BITS) if size else np.zeros(len(at), np.uint64)


def _marked(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = mix(key) >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(keys: DataFrame) -> Broadcast:
    """The column ``key`` as marks in a bit array of fixed size."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = mix(batch.column(0).to_numpy().view(np.uint64)) >> np.uint64(64 - FILTER_BITS)
            bit = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(bit.view(np.int64))], ["cell", "bit"])

    cells = keys.select("key").mapInArrow(place, "cell bigint, bit bigint").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _frequent(texts: DataFrame, sizes: list[int], least: int, bits: int, parts: Broadcast | None, part_size: int) -> DataFrame:
    """Fingerprints of runs of ``sizes`` that occur ``least`` times, with a document that has them.

    With ``parts``, only runs whose parts of ``part_size`` words are all marked there are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, row = batch.column("lang_key").to_numpy(), batch.column("row_key").to_numpy()
            for part in slices(batch.column("text"), _SLICE_BYTES):
                own = _texts(part, lang[part.first :])
                if parts is not None:
                    at = _runs(own, part_size)
                    good = np.zeros(len(own.piece) + 1, bool)
                    good[at] = _marked(parts.value, _keys(own, at, part_size, bits))
                keys, checks, docs = [], [], []
                for size in sizes:
                    at = _runs(own, size)
                    for step in range(size - part_size + 1 if parts is not None else 0):
                        at = at[good[at + step]]
                    keys.append(_keys(own, at, size, bits))
                    checks.append(_checks(own, at, size))
                    docs.append(row[part.first + own.words.doc[at]])
                key, check, doc = map(np.concatenate, (keys, checks, docs))
                if not len(key):
                    continue
                order = np.argsort(key)
                key = key[order]
                first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                columns = [
                    key[first].view(np.int64),
                    np.diff(np.append(first, len(key))),
                    np.add.reduceat(check[order], first).view(np.int64),
                    np.minimum.reduceat(doc[order], first),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "n", "checks", "row_key"])

    counted = texts.mapInArrow(count, "key bigint, n bigint, checks bigint, row_key bigint").groupBy("key")
    summed = counted.agg(F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("row_key").alias("row_key"))
    return stage(summed.where(F.col("n") >= least), "runs")


def _spelled(texts: DataFrame, bits: int, wanted: Broadcast | None) -> DataFrame:
    """Text, length and number of the runs asked for, per fingerprint.

    Those are the runs whose fingerprint is in their row's ``keys``, or is marked in ``wanted``.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang_key").to_numpy()
            for part in slices(batch.column("text")):
                own = _texts(part, lang[part.first :])
                if wanted is None:
                    asked = batch.column("keys").slice(part.first, part.count)
                    owner = np.repeat(np.arange(part.count), asked.value_lengths().to_numpy(zero_copy_only=False))
                    asked = mix(asked.flatten().to_numpy().view(np.uint64)) + mix(owner.astype(np.uint64))
                rows: dict[tuple, int] = {}
                for size in range(LONGEST + 1):
                    at = _runs(own, size)
                    key, doc = _keys(own, at, size, bits), own.words.doc[at]
                    if wanted is None:
                        hit = np.isin(mix(key) + mix(doc.astype(np.uint64)), asked)
                    else:
                        hit = _marked(wanted.value, key)
                    key, doc, check, at = key[hit].view(np.int64), doc[hit], _checks(own, at[hit], size), at[hit]
                    for k, d, c, i in zip(key.tolist(), doc.tolist(), check.tolist(), at.tolist()):
                        spans = zip(own.words.start[i : i + size].tolist(), own.words.end[i : i + size].tolist())
                        phrase = b" ".join(part.data[a:b].tobytes() for a, b in spans).lower()
                        name = (k, part.first + d, phrase, size, c)
                        rows[name] = rows.get(name, 0) + 1
                if rows:
                    key, doc, phrase, size, check = zip(*rows)
                    columns = [pa.array(key, pa.int64()), batch.column("lang").take(pa.array(doc)), pa.array(phrase, pa.binary()).cast(pa.string())]
                    columns += [pa.array(size, pa.int32()), pa.array(check, pa.int64()), pa.array(rows.values(), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "phrase", "size", "check", "n"])

    return texts.mapInArrow(spell, "key bigint, lang string, phrase string, size int, check bigint, n bigint")


def frequent_phrases(docs: DataFrame, least: int = 100, key_bits: int = 64) -> DataFrame:
    """All runs of up to ``LONGEST`` words that occur at least ``least`` times in their language.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``size`` (in words) and ``a``
    (occurrences). The empty phrase of size 0 has the number of all words. ``key_bits`` is the
    length of a fingerprint.
    """
    row_key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(row_key.alias("row_key"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text")
    single = _frequent(texts, [0, 1], least, key_bits, None, 1)
    pairs = _frequent(texts, [2], least, key_bits, _filter(single), 1)
    longer = _frequent(texts, list(range(3, LONGEST + 1)), least, key_bits, _filter(pairs), 2)
    runs = single.union(pairs).union(longer)
    if key_bits < 64:  # short fingerprints can meet across lengths
        runs = runs.groupBy("key").agg(F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("row_key").alias("row_key"))
    asked = runs.groupBy("row_key").agg(F.collect_list("key").alias("keys"))
    found = _spelled(texts.join(asked, "row_key"), key_bits, None).drop("n").distinct()
    known = runs.join(found, "key").where(F.col("n") * F.col("check") == F.col("checks"))
    known = stage(known.select("key", "lang", "phrase", "size", F.col("n").alias("a")), "phrases")
    unclear = stage(runs.join(known, "key", "left_anti").select("key"), "unclear")
    phrases = known.drop("key")
    if unclear.isEmpty():
        return phrases
    again = _spelled(texts, key_bits, _filter(unclear)).join(unclear, "key", "left_semi")
    again = again.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    return stage(phrases.union(again), "phrases")


def collocations(docs: DataFrame, least: int = 100, covered: int = 100, most: int = 2000, key_bits: int = 64) -> DataFrame:
    """The ``most`` strongest phrases of two to five words in every language.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``; other columns are ignored. Words end at spaces,
    tabs and punctuation, phrases at punctuation and line ends; A-Z count as a-z. A phrase of ``a``
    occurrences, cut in two parts of ``l`` and ``r`` occurrences among ``n`` words, scores
    1000 * a * n / (l * r), rounded down, at its weakest cut, the first of equals. Phrases inside a
    longer one with ``covered`` percent of their occurrences are left out. Returns ``lang`` (``und``
    if null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ordered by score, then
    by ``a``, then by phrase. Null and empty texts have no phrases; rows that repeat count each time.
    """
    phrases = frequent_phrases(docs, least, key_bits)
    part = F.split("phrase", " ")
    piece = lambda start, length: F.array_join(F.slice(part, start, length), " ")
    several = phrases.where("size >= 2")
    # Between a phrase and a longer one around it lies one of each length, at least as frequent as the longer.
    inner = several.where("size >= 3").select(
        "lang", F.explode(F.array(piece(F.lit(1), F.col("size") - 1), piece(F.lit(2), F.col("size") - 1))).alias("phrase"), F.col("a").alias("outer")
    )
    inner = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    open_ones = several.join(inner, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < covered * F.col("a"))
    )
    cuts = open_ones.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"), piece(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    count = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    total = phrases.where("size = 0").select("lang", F.col("a").alias("n"))
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"]).join(total, "lang")
    # Products need up to 38 digits.
    score = F.expr("(1000 * cast(a as decimal(15,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    rated = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
