"""Toxicity from a learned lexicon, misspellings and quotations included.

Words that mark toxic documents are learned from labels and kept in a trie. A word of a text is
looked up by walking the trie together with its Levenshtein automaton, which finds every term one
edit away without listing variants. A term counts less inside a quotation or after a reporting verb,
because then it is likely mentioned rather than meant.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.samples import labelled_ids
from logloom.llm.staging import stage
from logloom.llm.tokens import ALPHANUMERIC, Slice, shingles, slices, words

# Shorter terms must match exactly: one edit turns too many harmless words into them.
LEAST_FUZZY = 5
QUOTED_SHARE = 0.3
WINDOW_BYTES = 60
REMEMBERED_WORDS = 200_000
_QUOTES = re.compile('["“”„«»]')
_REPORTING = ("quote", "quoted", "said", "called me", "wrote", "the word", "the term")


def _opens(text: str, at: int) -> bool:
    """Whether the quotation mark at a place begins a quotation: it then stands close to what follows only."""
    follows = at + 1 < len(text) and not text[at + 1].isspace() and text[at + 1] not in ".,;:!?)]}"
    precedes = at > 0 and not text[at - 1].isspace() and text[at - 1] not in "([{:-–—"
    return follows if follows != precedes else text[at] in "“„«"


def _in_quotation(text: str, start: int, end: int) -> bool:
    """Whether the last mark before a word opens a quotation and the next one after it closes one."""
    before = [mark.start() for mark in _QUOTES.finditer(text, 0, start)]
    after = _QUOTES.search(text, end)
    return bool(before) and after is not None and _opens(text, before[-1]) and not _opens(text, after.start())


class Trie:
    """Terms by their letters; a node is a dict of children, with the term's number under ''."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        for number, term in enumerate(terms):
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = number

    def exact(self, word: str) -> int | None:
        node = self.root
        for letter in word:
            node = node.get(letter)
            if node is None:
                return None
        return node.get("")

    def one_edit(self, word: str) -> int | None:
        """A term one insertion, deletion, substitution or swap of neighbours away.

        States are (node, letters of the word read, edits left, letter owed after a swap).
        """
        states, best = [(self.root, 0, 1, "")], None
        while states:
            node, at, left, owed = states.pop()
            if owed:
                if owed in node:
                    states.append((node[owed], at, left, ""))
                continue
            if "" in node and len(word) - at <= left and (best is None or node[""] < best):
                best = node[""]
            letter = word[at] if at < len(word) else None
            if letter in node and letter:
                states.append((node[letter], at + 1, left, ""))
            if not left:
                continue
            if letter:
                states.append((node, at + 1, 0, ""))
                if at + 1 < len(word) and word[at + 1] in node:
                    states.append((node[word[at + 1]], at + 2, 0, letter))
            for child, below in node.items():
                if child:
                    states.append((below, at, 0, ""))
                    if letter and child != letter:
                        states.append((below, at + 1, 0, ""))
        return best


class Lexicon(NamedTuple):
    """Terms with their weights, which of them may be misspelled, and the score's three coefficients.

    ``harmless`` words look like misspelled terms but are words of their own.
    """

    terms: list[str]
    weights: list[float]
    fuzzy: list[bool]
    coefficients: tuple[float, float, float]
    harmless: frozenset[str] = frozenset()


class Matcher:
    """Finds terms in slices of texts."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.trie, self.known = lexicon, Trie(lexicon.terms), {}
        # One edit leaves the first two or the last two bytes of a term in place, and its length nearly.
        self.heads, self.tails = np.zeros((2, 1 << 16, 64), bool)
        for term, fuzzy in zip(lexicon.terms, lexicon.fuzzy):
            raw = term.encode()
            slack = (1 if raw.isascii() else 3) if fuzzy else 0
            sizes = np.clip(np.arange(len(raw) - slack, len(raw) + slack + 1), 0, 63)
            self.heads[raw[0] * 256 + raw[min(1, len(raw) - 1)], sizes] = True
            if fuzzy:
                self.tails[raw[-2] * 256 + raw[-1], sizes] = True

    def look_up(self, word: str) -> tuple[int, bool] | None:
        """The term a word stands for, and whether it is misspelled."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            found = self.trie.exact(word)
            own = found is not None or word in self.lexicon.harmless
            near = None if own or len(word) < LEAST_FUZZY - 1 else self.trie.one_edit(word)
            if near is not None and not self.lexicon.fuzzy[near]:
                near = None
            self.known[word] = (found, False) if found is not None else (near, True) if near is not None else None
        return self.known[word]

    def hits(self, part: Slice) -> tuple[np.ndarray, Iterator[tuple[int, int, bool, bool, str]]]:
        """Words per text, and every (text, term, misspelled, quoted, word as written)."""
        data = part.data.copy()
        data[(data >= 65) & (data <= 90)] += 32
        accented = np.zeros(len(data), bool)
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        data[accented] += 32
        found = words(Slice(part.first, data, part.offsets), ALPHANUMERIC)
        size = np.minimum(found.end - found.start, 63)
        head = data[found.start].astype(np.int64) * 256 + data[np.minimum(found.start + 1, found.end - 1)]
        tail = data[np.maximum(found.end - 2, found.start)].astype(np.int64) * 256 + data[found.end - 1]
        likely = np.flatnonzero(self.heads[head, size] | self.tails[tail, size])

        def walk() -> Iterator[tuple[int, int, bool, bool, str]]:
            raw = data.tobytes()
            for i in likely.tolist():
                start, end, doc = int(found.start[i]), int(found.end[i]), int(found.doc[i])
                word = raw[start:end].decode("utf-8", "replace")
                if (match := self.look_up(word)) is not None:
                    low, high = part.offsets[doc], part.offsets[doc + 1]
                    before = raw[max(low, start - WINDOW_BYTES) : start].decode("utf-8", "ignore")
                    after = raw[end : min(high, end + WINDOW_BYTES)].decode("utf-8", "ignore")
                    marked = _in_quotation(before + word + after, len(before), len(before) + len(word))
                    yield doc, match[0], match[1], marked or any(verb in before for verb in _REPORTING), word

        return np.bincount(found.doc, minlength=part.count), walk()


def _evidence(lexicon: Lexicon, matcher: Matcher, part: Slice) -> np.ndarray:
    """Per text the weight of its terms, and that weight per word, both damped."""
    total = np.zeros(part.count)
    count, hits = matcher.hits(part)
    for doc, term, misspelled, quoted, _ in hits:
        total[doc] += lexicon.weights[term] * (0.7 if misspelled else 1) * (QUOTED_SHARE if quoted else 1)
    return np.stack([np.log1p(total), np.log1p(100 * total / np.maximum(count, 20))], 1)


def _score(evidence: np.ndarray, coefficients: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(coefficients[0] + evidence @ np.array(coefficients[1:]), -30, 30)))


def _term_counts(sample: DataFrame, rate: float, terms: int) -> list:
    """Words whose labels differ most from the rest of the sample, by a likelihood ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            labels = batch.column("label").to_pylist()
            for part in slices(batch.column("text")):
                found = words(part, ALPHANUMERIC)
                raw = part.data.tobytes()
                edge = np.searchsorted(found.doc, np.arange(part.count + 1))
                spans = list(zip(found.start.tolist(), found.end.tolist()))
                for i in range(part.count):
                    own = {raw[a:b].decode("utf-8", "replace").lower() for a, b in spans[edge[i] : edge[i + 1]]}
                    (toxic if labels[part.first + i] else clean).update(own)
            every = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), pa.array([toxic[w] for w in every], pa.int64()), pa.array([clean[w] for w in every], pa.int64())],
                ["term", "toxic", "clean"],
            )

    counts = sample.mapInArrow(count, "term string, toxic bigint, clean bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    total = F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), total * rate) + part(F.col("clean"), total * (1 - rate)))
    marking = (F.col("toxic") >= 0.5 * total) & (F.length("term") >= 3)
    return counts.withColumn("ratio", ratio).where(marking & (F.col("ratio") >= 14)).orderBy(F.desc("ratio"), "term").limit(terms).collect()


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", train_rows: int = 20_000, terms: int = 3000) -> Lexicon:
    """Learn the lexicon and the score from at most ``train_rows`` labelled documents.

    Copies would make every word they share look telling, so of documents with the same smallest
    n-gram hash only one is learned from. The lexicon has the ``terms`` most telling words. Without labels or telling words every score is low.
    """
    chosen = F.broadcast(labelled_ids(labels, label, train_rows))  # bounded by train_rows
    sample = docs.select(F.col("doc_id").cast("bigint"), "text").join(chosen, "doc_id").select("text", "label").limit(train_rows)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows = np.zeros(len(batch), np.uint64)
            for part in slices(batch.column("text")):
                doc, _, value = shingles(words(part), 3, part.count)
                starts = np.flatnonzero(np.diff(doc, prepend=-1))
                if len(starts):
                    lows[part.first + doc[starts]] = np.minimum.reduceat(value, starts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lows.view(np.int64))], ["text", "label", "low"])

    sample = stage(sample.mapInArrow(mark, "text string, label int, low bigint").dropDuplicates(["low"]).drop("low"), "sample")
    rows, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    rate = min(max((toxic or 0) / max(rows, 1), 1e-3), 0.5)
    found = _term_counts(sample, rate, terms) if toxic else []
    if not found:
        return Lexicon([], [], [], (float(np.log(rate / (1 - rate))), 0.0, 0.0))
    names = [row.term for row in found]
    weights = [float(np.log((row.toxic + 0.5) / (row.clean + 0.5) * (1 - rate) / rate)) for row in found]
    draft = Lexicon(names, weights, [len(name) >= LEAST_FUZZY for name in names], (0.0, 0.0, 0.0))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(draft)
        for batch in batches:
            labels, seen = batch.column("label").to_pylist(), set()
            for part in slices(batch.column("text")):
                seen.update((doc + part.first, word) for doc, _, misspelled, quoted, word in matcher.hits(part)[1] if misspelled and not quoted)
            rows = Counter((word, labels[doc]) for doc, word in seen)
            columns = [pa.array([w for w, _ in rows], pa.string()), pa.array([l for _, l in rows], pa.int64()), pa.array(rows.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "label", "n"])

    # A misspelled term is spread over toxic and clean documents like the term, a harmless word like most words.
    used = sample.mapInArrow(near, "word string, label bigint, n bigint").groupBy("word")
    used = used.agg(F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("total")).collect()
    matcher, harmless = Matcher(draft), set()
    for row in used:
        term = found[matcher.look_up(row.word)[0]]
        share = (term.toxic + 0.5) / (term.toxic + term.clean + 1)
        if row.toxic * np.log(share / rate) + (row.total - row.toxic) * np.log((1 - share) / (1 - rate)) <= 0:
            harmless.add(row.word)
    draft = draft._replace(harmless=frozenset(harmless))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(draft)
        for batch in batches:
            for part in slices(batch.column("text")):
                evidence = _evidence(draft, matcher, part)
                label = batch.column("label").slice(part.first, part.count)
                yield pa.RecordBatch.from_arrays([label, *map(pa.array, np.ascontiguousarray(evidence.T))], ["label", "x", "y"])

    table = sample.mapInArrow(weigh, "label int, x double, y double").toPandas()
    return draft._replace(coefficients=_fit(table[["x", "y"]].to_numpy(), table["label"].to_numpy()))


def _fit(x: np.ndarray, wanted: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a slight pull to zero."""
    x = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - wanted) + 0.1 * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(float(b) for b in beta)


def rate(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more toxic) for every row of ``docs``.

    Whole texts are read; ``docs`` needs ``doc_id`` and ``text`` and may have any other columns.
    Null and empty texts get the score of a text without terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        matcher = Matcher(lexicon)
        for batch in batches:
            for part in slices(batch.column("text")):
                score = _score(_evidence(lexicon, matcher, part), lexicon.coefficients)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, part.count), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, "doc_id bigint, score double")
