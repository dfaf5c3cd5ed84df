"""Finding benchmark items inside documents, small edits included.

An item that may differ in k characters is cut into k + 1 pieces: whatever the edits, one piece
stays intact. All pieces are searched at once with an Aho-Corasick automaton, and around each hit
the whole item is compared by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.staging import plain_names, stage

# Items are searched in blocks of about so many characters, which bounds what is broadcast.
BLOCK_CHARS = 4_000_000
_PUNCTUATION = bytes(i for i in range(256) if i < 128 and not chr(i).isalnum() and not chr(i).isspace())


def plain(text: str | None) -> str:
    """Lower case, no ASCII punctuation, one space between words."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(None, _PUNCTUATION).split()).decode()


def search_distance(pattern: str, text: str) -> int:
    """Fewest edits between ``pattern`` and any part of ``text`` (Myers 1999)."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    every, high = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = every, 0, len(pattern)
    best = score
    for char in text:
        equal = masks.get(char, 0)
        diagonal = equal | down
        across = (((equal & up) + up) ^ up) | equal
        plus, minus = down | (~(across | up) & every), up & across
        score += bool(plus & high) - bool(minus & high)
        plus, minus = plus << 1, minus << 1
        up, down = (minus | ~(diagonal | plus)) & every, plus & diagonal
        best = min(best, score)
    return best


class ItemFinder:
    """Finds all of a block's items in one text."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items, pieces = items, defaultdict(list)
        self.budget = [int(error_rate * len(text)) for _, text in items]
        for n, (_, text) in enumerate(items):
            cuts = [i * len(text) // (self.budget[n] + 1) for i in range(self.budget[n] + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces[text[begin:end]].append((n, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """(item_id, edits) of every item within its budget."""
        begins = defaultdict(set)
        for end, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                begins[n].add(end + 1 - length - offset)
        for n, found in begins.items():
            (item, pattern), budget = self.items[n], self.budget[n]
            if pattern in text:
                yield item, 0
                continue
            best, windows = budget + 1, []
            for begin in sorted(found):
                low, high = max(0, begin - budget), begin + len(pattern) + budget
                if windows and low <= windows[-1][0] + 2 * budget:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            for low, high in windows:
                best = min(best, search_distance(pattern, text[low:high]))
            if best <= budget:
                yield item, best


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in items.toLocalIterator():
        if text := plain(row[1]):
            block.append((row[0], text))
            held += len(text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def leaked_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.07) -> DataFrame:
    """Which documents hold which benchmark items, up to ``error_rate`` edits per character.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_id``, ``item_id`` and ``edits``, one row per pair, whatever the
    number of places or repeated rows. Case, punctuation and white space do not count as edits.
    Null and empty texts, and items without a letter or digit, match nothing.
    """
    schema = "doc_id bigint, item_id bigint, edits bigint"
    spark = docs.sparkSession
    found = spark.createDataFrame([], schema)
    for block in _blocks(items.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null")):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_rate)
            for batch in batches:
                rows = [
                    (doc, item, edits)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for item, edits in finder.find(plain(text.as_py()))
                ]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

        found = found.union(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.07) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    leaked = stage(leaked_items(docs, items, error_rate).select("doc_id").distinct(), "leaked")
    plain, doc_id = plain_names(docs, "doc_id")
    return plain.join(leaked.toDF(doc_id), doc_id, "left_anti").select(plain.columns).toDF(*docs.columns)
