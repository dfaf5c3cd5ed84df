"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized, ended with a separator and placed online by the sum-of-squares rule:
each goes where it leaves the smallest sum of squared counts of partly filled windows per fill
level. That keeps many different levels open, so later documents find windows they fill exactly.
Only the counts per level matter, so a placement looks at one array as long as a window.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.tokens import EXACT, Slice, hash_spans, slices

# Token ids of so many different words are remembered per worker process, and so many windows kept open
# before partly filled ones are joined. Both bound memory; neither changes which ids are packed.
REMEMBERED_WORDS = 1_000_000
OPEN_WINDOWS = 4096
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
)


class WordTokenizer:
    """Token ids of whole texts, each different word encoded once.

    The vocabulary's split pattern never lets a token run from a visible character into white
    space, so a text cut there gives the same ids as the whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._encoder = Tokenizer.from_file(path)
        self._encoder.encode_special_tokens = True
        # In a byte-level vocabulary every character of a token's name stands for one byte.
        names = self._encoder.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(names.values()) + 1, np.int64)
        self._bytes[list(names.values())] = [len(name) for name in names]
        self._keys = np.zeros(0, np.uint64)
        self._begin = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's texts one after another, and the number of ids of each text."""
        data, offsets = part.data, part.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(part.count, np.int64)
        before = np.concatenate(([0, 0], data))
        visible = (before[1:-1] > 32) & (before[1:-1] < 127) | (before[:-2] == 0xC3) & (before[1:-1] >= 0x80)
        cut = ((data == 32) | (data == 10)) & visible
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        different, sample, back = np.unique(hash_spans(data, start, end, EXACT), return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, different)
        known = self._keys[np.minimum(at, len(self._keys) - 1)] == different if len(self._keys) else np.zeros(len(at), bool)
        begin, length, ids = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), self._ids
        begin[known], length[known] = self._begin[at[known]], self._length[at[known]]
        new = ~known
        if new.any():
            first, last = start[sample[new]], end[sample[new]]
            fresh, length[new] = self._encode_words(data.tobytes(), first, last)
            begin[new] = len(ids) + np.cumsum(length[new]) - length[new]
            ids = np.concatenate([ids, fresh])
            if len(self._keys) < REMEMBERED_WORDS:
                self._keys = np.insert(self._keys, at[new], different[new])
                self._begin = np.insert(self._begin, at[new], begin[new])
                self._length = np.insert(self._length, at[new], length[new])
                self._ids = ids
        many = length[back]
        ends = np.cumsum(many)
        where = np.repeat(begin[back] - ends + many, many) + np.arange(ends[-1])
        text = np.searchsorted(offsets, start, "right") - 1
        return ids[where], np.bincount(text, many, minlength=part.count).astype(np.int64)

    def _encode_words(self, raw: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each begin with white space or stand at a text's start, and their counts."""
        spaced = [raw[i:j] for i, j in zip(start.tolist(), end.tolist())]
        ids, counts = [], np.zeros(len(spaced), np.int64)
        joined = np.array([x[:1] in (b" ", b"\n") for x in spaced])
        for group in (np.flatnonzero(joined), np.flatnonzero(~joined)):
            step = 200 if len(group) and joined[group[0]] else 1
            texts = [b"".join(spaced[k] for k in group[i : i + step]).decode() for i in range(0, len(group), step)]
            found = [np.array(x.ids, np.uint32) for x in self._encoder.encode_batch_fast(texts, add_special_tokens=False)]
            if found:
                flat = np.concatenate(found)
                ends = np.cumsum([len(spaced[k]) for k in group])
                upto = np.searchsorted(np.cumsum(self._bytes[flat]), ends) + 1
                counts[group] = np.diff(upto, prepend=0)
                ids.append((group, flat))
        if len(ids) < 2:
            return ids[0][1], counts
        # Put both groups' ids back into the order of the words.
        flat = np.concatenate([x for _, x in ids])
        order = np.concatenate([group for group, _ in ids])
        begin = np.zeros(len(spaced), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        return flat[np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(len(flat))], counts


@cache
def tokenizer(path: str) -> WordTokenizer:
    """The process's own tokenizer, whose words later tasks find ready."""
    return WordTokenizer(path)


class SquareSumPacker:
    """Places pieces of documents into windows of ``size`` tokens."""

    def __init__(self, size: int, first_id: int = 0):
        self.size, self.next_id = size, first_id
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list] = defaultdict(list)
        self.count = 0

    def place(self, length: int) -> int:
        """The fill level, 0 for an empty window, at which a piece of ``length`` adds least."""
        # A count that goes from n to n + 1 adds 2 n + 1 to the sum; from n to n - 1 it takes 2 n - 1.
        cost = 2 * (self.levels[length:] - self.levels[: self.size - length + 1]) + 2
        cost[0] -= 1  # an empty window leaves no level
        cost[-1] -= 1  # a full one reaches none
        cost[1:][self.levels[1 : self.size - length + 1] == 0] = np.iinfo(np.int64).max
        return self.size - length - int(np.argmin(cost[::-1]))

    def add(self, piece: tuple) -> list[tuple[int, list]]:
        """Take (doc, start, ids, total); return the windows that are now full."""
        doc, start, ids, total = piece
        full = []
        while len(ids) >= self.size:
            full.append(self._close([(doc, start, ids[: self.size], total)]))
            start, ids = start + self.size, ids[self.size :]
        if len(ids):
            level = self.place(len(ids))
            window = self.open[level].pop() if level else []
            window.append((doc, start, ids, total))
            if level:
                self.levels[level] -= 1
                self.count -= 1
            if level + len(ids) == self.size:
                full.append(self._close(window))
            else:
                self.levels[level + len(ids)] += 1
                self.open[level + len(ids)].append(window)
                self.count += 1
        return full if self.count < OPEN_WINDOWS else full + self.join(last=False)

    def join(self, last: bool = True) -> list[tuple[int, list]]:
        """Close partly filled windows by cutting pieces, so that only the last has a gap."""
        full, window, room = [], [], self.size
        for level in sorted(self.open, reverse=True):
            for doc, start, ids, total in (piece for own in self.open[level] for piece in own):
                while len(ids):
                    window.append((doc, start, ids[:room], total))
                    start, ids, room = start + min(room, len(ids)), ids[room:], room - min(room, len(ids))
                    if not room:
                        full.append(self._close(window))
                        window, room = [], self.size
        self.open.clear()
        self.levels[:] = 0
        self.count = 0
        if window and last:
            full.append(self._close(window))
        elif window:
            self.open[self.size - room].append(window)
            self.levels[self.size - room] = self.count = 1
        return full

    def _close(self, window: list) -> tuple[int, list]:
        self.next_id += 1
        return self.next_id - 1, window


def _rows(windows: list[tuple[int, list]]) -> pa.RecordBatch:
    rows = []
    for sequence, window in windows:
        offset = 0
        for doc, start, ids, total in window:
            rows.append((doc, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def pack(docs: DataFrame, tokenizer_path: str, size: int = 2048, separator: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_path`` is a
    ``tokenizers`` JSON file that every executor can read. Returns a row per piece of a document:
    ``doc_id``, ``start`` (its document's tokens before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``tokens``, little-endian unsigned
    32-bit ids. A null or empty text is its separator alone; repeated rows are packed once each.
    Each task fills its own sequences and leaves at most one with a gap.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        packer = SquareSumPacker(size, TaskContext.get().partitionId() << 40)
        ready: list = []
        for batch in batches:
            ids_of = batch.column("doc_id").to_pylist()
            for part in slices(batch.column("text")):
                ids, counts = encoder.encode(part)
                ends = np.cumsum(counts)
                for i in range(part.count):
                    own = np.append(ids[ends[i] - counts[i] : ends[i]], np.uint32(separator))
                    ready += packer.add((ids_of[part.first + i], 0, own, len(own)))
                if len(ready) > 500:
                    yield _rows(ready)
                    ready = []
        ready += packer.join()
        if ready:
            yield _rows(ready)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)
