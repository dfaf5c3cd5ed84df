"""Words and shingles of whole Arrow columns, as numpy arrays.

Texts are handled as UTF-8 bytes in slices of about a quarter of a megabyte, so memory does not depend on
the batch. A word is known by a 64-bit hash of its bytes, with A-Z folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(codes: np.ndarray) -> np.ndarray:
    return mix((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))


EXACT = _byte_values(np.arange(256))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

# Bytes that belong to words: everything but ASCII white space, or letters and digits only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Slice(NamedTuple):
    """Some consecutive texts: the row of the first, their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order: text (row within the slice), first byte, end byte, hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``size`` bytes; nulls are empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of the bytes from ``start`` to ``end``, the same wherever they stand."""
    up, down = _power_table(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def hash_runs(value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Like ``hash_spans`` for runs of word hashes."""
    up, down = _power_table(len(value))
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value * up[: len(value)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words(part: Slice, inside: np.ndarray = NOT_SPACE) -> Words:
    """All words of a slice; ``inside`` says which bytes belong to words."""
    data, offsets = part.data, part.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    is_word = np.zeros(n + 2, bool)
    is_word[1:-1] = inside[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(is_word[1:-1] & (~is_word[:-2] | edge[:-1]))
    end = np.flatnonzero(is_word[1:-1] & (~is_word[2:] | edge[1:])) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(doc, start, end, hash_spans(data, start, end))


def shingles(found: Words, size: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words: text, index of the first word, hash, in text order.

    A text with fewer words gives one shingle of all its words; one without words gives none.
    ``count`` is the number of texts.
    """
    doc, value = found.doc, found.hash
    per_doc = np.bincount(doc, minlength=count)
    first = np.concatenate(([0], np.cumsum(per_doc)))[:-1]
    docs, at, hashes = [], [], []
    for length in range(1, size + 1):
        if length < size:
            begin = first[per_doc == length]
        elif len(value) >= size:
            begin = np.flatnonzero(doc[: len(doc) - size + 1] == doc[size - 1 :])
        else:
            begin = np.zeros(0, np.int64)
        if not len(begin):
            continue
        folded = np.full(len(begin), length, np.uint64)
        for step in range(length):
            folded = mix(folded * np.uint64(_BASE) + value[begin + step])
        docs.append(doc[begin])
        at.append(begin)
        hashes.append(folded)
    if not docs:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    if len(docs) == 1:
        return docs[0], at[0], hashes[0]
    doc, at, value = np.concatenate(docs), np.concatenate(at), np.concatenate(hashes)
    order = np.argsort(doc, kind="stable")
    return doc[order], at[order], value[order]


def bounds(doc: np.ndarray, count: int) -> np.ndarray:
    """Where each text's entries begin in an array ordered by text, and the end."""
    return np.searchsorted(doc, np.arange(count + 1))
