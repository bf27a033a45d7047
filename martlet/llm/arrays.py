"""Texts of an Arrow batch as numpy arrays: words, their hashes, and sums per text.

A batch is cut into chunks of about a megabyte of text, which bounds the memory of a
task; one longer text makes a chunk of its own. Words are runs of bytes other than the
ASCII space and the control characters 9 to 13. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0xD1342543DE82EF95, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that each bit depends on all of them."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_WORD_CODES = np.where(SPACE, np.uint64(0), _CODES)
_FOLDED_CODES = _WORD_CODES.copy()
_FOLDED_CODES[65:91] = _WORD_CODES[97:123]


@dataclass
class Texts:
    """``data``: the bytes of all texts; ``bounds``: where each starts, and the end."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one value per byte."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype == bool else None)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


@dataclass
class Words:
    """``start`` and ``end``: byte positions; ``row``: the word's text."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def hashes(self, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``fold`` takes A-Z as a-z."""
        return span_hashes(self.texts.data, self.start, self.end, _FOLDED_CODES if fold else _WORD_CODES)

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Number of words per text, or the sum of one value per word."""
        if values is None:
            return np.bincount(self.row, minlength=len(self.texts))
        return np.bincount(self.row, weights=values, minlength=len(self.texts))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash of ``data[start:end]`` for ascending spans that don't overlap.

    Bytes between the spans must have code 0.
    """
    global _POWERS
    if not len(start):
        return np.zeros(0, np.uint64)
    stop = np.append(start[1:], end[-1])
    within = np.arange(start[0], end[-1]) - np.repeat(start, stop - start)
    if (longest := int(within.max()) + 1) > len(_POWERS):
        _POWERS = np.cumprod(np.full(2 * longest, 0xD1342543DE82EF95, np.uint64))
    terms = codes[data[start[0]:end[-1]]] * _POWERS[within]
    return mixed(np.add.reduceat(terms, start - start[0]) + (end - start).astype(np.uint64) * _FACTOR)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """The column's texts in chunks, each with the position of its first row."""
    column = column.fill_null("")
    if not len(column):
        return
    _, places, content = column.buffers()
    wide = pa.types.is_large_string(column.type)
    bounds = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, Texts(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def words(texts: Texts) -> Words:
    space = SPACE[texts.data]
    opens, closes = np.ones(len(space), bool), np.ones(len(space), bool)
    opens[1:], closes[:-1] = space[:-1], space[1:]
    opens[texts.bounds[texts.bounds < len(space)]] = True
    closes[texts.bounds[texts.bounds > 0] - 1] = True
    start = np.flatnonzero(opens & ~space)
    return Words(texts, start, np.flatnonzero(closes & ~space) + 1,
                 np.searchsorted(texts.bounds, start, "right") - 1)


def windows(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``width`` words of one text, and a hash of each run."""
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(hashes) - width + 1
    run = hashes[:count].copy()
    for k in range(1, width):
        run *= _FACTOR
        run += hashes[k:k + count]
    first = np.flatnonzero(row[:count] == row[width - 1:])
    return first, mixed(run[first])


def in_order(keys: np.ndarray) -> np.ndarray:
    """All places ordered by their keys, and equal keys by place, for keys that are hashes of 64 bits.

    The last bits of each key make way for its place, so that plain numbers are sorted. Should different keys then look alike,
    the whole keys are sorted.
    """
    bits = np.uint64(len(keys).bit_length())
    upper = keys >> bits
    packed = np.sort((upper << bits) | np.arange(len(keys), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    ordered, packed = keys[order], packed >> bits
    if ((packed[1:] == packed[:-1]) & (ordered[1:] != ordered[:-1])).any():
        return np.argsort(keys, kind="stable")
    return order


def starts(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return first


def within(first: np.ndarray) -> np.ndarray:
    """How many places each place is behind the last one that ``first`` marks."""
    places = np.arange(len(first))
    return places - np.maximum.accumulate(np.where(first, places, 0))


class Places:
    """Finds the places of hashes in ``keys``, which are ascending hashes and hold all that are looked for."""

    def __init__(self, keys: np.ndarray):
        bits = max(1, len(keys).bit_length())
        self.keys, self.shift = keys, np.uint64(64 - bits)
        self.first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        # Hashes are spread evenly, so few others stand before the right one.
        at = self.first[hashes >> self.shift]
        left = np.flatnonzero(self.keys[at] != hashes)
        while len(left):
            at[left] += 1
            left = left[self.keys[at[left]] != hashes[left]]
        return at


def gathered(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The values of all slices that start at ``first`` and have these sizes, one after the other."""
    return values[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]


class WordMemo:
    """Values computed once per distinct word and kept for later chunks of the task.

    ``compute`` takes a list of words (bytes) and returns a list of values. When more than
    ``limit`` words are kept, all are forgotten, which bounds the memory.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.known: dict[int, object] = {}

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
                hashes: np.ndarray) -> tuple[list, np.ndarray]:
        """Values of the distinct words among the spans, and for each span the position of its value."""
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.known) + len(keys) > self.limit:
            self.known = {}
        known = self.known
        if new := [i for i, key in enumerate(keys) if key not in known]:
            content, at = data.tobytes(), first[new]
            spans = zip(start[at].tolist(), end[at].tolist())
            known.update(zip([keys[i] for i in new], self.compute([content[a:b] for a, b in spans])))
        return [known[key] for key in keys], which


class IdMemo:
    """Token ids of distinct words, kept in flat arrays for later chunks of the task.

    ``compute`` takes words as bytes, their starts and their ends, and returns the number of ids of each word and all ids
    one after the other. A word's hash gives its place in a table of 2 ** ``bits`` places; of two words with the same place
    the later one is kept. When more than ``limit`` ids are kept, all are forgotten, so the memory is bounded.
    """

    def __init__(self, compute: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 bits: int = 22, limit: int = 1 << 23):
        self.compute, self.shift, self.limit = compute, np.uint64(64 - bits), limit
        self.keys, self.starts, self.sizes = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int32)
        # Pages of it take memory once they are written, so it needs no copies to grow.
        self.ids = np.zeros(limit + CHUNK_BYTES, np.int32)
        self._forget()

    def _forget(self) -> None:
        # An empty place holds a hash that belongs to another one.
        self.keys[:], self.keys[0], self.used = 0, ~np.uint64(0), 0

    def _keep(self, ids: np.ndarray) -> int:
        first, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.append(self.ids[:first], np.zeros(max(self.used, 2 * first) - first, np.int32))
        self.ids[first:self.used] = ids
        return first

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each span, and the ids of all spans one after the other."""
        if self.used > self.limit:
            self._forget()
        place = (hashes >> self.shift).astype(np.int64)
        first, size = self.starts[place], self.sizes[place].astype(np.int64)
        unknown = np.flatnonzero(self.keys[place] != hashes)
        if len(unknown):
            keys, one, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            at = unknown[one]
            sizes, ids = self.compute(data, start[at], end[at])
            starts = self._keep(ids) + np.cumsum(sizes) - sizes
            first[unknown], size[unknown] = starts[which], sizes[which]
            # Ascending hashes have ascending places; the last word of each place stays.
            last = np.append(np.diff(place[at]) > 0, True)
            kept = place[at][last]
            self.keys[kept], self.starts[kept], self.sizes[kept] = keys[last], starts[last], sizes[last]
        return size, gathered(self.ids, first, size)
