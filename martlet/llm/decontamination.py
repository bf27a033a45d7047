"""Find benchmark passages in documents, also when some of their characters were changed.

Every place of a document is looked at: runs of ``GRAM`` bytes that also stand in a benchmark item say where the
item would begin, and where many of them agree, a window as long as the item is laid. A random walk over
a window's bytes (the CGK embedding) turns edits into mismatches at fixed places, so a window and an item
that agree on a few sampled places in any of ``TABLES`` walks are a candidate pair. Their edit distance
decides. Letters A-Z count as a-z.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martlet.llm.arrays import Texts, chunks

TABLES = 24
SAMPLED = 2
MAX_EDITED = 0.15
GRAM = 8
#: Share of an item's grams that must agree on a place. With ``MAX_EDITED`` random edits about a quarter stays whole.
MIN_AGREEING = 0.08
#: Grams of an item that are looked up, those in the fewest items first.
GRAMS_PER_ITEM = 256
#: Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Walks:
    """``TABLES`` random walks and the places where each samples a window."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.steps = draw.integers(0, 2, (TABLES, 1024, 256), np.uint8)
        self.places = np.sort(draw.random((TABLES, SAMPLED)), axis=1)

    def keys(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """One key per window and table. A walk stays on a byte or moves on by one, as chance and the
        byte say, so it reaches a window's end after about twice its length."""
        blocks = range(0, len(start), 1024)
        return np.concatenate([self._keys(data, start[k:k + 1024, None], length[k:k + 1024, None]) for k in blocks]
                              or [np.zeros((0, TABLES), np.uint64)])

    def _keys(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        wanted = (self.places * 2 * length[:, :, None]).astype(np.int64)
        at, tables = np.zeros((len(start), TABLES), np.int64), np.arange(TABLES)
        seen = np.empty((int(wanted.max()) + 1, len(start), TABLES), np.uint8)
        for step in range(len(seen)):
            seen[step] = np.where(at < length, data[np.minimum(start + at, len(data) - 1)], 0)
            at += self.steps[tables, step % 1024, seen[step]]
        code = length.astype(np.uint64) + np.zeros(TABLES, np.uint64)
        for k in range(SAMPLED):
            sampled = np.take_along_axis(seen, wanted[None, :, :, k], 0)[0]
            code = code * np.uint64(1_000_003) + sampled + np.uint64(1)
        return code * np.uint64(TABLES) + tables.astype(np.uint64)


def _grams(data: np.ndarray) -> np.ndarray:
    """The ``GRAM`` bytes from each place on, as one number."""
    runs, size = data.astype(np.uint64), 1
    while size < GRAM:
        runs = runs[:-size] << np.uint64(8 * size) | runs[size:]
        size *= 2
    return runs


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


class Items:
    """The items of one pass, their grams and their walks' keys."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.walks = Walks()
        _, texts = next(chunks(pa.array([t for _, t in items], pa.string()), size=1 << 62))
        texts = Texts(_FOLD[texts.data], texts.bounds)
        self.length = np.diff(texts.bounds)
        self.keys = self.walks.keys(texts.data, texts.bounds[:-1], self.length)
        grams = _grams(texts.data) if len(texts.data) >= GRAM else np.zeros(0, np.uint64)
        item = np.searchsorted(texts.bounds, np.arange(len(grams)), "right") - 1
        whole = np.arange(len(grams)) + GRAM <= texts.bounds[item + 1]
        _, which, count = np.unique(grams, return_inverse=True, return_counts=True)
        order = np.lexsort((np.arange(len(grams)), count[which], ~whole, item))
        chosen = order[(np.arange(len(order)) - np.searchsorted(item, item[order]) < GRAMS_PER_ITEM) & whole[order]]
        chosen = chosen[np.argsort(grams[chosen], kind="stable")]
        self.grams, self.item = grams[chosen], item[chosen]
        self.offset = chosen - texts.bounds[self.item]
        self.known = np.zeros(1 << 22, bool)
        self.known[_slot(self.grams)] = True
        self.needed = np.maximum(np.bincount(self.item, minlength=len(items)) * MIN_AGREEING, 1)

    def windows(self, texts: Texts) -> np.ndarray:
        """Rows (item, text, first byte, end) of the windows where enough grams of an item agree, in folded texts."""
        none = np.zeros((0, 4), np.int64)
        if len(texts.data) < GRAM or not len(self.grams):
            return none
        grams = _grams(texts.data)
        at = np.flatnonzero(self.known[_slot(grams)])
        low = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], "right") - low
        place = np.repeat(at, count)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        row = np.searchsorted(texts.bounds, place, "right") - 1
        inside = place + GRAM <= texts.bounds[row + 1]
        place, entry, row = place[inside], entry[inside], row[inside]
        if not len(place):
            return none
        item, start = self.item[entry], place - self.offset[entry]
        order = np.lexsort((start, row, item))
        item, row, start, place = item[order], row[order], start[order], place[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (np.diff(start) > 4 + self.length[item[1:]] // 32)
        first = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        agreeing = np.diff(np.append(first, len(order)))
        # The first and the last gram of a copy tell where it begins and ends, whatever was put in or left out between.
        by_place = np.lexsort((place, group))
        opens, closes = start[by_place[first]], start[by_place[np.append(first[1:], len(order)) - 1]]
        # Grams beside the copy may agree by chance, so the start that most grams name is tried too.
        alike = np.flatnonzero(fresh | np.append(True, np.diff(start) != 0))
        ranked = np.lexsort((np.diff(np.append(alike, len(order))), group[alike]))
        most = start[alike[ranked[np.append(np.flatnonzero(np.diff(group[alike[ranked]])), len(ranked) - 1)]]]
        good = agreeing >= self.needed[item[first]]
        item, row = np.tile(item[first][good], 2), np.tile(row[first][good], 2)
        opens, closes = np.append(opens[good], most[good]), np.append(closes[good], most[good]) + self.length[item]
        opens, closes = (np.clip(edge, texts.bounds[row], texts.bounds[row + 1]) for edge in (opens, closes))
        near = np.abs(closes - opens - self.length[item]) <= MAX_EDITED * self.length[item] + 4
        return np.unique(np.stack([item, row, opens, closes], 1)[near], axis=0)

    def agree(self, data: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Whether each window shares a key with its item; the walks take both to be as long as the item."""
        item, start = windows[:, 0], windows[:, 2]
        return (self.walks.keys(data, start, self.length[item]) == self.keys[item]).any(1)


def _search(documents: DataFrame, rows: list[Row]) -> DataFrame:
    items = [(row.item_id, row.text) for row in rows]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(items)
        for batch in batches:
            ids, found = batch.column("doc_id"), []
            for first, texts in chunks(batch.column("text")):
                folded = Texts(_FOLD[texts.data], texts.bounds)
                windows = known.windows(folded)
                for item, row, start, end in windows[known.agree(folded.data, windows)].tolist():
                    before = texts.data[texts.bounds[row]:start]
                    found.append({"doc_id": ids[first + row].as_py(), "item_id": items[item][0], "item": items[item][1],
                                  "start": int(np.count_nonzero((before & 0xC0) != 0x80)),
                                  "window": folded.data[start:end].tobytes().decode(errors="ignore")})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("item", pa.string()), ("start", pa.int64()), ("window", pa.string())]))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, item string, start long, window string")


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, edits): each document with each benchmark item that it holds.

    ``edits`` is the smallest edit distance found, at most ``MAX_EDITED`` of the item's length, and
    ``start`` the character where that window begins. Null and empty texts hold nothing, and null or
    blank items are in no document, nor are items of fewer than ``GRAM`` bytes, which stand in texts by chance. Rows with a null doc_id are searched too and keep it. Repeated
    items are reported under each item_id; repeated documents give one row.
    """
    items = benchmark.where(F.col("text").rlike(r"[^\s]")).select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    found = None
    for turn in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).collect()
        part = _search(documents, rows) if rows else _nothing(documents)
        found = part if found is None else found.union(part)
    def fold(name: str) -> Column:
        return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    most = F.floor(MAX_EDITED * F.length("item"))
    edits = F.levenshtein("window", fold("item"))
    return (found.withColumn("edits", edits.cast("long")).where(F.col("edits") <= most)
            .groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "start")).alias("best"))
            .select("doc_id", "item_id", "best.start", "best.edits"))


def _nothing(documents: DataFrame) -> DataFrame:
    text = F.lit("")
    return documents.where("false").select(
        F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("item_id"), text.alias("item"),
        F.lit(0).cast("long").alias("start"), text.alias("window"))
