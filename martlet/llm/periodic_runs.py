"""Find stretches of a text that repeat themselves, such as looping output, and cut them to one period.

A run is a longest stretch of words with smallest period q: words q apart are equal, it spans at least
``MIN_REPEATS`` periods and ``MIN_WORDS`` words, and no neighbouring word continues it. Equal words q
apart make a diagonal of matches, at least twice as long as q. Lags are treated in classes (up to 16,
up to 32, ...), and each class has grams as long as the shortest match that its runs guarantee. The next
occurrence of a gram inside a run is exactly one period away, so linking each gram to its next
occurrence in the text finds a seed on the diagonal of every run, without listing all pairs.
Seeds are extended along their diagonal; a table of how far each diagonal is covered skips the rest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import Texts, Words, chunks, mixed, words

MIN_WORDS = 24
MIN_REPEATS = 3
#: Length of the shortest grams. In a run of period q, words q apart match over max(24 - q, 2 q) places, 16 at least.
SEED_WORDS = 16

RUN = "struct<start: long, length: long, period: long>"


def _next_equal(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``at`` whose key occurs again later, each with its next occurrence."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    return at[order[same]], at[order[same + 1]]


def _extended(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray, seed: np.ndarray, lag: np.ndarray,
              width: int) -> Iterator[tuple[int, int, int]]:
    """(first word, length, period) of the stretches around the seeds.

    ``begins`` and ``ends`` give each word's text. Seeds side by side on a diagonal are one match, which is
    extended word by word at both ends. ``covered`` holds the furthest word reached on each diagonal; seeds
    before it are skipped.
    """
    order = np.lexsort((seed, lag))
    seed, lag = seed[order], lag[order]
    opens = np.ones(len(seed) + 1, bool)
    opens[1:-1] = (lag[1:] != lag[:-1]) | (seed[1:] != seed[:-1] + 1)
    first, last = seed[opens[:-1]], seed[opens[1:]]
    covered: dict[int, int] = {}
    for start, stop, period in zip(first.tolist(), (last + width).tolist(), lag[opens[:-1]].tolist()):
        if start < covered.get(period, 0):
            continue
        low, high = int(begins[start]), int(ends[start]) - period
        while start > low and codes[start - 1] == codes[start - 1 + period]:
            start -= 1
        while stop < high and codes[stop] == codes[stop + period]:
            stop += 1
        covered[period] = stop
        yield start, stop + period - start, period


def find_runs(found: Words) -> np.ndarray:
    """Rows (text, first word, length, period) of all runs, ordered; words are numbered within their text."""
    codes, row = found.hashes(), found.row
    begins, ends = np.searchsorted(row, row, "left"), np.searchsorted(row, row, "right")
    runs: list[tuple[int, int, int, int]] = []
    width, keys = SEED_WORDS, _grams(codes, SEED_WORDS)
    at = np.flatnonzero(ends[:len(keys)] - np.arange(len(keys)) >= width)
    while len(at):
        own = mixed(keys[at] + row[at].astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        seed, again = _next_equal(own, at)
        lag = again - seed
        near = (lag <= width) & ((lag > width // 2) | (width == SEED_WORDS))
        for start, length, period in _extended(codes, begins, ends, seed[near], lag[near], width):
            if length >= max(MIN_WORDS, MIN_REPEATS * period):
                runs.append((int(row[start]), start - int(begins[start]), length, period))
        # A gram twice as long repeats only where both of its halves do.
        repeats = np.zeros(len(codes) + width, bool)
        repeats[seed] = repeats[again] = True
        at = np.flatnonzero(repeats[:-width] & repeats[width:])
        at = at[ends[at] - at >= 2 * width]
        longer = np.zeros(len(codes), np.uint64)
        longer[at] = mixed(keys[at] * np.uint64(0x9E3779B97F4A7C15) + keys[at + width])
        keys, width = longer, 2 * width
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _grams(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; ``width`` is a power of two."""
    keys, size = codes, 1
    while size < width:
        if len(keys) <= size:
            return np.zeros(0, np.uint64)
        keys = mixed(keys[:-size] * np.uint64(0x9E3779B97F4A7C15) + keys[size:])
        size *= 2
    return keys


def kept_words(found: Words, runs: np.ndarray) -> np.ndarray:
    """Whether each word stays when every run is cut to its first period."""
    begins = np.searchsorted(found.row, np.arange(len(found.texts)), "left")
    change = np.zeros(len(found.row) + 1, np.int64)
    first = begins[runs[:, 0]] + runs[:, 1]
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


def collapsed(found: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts made of the kept words, joined by one space."""
    data, size = found.texts.data.copy(), len(found.texts.data)
    change = np.zeros(size + 1, np.int8)
    start, end, row = found.start[keep], found.end[keep], found.row[keep]
    change[start] += 1
    # A kept word takes the byte after it along as its space, unless it is the last one of its text.
    inner = np.zeros(len(row), bool)
    inner[:-1] = row[1:] == row[:-1]
    data[end[inner]] = 32
    np.subtract.at(change, end + inner, 1)
    taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    return data[taken], np.append(0, np.cumsum(taken))[found.texts.bounds]


def _examine(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = words(texts)
    runs = find_runs(found)
    return runs, *collapsed(found, kept_words(found, runs))


def _text_runs(runs: np.ndarray, count: int) -> pa.Array:
    """The runs of each text as a list of structs."""
    offsets = np.searchsorted(runs[:, 0], np.arange(count + 1), "left")
    names = ["start", "length", "period"]
    values = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], names)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` lists start, length and period in words, by start, then period. ``collapsed`` is the text
    without the words that only repeat an earlier period, all words joined by one space. Null and empty
    texts have no runs and collapse to an empty text; repeated rows and null ids are treated row by row.
    Columns other than doc_id and text are not read.
    """
    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                runs, data, bounds = _examine(texts)
                text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), _text_runs(runs, len(texts)), text.cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        examine, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """Number of runs, the most repeated one, and digests of runs and collapsed text per document.

    The most repeated run has the greatest length in periods; of equal ones the first, then the shortest
    period. The quotient tells any two apart in texts of up to 60 million words.
    """
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    top = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("order"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length"))))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), "collapsed",
        F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").alias("listed")).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
