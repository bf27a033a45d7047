"""Encode texts as SentencePiece ids, and decode ids, by a lattice of pieces.

Texts are cut into words: a run of spaces with what follows it, or a line break. Each distinct word of a task is
encoded once: its substrings are joined to the table of pieces, which gives the edges of its lattice, and the edges
are folded into its best path. As that table is as small as its file, every task holds it, and neither texts nor
words are shuffled. A path's score is the sum of its pieces' log
probabilities; of equal paths, the one whose last piece is longer wins, then the same before it.
Characters that are no piece become the ids of their bytes. Decoding gives back the exact text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import IdMemo, Texts, chunks, gathered, span_hashes

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Bytes whose edges are held at once, so that a very long word takes no more memory than short ones.
PART = 1 << 14
#: Bytes of text that are encoded at once; the arrays made on the way are many times as large.
CHUNK = 1 << 18

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = (np.arange(256) < 128) & ~_LETTER & ~np.isin(np.arange(256), [10, 32])


@dataclass
class Pieces:
    """A vocabulary: the text, id and log probability of each piece, and the id of byte 0."""

    rows: list[tuple[str, int, float]]
    first_byte: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model with byte fallback.

        A unigram model's scores are log probabilities. Merge ranks, which are whole numbers, are turned into
        log probabilities by Zipf's law: minus the logarithm of the piece's place in the ranking. Scores are
        32-bit floats, so their sums are exact here and equal paths are really equal.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        score = {i: model.get_score(i) for i in normal}
        if all(value == int(value) for value in score.values()):
            ranked = sorted(normal, key=lambda i: (-score[i], i))
            score = {i: float(np.float32(-math.log(place))) for place, i in enumerate(ranked, 2)}
        rows = [(model.id_to_piece(i).replace(SPACE_MARK, " "), i, score[i]) for i in normal]
        if crossing := [piece for piece, _, _ in rows if re.search(r"[^ ] |\n", piece)]:
            raise ValueError(f"pieces that reach over a word's end are not supported: {crossing[:3]}")
        return cls(rows, model.piece_to_id("<0x00>"))

    @cached_property
    def parts_marks(self) -> bool:
        """Whether no piece holds an ASCII letter next to an ASCII mark or digit."""
        data = np.frombuffer("\n".join(piece for piece, _, _ in self.rows).encode(), np.uint8)
        return not _mark_edges(data).any()

    @property
    def unknown(self) -> float:
        return min(score for _, _, score in self.rows) - UNKNOWN_PENALTY


def _mark_edges(data: np.ndarray) -> np.ndarray:
    """For each byte but the first, whether a letter meets a mark or digit before it."""
    return _LETTER[data[1:]] & _MARK[data[:-1]] | _MARK[data[1:]] & _LETTER[data[:-1]]


def split_words(texts: Texts, part_marks: bool) -> tuple[np.ndarray, ...]:
    """The words of each text with a space before it: data, start, end, row and hash."""
    filled = np.diff(texts.bounds) > 0
    data = np.insert(texts.data, texts.bounds[:-1][filled], 32)
    bounds = texts.bounds + np.append(0, np.cumsum(filled))
    opens = np.zeros(len(data) + 1, bool)
    opens[bounds] = True
    if len(data):
        opens[1:-1] |= (data[1:] == 32) & (data[:-1] != 32) | (data[1:] == 10) | (data[:-1] == 10)
        if part_marks:
            opens[1:-1] |= _mark_edges(data)
    start = np.flatnonzero(opens[:-1])
    end = np.append(start[1:], len(data))[:len(start)]
    return data, start, end, np.searchsorted(bounds, start, "right") - 1, span_hashes(data, start, end)


class Lattice:
    """The table of pieces by their beginnings, and the best paths of words through it.

    Every beginning of a piece has a number, 0 for the empty one. ``steps`` holds, in order, the number of a beginning and
    the byte that follows it, and ``reached`` the number of the longer beginning.
    """

    def __init__(self, pieces: Pieces):
        steps: dict[int, int] = {}
        ends = []
        for piece, _, _ in pieces.rows:
            at = 0
            for byte in piece.encode():
                at = steps.setdefault(at << 8 | byte, len(steps) + 1)
            ends.append(at)
        self.steps = np.array(sorted(steps), np.int64)
        self.reached = np.array([steps[key] for key in self.steps.tolist()], np.int64)
        self.ids, self.scores = np.full(len(steps) + 1, -1, np.int32), np.zeros(len(steps) + 1)
        self.ids[ends], self.scores[ends] = [i for _, i, _ in pieces.rows], [score for _, _, score in pieces.rows]
        self.longest = max(len(piece.encode()) for piece, _, _ in pieces.rows)
        self.unknown, self.first_byte = pieces.unknown, pieces.first_byte

    def edges(self, data: np.ndarray, start: np.ndarray, character: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, score and id of all pieces from the places ``start`` on that end by ``stop``, in order of their starts.

        A character, which ends at ``character``, has an edge with the id -1 if it is no piece.
        """
        place, node, alone = np.arange(len(start)), np.zeros(len(start), np.int64), np.ones(len(start), bool)
        found = []
        for size in range(1, self.longest + 1):
            key = node << 8 | data[start[place] + size - 1]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[at] == key
            place, node = place[known], self.reached[at[known]]
            full = self.ids[node] >= 0
            ends, piece = start[place[full]] + size, node[full]
            alone[place[full][ends == character[place[full]]]] = False
            found.append((start[place[full]], ends, self.scores[piece], self.ids[piece]))
            more = start[place] + size < stop[place]
            place, node = place[more], node[more]
            if not len(place):
                break
        count = int(alone.sum())
        found.append((start[alone], character[alone], np.full(count, self.unknown), np.full(count, -1, np.int32)))
        columns = [np.concatenate(column) for column in zip(*found)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(column[order] for column in columns)

    def best(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word ``data[start:end]``, and the ids of all words one after the other."""
        data, bounds = gathered(data, start, end - start), np.append(0, np.cumsum(end - start))
        opens = np.flatnonzero((data & 0xC0) != 0x80)
        closes = np.append(opens[1:], len(data))
        stops = bounds[np.searchsorted(bounds, opens, "right")]
        # No edge leaves its word, so the words' lattices form a single one that passes every word's end.
        total, before, last = array("d", [-math.inf]) * (len(data) + 1), array("q", [0]) * (len(data) + 1), array("i", [0]) * (len(data) + 1)
        total[0] = 0.0
        for first in range(0, len(opens), PART):
            part = slice(first, first + PART)
            # What ends at a place has started before it. Of equal paths, the first one has the longer last piece.
            for a, b, score, piece in zip(*(column.tolist() for column in self.edges(data, opens[part], closes[part], stops[part]))):
                score += total[a]
                if score > total[b]:
                    total[b], before[b], last[b] = score, a, piece
        path, at = array("q"), len(data)
        while at:
            path.append(at)
            at = before[at]
        ends = np.array(path, np.int64)[::-1]
        starts, ids = np.array(before, np.int64)[ends], np.array(last, np.int32)[ends]
        size = np.where(ids < 0, ends - starts, 1)
        counts = np.bincount(np.searchsorted(bounds, starts, "right") - 1, size, len(bounds) - 1).astype(np.int64)
        ids = np.repeat(ids, size)
        ids[ids < 0] = gathered(data, starts, np.where(size == ends - starts, size, 1))[ids < 0].astype(np.int32) + self.first_byte
        return counts, ids


@lru_cache(maxsize=1)
def _word_ids(rows: tuple[tuple[str, int, float], ...], first_byte: int) -> IdMemo:
    """Ids of words under these pieces; a worker keeps them from task to task."""
    return IdMemo(Lattice(Pieces(list(rows), first_byte)).best)


def encode(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, ids) of every document. Null and empty texts have no ids; repeated rows and null doc_ids
    are kept. Only doc_id and text are read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _word_ids(tuple(pieces.rows), pieces.first_byte)
        for batch in batches:
            for first, texts in chunks(batch.column("text"), CHUNK):
                data, start, end, row, keys = split_words(texts, pieces.parts_marks)
                size, ids = memo.look_up(data, start, end, keys)
                counts = np.bincount(row, size, len(texts)).astype(np.int64)
                encoded = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), encoded], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``text``, the exact text that its ``ids`` stand for; ids of no piece give nothing."""
    content = {i: piece.encode() for piece, i, _ in pieces.rows} | {pieces.first_byte + k: bytes([k]) for k in range(256)}
    # One constant array for all rows, in hexadecimal digits as a piece may be part of a character.
    table = F.split(F.lit(",".join(content.get(i, b"").hex() for i in range(max(content) + 1))), ",")
    data = F.unhex(F.array_join(F.transform("ids", lambda i: F.get(table, i)), ""))
    return encoded.withColumn("text", F.make_valid_utf8(F.substring(data, 2, 2**31 - 1).cast("string")))
