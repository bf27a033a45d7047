"""Count the pieces of a unigram tokenizer without building its token sequences.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass. The best path to each
character carries only its score and its number of pieces. Ties follow the tokenizer: of equal scores
the path whose last piece starts first stays. Each distinct word is counted once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import WordMemo, chunks
from martlet.llm.sentence_pieces import Pieces, split_words


class PieceCounter:
    """Counts pieces per word; a character that is no piece counts as its UTF-8 bytes."""

    def __init__(self, pieces: Pieces):
        self.unknown = pieces.unknown
        self.automaton = ahocorasick.Automaton()
        for piece, _, score in pieces.rows:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, word: str) -> int:
        ending = [[] for _ in word]
        for last, match in self.automaton.iter(word):
            ending[last].append(match)
        best, counts = [0.0], [0]
        for last, matches in enumerate(ending):
            top, pieces = float("-inf"), 0
            for size, score in matches:  # the longest first
                if (total := best[last + 1 - size] + score) > top:
                    top, pieces = total, counts[last + 1 - size] + 1
            if (not matches or matches[-1][0] > 1) and best[last] + self.unknown > top:
                top, pieces = best[last] + self.unknown, counts[last] + len(word[last].encode())
            best.append(top)
            counts.append(pieces)
        return counts[-1]


def count_tokens(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, n_tokens, n_bytes) of every document.

    Null and empty texts have no tokens; repeated rows and null doc_ids are kept. Only doc_id and text
    are read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        memo = WordMemo(lambda found: [counter.count(word.decode()) for word in found])
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                data, start, end, row, keys = split_words(texts, pieces.parts_marks)
                values, which = memo.look_up(data, start, end, keys)
                total = np.bincount(row, np.array(values, np.int64)[which], len(texts)) if len(row) else np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(total.astype(np.int64)),
                     pa.array(np.diff(texts.bounds))], ["doc_id", "n_tokens", "n_bytes"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_tokens long, n_bytes long")
