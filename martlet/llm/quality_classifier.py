"""Score the quality of documents with boosted trees over their statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import Texts, chunks, words
from martlet.llm.boosting import Forest, fit
from martlet.llm.quality_rules import statistics

MAX_TRAINING_ROWS = 20_000

_BYTE = np.arange(256)
_CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90), "lower": (_BYTE >= 97) & (_BYTE <= 122), "digit": (_BYTE >= 48) & (_BYTE <= 57),
    "stop": np.isin(_BYTE, [33, 46, 63]), "comma": np.isin(_BYTE, [44, 58, 59]), "line": _BYTE == 10,
    "bar": _BYTE == 124, "other": np.isin(_BYTE, list(b"#*$%&<>=@[]{}_~^\\/")), "beyond": _BYTE >= 128,
}
FEATURES = ["log_words", "word_length", "length_spread", "distinct", "repeats", "duplicate_lines", "symbols", "top_word",
            *_CLASSES]


def features(texts: Texts) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    counts, found = statistics(texts), words(texts)
    n_words = np.maximum(counts["n_words"], 1)
    size = np.maximum(np.diff(texts.bounds), 1)
    length = (found.end - found.start).astype(float)
    mean = found.per_text(length) / n_words
    spread = np.sqrt(np.maximum(found.per_text(length ** 2) / n_words - mean ** 2, 0))
    key = found.hashes(fold=True)
    order = np.lexsort((key, found.row))
    new = np.ones(len(order), bool)
    new[1:] = (key[order][1:] != key[order][:-1]) | (found.row[order][1:] != found.row[order][:-1])
    first = np.flatnonzero(new)
    uses, row = np.diff(np.append(first, len(order))), found.row[order][first]
    top = np.zeros(len(texts))
    np.maximum.at(top, row, uses)
    columns = [np.log1p(counts["n_words"]), mean, spread, np.bincount(row, minlength=len(texts)) / n_words,
               counts["n_repeat_words"] / n_words, counts["n_dup_lines"] / n_words, counts["n_symbols"] / size, top / n_words]
    return np.stack([*columns, *(texts.sums(kind[texts.data]) / size for kind in _CLASSES.values())], 1)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(features(texts))), batch.column("label").slice(first, len(texts))], ["x", "label"])


def fit_classifier(documents: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_ROWS) -> Forest:
    """Trees trained on at most ``limit`` labelled documents, chosen by hash.

    ``labels`` has doc_id and label, 1 for good documents. Null labels are left out.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("int")).where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(_described, "x array<double>, label int").orderBy("x", "label").collect())
    return fit(np.array([row.x for row in rows]).reshape(-1, len(FEATURES)), np.array([row.label for row in rows]))


def score(documents: DataFrame, forest: Forest) -> DataFrame:
    """(doc_id, score, predicted) of every document; score is the chance of label 1.

    Null and empty texts are scored as texts without words. Repeated rows and null doc_ids are kept; only
    doc_id and text are read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                chance = forest.probability(features(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(chance),
                     pa.array((chance >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, score double, predicted int")


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a fixed way to hold documents out."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor
