"""Keep documents whose wording is closer to trusted text than to the raw corpus.

Two multinomials over hashed n-grams of bytes are counted, one over all trusted texts and
one over the whole corpus. A document's score is the mean log-likelihood ratio of its
n-grams, so it doesn't depend on length, and every document is judged by the same fixed
threshold. Counting rules come first: very short texts and texts made of repeated
passages are out whatever their score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import SPACE, Texts, chunks, mixed, span_hashes, windows, words

N_GRAM = 4
BUCKET_BITS = 16
#: Trusted ids are sent to all tasks up to this number, and joined by a shuffle beyond it.
MAX_SENT_IDS = 1_000_000
MIN_SCORE = -0.35

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mixed(hashes + row.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    data, size = texts.data, len(texts.data)
    if not size:
        return np.zeros(len(texts), np.int64)
    starts = np.concatenate([texts.bounds[:-1], np.flatnonzero(data == 10) + 1])
    starts = np.unique(starts[starts < size])
    ends = np.append(starts[1:], size)
    ends -= data[ends - 1] == 10
    filled = np.add.reduceat(~SPACE[data], starts, dtype=np.int64) > 0
    starts, ends = starts[filled], ends[filled]
    if not len(starts):
        return np.zeros(len(texts), np.int64)
    row = np.searchsorted(texts.bounds, starts, "right") - 1
    # Line ends between the spans count as nothing; inside a line there are none.
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    codes[10] = 0
    blank = np.ones(size, bool)
    inside = np.zeros(size + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    blank = np.cumsum(inside[:-1]) == 0
    keys = _in_row(span_hashes(np.where(blank, np.uint8(10), data), starts, ends, codes), row)
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(row[again], minlength=len(texts))


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    found = words(texts)
    first, keys = windows(found.hashes(), found.row, REPEAT_WINDOW)
    first = first[_repeated(_in_row(keys, found.row[first]))]
    cover = np.zeros(len(found.row) + 1, np.int64)
    cover[first] += 1
    cover[first + REPEAT_WINDOW] -= 1
    return {
        "n_words": found.per_text(),
        "word_chars": texts.sums((_CODE_POINT & ~SPACE)[texts.data]),
        "n_symbols": texts.sums(_SYMBOLS[texts.data]),
        "n_dup_lines": duplicate_lines(texts),
        "n_repeat_words": np.bincount(found.row[np.cumsum(cover[:-1]) > 0], minlength=len(texts)),
    }


def gram_buckets(texts: Texts) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte; grams run on into the next text's bytes
    only in the last ``N_GRAM - 1`` places, which ``gram_mask`` leaves out."""
    data = texts.data.astype(np.uint32)
    count = max(0, len(data) - N_GRAM + 1)
    code = np.zeros(count, np.uint32)
    for k in range(N_GRAM):
        code = code * np.uint32(0x01000193) + data[k:k + count]
    code *= np.uint32(0x9E3779B1)
    return code >> np.uint32(32 - BUCKET_BITS)


def gram_mask(texts: Texts, count: int) -> np.ndarray:
    whole = np.ones(len(texts.data) + N_GRAM, bool)
    for k in range(1, N_GRAM):
        whole[np.maximum(texts.bounds[1:] - k, 0)] = False
    return whole[:count]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = 1 << BUCKET_BITS
    raw, trusted = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in batches:
        marks = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for first, texts in chunks(batch.column("text")):
            buckets = gram_buckets(texts)
            whole = gram_mask(texts, len(buckets))
            raw += np.bincount(buckets[whole], minlength=size)
            if (chosen := marks[first:first + len(texts)]).any():
                chosen = np.repeat(chosen, np.diff(texts.bounds))[:len(buckets)]
                trusted += np.bincount(buckets[whole & chosen], minlength=size)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, raw[used], trusted[used])],
                                     ["bucket", "raw", "trusted"])


def log_ratios(documents: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """log(trusted share / raw share) of each n-gram bucket, smoothed by half a count.

    The counts cover every document and every trusted one; the result always has
    ``2 ** BUCKET_BITS`` numbers.
    """
    ids = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    ids = F.broadcast(ids) if trusted_ids.count() <= MAX_SENT_IDS else ids
    marked = documents.select("doc_id", "text").join(ids, "doc_id", "left")
    counted = (marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
               .mapInArrow(_count_grams, "bucket long, raw long, trusted long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).collect())
    raw, trusted = np.full(1 << BUCKET_BITS, 0.5), np.full(1 << BUCKET_BITS, 0.5)
    for row in counted:
        raw[row.bucket] += row.raw
        trusted[row.bucket] += row.trusted
    if trusted.sum() == len(trusted) / 2:
        return np.zeros(len(raw), np.float32)
    return np.log((trusted / trusted.sum()) / (raw / raw.sum())).astype(np.float32)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.col("toxic") == 0) & F.col("doc_id").isNotNull()).select("doc_id")


def _verdicts(texts: Texts, ratios: np.ndarray, min_score: float) -> dict[str, np.ndarray]:
    """The counts of each text, its score, and the verdicts."""
    buckets = gram_buckets(texts)
    whole = gram_mask(texts, len(buckets))
    value, grams = np.zeros(len(texts.data)), np.zeros(len(texts.data), bool)
    value[:len(buckets)] = ratios[buckets] * whole
    grams[:len(buckets)] = whole
    found = {name: count.astype(np.int64) for name, count in statistics(texts).items()}
    found["score"] = texts.sums(value) / np.maximum(texts.sums(grams), 1)
    found["base_failed"] = (found["n_words"] < MIN_WORDS) | (
        100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    found["kept"] = ~found["base_failed"] & (found["score"] >= min_score)
    return found


def judge(documents: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: doc_id, the counts, ``score``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and aren't kept. Repeated rows and null ids are judged
    row by row; columns other than doc_id and text are not read. Without trusted documents
    every score is 0, and the counting rules alone decide.
    """
    ratios = log_ratios(documents, trusted_ids)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                found = _verdicts(texts, ratios, min_score)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *map(pa.array, found.values())], ["doc_id", *found])

    counts = ", ".join(f"{name} long" for name in STATISTICS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, f"doc_id long, {counts}, score double, base_failed boolean, kept boolean")


def kept_documents(documents: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    ratios = log_ratios(documents, trusted_ids)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column("text")):
                yield batch.slice(first, len(texts)).filter(pa.array(_verdicts(texts, ratios, min_score)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
