"""Tokenize documents into Parquet files of token ids, and read them back.

Each row holds a document's ids as a list; ids take dictionary encoding and the sorted doc_ids delta
encoding. Row groups are small and pages are indexed, so a reader can take single documents, or
only their lengths, without reading the other ids. Files and rows are in ascending doc_id order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm.arrays import IdMemo, Words, chunks, gathered, words

ROW_GROUP_BYTES = 32 << 20
#: A character that stands between words that are encoded together.
MARK = b"\x01"
#: Marks that often end a word.
CLOSING = ",.;:!?"

_LETTER, _CLOSING = (np.isin(np.arange(256), list(known.encode())) for known in (ascii_letters, CLOSING))
LAYOUT = {
    "compression": "zstd", "parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(1 << 20),
    "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#first": "false",
}


def _parts_closing(tokenizer: Tokenizer) -> bool:
    """Whether a mark of ``CLOSING`` after a letter is always encoded apart from what stands before it."""
    if tokenizer.pre_tokenizer is None or any(
            mark in token.content for token in tokenizer.get_added_tokens_decoder().values() for mark in CLOSING):
        return False
    pairs = [letter + mark for letter in ascii_letters for mark in CLOSING]
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(pairs))] == list("".join(pairs))


def without_closing(found: Words) -> Words:
    """The words, with a mark that ends one after a letter as a word of its own, so that fewer are distinct."""
    data, start, end = found.texts.data, found.start, found.end
    at = np.flatnonzero((end - start > 1) & _CLOSING[data[end - 1]] & _LETTER[data[end - 2]])
    bare = end.copy()
    bare[at] -= 1
    return Words(found.texts, np.insert(start, at + 1, end[at] - 1), np.insert(bare, at + 1, end[at]), np.insert(found.row, at + 1, found.row[at]))


@lru_cache(maxsize=1)
def _word_ids(content: str) -> tuple[IdMemo, bool]:
    """Ids of words under a tokenizer file's content, and whether closing marks are words of their own.

    A worker keeps the ids from task to task.
    """
    # Spark runs a task per core, so the library's own threads would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)

    def encoded(texts: list[bytes]) -> list[list[int]]:
        return [row.ids for row in tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)]

    suffix, mark = getattr(tokenizer.model, "end_of_word_suffix", None), encoded([MARK])[0]
    closes = np.array([bool(suffix) and (tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(tokenizer.get_vocab_size())])

    def ids_of_some(found: list[bytes], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Encoded as one long text, which takes half the time of as many texts as words."""
        if plain and suffix:
            # The last id of a run of letters tells that it is the last.
            ids = np.array(encoded([b" ".join(found)])[0], np.int32)
            last = np.flatnonzero(closes[ids])
            if len(last) == len(found) and last[-1] == len(ids) - 1:
                return np.diff(last, prepend=-1), ids
        joined = (b" " + MARK + b" ").join(found)
        if len(mark) == 1 and joined.count(MARK) == len(found) - 1:
            ids = np.array(encoded([joined])[0], np.int32)
            marks = np.flatnonzero(ids == mark[0])
            if len(marks) == len(found) - 1:
                return np.diff(marks, prepend=-1, append=len(ids)) - 1, np.delete(ids, marks)
        rows = encoded(found)
        return np.array([len(row) for row in rows], np.int64), np.array([i for row in rows for i in row], np.int32)

    def ids_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        content, others = data.tobytes(), np.append(0, np.cumsum(~_LETTER[data]))
        plain = others[start] == others[end]
        first, size, ids = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), np.zeros(0, np.int32)
        for kind in (True, False):
            if len(at := np.flatnonzero(plain == kind)):
                size[at], found = ids_of_some([content[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())], kind)
                first[at] = len(ids) + np.cumsum(size[at]) - size[at]
                ids = np.append(ids, found)
        return size, gathered(ids, first, size)

    return IdMemo(ids_of), _parts_closing(tokenizer)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text with a ``tokenizers`` file and write doc_id, first, n_tokens and ids to ``path``.

    ``first`` counts the ids before the document in its file. White space must separate tokens in the tokenizer, as
    each distinct word is encoded by itself. No special tokens are added but ``end_id``, which closes
    every document; null and empty texts are that id alone. Repeated rows are kept, and null doc_ids come first.
    """
    with open(tokenizer_file) as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (memo, parts_closing), before = _word_ids(content), 0
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                found = without_closing(words(texts)) if parts_closing else words(texts)
                size, known = memo.look_up(texts.data, found.start, found.end, found.hashes())
                counts = np.bincount(found.row, size, len(texts)).astype(np.int64) + 1
                ends = np.cumsum(counts)
                ids = np.full(ends[-1], end_id, np.int32)
                inner = np.ones(len(ids), bool)
                inner[ends - 1] = False
                ids[inner] = known
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(before + ends - counts), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))],
                    ["doc_id", "first", "n_tokens", "ids"])
                before += int(ends[-1])

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, first long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document; ``start`` counts the ids before it in all files.

    Only one row per file is gathered to place the files one after the other.
    """
    rows = spark.read.parquet(path).withColumn("file", F.input_file_name())
    files = rows.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("place"), F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, bounds = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
