"""Values per distinct word, computed once over the whole corpus and looked up in every text.

Texts are dealt into blocks of a bounded size. Each block sends its distinct words to the table
of all words and gets their values back, so words travel once per block and not once per use, a
frequent word is no hot key, and no task holds more than a block and that block's words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import Texts, chunks, starts

BLOCK_BYTES = 24 << 20

#: Texts to (data, start, end, row, key): the words' bytes, their spans, texts and hashes.
Splitter = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _distinct(split: Splitter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        learns = batch.column("learn").to_numpy() if "learn" in batch.schema.names else np.full(len(blocks), -1, np.int32)
        for first, texts in chunks(batch.column("text"), size=4 << 20):
            data, start, end, row, key = split(texts)
            block, learn = blocks[first + row], learns[first + row]
            order = np.argsort(key)
            if len(block) and (block != block[0]).any():
                order = order[np.argsort(block[order].astype(np.min_scalar_type(block.max())), kind="stable")]
            at = np.flatnonzero(starts(key[order]) | starts(block[order]))
            # Of a word's occurrences in a block, the first one that is learnt from stands for all.
            place = np.where(learn < 0, len(key), 0) + np.arange(len(key))
            one = np.minimum.reduceat(place[order], at) % len(key) if len(at) else at
            uses = np.add.reduceat((learn[order] >= 0).astype(np.int64), at) if len(at) else at
            size = end[one] - start[one]
            bounds = np.append(0, np.cumsum(size))
            taken = np.repeat(start[one] - bounds[:-1], size) + np.arange(bounds[-1])
            word = pa.StringArray.from_buffers(len(one), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[taken]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[one]), pa.array(key[one].view(np.int64)), word, pa.array(uses), pa.array(learn[one])],
                ["block", "key", "word", "uses", "topic"])


def look_up(documents: DataFrame, split: Splitter, values: Callable[[DataFrame], DataFrame],
            combine: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``combine`` to each block of ``documents`` (doc_id, text, and maybe learn) and its words' values.

    ``learn`` is a whole number: a text's topic if the words' uses in it count, else below 0, as without it. ``values`` gets
    all distinct words (key, word, uses, topic), with the topic of the block that uses a word most, and
    returns one row per key. ``combine`` gets a block's rows and the values of
    its words in the order of their keys.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / BLOCK_BYTES))
    # Both readers of the blocks take the same columns from them, so the texts are shuffled once.
    blocked = documents.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))).repartition("block")
    found = blocked.mapInArrow(lambda batches: _distinct(split, batches), "block long, key long, word string, uses long, topic int")
    lexicon = found.groupBy("key").agg(
        F.first("word").alias("word"), F.sum("uses").alias("uses"), F.max(F.struct("uses", "topic"))["topic"].alias("topic"),
        F.collect_set("block").alias("blocks"))
    valued = values(lexicon).withColumn("block", F.explode("blocks")).drop("blocks", "word", "uses", "topic")
    return blocked.groupBy("block").cogroup(valued.groupBy("block")).applyInArrow(combine, schema)
