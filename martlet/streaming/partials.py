"""Mergeable totals of everything that has arrived, kept batch by batch.

A stream job that needs a key's whole history keeps *partials*: per key one row of counts, sums and
extremes for each batch in which the key occurred. Reading a key's few partials replaces rereading its rows.

Batches are merged in tiers, as the digits of a counter carry over: every ``FAN_OUT`` batches become one
segment, every ``FAN_OUT`` of those a larger one, and so on. A reader combines at most ``FAN_OUT``
segments per tier, and every partial is rewritten once per tier, however long the stream runs. Segments
are laid out in buckets, so a batch reads only the buckets of its own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources import fs

FAN_OUT = 16
BUCKET = "_bucket"


@dataclass
class Partials:
    """Partial totals under ``folder``, with one row per ``keys`` and batch or segment.

    ``merge`` maps each total to the aggregate that combines it, such as ``F.sum`` or ``F.min``. ``bucket``
    gives a key's bucket, a whole number, from the key columns.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    merge: dict[str, Callable[[str], Column]]
    bucket: Column
    fan_out: int = FAN_OUT

    def _path(self, first: int, last: int) -> str:
        return f"{self.folder}/{first:09d}-{last:09d}"

    def _complete(self, first: int, last: int) -> bool:
        return fs.exists(self.spark, f"{self._path(first, last)}/_SUCCESS")

    def cover(self, first: int, last: int) -> list[tuple[int, int]]:
        """The fewest complete segments that hold exactly the batches from ``first`` to ``last``."""
        found = []
        while first <= last:
            size = 1
            while first % (size * self.fan_out) == 0 and first + size * self.fan_out - 1 <= last:
                size *= self.fan_out
            while size > 1 and not self._complete(first, first + size - 1):
                size //= self.fan_out
            found.append((first, first + size - 1))
            first += size
        return found

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(BUCKET, *self.keys).agg(*[how(name).alias(name) for name, how in self.merge.items()])

    def _segments(self, first: int, last: int, buckets: Iterable[int] | None = None) -> DataFrame | None:
        rows = None
        for segment in self.cover(first, last):
            part = self.spark.read.parquet(self._path(*segment))
            if buckets is not None:
                part = part.where(F.col(BUCKET).isin(list(buckets)))
            part = part.select(BUCKET, *self.keys, *self.merge)
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the totals of one batch and return them; a replayed batch replaces its own.

        ``batch`` has one row per key. It is written as few files, sorted by bucket.
        """
        path = self._path(batch_id, batch_id)
        (batch.withColumn(BUCKET, self.bucket.cast("int")).sortWithinPartitions(BUCKET)
         .write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)

    def history(self, touched: DataFrame, by: Sequence[str], batch_id: int) -> DataFrame:
        """Totals over all batches up to ``batch_id`` of the keys whose ``by`` columns occur in ``touched``.

        ``touched`` is what ``add`` returned. Its buckets (a bounded number) are looked up first, so that
        the others are never opened.
        """
        buckets = [row[0] for row in touched.select(BUCKET).distinct().collect()]
        wanted = touched.select(BUCKET, *by).distinct()
        if batch_id == 0:
            return touched.drop(BUCKET)
        rows = self._segments(0, batch_id, buckets).join(wanted, [BUCKET, *by], "left_semi")
        return self._combined(rows).drop(BUCKET)

    def merge_segments(self, batch_id: int) -> None:
        """Merge the segments that are due after ``batch_id``; readers use them once they are complete."""
        size = self.fan_out
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            if not self._complete(first, batch_id):
                merged = self._combined(self._segments(first, batch_id))
                (merged.repartition(BUCKET).sortWithinPartitions(BUCKET, *self.keys)
                 .write.mode("overwrite").partitionBy(BUCKET).parquet(self._path(first, batch_id)))
            size *= self.fan_out
