"""Stored marts: versioned Parquet tables with replace, keyed upsert and run tags.

Plain Parquet has no row-level writes, and overwriting a path while reading it
deletes the input first. So every write of a stored mart goes to a fresh version
folder ``<root>/<mart>/v000007[_<tag>]`` and readers take the newest version that
carries Spark's ``_SUCCESS`` marker. A write that fails midway leaves no marker,
so the previous version stays the current one and readers never see a partial
table. Old versions are kept; retention is left to the operator.

A version may carry a tag, such as the run day that produced it. Backfills use the
committed tags to resume at the first day not yet written.

One writer per mart at a time is assumed, as for any nightly job.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sources import fs

_VERSION = re.compile(r"^v(\d{6,})(?:_(.+))?$")
_RUN = re.compile(r"^r(\d{6,})$")
_TAG = re.compile(r"^[A-Za-z0-9.:=+-]+$")

STORE_DIR_CONF = "spark.martlet.store.dir"
# Rows of a history's day that one task sorts and writes.
ROWS_PER_FILE = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder the session names."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(spark))


def store_root(spark: SparkSession) -> str:
    """Root of all stored marts: ``spark.martlet.store.dir``, else under the shared folder."""
    root = spark.conf.get(STORE_DIR_CONF, None)
    return (root or f"{shared_folder(spark)}/martlet-marts").rstrip("/")


def clustered(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt out for a write partitioned by ``column``.

    Spark splits what is too large for a task by its measured size, so a month or day that holds most
    rows isn't written by a single task, and no task's share grows with the table.
    """
    return df.hint("rebalance", column)


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 null_safe: bool = False) -> DataFrame:
    """Keyed upsert of ``batch`` into ``target``.

    Every batch row, plus every target row whose key equals no batch key. Keys
    compare with SQL equality, so a null key equals nothing: null-key rows of both
    sides are kept. Never deletes a key the batch does not mention. The anti join
    shuffles on the key (or broadcasts the batch keys when the adaptive planner
    measures them small), so it scales with both sides. With ``null_safe`` a NULL
    key equals NULL instead, for keys where NULL is a value of its own.

    Re-applying a batch gives the same table when its keys are non-null; its
    NULL-key rows, equal to nothing, are added again each time.
    """
    missing = [k for k in keys if k not in batch.columns or k not in target.columns]
    if missing:
        raise ValueError(f"upsert keys {missing} are not columns of both tables")
    if null_safe:
        incoming = batch.select(*[F.col(k).alias(f"_in_{k}") for k in keys])
        cond = [target[k].eqNullSafe(incoming[f"_in_{k}"]) for k in keys]
        kept = target.join(incoming, cond, "left_anti")
    else:
        kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


class MartStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_folder: str, scope: str) -> "MartStore":
        """The store for marts built from ``source_folder`` by the job ``scope``.

        Marts from different source folders or jobs never share a table.
        """
        from martlet import STORE_LAYOUT_VERSION

        source = fs.qualify(spark, source_folder)
        digest = hashlib.sha1(f"{STORE_LAYOUT_VERSION}:{source}".encode()).hexdigest()[:12]
        return cls(spark, f"{store_root(spark)}/{digest}/{scope}")

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str | None, str]]:
        found = []
        for entry in fs.list_names(self.spark, self._dir(name)):
            match = _VERSION.match(entry)
            if match:
                found.append((int(match.group(1)), match.group(2), entry))
        return sorted(found)

    def _committed(self, name: str) -> list[tuple[int, str | None, str]]:
        return [v for v in self._versions(name)
                if fs.exists(self.spark, f"{self._dir(name)}/{v[2]}/_SUCCESS")]

    def current_path(self, name: str) -> str | None:
        committed = self._committed(name)
        return f"{self._dir(name)}/{committed[-1][2]}" if committed else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The current version of ``name``, or None before its first write."""
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def tags(self, name: str) -> list[str]:
        """Tags of the committed versions, oldest first."""
        return [tag for _, tag, _ in self._committed(name) if tag]

    def write(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace ``name`` in full by writing ``df`` as its next version."""
        if tag is not None and not _TAG.match(tag):
            raise ValueError(f"tag {tag!r} must be letters, digits and . : = + -")
        versions = self._versions(name)
        number = versions[-1][0] + 1 if versions else 1
        folder = f"v{number:06d}" + (f"_{tag}" if tag else "")
        path = f"{self._dir(name)}/{folder}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str],
               tag: str | None = None, null_safe: bool = False) -> DataFrame:
        """Merge ``batch`` into ``name`` by ``keys``; the first write creates it."""
        current = self.read(name)
        merged = batch if current is None else merge_by_key(current, batch, keys, null_safe)
        return self.write(name, merged, tag)

    def rebuild(self, name: str, base: DataFrame, batch: DataFrame, keys: Sequence[str],
                tag: str | None = None) -> DataFrame:
        """Replace ``name`` by ``base`` with ``batch`` merged into it by ``keys``.

        Only the merged table becomes current. Until it is complete, readers see the mart as it
        was, and a failure at any point leaves it so.
        """
        return self.write(name, merge_by_key(base, batch, keys), tag)

    def write_days(self, name: str, df: DataFrame, first: dt.date, last: dt.date, rows_per_day: int | None = None) -> None:
        """Replace the days from ``first`` to ``last`` of a history with a ``run_day`` column.

        The days become current together. Other days stay in the versions that wrote them. With ``rows_per_day``,
        about how many rows a day has, each task writes one file with at most about ``ROWS_PER_FILE`` of them.
        """
        versions = self._versions(name)
        number = versions[-1][0] + 1 if versions else 1
        path = f"{self._dir(name)}/v{number:06d}_{first.isoformat()}={last.isoformat()}"
        if rows_per_day is None:
            dealt = clustered(df, "run_day")
        else:
            files = max(1, math.ceil(rows_per_day / ROWS_PER_FILE))
            file = F.datediff("run_day", F.lit(first)) * files + F.pmod(F.xxhash64(*df.columns), F.lit(files)).cast("int")
            dealt = df.repartitionById(((last - first).days + 1) * files, file)
        dealt.write.mode("errorifexists").partitionBy("run_day").parquet(path)

    def read_days(self, name: str, schema: T.StructType) -> DataFrame:
        """All days of a history, each from the newest version that covers it."""
        owner: dict[str, str] = {}
        for _, tag, folder in self._committed(name):
            first, last = map(dt.date.fromisoformat, tag.split("="))
            owner |= {(first + dt.timedelta(days=n)).isoformat(): folder for n in range((last - first).days + 1)}
        table = self.spark.createDataFrame([], schema)
        for folder in sorted(set(owner.values())):
            days = [F.lit(day).cast("date") for day, of in owner.items() if of == folder]
            part = self.spark.read.schema(schema).parquet(f"{self._dir(name)}/{folder}")
            table = table.unionByName(part.where(F.col("run_day").isin(days)))
        return table

    def materialize(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write one run's result beside the mart and return it read back.

        The stored copy cuts the lineage: the upsert and the caller both read it
        instead of recomputing the query, and its row count comes from Parquet
        footers. ``partition_by`` lays it out in folders by that column, so later
        filters on it read only the matching folders.
        """
        runs = f"{self._dir(name)}/_runs"
        numbers = [int(m.group(1)) for m in map(_RUN.match, fs.list_names(self.spark, runs)) if m]
        path = f"{runs}/r{(max(numbers) + 1 if numbers else 1):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = clustered(df, partition_by).write.mode("errorifexists").partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)
