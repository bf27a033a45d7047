"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from martlet.sources.store import shared_folder


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The result is computed once, and lost executors can't take it with them. Each call writes a
    new folder; operators of the cluster clear the shared folder when jobs are over.
    """
    path = f"{shared_folder(frame.sparkSession)}/llm/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
