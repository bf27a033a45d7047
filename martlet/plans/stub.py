"""The placeholder mart: a fixed one-column schema and no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_model(spark: SparkSession) -> DataFrame:
    """Zero rows with schema ``dummy_column int``; the optimizer folds it to an empty scan."""
    return spark.range(1).select(F.lit(1).cast("int").alias("dummy_column")).where(F.lit(False))
