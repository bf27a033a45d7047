"""Row filters the marts stage their inputs with.

Each is a plain ``where`` so Catalyst can push it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import timestamp_literal


def all_not_null(*columns: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with NULL in any listed column (unlike ``dropna``, NaN stays)."""
    return df.where(all_not_null(*columns)) if columns else df


def time_between(column: str, start: dt.datetime | dt.date | str,
                 end: dt.datetime | dt.date | str) -> Column:
    """``start <= column <= end``, both bounds inclusive; NULL times fail."""
    col = F.col(column)
    return (col >= timestamp_literal(start)) & (col <= timestamp_literal(end))


def in_interval(df: DataFrame, column: str, start, end) -> DataFrame:
    return df.where(time_between(column, start, end))
