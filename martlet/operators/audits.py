"""Data-quality audits: NULL checks, must-have-data checks and key checks.

Each audit is one aggregation pass that returns a small report DataFrame; only
that report reaches the driver when a job gates a write on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "assert_not_null"
HAS_DATA = "must_have_data"


def not_null_message(column: str) -> str:
    return f"{column} must not be null"


def _unpivot(one_row: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    """Turn the single row of an aggregate into one row per entry of ``rows``.

    A single ``explode`` keeps the report one aggregation: a union of selects over
    the aggregate would scan the table once per report row.
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_counts(stages: dict[str, Column], columns: Sequence[str]) -> list[Column]:
    """Aggregates that count each stage's rows and its NULLs per column.

    They may go into any aggregation of the audited table, also a grouped one that a job needs anyway:
    the reports below add the groups up, so the audit costs no scan of its own.
    """
    found = []
    for stage, chosen in stages.items():
        found.append(F.count_if(chosen).alias(f"_rows_{stage}"))
        found += [F.count_if(chosen & F.col(c).isNull()).alias(f"_null_{stage}_{c}") for c in columns]
    return found


def count_columns(stages: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Names of the columns that ``null_counts`` makes."""
    return [name for s in stages for name in (f"_rows_{s}", *[f"_null_{s}_{c}" for c in columns])]


def _added_up(counts: DataFrame, stages: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return counts.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in count_columns(stages, columns)])


def not_null_report(counts: DataFrame, stages: Sequence[str], checks: Sequence[tuple[str, str]]) -> DataFrame:
    """The ``assert_not_null`` report of ``audit_not_null_by_stage`` from rows with ``null_counts``."""
    report = _unpivot(_added_up(counts, stages, [column for _, column in checks]), [
        {"stage": F.lit(s), "audit": F.lit(NOT_NULL), "column_name": F.lit(name),
         "violations": F.col(f"_null_{s}_{column}")}
        for s in stages for name, column in checks])
    return (report
            .withColumn("passed", F.col("violations") == 0)
            .withColumn("message", F.concat(F.col("column_name"), F.lit(" must not be null"))))


def audit_not_null_by_stage(df: DataFrame, stages: dict[str, Column],
                            checks: Sequence[tuple[str, str]]) -> DataFrame:
    """``assert_not_null`` for several stages of one table in a single pass.

    ``stages`` maps a stage name to the predicate selecting its rows of ``df`` (a
    staging filter, or ``F.lit(True)`` for the raw table), so the raw report and
    the staged gate cost one scan together. One row per (stage, check): stage,
    audit, column_name, violations (rows of the stage where the column is NULL,
    repeats counting), passed (no violation) and message.
    """
    counts = df.agg(*null_counts(stages, [column for _, column in checks]))
    return not_null_report(counts, list(stages), checks)


def audit_not_null(df: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """``assert_not_null`` on ``df``: one row per (report name, column) pair in ``checks``.

    Columns: audit, column_name, violations (rows where the column is NULL,
    repeats counting), passed (no violation) and message.
    """
    return audit_not_null_by_stage(df, {"all": F.lit(True)}, checks).drop("stage")


def has_data_report(counts: DataFrame, stages: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The ``must_have_data`` report of ``audit_has_data_by_stage`` from rows with ``null_counts``."""
    report = _unpivot(_added_up(counts, stages, columns), [
        {"stage": F.lit(s), "column_name": F.lit(c), "row_count": F.col(f"_rows_{s}"),
         "null_count": F.col(f"_null_{s}_{c}")}
        for s in stages for c in columns])
    return report.withColumn("passed", (F.col("row_count") > 0) & (F.col("null_count") == 0))


def audit_has_data_by_stage(df: DataFrame, stages: dict[str, Column],
                            columns: Sequence[str]) -> DataFrame:
    """``must_have_data`` for several stages of one table in a single pass.

    A stage passes a column when it has rows and no NULL in that column. Columns:
    stage, column_name, row_count, null_count, passed.
    """
    return has_data_report(df.agg(*null_counts(stages, columns)), list(stages), columns)


def audit_has_data(df: DataFrame, stage: str, columns: Sequence[str]) -> DataFrame:
    """``must_have_data`` on all rows of ``df``, reported under ``stage``."""
    return audit_has_data_by_stage(df, {stage: F.lit(True)}, columns)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that are NULL or occur on more than one row, with their row count n.

    All NULL rows form one group. Partial aggregation absorbs hot keys before the
    shuffle. An empty result means the key holds.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col(key).isNull() | (F.col("n") > 1))


def grain_violations(df: DataFrame, key: str, grain: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one distinct ``grain`` tuple, with the tuple count n."""
    tuples = df.select(*grain).distinct()
    return (tuples.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def all_passed(report: DataFrame) -> bool:
    """Collect a (small) audit report and tell whether every row passed."""
    return all(row["passed"] for row in report.select("passed").collect())
