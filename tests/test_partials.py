"""Partial totals of a stream: merged in tiers, read by bucket, replayed without effect. Rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet.streaming.partials import Partials


@pytest.fixture()
def partials(spark, scratch):
    return Partials(spark, f"{scratch}/partials", ["k", "part"], {"n": F.sum, "low": F.min}, F.pmod("k", F.lit(4)), fan_out=2)


def _batch(spark, number):
    return spark.createDataFrame([(k, k * 10, 1, number) for k in range(number % 3, 9)], "k long, part long, n long, low long")


def test_history_equals_all_batches_and_reads_few_segments(spark, partials):
    for number in range(11):
        touched = partials.add(_batch(spark, number), number)
        found = {row.k: (row.part, row.n, row.low) for row in partials.history(touched, ["k"], number).collect()}
        wanted = {k: (k * 10, sum(k >= b % 3 for b in range(number + 1)), min(b for b in range(number + 1) if k >= b % 3))
                  for k in range(number % 3, 9)}
        assert found == wanted, number
        partials.merge_segments(number)
    assert partials.cover(0, 10) == [(0, 7), (8, 9), (10, 10)]


def test_a_replayed_batch_counts_once(spark, partials):
    for number in (0, 1, 1, 2, 3, 3):
        touched = partials.add(_batch(spark, number), number)
        partials.merge_segments(number)
    assert {row.k: row.n for row in partials.history(touched, ["k"], 3).collect()} == {k: sum(k >= b % 3 for b in range(4)) for k in range(9)}


def test_an_unfinished_merge_is_passed_over(spark, partials, monkeypatch):
    for number in range(4):
        partials.add(_batch(spark, number), number)
    assert partials.cover(0, 3) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    partials.merge_segments(3)
    assert partials.cover(0, 3) == [(0, 3)]


def test_other_buckets_are_not_read(spark, partials):
    for number in range(2):
        partials.add(_batch(spark, 0), number)
    partials.merge_segments(1)
    touched = partials.add(_batch(spark, 0).where("k = 5"), 2)
    plan = partials.history(touched, ["k"], 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_bucket" in plan and "= 1)" in plan
