"""The distributed whole-table windows equal Spark's native windows.

Inputs are made up for the test: one group holds about a third of the rows, one
value repeats on a third of the rows, and block and frame sizes are tiny so that
groups, ties and frames all cross block boundaries.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators import ranking
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        group = 0 if rng.random() < 0.33 else rng.randint(1, 40)
        value = 5 if rng.random() < 0.33 else rng.randint(-20, 200)
        maybe = None if rng.random() < 0.05 else rng.randint(0, 9)
        rows.append((i, group, value, maybe))
    return spark.createDataFrame(rows, "id bigint, grp bigint, v bigint, w bigint")


def test_row_number_matches_native(skewed):
    got = ranking.with_row_number(skewed, [F.col("v").desc(), F.col("id").asc()], "rn", blocks=7)
    want = skewed.withColumn("rn", F.row_number().over(
        Window.orderBy(F.col("v").desc(), F.col("id").asc())).cast("long"))
    assert_same_rows(got.select("id", "rn").collect(), want.select("id", "rn").collect())


def test_percent_rank_matches_native_with_ties(skewed):
    got = ranking.with_percent_rank(skewed, "v", "pr", blocks=5)
    want = skewed.withColumn("pr", F.percent_rank().over(Window.orderBy("v")))
    assert_same_rows(got.select("id", "pr").collect(), want.select("id", "pr").collect())


def test_percent_rank_single_row(spark):
    one = spark.createDataFrame([(1, 10)], "id bigint, v bigint")
    assert ranking.with_percent_rank(one, "v", "pr", blocks=3).collect()[0].pr == 0.0


def test_group_row_number_matches_native_on_hot_group(skewed):
    order = [F.col("w").desc_nulls_last(), F.col("id").desc()]
    got = ranking.with_group_row_number(skewed, ["grp"], order, "rn", blocks=6)
    want = skewed.withColumn("rn", F.row_number().over(
        Window.partitionBy("grp").orderBy(*order)))
    assert_same_rows(got.select("id", "rn").collect(), want.select("id", "rn").collect())


@pytest.mark.parametrize("rows,frame_rows", [(30, 7), (30, 1000), (3, 2), (1, 5)])
def test_moving_average_matches_native(skewed, rows, frame_rows):
    order = [F.col("v").asc(), F.col("id").asc()]
    positioned = ranking.with_global_position(skewed, order, blocks=4)
    got = ranking.with_preceding_frame(positioned, rows, {"m": F.avg("v")}, frame_rows)
    want = skewed.withColumn("m", F.avg("v").over(Window.orderBy(*order).rowsBetween(-(rows - 1), 0)))
    assert_same_rows(got.select("id", "m").collect(), want.select("id", "m").collect())


def test_moving_average_of_one_to_thirty_one(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 32)], "id bigint, x double")
    positioned = ranking.with_global_position(df, [F.col("id").asc()], blocks=3)
    got = {r.id: r.m for r in ranking.with_preceding_frame(
        positioned, 30, {"m": F.avg("x")}, frame_rows=8).collect()}
    assert (got[1], got[30], got[31]) == (1.0, 15.5, 16.5)


def test_lag_in_group_matches_native(skewed):
    order = [F.col("grp").asc(), F.col("v").asc(), F.col("id").asc()]
    positioned = ranking.with_global_position(skewed, order, blocks=5)
    got = ranking.with_lag_in_group(positioned, ["grp"], "w", "prev", frame_rows=9)
    want = skewed.withColumn("prev", F.lag("w", 1).over(
        Window.partitionBy("grp").orderBy(F.col("v").asc(), F.col("id").asc())))
    assert_same_rows(got.select("id", "prev").collect(), want.select("id", "prev").collect())


def test_positions_are_gap_free(skewed):
    positioned = ranking.with_global_position(skewed, [F.col("grp").asc(), F.col("id").asc()],
                                              blocks=9)
    positions = sorted(r._pos for r in positioned.select("_pos").collect())
    assert positions == list(range(skewed.count()))
