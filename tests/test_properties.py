"""Properties over generated inputs: keyed upserts and the distributed windows.

Inputs are generated by Hypothesis; few examples are drawn because each runs Spark
jobs.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.operators import ranking
from martlet.sources.store import merge_by_key
from tests.compare import assert_same_rows

SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c"])), max_size=12)


def _df(spark, data):
    return spark.createDataFrame(data, "k bigint, v string")


@SETTINGS
@given(target=rows, batch=rows)
def test_upsert_keeps_untouched_keys(spark, target, batch):
    once = merge_by_key(_df(spark, target), _df(spark, batch), ["k"])
    batch_keys = {k for k, _ in batch if k is not None}
    expected = [r for r in target if r[0] is None or r[0] not in batch_keys] + list(batch)
    assert_same_rows(once.collect(), expected)


@SETTINGS
@given(target=rows, batch=st.lists(st.tuples(st.integers(min_value=0, max_value=6),
                                             st.sampled_from(["a", "b"])), max_size=12))
def test_upsert_of_a_keyed_batch_is_idempotent(spark, target, batch):
    # A NULL key equals nothing, so only batches without NULL keys can be
    # re-applied without adding rows.
    b = _df(spark, batch)
    once = merge_by_key(_df(spark, target), b, ["k"])
    assert_same_rows(merge_by_key(once, b, ["k"]).collect(), once.collect())


values = st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40)


@SETTINGS
@given(vals=values, blocks=st.integers(min_value=1, max_value=6))
def test_distributed_numbering_and_percent_rank_equal_native(spark, vals, blocks):
    df = spark.createDataFrame(list(enumerate(vals)), "id bigint, v bigint")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = ranking.with_row_number(df, order, "rn", blocks=blocks).select("id", "rn")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).cast("long").alias("rn"))
    assert_same_rows(got.collect(), want.collect())
    got = ranking.with_percent_rank(df, "v", "pr", blocks=blocks).select("id", "pr")
    want = df.select("id", F.percent_rank().over(Window.orderBy("v")).alias("pr"))
    assert_same_rows(got.collect(), want.collect())


@SETTINGS
@given(vals=values, blocks=st.integers(min_value=1, max_value=5),
       frame=st.integers(min_value=1, max_value=7), size=st.integers(min_value=1, max_value=9))
def test_distributed_frames_equal_native(spark, vals, blocks, frame, size):
    df = spark.createDataFrame(list(enumerate(vals)), "id bigint, v bigint")
    positioned = ranking.with_global_position(df, [F.col("id").asc()], blocks=blocks)
    got = ranking.with_preceding_frame(positioned, frame, {"s": F.sum("v")}, frame_rows=size)
    want = df.withColumn("s", F.sum("v").over(Window.orderBy("id").rowsBetween(-(frame - 1), 0)))
    assert_same_rows(got.select("id", "s").collect(), want.select("id", "s").collect())
