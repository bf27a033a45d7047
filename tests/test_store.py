"""Stored marts: keyed upsert, replace, failed writes, run tags and resumed backfills."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.operators.audits import key_violations
from martlet.plans import incremental
from martlet.sources.store import MartStore, merge_by_key


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def kv(spark, data):
    return spark.createDataFrame(data, "k bigint, v string")


def test_upsert_replaces_inserts_and_is_idempotent(spark, scratch):
    store = MartStore(spark, scratch)
    store.write("t", kv(spark, [(1, "a"), (2, "b")]))
    batch = kv(spark, [(2, "c"), (3, "d")])
    assert rows(store.upsert("t", batch, ["k"])) == [(1, "a"), (2, "c"), (3, "d")]
    assert rows(store.upsert("t", batch, ["k"])) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_by_row_number_keeps_a_stale_last_row(spark, scratch):
    store = MartStore(spark, scratch)
    store.write("t", kv(spark, [(1, "A"), (2, "B"), (3, "C")]))
    merged = store.upsert("t", kv(spark, [(1, "A"), (2, "C")]), ["k"])
    assert rows(merged) == [(1, "A"), (2, "C"), (3, "C")]


def test_first_run_and_empty_batch(spark, scratch):
    store = MartStore(spark, scratch)
    assert store.read("t") is None
    assert rows(store.upsert("t", kv(spark, [(1, "a")]), ["k"])) == [(1, "a")]
    assert rows(store.upsert("t", kv(spark, []), ["k"])) == [(1, "a")]


def test_null_keys_equal_nothing(spark):
    target = kv(spark, [(None, "old"), (1, "a")])
    batch = kv(spark, [(None, "new"), (1, "b")])
    assert rows(merge_by_key(target, batch, ["k"])) == sorted(
        [(None, "old"), (None, "new"), (1, "b")], key=str)
    assert rows(merge_by_key(target, batch, ["k"], null_safe=True)) == sorted(
        [(None, "new"), (1, "b")], key=str)


def test_failed_write_leaves_the_current_version(spark, scratch):
    store = MartStore(spark, scratch)
    store.write("t", kv(spark, [(1, "a")]))
    failing = kv(spark, [(1, "x"), (2, "y")]).withColumn(
        "v", F.when(F.col("k") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        store.upsert("t", failing, ["k"])
    assert rows(store.read("t")) == [(1, "a")]
    assert rows(store.upsert("t", kv(spark, [(3, "c")]), ["k"])) == [(1, "a"), (3, "c")]


def test_key_violations_report_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    assert rows(key_violations(df, "k")) == sorted([(1, 2), (None, 1)], key=str)


def test_backfill_resumes_after_the_last_written_day(spark, scratch):
    store = MartStore(spark, scratch)
    seen = []

    def run(day):
        seen.append(day)
        if day == dt.date(2024, 1, 3) and len(seen) == 3:
            raise RuntimeError("made-up interruption")
        return incremental.publish(store, "m", kv(spark, [(1, day.isoformat())]), ["k"],
                                   tag=day.isoformat())

    with pytest.raises(RuntimeError):
        incremental.backfill(store, "m", dt.date(2024, 1, 1), dt.date(2024, 1, 4), run)
    assert store.tags("m") == ["2024-01-01", "2024-01-02"]
    final = incremental.backfill(store, "m", dt.date(2024, 1, 1), dt.date(2024, 1, 4), run)
    assert seen[3:] == [dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    assert rows(final) == [(1, "2024-01-04")]
    incremental.backfill(store, "m", dt.date(2024, 1, 1), dt.date(2024, 1, 4), run)
    # A finished backfill started again runs all of its days.
    assert len(seen) == 9


def test_blocked_audit_leaves_the_mart_unchanged(spark, scratch):
    store = MartStore(spark, scratch)
    store.write("m", kv(spark, [(1, "a")]))
    gate = spark.createDataFrame([(False,)], "passed boolean")
    outcome = incremental.publish(store, "m", kv(spark, [(1, "b")]), ["k"], gate)
    assert not outcome.written and outcome.result_rows == 1
    assert rows(store.read("m")) == [(1, "a")]


def test_upsert_job_creates_then_merges(spark, odd_folder, scratch):
    from martlet.plans import jobs

    spark.conf.set("spark.martlet.store.dir", f"{scratch}/store")
    try:
        first = rows(jobs.upsert_by_key(spark, odd_folder))
        store = jobs._store(spark, odd_folder, "upsert_by_key")
        versions = len(store._versions("customer_order_counts"))
        again = rows(jobs.upsert_by_key(spark, odd_folder))
        assert again == first
        assert len(store._versions("customer_order_counts")) == versions + 1
    finally:
        spark.conf.unset("spark.martlet.store.dir")


def test_a_failed_upsert_job_leaves_the_mart_as_it_was(spark, odd_folder, scratch, monkeypatch):
    from martlet.plans import jobs
    from martlet.sources import store as stores

    spark.conf.set("spark.martlet.store.dir", f"{scratch}/store")
    try:
        before = rows(jobs.upsert_by_key(spark, odd_folder))
        store = jobs._store(spark, odd_folder, "upsert_by_key")

        def failing(target, batch, keys, null_safe=False):
            # A made-up failure in the middle of the merge.
            return merge_by_key(target, batch, keys).withColumn("count_of_orders", F.raise_error(F.lit("made-up failure")).cast("long"))

        with monkeypatch.context() as patch:
            patch.setattr(stores, "merge_by_key", failing)
            with pytest.raises(Exception, match="made-up failure"):
                jobs.upsert_by_key(spark, odd_folder)
        assert rows(store.read("customer_order_counts")) == before
        assert rows(jobs.upsert_by_key(spark, odd_folder)) == before
    finally:
        spark.conf.unset("spark.martlet.store.dir")


def test_days_of_a_history_are_replaced_by_the_newest_run(spark, scratch):
    store, day = MartStore(spark, scratch), [dt.date(2024, 6, d) for d in range(1, 6)]

    def history(first, last, value):
        return spark.createDataFrame([(day[k], value) for k in range(first, last + 1)], "run_day date, v string")

    schema = history(0, 0, "a").schema
    assert store.read_days("h", schema).collect() == []
    store.write_days("h", history(0, 3, "a"), day[0], day[3])
    store.write_days("h", history(2, 4, "b"), day[2], day[4])
    # The first day is run again and has no rows now.
    store.write_days("h", history(0, 0, "c").where("false"), day[0], day[0])
    found = {(row.run_day, row.v) for row in store.read_days("h", schema).collect()}
    assert found == {(day[1], "a"), (day[2], "b"), (day[3], "b"), (day[4], "b")}


def test_tasks_that_write_a_history_hold_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr("martlet.sources.store.ROWS_PER_FILE", 100)
    store, first, last = MartStore(spark, scratch), dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    days = F.date_add(F.lit(first), (F.col("id") % 2).cast("int"))
    history = spark.range(4000).select(days.alias("run_day"), F.col("id").alias("k"))
    store.write_days("h", history, first, last, rows_per_day=2000)
    found = store.read_days("h", history.schema)
    assert found.distinct().count() == 4000
    sizes = [row["count"] for row in found.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 40 and max(sizes) < 160
