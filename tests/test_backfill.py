"""Backfills: the one-pass daily metrics equal separate nightly runs, day by day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.plans import commerce, incremental
from martlet.sources.store import MartStore
from martlet.sources.tables import Sources
from tests.compare import assert_same_rows

FIRST, LAST = dt.date(2024, 6, 1), dt.date(2024, 6, 4)


def test_daily_metrics_equal_single_runs(spark, odd_folder):
    src = Sources(spark, odd_folder)
    metrics = commerce.daily_segment_metrics(src.shop_orders, src.order_payments, FIRST, LAST)
    for day in incremental.days(FIRST, LAST):
        start, end = commerce.lookback_interval(day)
        want = commerce.customer_segments(src.shop_customers, src.shop_orders, src.order_payments,
                                          start, end)
        got = commerce.segments_from_metrics(
            src.shop_customers, metrics.where(F.col("run_day") == F.lit(day)).drop("run_day"))
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_backfill_writes_the_mart_once_and_ends_at_the_last_run(spark, odd_folder, scratch):
    src = Sources(spark, odd_folder)
    store = MartStore(spark, scratch)
    final = incremental.backfill_segments(src, store, FIRST, LAST)
    assert store.tags("customer_segments__changes") == [d.isoformat() for d in incremental.days(FIRST, LAST)]
    assert store.tags("customer_segments") == [LAST.isoformat()]
    start, end = commerce.lookback_interval(LAST)
    want = commerce.customer_segments(src.shop_customers, src.shop_orders, src.order_payments,
                                      start, end)
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in want.collect()])
    again = incremental.backfill_segments(src, store, FIRST, LAST)
    assert len(store.tags("customer_segments__changes")) == 8
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in want.collect()])


def test_each_day_stores_the_customers_it_changed(spark, odd_folder, scratch):
    src = Sources(spark, odd_folder)
    store = MartStore(spark, scratch)
    incremental.backfill_segments(src, store, FIRST, LAST)
    state = {}
    for number, day in enumerate(incremental.days(FIRST, LAST), 1):
        changes = spark.read.parquet(f"{scratch}/customer_segments__changes/v{number:06d}_{day.isoformat()}").collect()
        assert all(state.get(row.customer_id) != tuple(row)[1:] for row in changes)
        state |= {row.customer_id: tuple(row)[1:] for row in changes}
        start, end = commerce.lookback_interval(day)
        want = commerce.customer_segments(src.shop_customers, src.shop_orders, src.order_payments, start, end)
        known = {row.customer_id for row in want.collect()}
        bought = {row.customer_id: row.count_of_orders for row in want.collect() if row.most_recent_order_date}
        assert {customer: row[0] for customer, row in state.items() if row[0] is not None and customer in known} == bought


def test_a_stopped_backfill_resumes_at_the_next_day(spark, odd_folder, scratch, monkeypatch):
    src, store = Sources(spark, odd_folder), MartStore(spark, scratch)
    changed = commerce.changed_metrics
    calls = []

    def stopped(before, after):
        calls.append(before)
        if len(calls) == 3:
            raise RuntimeError("made-up interruption")
        return changed(before, after)

    with monkeypatch.context() as patch:
        patch.setattr(commerce, "changed_metrics", stopped)
        with pytest.raises(RuntimeError):
            incremental.backfill_segments(src, store, FIRST, LAST)
    assert store.read("customer_segments") is None
    final = incremental.backfill_segments(src, store, FIRST, LAST)
    assert store.tags("customer_segments__changes") == [d.isoformat() for d in incremental.days(FIRST, LAST)]
    want = incremental.backfill_segments(src, MartStore(spark, f"{scratch}/other"), FIRST, LAST)
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in want.collect()])


def test_daily_car_model_totals_equal_loads_by_each_day(spark, odd_folder):
    from martlet.plans import vehicle

    src = Sources(spark, odd_folder)
    first, last = dt.date(2024, 12, 28), dt.date(2024, 12, 31)
    totals = vehicle.daily_car_model_totals(src.car_orders, src.cars, src.car_models, first, last)
    for day in incremental.days(first, last):
        want = vehicle.car_model_totals(incremental.loaded_by(src.car_orders, day), src.cars,
                                        src.car_models)
        got = totals.where(F.col("run_day") == F.lit(day)).drop("run_day")
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_pending_days_follow_the_newest_runs(spark, scratch):
    store, day = MartStore(spark, scratch), [dt.date(2024, 6, d) for d in range(1, 5)]

    def write(*some):
        for d in some:
            store.write("mart", spark.range(1), d.isoformat())

    assert incremental.pending_days(store, "mart", day[0], day[3]) == day
    write(day[2], day[3])
    assert incremental.pending_days(store, "mart", day[0], day[3]) == day
    write(day[0], day[1])
    assert incremental.pending_days(store, "mart", day[0], day[3]) == day[2:]
    write(day[2], day[3])
    assert incremental.pending_days(store, "mart", day[0], day[3]) == day
