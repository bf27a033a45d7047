"""Hand-worked cases for the marts, derived by reading the query definitions.

All rows below are made up for the test. Dates are in 2024, at midnight unless a
time is given.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions.columns import value_segment
from martlet.plans import commerce, stub, vehicle
from martlet.sources.tables import SOURCE_SCHEMAS

D = Decimal


def ts(month, day, hour=0, minute=0):
    return dt.datetime(2024, month, day, hour, minute)


@pytest.fixture(scope="module")
def vehicle_tables(spark):
    models = spark.createDataFrame(
        [(1, "Alpha"), (2, "Beta"), (3, "Alpha"), (4, None), (5, "Gamma")],
        SOURCE_SCHEMAS["car_models"])
    cars = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, None), (6, 5)],
                                 SOURCE_SCHEMAS["cars"])
    loaded = ts(2, 1)
    orders = spark.createDataFrame([
        (1, 1, 1, D("100"), ts(1, 1), loaded),
        (2, 1, 3, D("50"), ts(1, 3), loaded),
        (3, 2, 2, None, ts(1, 2), loaded),
        (4, 3, 4, D("150"), ts(1, 4), loaded),
        (5, None, 1, D("999"), ts(1, 5), loaded),
        (6, 4, 1, D("10"), None, loaded),
        (None, 5, 5, D("60"), ts(1, 6), loaded),
    ], SOURCE_SCHEMAS["car_orders"])
    return orders, cars, models


def test_car_model_orders(vehicle_tables):
    orders, cars, models = vehicle_tables
    rows = vehicle.car_model_orders(orders, cars, models, blocks=3).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "Alpha", 3, D("160.00")), (2, "Beta", 1, D("0.00"))]


def test_customer_lifetime_value(vehicle_tables):
    orders, _, _ = vehicle_tables
    rows = {r.user_id: r for r in vehicle.customer_lifetime_value(orders, blocks=3,
                                                                  frame_rows=2).collect()}
    assert set(rows) == {1, 2, 3, 5}
    expect = {1: (150, 2, 2 / 3, 75), 2: (0, 1, 0, 0), 3: (150, 1, 2 / 3, 100), 5: (60, 0, 1 / 3, 90)}
    for user, (ltv, count, rank, moving) in expect.items():
        r = rows[user]
        assert r.life_time_value == D(ltv)
        assert r.count_of_orders == count
        assert r.life_time_value_percent_rank == pytest.approx(rank)
        assert r.life_time_value_moving_avg == pytest.approx(moving)
        assert r.life_time_value_lag_1 is None and r.count_of_orders_lag_1 is None


def test_raw_and_staged_audits(vehicle_tables):
    orders, cars, models = vehicle_tables
    raw = {r.column_name: r for r in vehicle.audit_car_model_orders_raw(orders, models).collect()}
    assert {c: r.violations for c, r in raw.items()} == {
        "user_id": 1, "car_id": 0, "name_en": 1, "order_id": 1}
    assert raw["user_id"].message == "user_id must not be null"
    assert not raw["user_id"].passed and raw["car_id"].passed
    staged = vehicle.audit_car_model_orders_staged(orders, cars, models).collect()
    assert all(r.passed for r in staged) and len(staged) == 4
    has_data = {(r.stage, r.column_name): r
                for r in vehicle.audit_lifetime_value_inputs(orders).collect()}
    assert has_data[("raw", "created_at")].null_count == 1
    assert not has_data[("raw", "user_id")].passed
    assert has_data[("staged", "user_id")].passed and has_data[("staged", "user_id")].row_count == 5


@pytest.fixture(scope="module")
def commerce_tables(spark):
    customers = spark.createDataFrame(
        [(1, 100, "01000", "city_a", "AA"), (2, 100, "02000", "city_b", "BB"),
         (3, None, "03000", "city_c", "CC"), (4, 400, "04000", "city_d", "DD"),
         (None, 500, "05000", "city_e", "EE")], SOURCE_SCHEMAS["shop_customers"])
    loaded = ts(3, 1)
    orders = spark.createDataFrame([
        (10, 1, "delivered", ts(1, 1), None, None, loaded),
        (11, 1, "delivered", ts(1, 5, 12), None, None, loaded),
        (12, 1, "canceled", ts(1, 6, 9), None, None, loaded),
        (20, 2, "delivered", ts(1, 31), None, None, loaded),
        (21, 2, "delivered", ts(1, 31, 10), None, None, loaded),
        (None, 3, "delivered", ts(1, 10, 8), None, None, loaded),
        (30, 3, "shipped", ts(1, 11, 8), None, None, loaded),
        (40, None, "delivered", ts(1, 12, 8), None, None, loaded),
    ], SOURCE_SCHEMAS["shop_orders"])
    payments = spark.createDataFrame([
        (10, 1, "credit_card", 3, D("60")), (10, 2, "credit_card", 1, D("30")),
        (12, 1, "voucher", 1, D("30")), (20, 1, "credit_card", 2, None),
        (21, 1, "voucher", 1, D("50")), (None, 1, "voucher", 1, D("99")),
        (30, 1, "voucher", 1, D("25")),
    ], SOURCE_SCHEMAS["order_payments"])
    return customers, orders, payments


def test_customer_payments(commerce_tables):
    customers, orders, payments = commerce_tables
    rows = {r.customer_id: r for r in commerce.customer_payments(customers, orders, payments).collect()}
    assert set(rows) == {1, 2, 3, 4}
    expect = {1: (120, 3, 40, ts(1, 6, 9), ts(1, 1)), 2: (50, 2, 25, ts(1, 31, 10), ts(1, 31)),
              3: (25, 1, 25, ts(1, 11, 8), ts(1, 11, 8)), 4: (0, 0, 0, None, None)}
    for cid, (total, count, avg, last, first) in expect.items():
        r = rows[cid]
        assert (r.sum_of_orders, r.count_of_orders, r.last_order_date, r.first_order_date) == (
            D(total), count, last, first)
        assert r.avg_order_value == pytest.approx(avg)


def test_customer_order_counts(commerce_tables):
    customers, orders, _ = commerce_tables
    rows = {(r.customer_id, r.user_id, r.count_of_orders)
            for r in commerce.customer_order_counts(customers, orders).collect()}
    assert rows == {(1, 100, 3), (2, 100, 2), (3, 3, 1)}


def _segments(customers, orders, payments, start, end):
    return {r.customer_id: r for r in commerce.customer_segments(
        customers, orders, payments, start, end).collect()}


def test_customer_segments_interval(commerce_tables):
    rows = _segments(*commerce_tables, "2024-01-01 00:00:00", "2024-01-31 00:00:00")
    assert set(rows) == {1, 2, 3, 4}
    expect = {
        1: (2, 90, 30, ts(1, 5, 12), ts(1, 1), 1, 1, "Medium Value"),
        2: (1, 0, 0, ts(1, 31), ts(1, 31), 0, 0, "Low Value"),
        3: (0, 0, 0, ts(1, 10, 8), ts(1, 10, 8), 0, 0, "No Orders"),
        4: (0, 0, 0, None, None, 0, 0, "No Orders"),
    }
    for cid, (count, total, avg, recent, first, cc, inst, segment) in expect.items():
        r = rows[cid]
        assert (r.count_of_orders, r.sum_of_orders, r.most_recent_order_date, r.first_order_date,
                r.credit_card_orders, r.installment_orders, r.customer_segment) == (
            count, D(total), recent, first, cc, inst, segment)
        assert r.avg_order_value == pytest.approx(avg)


def test_lookback_refresh_interval(commerce_tables):
    start, end = commerce.lookback_interval(dt.date(2024, 1, 31), 5)
    assert (start, end) == ("2024-01-26 00:00:00", "2024-01-31 23:59:59.999999")
    rows = _segments(*commerce_tables, start, end)
    assert (rows[2].count_of_orders, rows[2].sum_of_orders, rows[2].customer_segment) == (
        2, D("50"), "Medium Value")
    for cid in (1, 3):
        assert rows[cid].count_of_orders == 0 and rows[cid].customer_segment == "No Orders"
        assert rows[cid].most_recent_order_date is None


def test_value_segment_tiers(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2,), (4,), (5,)], "n bigint")
    got = [r[0] for r in df.select(value_segment("n")).collect()]
    assert got == ["No Orders", "No Orders", "Low Value", "Medium Value", "Medium Value",
                   "High Value"]


def test_empty_model(spark):
    df = stub.empty_model(spark)
    assert df.schema.simpleString() == "struct<dummy_column:int>"
    assert df.count() == 0


def test_repeated_customer_rows_double_the_sum(spark, commerce_tables):
    customers, orders, payments = commerce_tables
    doubled = customers.unionByName(customers.where(F.col("customer_id") == 1))
    rows = {r.customer_id: r for r in commerce.customer_payments(doubled, orders, payments).collect()}
    assert rows[1].sum_of_orders == D("240") and rows[1].count_of_orders == 3
    assert rows[1].avg_order_value == pytest.approx(40)
    segs = commerce.customer_segments(doubled, orders, payments, "2024-01-01 00:00:00",
                                      "2024-12-31 23:59:59.999999")
    assert segs.where("customer_id = 1").count() == 2


def test_string_ids_give_the_same_marts(spark, commerce_tables):
    customers, orders, payments = commerce_tables
    as_text = {"customer_id", "customer_unique_id", "order_id"}

    def stringify(df):
        return df.select(*[F.col(c).cast("string").alias(c) if c in as_text else F.col(c)
                           for c in df.columns])

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    interval = ("2024-01-01 00:00:00", "2024-01-31 00:00:00")
    for build in (lambda c, o, p: commerce.customer_payments(c, o, p),
                  lambda c, o, p: commerce.customer_order_counts(c, o),
                  lambda c, o, p: commerce.customer_segments(c, o, p, *interval),
                  lambda c, o, p: commerce.customer_profile(c, o, p)):
        assert rows(build(stringify(customers), stringify(orders), stringify(payments))) == rows(
            build(customers, orders, payments))
