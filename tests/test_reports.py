"""Hand-worked cases for the reports. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from martlet.plans import commerce, reports


def _day(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


def _rows(frame):
    return {tuple(row) for row in frame.collect()}


ORDER = "order_id long, customer_id long, order_purchase_timestamp timestamp_ntz"
PAYMENT = "order_id long, payment_type string, payment_value decimal(18,2)"
CAR_ORDER = "id long, user_id long, grand_total decimal(18,2), created_at timestamp_ntz, ingested_at timestamp_ntz"


def test_payments_count_once_under_the_earliest_month(spark):
    orders = spark.createDataFrame([(1, 1, _day(2, 1)), (1, 1, _day(1, 9)), (2, 1, None), (None, 1, _day(1, 1))], ORDER)
    payments = spark.createDataFrame([(1, "card", D(5)), (1, "card", D(5)), (2, "card", None), (3, None, D(1)),
                                      (None, "card", D(2))], PAYMENT)
    january = dt.date(2024, 1, 1)
    assert _rows(reports.monthly_payment_report(orders, payments)) == {
        (january, "card", 2, 1, D(10)), (None, "card", 2, 1, D(2)), (None, None, 1, 1, D(1))}


def test_people_are_followed_over_their_accounts(spark):
    customers = spark.createDataFrame([(1, 9), (2, 9), (2, 9), (3, None)], "customer_id long, customer_unique_id long")
    orders = spark.createDataFrame([(10, 1, _day(1, 31)), (10, 1, _day(1, 31)), (11, 2, _day(3, 1)), (12, 3, _day(1, 2)),
                                    (13, 4, _day(1, 2))], ORDER)
    payments = spark.createDataFrame([(10, "card", D(4)), (10, "card", D(4)), (12, "card", None)], PAYMENT)
    january = dt.date(2024, 1, 1)
    assert _rows(reports.customer_retention_cohorts(customers, orders, payments)) == {
        (january, 0, 2, 2, 1.0, 2, D(8)), (january, 2, 1, 2, 0.5, 1, D(0))}


def test_restatement_takes_the_last_loaded_row_of_an_order(spark):
    orders = spark.createDataFrame([
        (1, 1, D(10), _day(1, 1), _day(1, 2)), (1, 1, D(7), _day(1, 1), _day(1, 3)),
        (2, 2, D(5), _day(1, 1), _day(1, 2)), (None, 2, D(5), _day(1, 1), _day(1, 2)), (None, 2, D(5), _day(1, 1), _day(1, 2)),
        (3, 3, D(5), _day(1, 1), _day(1, 2)), (3, 4, D(5), _day(1, 1), _day(1, 2))], CAR_ORDER)
    assert _rows(reports.lifetime_value_restatement(orders)) == {(1, D(17), D(7), 2, 1), (3, D(5), D(0), 1, 0)}


def test_changes_turn_the_last_export_into_the_new_run(spark):
    orders = spark.createDataFrame([
        (1, 1, D(10), _day(1, 1), _day(1, 2)), (2, 1, D(5), _day(1, 1), _day(1, 3, 2)), (3, 2, D(5), _day(1, 1), _day(1, 9, 2)),
        (4, 3, None, _day(1, 1), _day(1, 2)), (5, 3, None, _day(1, 1), _day(1, 4)), (6, 4, D(1), _day(1, 1), _day(1, 9, 3))],
        CAR_ORDER)
    found = reports.lifetime_value_changes(orders, dt.date(2024, 1, 2), dt.date(2024, 1, 8))
    assert _rows(found) == {(2, "added", D(5), 1, None, None), (3, "changed", D(0), 2, D(0), 1)}


def test_models_of_the_same_users(spark, monkeypatch):
    models = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A"), (4, "b"), (5, None)], "id long, name_en string")
    cars = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, 4), (50, 5), (20, 2)], "id long, model_id long")
    bought = [(1, 10), (1, 20), (1, 20), (1, 30), (1, 40), (2, 10), (2, 20), (3, 40), (None, 20), (4, 50), (5, 30)]
    orders = spark.createDataFrame([(k, user, car, _day(1, 1), D(1)) for k, (user, car) in enumerate(bought)],
                                   "id long, user_id long, car_id long, created_at timestamp_ntz, grand_total decimal(18,2)")
    # Of four users, A has three, B and b have two each.
    want = {("A", "B", 3, 2, 2, 4 / 3), ("A", "b", 3, 2, 1, 2 / 3), ("B", "b", 2, 2, 1, 1.0)}
    assert _rows(reports.car_model_affinity(orders, cars, models)) == want
    monkeypatch.setattr(reports, "NAMES_PER_PART", 1)
    assert _rows(reports.car_model_affinity(orders, cars, models)) == want


def test_segments_follow_what_each_run_could_see(spark):
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id long")
    orders = spark.createDataFrame([
        (10, 1, "delivered", _day(1, 2), _day(1, 3, 2)),   # seen by the run for the 2nd, just in time
        (10, 1, "delivered", _day(1, 2), _day(1, 3, 2)),
        (11, 1, "delivered", _day(1, 2), _day(1, 5, 3)),   # loaded after the run for the 4th started
        (12, 2, "shipped", _day(1, 2), _day(1, 2)), (None, 2, "delivered", _day(1, 2), _day(1, 2)),
        (13, 2, "delivered", _day(1, 1), _day(2, 9))],     # loaded after the last run that looks back so far
        "order_id long, customer_id long, order_status string, order_purchase_timestamp timestamp_ntz, ingested_at timestamp_ntz")
    found = commerce.segments_after_runs(customers, orders, dt.date(2024, 1, 1), dt.date(2024, 1, 8))
    counts = {1: [0, 1, 1, 1, 2, 2, 2, 0], 2: [0] * 8}
    names = ["No Orders", "Low Value", "Medium Value"]
    assert _rows(found) == {(dt.date(2024, 1, day), customer, n, names[n])
                            for customer, row in counts.items() for day, n in enumerate(row, 1)}
