"""Approximate queries stay within their stated error bounds on the odd tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlet.plans import commerce, vehicle
from martlet.sources.tables import Sources


def test_approx_order_counts_within_five_percent(spark, odd_folder):
    orders = Sources(spark, odd_folder).shop_orders
    approx = commerce.approx_customer_order_count(orders)
    exact = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.count_distinct("order_id").alias("n")))
    joined = exact.join(approx, "customer_id").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert (r.approx_orders == 0) == (r.n == 0)
        assert abs(r.approx_orders - r.n) <= 0.05 * r.n


def test_approx_daily_buyers_within_five_percent(spark, odd_folder):
    orders = Sources(spark, odd_folder).shop_orders
    approx = commerce.approx_daily_buyers(orders)
    exact = (orders.where(F.col("order_purchase_timestamp").isNotNull())
             .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_day"))
             .agg(F.count_distinct("customer_id").alias("n")))
    for r in exact.join(approx, "purchase_day").collect():
        assert abs(r.buyers - r.n) <= 0.05 * r.n


def test_approx_percent_rank_bounds_and_laws(spark, odd_folder):
    orders = Sources(spark, odd_folder).car_orders
    approx = vehicle.approx_ltv_percent_rank(orders)
    exact = vehicle.user_value_totals(orders).withColumn(
        "exact", F.percent_rank().over(Window.orderBy("life_time_value")))
    rows = exact.join(approx.select("user_id", "life_time_value_percent_rank"), "user_id").collect()
    assert len(rows) == exact.count()
    by_value = {}
    for r in rows:
        est = r.life_time_value_percent_rank
        assert 0.0 <= est <= 1.0
        assert abs(est - r.exact) <= 0.01
        by_value.setdefault(r.life_time_value, set()).add(est)
    assert all(len(v) == 1 for v in by_value.values())
    ordered = [next(iter(by_value[v])) for v in sorted(by_value)]
    assert ordered == sorted(ordered)


def test_approx_quantiles_rank_bounds(spark, odd_folder):
    orders = Sources(spark, odd_folder).car_orders
    values = sorted(r.life_time_value for r in vehicle.user_value_totals(orders).collect())
    n = len(values)
    got = sorted((r.p, r.life_time_value) for r in vehicle.approx_ltv_quantiles(orders).collect())
    assert [p for p, _ in got] == list(vehicle.LTV_QUANTILES)
    for p, v in got:
        assert v in values
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n
    assert [v for _, v in got] == sorted(v for _, v in got)
