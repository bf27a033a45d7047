"""Plan checks: filters reach the Parquet scans, scans read only needed columns, and
no mart evaluates Python per row."""

from __future__ import annotations

import pytest

from martlet.plans import commerce, vehicle
from martlet.sources.tables import Sources

INTERVAL = ("2024-01-01 00:00:00", "2024-12-31 23:59:59.999999")


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def src(spark, odd_folder):
    return Sources(spark, odd_folder)


def test_interval_and_status_filters_reach_the_scan(src):
    plan = _plan(commerce.staged_delivered_orders(src.shop_orders, *INTERVAL))
    assert "EqualTo(order_status,delivered)" in plan
    assert "GreaterThanOrEqual(order_purchase_timestamp," in plan
    assert "LessThanOrEqual(order_purchase_timestamp," in plan


def test_scans_read_only_needed_columns(src):
    plan = _plan(vehicle.car_model_totals(src.car_orders, src.cars, src.car_models))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,car_id:bigint,grand_total:decimal(18,2)>" in plan
    assert "ingested_at" not in plan and "created_at" not in plan


def test_orders_are_aggregated_per_car_before_the_car_join(src):
    plan = _plan(vehicle.car_model_totals(src.car_orders, src.cars, src.car_models))
    # The aggregation by car id sits below the join with the car dimension.
    tree = plan.split("\n\n")[0]
    join_line = next(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    below = "\n".join(tree.splitlines()[join_line:])
    assert "HashAggregate" in below
    assert "Keys [1]: [car_id" in plan


@pytest.mark.parametrize("build", [
    lambda s: commerce.customer_payments(s.shop_customers, s.shop_orders, s.order_payments),
    lambda s: commerce.customer_segments(s.shop_customers, s.shop_orders, s.order_payments, *INTERVAL),
    lambda s: commerce.customer_order_counts(s.shop_customers, s.shop_orders),
    lambda s: commerce.customer_profile(s.shop_customers, s.shop_orders, s.order_payments),
    lambda s: vehicle.car_model_totals(s.car_orders, s.cars, s.car_models),
    lambda s: vehicle.user_value_totals(s.car_orders),
    lambda s: vehicle.latest_order_per_user(s.car_orders),
])
def test_no_python_evaluation(src, build):
    plan = _plan(build(src))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _final_scans(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Initial Plan")[0].count("FileScan parquet")


def test_raw_and_staged_audits_share_one_scan(src):
    assert _final_scans(vehicle.audit_lifetime_value_inputs(src.car_orders)) == 1
    stages = vehicle.audit_car_model_orders_stages(src.car_orders, src.cars, src.car_models)
    # orders once for both stages, models for the raw names, cars and models for the staged pairs
    assert _final_scans(stages) == 4


def _single_partition_inputs(df) -> list[str]:
    """For each single-partition exchange, the operator directly below it."""
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("build", [
    lambda s: vehicle.customer_lifetime_value(s.car_orders),
    lambda s: vehicle.order_value_moving_average(s.car_orders),
    lambda s: vehicle.order_value_percent_rank(s.car_orders),
    lambda s: vehicle.user_order_sequence(s.car_orders),
    lambda s: vehicle.previous_order_value(s.car_orders),
    lambda s: vehicle.user_ltv_ordinal(s.car_orders),
])
def test_whole_table_windows_send_only_block_tables_to_one_task(src, build):
    inputs = _single_partition_inputs(build(src))
    assert inputs
    for below in inputs:
        # Only the per-block table (one row per block) is gathered.
        assert "HashAggregate(keys=[_blk" in below, below
