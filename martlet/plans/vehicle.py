"""Vehicle-shop marts and reports over ``car_orders``, ``cars`` and ``car_models``.

Every function takes source DataFrames and returns a lazy DataFrame; nothing here
writes. The jobs in ``martlet.plans.jobs`` load sources, audit and store results.

Scale notes:

- Orders are aggregated per car before they meet the car dimension, so a very
  popular car or model never concentrates order rows in one task.
- Per-user totals aggregate partially on every task, so the fleet user holding a
  tenth of the orders is one small partial state per task.
- Whole-table windows (numbering, percent rank, moving averages) and per-user
  ordering go through ``martlet.operators.ranking``, never a one-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import MONEY, mean, money, money_or_zero, typed_null
from martlet.operators import ranking, sketches
from martlet.operators.audits import (
    audit_has_data_by_stage,
    audit_not_null,
    audit_not_null_by_stage,
    has_data_report,
    key_violations,
    not_null_report,
    null_counts,
)
from martlet.operators.filters import all_not_null, not_null
from martlet.sources.store import ensure_checkpointing

# Reporting quantiles of per-user lifetime value.
LTV_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Rows in the lifetime value moving average: this user and the 29 before.
MOVING_AVERAGE_ROWS = 30


# Columns of the orders that the marts' audits check, and the columns a usable row needs.
CAR_ORDER_CHECKS = (("user_id", "user_id"), ("car_id", "car_id"), ("order_id", "id"))
CAR_ORDER_NEEDS = ("id", "car_id", "user_id")
LIFETIME_NEEDS = ("user_id", "created_at")
STAGES = ("raw", "staged")


def _stages(*needed: str) -> dict[str, Column]:
    """The stages that audits look at: all rows, and those with the ``needed`` columns."""
    return dict(zip(STAGES, (F.lit(True), all_not_null(*needed))))


# --- staged relations -------------------------------------------------------------

def staged_car_orders(car_orders: DataFrame) -> DataFrame:
    """Orders the car model mart can use: order, car and user ids all present."""
    return (not_null(car_orders, "id", "car_id", "user_id")
            .select(F.col("id").alias("order_id"), "created_at", "grand_total", "user_id",
                    "car_id"))


def staged_cars_models(cars: DataFrame, car_models: DataFrame) -> DataFrame:
    """Cars with a known, named model: (car_id, model_id, name_en), one row per car row."""
    named = not_null(car_models, "id", "name_en").select(
        F.col("id").alias("model_id"), "name_en")
    return (not_null(cars, "id", "model_id")
            .select(F.col("id").alias("car_id"), "model_id")
            .join(named, "model_id")
            .select("car_id", "model_id", "name_en"))


def staged_lifetime_orders(car_orders: DataFrame) -> DataFrame:
    """Orders the lifetime value mart reads: user and order time present."""
    return not_null(car_orders, "user_id", "created_at")


def car_orders_with_model(car_orders: DataFrame, cars: DataFrame,
                          car_models: DataFrame) -> DataFrame:
    """Each usable order with its car's model id and name; repeats on either side multiply."""
    return (staged_car_orders(car_orders)
            .join(staged_cars_models(cars, car_models), "car_id")
            .select("order_id", "user_id", "car_id", "model_id", "name_en", "grand_total",
                    "created_at"))


# --- car model totals ----------------------------------------------------------------

def car_model_totals(car_orders: DataFrame, cars: DataFrame, car_models: DataFrame) -> DataFrame:
    """Order count and revenue per model name: (name_en, count_of_orders, life_time_value).

    Orders are first summed per car id (partial aggregation absorbs hot cars), then
    each car row takes its car's sums, so repeated car rows multiply matches as a
    row-level join would; names group exactly (case, spaces, Unicode form).
    """
    per_car = (staged_car_orders(car_orders)
               .groupBy("car_id")
               .agg(F.count(F.lit(1)).alias("_orders"), F.sum("grand_total").alias("_value")))
    return totals_of_cars(per_car, cars, car_models)


def totals_of_cars(per_car: DataFrame, cars: DataFrame, car_models: DataFrame) -> DataFrame:
    """``car_model_totals`` from order count and revenue per car (car_id, _orders, _value)."""
    return (per_car.join(staged_cars_models(cars, car_models), "car_id")
            .groupBy("name_en")
            .agg(F.sum("_orders").cast("long").alias("count_of_orders"),
                 money_or_zero(F.sum("_value")).alias("life_time_value")))


def audited_car_sums(car_orders: DataFrame) -> DataFrame:
    """Per car id, NULL included: usable orders, their revenue, and the counts that the mart's audits need.

    Rows with ``_orders`` above 0 are the input of ``totals_of_cars``.
    """
    usable = all_not_null(*CAR_ORDER_NEEDS)
    return car_orders.groupBy("car_id").agg(
        F.count_if(usable).alias("_orders"), F.sum(F.when(usable, F.col("grand_total"))).alias("_value"),
        *null_counts(_stages(*CAR_ORDER_NEEDS), [column for _, column in CAR_ORDER_CHECKS]))


def car_model_orders_by_month(car_orders: DataFrame, cars: DataFrame,
                              car_models: DataFrame) -> DataFrame:
    """Order count and revenue per model name and order month, for seasonality.

    Orders and cars qualify as for the car model mart; orders without an order
    time are left out. Orders are summed per (car, month) before meeting the car
    dimension, so popular cars stay partial-aggregation states.
    """
    month = F.date_trunc("month", F.col("created_at")).cast("date")
    per_car = (staged_car_orders(car_orders)
               .where(F.col("created_at").isNotNull())
               .groupBy("car_id", month.alias("order_month"))
               .agg(F.count(F.lit(1)).alias("_orders"), F.sum("grand_total").alias("_value")))
    return (per_car.join(staged_cars_models(cars, car_models), "car_id")
            .groupBy("name_en", "order_month")
            .agg(F.sum("_orders").cast("long").alias("count_of_orders"),
                 money_or_zero(F.sum("_value")).alias("life_time_value")))


def car_model_orders(car_orders: DataFrame, cars: DataFrame, car_models: DataFrame,
                     blocks: int | None = None) -> DataFrame:
    """Per model name: id (position in binary name order), name, order count, revenue."""
    return number_car_models(car_model_totals(car_orders, cars, car_models), blocks)


def number_car_models(totals: DataFrame, blocks: int | None = None) -> DataFrame:
    """Number per-name totals 1..n in ascending binary order of the name."""
    numbered = ranking.with_row_number(totals, [F.col("name_en").asc()], "id", blocks)
    return numbered.select("id", "name_en", "count_of_orders", "life_time_value")


def daily_car_model_totals(car_orders: DataFrame, cars: DataFrame, car_models: DataFrame,
                           first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per-model-name totals as loaded by the end of each day from first to last day.

    One pass over the orders: usable rows are summed per (car id, load day), where
    rows loaded before ``first_day`` count from the first day on; each car row takes
    its car's sums; per (name, load day) sums are then spread to every run day from
    the load day to ``last_day`` (at most one row per name and day) and added up.
    One row per (run_day, name_en) with count_of_orders and life_time_value, equal
    to ``car_model_totals`` over the rows with ``ingested_at`` up to that day's end.
    """
    end = F.lit(f"{last_day.isoformat()} 23:59:59.999999").cast("timestamp_ntz")
    loaded = car_orders.where(F.col("ingested_at") <= end)
    load_day = F.greatest(F.to_date("ingested_at"), F.lit(first_day))
    per_car = (not_null(loaded, "id", "car_id", "user_id")
               .groupBy("car_id", load_day.alias("_load_day"))
               .agg(F.count(F.lit(1)).alias("_orders"), F.sum("grand_total").alias("_value")))
    per_name_day = (per_car.join(staged_cars_models(cars, car_models), "car_id")
                    .groupBy("name_en", "_load_day")
                    .agg(F.sum("_orders").alias("_orders"), F.sum("_value").alias("_value")))
    spread = per_name_day.withColumn(
        "run_day", F.explode(F.sequence(F.col("_load_day"), F.lit(last_day))))
    return (spread.groupBy("run_day", "name_en")
            .agg(F.sum("_orders").cast("long").alias("count_of_orders"),
                 money_or_zero(F.sum("_value")).alias("life_time_value")))


# --- per-user value ------------------------------------------------------------------

def user_value_totals(car_orders: DataFrame) -> DataFrame:
    """Per user: lifetime value, order count (non-null ids) and first and last order time."""
    return (staged_lifetime_orders(car_orders)
            .groupBy("user_id")
            .agg(money_or_zero(F.sum("grand_total")).alias("life_time_value"),
                 F.count("id").alias("count_of_orders"),
                 F.min("created_at").alias("first_order_date"),
                 F.max("created_at").alias("last_order_date")))


def audited_user_sums(car_orders: DataFrame) -> DataFrame:
    """``user_value_totals`` for every user id, NULL included, with the counts that the mart's audits need.

    Rows with a user and a last order time are the input of ``lifetime_values``.
    """
    usable = all_not_null(*LIFETIME_NEEDS)
    return car_orders.groupBy("user_id").agg(
        money_or_zero(F.sum(F.when(usable, F.col("grand_total")))).alias("life_time_value"),
        F.count(F.when(usable, F.col("id"))).alias("count_of_orders"),
        F.max(F.when(usable, F.col("created_at"))).alias("last_order_date"),
        *null_counts(_stages(*LIFETIME_NEEDS), LIFETIME_NEEDS))


def customer_lifetime_value(car_orders: DataFrame, blocks: int | None = None,
                            frame_rows: int | None = None) -> DataFrame:
    """Lifetime value per user with its percent rank and a 30-user moving average."""
    return lifetime_values(user_value_totals(car_orders), blocks, frame_rows)


def lifetime_values(totals: DataFrame, blocks: int | None = None, frame_rows: int | None = None) -> DataFrame:
    """The lifetime value mart from the totals of its users, one row each.

    The moving average runs over users ordered by their latest order time, ties
    broken by user id. Each user has exactly one row, so the previous-row values
    within a user are always NULL and come out as typed NULLs.
    """
    users = totals.select("user_id", "life_time_value", "count_of_orders", "last_order_date")
    positioned = ranking.with_global_position(
        users, [F.col("last_order_date").asc(), F.col("user_id").asc()], blocks)
    framed = ranking.with_preceding_frame(
        positioned, MOVING_AVERAGE_ROWS,
        {"_sum": F.sum("life_time_value"), "_cnt": F.count("life_time_value")}, frame_rows)
    ranked = ranking.with_percent_rank(framed, "life_time_value", "life_time_value_percent_rank",
                                       blocks, source=positioned.select("life_time_value"))
    return ranked.select(
        "user_id", "life_time_value", "count_of_orders", "life_time_value_percent_rank",
        mean("_sum", "_cnt").alias("life_time_value_moving_avg"),
        typed_null(MONEY).alias("life_time_value_lag_1"),
        typed_null("bigint").alias("count_of_orders_lag_1"))


def user_ltv_ordinal(car_orders: DataFrame, blocks: int | None = None) -> DataFrame:
    """Users numbered 1..n by lifetime value, highest first, ties by user id."""
    users = user_value_totals(car_orders).select("user_id", "life_time_value")
    return ranking.with_row_number(
        users, [F.col("life_time_value").desc(), F.col("user_id").asc()], "position", blocks
    ).select("user_id", "life_time_value", "position")


def approx_ltv_percent_rank(car_orders: DataFrame) -> DataFrame:
    """Per user: lifetime value and its estimated percent rank (within 0.01)."""
    ensure_checkpointing(car_orders.sparkSession)
    # The totals are summed up once, for the quantiles and for the ranks.
    users = user_value_totals(car_orders).select("user_id", "life_time_value").checkpoint()
    return sketches.with_approx_percent_rank(users, "life_time_value",
                                             "life_time_value_percent_rank")


def approx_ltv_quantiles(car_orders: DataFrame,
                         probabilities: tuple[float, ...] = LTV_QUANTILES) -> DataFrame:
    """Approximate quantiles of per-user lifetime value, one row per probability."""
    users = user_value_totals(car_orders).select("life_time_value")
    return sketches.approx_quantiles(users, "life_time_value", probabilities).select(
        "p", money("life_time_value").alias("life_time_value"))


# --- per-order sequences -------------------------------------------------------------

_ORDER_COLUMNS = ("user_id", "id", "created_at", "ingested_at", "grand_total")


def user_order_sequence(car_orders: DataFrame, blocks: int | None = None) -> DataFrame:
    """Each user's orders numbered from newest to oldest (order_rank 1 = newest)."""
    staged = staged_lifetime_orders(car_orders).select(*_ORDER_COLUMNS)
    newest_first = [F.col("created_at").desc(), F.col("id").desc_nulls_last(),
                    F.col("ingested_at").desc(), F.col("grand_total").desc_nulls_last()]
    return ranking.with_group_row_number(staged, ["user_id"], newest_first, "order_rank",
                                         blocks).select(*_ORDER_COLUMNS, "order_rank")


def previous_order_value(car_orders: DataFrame, blocks: int | None = None,
                         frame_rows: int | None = None) -> DataFrame:
    """Each order with the grand total of the same user's previous order."""
    staged = staged_lifetime_orders(car_orders).select(*_ORDER_COLUMNS)
    positioned = ranking.with_global_position(
        staged, [F.col("user_id").asc(), F.col("created_at").asc(), F.col("id").asc_nulls_first(),
                 F.col("ingested_at").asc(), F.col("grand_total").asc_nulls_first()], blocks)
    return ranking.with_lag_in_group(positioned, ["user_id"], "grand_total",
                                     "previous_grand_total", frame_rows).select(
        *_ORDER_COLUMNS, "previous_grand_total")


def latest_order_per_user(car_orders: DataFrame) -> DataFrame:
    """The newest row of each user; a later-loaded correction of it wins.

    A max over a struct compares field by field with NULL lowest, which is the
    newest-first order with NULL ids and totals last. It aggregates partially, so
    a hot user costs one small state per task.
    """
    newest = F.max(F.struct("created_at", "id", "ingested_at", "grand_total"))
    return (staged_lifetime_orders(car_orders)
            .groupBy("user_id").agg(newest.alias("_r"))
            .select("user_id", "_r.id", "_r.created_at", "_r.ingested_at", "_r.grand_total"))


def order_value_percent_rank(car_orders: DataFrame, blocks: int | None = None) -> DataFrame:
    """Percent rank of every order's grand total among all orders with a total."""
    valued = car_orders.where(F.col("grand_total").isNotNull()).select(
        "id", "ingested_at", "grand_total")
    return ranking.with_percent_rank(valued, "grand_total", "percent_rank", blocks).select(
        "id", "ingested_at", "grand_total", "percent_rank")


def order_value_moving_average(car_orders: DataFrame, blocks: int | None = None,
                               frame_rows: int | None = None, rows: int = 30) -> DataFrame:
    """Mean grand total of each order and the 29 orders before it, in time order."""
    valued = not_null(car_orders, "created_at", "grand_total").select(
        "id", "created_at", "ingested_at", "grand_total")
    positioned = ranking.with_global_position(
        valued, [F.col("created_at").asc(), F.col("id").asc_nulls_first(),
                 F.col("ingested_at").asc(), F.col("grand_total").asc_nulls_first()], blocks)
    framed = ranking.with_preceding_frame(
        positioned, rows, {"_sum": F.sum("grand_total"), "_cnt": F.count("grand_total")},
        frame_rows)
    return framed.select("id", "created_at", "ingested_at", "grand_total",
                         mean("_sum", "_cnt").alias("moving_avg"))


# --- audits and checks -------------------------------------------------------------

# The car model mart's not-null audits: (reported column name, message subject).
CAR_MODEL_AUDITS = ("user_id", "car_id", "name_en", "order_id")


def audit_car_model_orders_raw(car_orders: DataFrame, car_models: DataFrame) -> DataFrame:
    """The car model mart's four not-null audits on the raw tables (report only)."""
    orders = audit_not_null(car_orders, [("user_id", "user_id"), ("car_id", "car_id"),
                                         ("order_id", "id")])
    models = audit_not_null(car_models, [("name_en", "name_en")])
    return orders.unionByName(models)


def audit_car_model_orders_staged(car_orders: DataFrame, cars: DataFrame,
                                  car_models: DataFrame) -> DataFrame:
    """The same four audits on the staged relations that carry the columns (the gate)."""
    orders = audit_not_null(staged_car_orders(car_orders),
                            [("user_id", "user_id"), ("car_id", "car_id"),
                             ("order_id", "order_id")])
    models = audit_not_null(staged_cars_models(cars, car_models), [("name_en", "name_en")])
    return orders.unionByName(models)


def audit_lifetime_value_inputs(car_orders: DataFrame) -> DataFrame:
    """must_have_data on user_id and created_at: raw orders (report) and staged (gate).

    Both stages are counted in one pass over the orders.
    """
    return audit_has_data_by_stage(car_orders, _stages(*LIFETIME_NEEDS), LIFETIME_NEEDS)


def lifetime_value_audit(user_sums: DataFrame) -> DataFrame:
    """``audit_lifetime_value_inputs`` from the counts of ``audited_user_sums``."""
    return has_data_report(user_sums, STAGES, LIFETIME_NEEDS)


def car_model_orders_audit(car_sums: DataFrame, cars: DataFrame, car_models: DataFrame) -> DataFrame:
    """The car model mart's four not-null audits, raw and staged, with a stage column.

    The orders' part comes from the counts of ``audited_car_sums``; the model names are checked on
    the raw models table and on the staged car-model pairs.
    """
    orders = not_null_report(car_sums, STAGES, CAR_ORDER_CHECKS)
    return _with_name_audits(orders, cars, car_models)


def audit_car_model_orders_stages(car_orders: DataFrame, cars: DataFrame,
                                  car_models: DataFrame) -> DataFrame:
    """``car_model_orders_audit`` with a scan of the orders for both stages."""
    return _with_name_audits(audit_not_null_by_stage(car_orders, _stages(*CAR_ORDER_NEEDS), CAR_ORDER_CHECKS), cars, car_models)


def _with_name_audits(orders: DataFrame, cars: DataFrame, car_models: DataFrame) -> DataFrame:
    raw_models = audit_not_null(car_models, [("name_en", "name_en")]).withColumn(
        "stage", F.lit("raw"))
    staged_models = audit_not_null(staged_cars_models(cars, car_models),
                                   [("name_en", "name_en")]).withColumn("stage", F.lit("staged"))
    return orders.unionByName(raw_models).unionByName(staged_models)


def audit_car_order_key(car_orders: DataFrame) -> DataFrame:
    """Order ids that are NULL or repeated, with their row counts."""
    return key_violations(car_orders, "id").select("id", "n")


def unmatched_car_orders(car_orders: DataFrame, cars: DataFrame) -> DataFrame:
    """Orders whose car id matches no car (the car model mart drops them)."""
    known = cars.where(F.col("id").isNotNull()).select(F.col("id").alias("car_id"))
    return (car_orders.where(F.col("car_id").isNotNull())
            .join(known, "car_id", "left_anti")
            .select("id", "user_id", "car_id", "grand_total", "created_at", "ingested_at"))
