"""Reports for marketing, finance and customer service over the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import count_or_zero, mean, money_or_zero, person_id, timestamp_literal
from martlet.operators.filters import not_null
from martlet.plans.commerce import RUN_HOUR
from martlet.plans.vehicle import staged_car_orders, staged_cars_models

# Names of one user that a task pairs with the user's other names at a time.
NAMES_PER_PART = 256


def _month(time: Column | str) -> Column:
    return F.trunc(F.to_date(time), "month")


def monthly_payment_report(shop_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Payments per purchase month and payment type, each payment row counted once.

    An order's month is that of its earliest purchase time, so repeated order rows don't repeat its
    payments. Payments without a known purchase time stand under a NULL month.
    """
    purchases = (not_null(shop_orders, "order_id").groupBy("order_id")
                 .agg(_month(F.min("order_purchase_timestamp")).alias("purchase_month")))
    payments = order_payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("payment_value").alias("_value"))
    return (payments.join(purchases, "order_id", "left")
            .groupBy("purchase_month", "payment_type")
            .agg(F.sum("_rows").alias("payments"), F.count("order_id").alias("orders"),
                 money_or_zero(F.sum("_value")).alias("payment_value")))


def customer_retention_cohorts(shop_customers: DataFrame, shop_orders: DataFrame,
                               order_payments: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: people who bought, their orders and payments."""
    people = (not_null(shop_customers, "customer_id").groupBy("customer_id")
              .agg(F.min(person_id()).alias("_person")))
    bought = (not_null(shop_orders, "order_id", "customer_id", "order_purchase_timestamp")
              .select("customer_id", "order_id", _month("order_purchase_timestamp").alias("_month")).distinct()
              .join(people, "customer_id").select("_person", "order_id", "_month"))
    cohorts = bought.groupBy("_person").agg(F.min("_month").alias("cohort_month"))
    since = F.months_between("_month", "cohort_month").cast("int")
    rows = bought.join(cohorts, "_person").withColumn("months_since", since)

    cell = ["cohort_month", "months_since"]
    active = rows.select(*cell, "_person").distinct().groupBy(*cell).agg(F.count(F.lit(1)).alias("active_customers"))
    totals = (not_null(order_payments, "order_id").groupBy("order_id").agg(F.sum("payment_value").alias("_paid")))
    orders = (rows.select(*cell, "order_id").distinct().join(totals, "order_id", "left").groupBy(*cell)
              .agg(F.count(F.lit(1)).alias("orders"), money_or_zero(F.sum("_paid")).alias("paid_value")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    return (active.join(orders, cell).join(sizes, "cohort_month")
            .select(*cell, "active_customers", "cohort_customers",
                    mean("active_customers", "cohort_customers").alias("retention"), "orders", "paid_value"))


def lifetime_value_restatement(car_orders: DataFrame) -> DataFrame:
    """Users whose lifetime value or order count changes when every order counts once.

    Of the rows of one order id, the last loaded one is current; ties go to the larger total, then the
    larger user id, then the later order time. Rows without an id are all current.
    """
    columns = ["ingested_at", "grand_total", "user_id", "created_at"]
    latest = (not_null(car_orders, "id").groupBy("id").agg(F.max(F.struct(*columns)).alias("_row"))
              .select("id", "_row.*"))
    current = latest.unionByName(car_orders.where(F.col("id").isNull()).select("id", *columns))
    rows = (car_orders.select("id", *columns).withColumn("_current", F.lit(False))
            .unionByName(current.withColumn("_current", F.lit(True))))

    def totals(of_current: bool) -> list[Column]:
        name, chosen = "current" if of_current else "reported", F.col("_current") == of_current
        return [money_or_zero(F.sum(F.when(chosen, F.col("grand_total")))).alias(f"{name}_life_time_value"),
                F.count(F.when(chosen, F.col("id"))).alias(f"{name}_orders")]

    return (not_null(rows, "user_id", "created_at").groupBy("user_id").agg(*totals(False), *totals(True))
            .where("reported_life_time_value <> current_life_time_value or reported_orders <> current_orders")
            .select("user_id", "reported_life_time_value", "current_life_time_value", "reported_orders", "current_orders"))


def lifetime_value_changes(car_orders: DataFrame, last_export: dt.date, run_day: dt.date) -> DataFrame:
    """Users whose figures in the nightly run for ``run_day`` are new or differ from those of ``last_export``."""
    def seen(day: dt.date) -> Column:
        start = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(RUN_HOUR))
        return F.col("ingested_at") <= timestamp_literal(start)

    before = seen(last_export)
    totals = (not_null(car_orders, "user_id", "created_at").where(seen(run_day)).groupBy("user_id")
              .agg(money_or_zero(F.sum("grand_total")).alias("life_time_value"), F.count("id").alias("count_of_orders"),
                   F.count_if(before).alias("_before"),
                   money_or_zero(F.sum(F.when(before, F.col("grand_total")))).alias("_value"),
                   count_or_zero(F.count(F.when(before, F.col("id")))).alias("_orders")))
    known = F.col("_before") > 0
    return (totals.where("_before = 0 or life_time_value <> _value or count_of_orders <> _orders")
            .select("user_id", F.when(known, "changed").otherwise("added").alias("change"), "life_time_value",
                    "count_of_orders", F.when(known, F.col("_value")).alias("previous_life_time_value"),
                    F.when(known, F.col("_orders")).alias("previous_count_of_orders")))


def car_model_affinity(car_orders: DataFrame, cars: DataFrame, car_models: DataFrame) -> DataFrame:
    """Pairs of car model names that the same users ordered, and how much more often than by chance.

    Users and names are paired once each, however often they order. A user with very many names has
    them cut into parts; every name meets each part in a row of its own, so no task holds all of the
    user's pairs.
    """
    cars_of_users = staged_car_orders(car_orders).select("user_id", "car_id").distinct()
    names = cars_of_users.join(staged_cars_models(cars, car_models), "car_id").select("user_id", "name_en").distinct()
    users = names.agg(F.count_distinct("user_id")).scalar()
    sizes = names.groupBy("name_en").agg(F.count(F.lit(1)).alias("_size"))
    parts = names.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / NAMES_PER_PART).cast("int").alias("_parts"))
    named = names.join(parts, "user_id")
    left = named.select("user_id", F.col("name_en").alias("name_a"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    right = named.select("user_id", F.col("name_en").alias("name_b"), F.pmod(F.xxhash64("name_en"), F.col("_parts")).cast("int").alias("_part"))
    both = (left.join(right, ["user_id", "_part"]).where("name_a < name_b")
            .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("users_both")))
    return (both.join(sizes.select(F.col("name_en").alias("name_a"), F.col("_size").alias("users_a")), "name_a")
            .join(sizes.select(F.col("name_en").alias("name_b"), F.col("_size").alias("users_b")), "name_b")
            .select("name_a", "name_b", "users_a", "users_b", "users_both",
                    (F.col("users_both").cast("double") * users / (F.col("users_a").cast("double") * F.col("users_b"))).alias("lift")))
