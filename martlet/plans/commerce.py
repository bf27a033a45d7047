"""Marketplace marts and reports over ``shop_customers``, ``shop_orders`` and ``order_payments``.

Every function takes source DataFrames and returns a lazy DataFrame.

Scale notes:

- Payments are summed per order, and orders per customer, *before* any join, so
  the reseller account holding a few percent of all orders is one partial state
  per task rather than a hot join key.
- Exact distinct order counts group by (customer, order) first; the second
  grouping then counts rows, which needs no ``Expand`` of every input row.
- Customer rows join the per-customer aggregates on ``customer_id``; repeated
  customer rows keep their multiplicity through a count, not through copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import (
    CREDIT_CARD,
    DELIVERED,
    SEGMENTS,
    count_or_zero,
    mean_or_zero,
    money,
    money_or_zero,
    person_id,
    value_segment,
)
from martlet.operators import sketches
from martlet.operators.audits import grain_violations, key_violations
from martlet.operators.filters import not_null, time_between

CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                    "customer_city", "customer_state")

# Nightly runs start at this hour and cover the previous day and the lookback days.
RUN_HOUR = 2
LOOKBACK_DAYS = 5


# --- staged relations -------------------------------------------------------------

def staged_customers(shop_customers: DataFrame) -> DataFrame:
    """Customer rows with an account id, repeats kept, columns unchanged."""
    return not_null(shop_customers, "customer_id").select(*CUSTOMER_COLUMNS)


def staged_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Order rows with both an order id and a customer id, any status, repeats kept."""
    return not_null(shop_orders, "order_id", "customer_id").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_customer_date")


def staged_delivered_orders(shop_orders: DataFrame, start, end) -> DataFrame:
    """Rows with status exactly 'delivered', a customer id and a purchase time in [start, end]."""
    return (shop_orders
            .where((F.col("order_status") == DELIVERED) & F.col("customer_id").isNotNull()
                   & time_between("order_purchase_timestamp", start, end))
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_approved_at"))


def staged_valued_payments(order_payments: DataFrame) -> DataFrame:
    """Payment rows with an order id and a value, repeats kept."""
    return not_null(order_payments, "order_id", "payment_value").select(
        "order_id", "payment_type", "payment_installments", "payment_value")


def customer_identity(shop_customers: DataFrame) -> DataFrame:
    """Staged customer rows with user_id: the person id, or the account id if unknown."""
    return staged_customers(shop_customers).withColumn("user_id", person_id())


def customer_identity_map(shop_customers: DataFrame) -> DataFrame:
    """Distinct (account, person) pairs."""
    return customer_identity(shop_customers).select("customer_id", "user_id").distinct()


def accounts_per_person(shop_customers: DataFrame) -> DataFrame:
    """Number of distinct accounts per known person."""
    return (shop_customers.where(F.col("customer_unique_id").isNotNull())
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("customer_id").alias("accounts")))


# --- order and payment building blocks ------------------------------------------------

def order_payment_summary(order_payments: DataFrame) -> DataFrame:
    """Per order id: paid total (NULL as 0), raw sum, distinct entries, payment rows."""
    return (order_payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(money(F.sum(F.coalesce(F.col("payment_value"), F.lit(0)))).alias(
                     "total_payment_value"),
                 money(F.sum("payment_value")).alias("raw_payment_sum"),
                 F.count_distinct("payment_sequential").alias("payment_count"),
                 F.count(F.lit(1)).alias("payment_rows")))


def _order_totals(order_payments: DataFrame) -> DataFrame:
    """Per order id: sum of payment values with NULL as 0 (the all-time marts' order value)."""
    return (order_payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum(F.coalesce(F.col("payment_value"), F.lit(0))).alias("_order_value")))


def orders_with_payment_totals(shop_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Each usable order row with its paid total and number of payment entries (0 if unpaid)."""
    summary = order_payment_summary(order_payments).select(
        "order_id", "total_payment_value", "payment_count")
    return (staged_shop_orders(shop_orders)
            .join(summary, "order_id", "left")
            .select("customer_id", "order_id", "order_status", "order_purchase_timestamp",
                    money_or_zero("total_payment_value").alias("order_payment_value"),
                    count_or_zero("payment_count").alias("order_payment_count")))


def order_payment_rows(shop_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Order rows fanned out to their valued payments; unpaid rows once at value 0."""
    payments = staged_valued_payments(order_payments)
    return (shop_orders.where(F.col("customer_id").isNotNull())
            .join(payments, "order_id", "left")
            .select("customer_id", "order_id", "order_status", "order_purchase_timestamp",
                    F.coalesce(F.col("payment_value"), F.lit(0).cast("decimal(18,2)")).alias(
                        "order_payment_value"),
                    "payment_type", "payment_installments"))


def _payment_flags(order_payments: DataFrame) -> DataFrame:
    """Per order id over valued payments: entries, value, any credit card, any installments."""
    return (staged_valued_payments(order_payments)
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("_pairs"),
                 F.sum("payment_value").alias("_value"),
                 F.max(F.coalesce(F.col("payment_type") == CREDIT_CARD, F.lit(False))).alias("_cc"),
                 F.max(F.coalesce(F.col("payment_installments") > 1, F.lit(False))).alias("_inst")))


def customer_payment_mix(shop_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Per account: orders, orders paid partly by credit card, orders paid in installments."""
    orders = staged_shop_orders(shop_orders).select("customer_id", "order_id").distinct()
    flags = _payment_flags(order_payments).select("order_id", "_cc", "_inst")
    return (orders.join(flags, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.coalesce(F.col("_cc"), F.lit(False))).alias("credit_card_orders"),
                 F.count_if(F.coalesce(F.col("_inst"), F.lit(False))).alias("installment_orders")))


# --- the customer marts -------------------------------------------------------------

def order_spans(shop_orders: DataFrame) -> DataFrame:
    """Per (customer, order): its usable rows and its first and last purchase time."""
    return (staged_shop_orders(shop_orders).groupBy("customer_id", "order_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("order_purchase_timestamp").alias("_first"),
                 F.max("order_purchase_timestamp").alias("_last")))


def customer_payments(shop_customers: DataFrame, shop_orders: DataFrame,
                      order_payments: DataFrame) -> DataFrame:
    """All-time payment totals per customer tuple (the five customer columns).

    An order row's value is the sum of its payments (NULL as 0), 0 when unpaid.
    Each distinct customer tuple sums over the order rows of its customer id, once
    per identical customer row; the order count is distinct order ids; the average
    is per matched order row. Customers without orders get zeros and NULL dates.
    """
    return payments_from_spans(shop_customers, order_spans(shop_orders), order_payments)


def payments_from_spans(shop_customers: DataFrame, spans: DataFrame, order_payments: DataFrame) -> DataFrame:
    """``customer_payments`` from the rows of ``order_spans``, one per customer and order."""
    per_order = (spans.join(_order_totals(order_payments), "order_id", "left")
                 .withColumn("_v", F.coalesce(F.col("_order_value"), F.lit(0)) * F.col("_rows")))
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_orders"), F.sum("_rows").alias("_rows"),
                         F.sum("_v").alias("_v"), F.min("_first").alias("_first"),
                         F.max("_last").alias("_last")))
    tuples = (staged_customers(shop_customers)
              .groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    joined = tuples.join(per_customer, "customer_id", "left")
    return joined.select(
        *CUSTOMER_COLUMNS,
        money_or_zero(F.col("_v") * F.col("_copies")).alias("sum_of_orders"),
        count_or_zero("_orders").alias("count_of_orders"),
        mean_or_zero("_v", "_rows").alias("avg_order_value"),
        F.col("_last").alias("last_order_date"),
        F.col("_first").alias("first_order_date"))


def account_spans(shop_orders: DataFrame) -> DataFrame:
    """Per account: its usable order rows and its first and last purchase time."""
    return (staged_shop_orders(shop_orders).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("order_purchase_timestamp").alias("_first"),
                 F.max("order_purchase_timestamp").alias("_last")))


def customer_order_counts(shop_customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per (account, person) with orders: pair count and first and last purchase.

    Every customer row pairs with every order row of its account, so the count is
    customer copies times order rows, computed from two aggregates.
    """
    return order_counts_from_spans(shop_customers, account_spans(shop_orders))


def order_counts_from_spans(shop_customers: DataFrame, spans: DataFrame) -> DataFrame:
    """``customer_order_counts`` from the rows of ``account_spans``, one per account."""
    identities = (customer_identity(shop_customers)
                  .groupBy("customer_id", "user_id").agg(F.count(F.lit(1)).alias("_copies")))
    return (identities.join(spans, "customer_id")
            .select("customer_id", "user_id",
                    (F.col("_copies") * F.col("_rows")).cast("long").alias("count_of_orders"),
                    F.col("_first").alias("first_order_date"), F.col("_last").alias("last_order_date")))


def customer_orders_joined(shop_customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Every (customer row, order row) pair of one account, with the person id."""
    orders = staged_shop_orders(shop_orders).select("customer_id", "order_id",
                                                    "order_purchase_timestamp")
    return (customer_identity(shop_customers).select("customer_id", "user_id")
            .join(orders, "customer_id")
            .select("customer_id", "user_id", "order_id", "order_purchase_timestamp"))


def _paid_rows(orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Staged delivered order rows with the payment flags of their orders, one row per order row.

    Each order row pairs with each valued payment of its order, or once at value 0
    without one; the pairs are kept as a count.
    """
    # Only payments of the given orders matter; the semi-join keeps a short nightly
    # interval from aggregating every payment ever made.
    payments = order_payments.join(orders.select("order_id"), "order_id", "left_semi")
    # Orders without an id match no payment; they skip the join, where they would share a task.
    paid = orders.where(F.col("order_id").isNotNull()).join(_payment_flags(payments), "order_id", "left")
    return (paid.unionByName(orders.where(F.col("order_id").isNull()), allowMissingColumns=True)
            .select("customer_id", "order_id", "order_purchase_timestamp",
                    F.coalesce(F.col("_pairs"), F.lit(1)).alias("_pairs"),
                    F.coalesce(F.col("_value"), F.lit(0)).alias("_value"),
                    F.coalesce(F.col("_cc"), F.lit(False)).alias("_cc"),
                    F.coalesce(F.col("_inst"), F.lit(False)).alias("_inst")))


def _merged_orders(rows: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` and order: totals, flags and purchase span of ``_paid_rows`` or of rows merged before."""
    first, last = ("_first", "_last") if "_first" in rows.columns else ("order_purchase_timestamp",) * 2
    return (rows.groupBy(*keys, "order_id")
            .agg(F.sum("_pairs").alias("_pairs"), F.sum("_value").alias("_value"),
                 F.max("_cc").alias("_cc"), F.max("_inst").alias("_inst"),
                 F.min(first).alias("_first"), F.max(last).alias("_last")))


def _order_metrics(per_order: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the metrics of the segment mart: distinct non-null order ids, value and pair totals,
    purchase span and the two payment-mix counts."""
    return (per_order.groupBy(*keys)
            .agg(F.count("order_id").alias("_orders"),
                 F.sum("_pairs").alias("_pairs"), F.sum("_value").alias("_value"),
                 F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                 F.count_if(F.col("order_id").isNotNull() & F.col("_cc")).alias("_cc_orders"),
                 F.count_if(F.col("order_id").isNotNull() & F.col("_inst")).alias("_inst_orders")))


def segments_from_metrics(shop_customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """The segment mart: every customer row with its metrics, zero-filled, and its segment."""
    count = count_or_zero("_orders")
    return (staged_customers(shop_customers)
            .join(metrics, "customer_id", "left")
            .select(*CUSTOMER_COLUMNS,
                    count.alias("count_of_orders"),
                    money_or_zero("_value").alias("sum_of_orders"),
                    mean_or_zero("_value", "_pairs").alias("avg_order_value"),
                    F.col("_last").alias("most_recent_order_date"),
                    F.col("_first").alias("first_order_date"),
                    count_or_zero("_cc_orders").alias("credit_card_orders"),
                    count_or_zero("_inst_orders").alias("installment_orders"),
                    value_segment(count).alias("customer_segment")))


def customer_segments(shop_customers: DataFrame, shop_orders: DataFrame,
                      order_payments: DataFrame, start, end) -> DataFrame:
    """Per customer row: delivered-order metrics, payment mix and value segment in [start, end].

    One output row per customer row with an account id (repeats stay). The average
    is per order-payment pair, so an order paid in three parts weighs three times.
    """
    orders = staged_delivered_orders(shop_orders, start, end)
    per_order = _merged_orders(_paid_rows(orders, order_payments), "customer_id")
    return segments_from_metrics(shop_customers, _order_metrics(per_order, "customer_id"))


def daily_segment_metrics(shop_orders: DataFrame, order_payments: DataFrame,
                          first_day: dt.date, last_day: dt.date,
                          lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Segment metrics of every nightly run from ``first_day`` to ``last_day`` in one pass.

    The run for day D covers purchases from D - lookback 00:00 to the end of D, so a
    delivered order purchased on day p counts for the run days p .. p + lookback
    within the range. Orders meet their payments and are summed per purchase day first;
    only these sums are repeated, for at most lookback + 1 run days. One row per
    (run_day, customer_id) with orders.
    """
    start, _ = lookback_interval(first_day, lookback_days)
    _, end = lookback_interval(last_day, lookback_days)
    rows = _paid_rows(staged_delivered_orders(shop_orders, start, end), order_payments)
    per_day = _merged_orders(rows.withColumn("_day", F.to_date("order_purchase_timestamp")), "customer_id", "_day")
    spread = per_day.withColumn("run_day", F.explode(_run_days(F.col("_day"), first_day, last_day, lookback_days)))
    return _order_metrics(_merged_orders(spread, "run_day", "customer_id"), "run_day", "customer_id")


def _run_days(earliest: Column, first_day: dt.date, last_day: dt.date, lookback_days: int,
              purchased: Column | None = None) -> Column:
    """Run days of the range from ``earliest`` on whose lookback still reaches the purchase day; may be empty."""
    start = F.greatest(earliest, F.lit(first_day))
    end = F.least(F.date_add(earliest if purchased is None else purchased, lookback_days), F.lit(last_day))
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def segments_after_runs(shop_customers: DataFrame, shop_orders: DataFrame, first_day: dt.date, last_day: dt.date,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The value segment of every account after each nightly run from ``first_day`` to ``last_day``.

    A run sees only the rows loaded by its start, so a row loaded late counts from the first run after
    its load. Each order row names its run days itself, and the orders are read once for the whole range.
    """
    start, _ = lookback_interval(first_day, lookback_days)
    _, end = lookback_interval(last_day, lookback_days)
    # The run for day D starts at D + 1 day and RUN_HOUR: the last microsecond before a load tells the first run to see it.
    unseen = F.col("ingested_at") - F.expr(f"interval '{24 + RUN_HOUR}:00:00.000001' hour to second")
    orders = (shop_orders.where((F.col("order_status") == DELIVERED) & F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
              .where(time_between("order_purchase_timestamp", start, end))
              .select("customer_id", "order_id", F.to_date("order_purchase_timestamp").alias("_day"),
                      F.date_add(F.to_date(unseen), 1).alias("_seen"))
              .groupBy("customer_id", "order_id", "_day").agg(F.min("_seen").alias("_seen")))
    runs = _run_days(F.greatest("_day", "_seen"), first_day, last_day, lookback_days, purchased=F.col("_day"))
    per_run = (orders.select("customer_id", "order_id", F.explode(runs).alias("run_day")).distinct()
               .groupBy("customer_id", "run_day").agg(F.count(F.lit(1)).alias("_orders")))
    counts = per_run.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("run_day", "_orders"))).alias("_counts"))
    count = count_or_zero(F.try_element_at("_counts", F.col("run_day")))
    return (not_null(shop_customers, "customer_id").select("customer_id").distinct().join(counts, "customer_id", "left")
            .withColumn("run_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
            .select("run_day", "customer_id", count.alias("count_of_orders"), value_segment(count).alias("customer_segment")))


def changed_metrics(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Customers whose segment metrics differ between two runs, with the later run's metrics, null without orders."""
    if before is None:
        return after
    names = [name for name in after.columns if name != "customer_id"]
    new = after.select("customer_id", F.struct(*names).alias("_new"))
    old = before.select("customer_id", F.struct(*names).alias("_old"))
    return (new.join(old, "customer_id", "full").where(~F.col("_new").eqNullSafe(F.col("_old")))
            .select("customer_id", *[F.col("_new")[name].alias(name) for name in names]))


def lookback_interval(run_day: dt.date, lookback_days: int = LOOKBACK_DAYS) -> tuple[str, str]:
    """Interval of the nightly run for ``run_day``: lookback days back, through the day's end."""
    start = run_day - dt.timedelta(days=lookback_days)
    return f"{start.isoformat()} 00:00:00", f"{run_day.isoformat()} 23:59:59.999999"


def _delivered_counts(shop_orders: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct delivered order ids per customer id, in [start, end] or at any time."""
    delivered = shop_orders.where((F.col("order_status") == DELIVERED)
                                  & F.col("customer_id").isNotNull()
                                  & F.col("order_purchase_timestamp").isNotNull())
    if start is not None:
        delivered = delivered.where(time_between("order_purchase_timestamp", start, end))
    return (delivered.select("customer_id", "order_id").distinct()
            .groupBy("customer_id").agg(F.count("order_id").alias("_orders")))


def all_time_customer_segments(shop_customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Value segment of every customer row from all delivered orders ever."""
    count = count_or_zero("_orders")
    return (staged_customers(shop_customers)
            .join(_delivered_counts(shop_orders), "customer_id", "left")
            .select("customer_id", "customer_unique_id", count.alias("count_of_orders"),
                    value_segment(count).alias("customer_segment")))


def segment_distribution(shop_customers: DataFrame, shop_orders: DataFrame, start, end) -> DataFrame:
    """Number of customer rows in each of the four value segments for [start, end]."""
    count = count_or_zero("_orders")
    counts = (staged_customers(shop_customers).select("customer_id")
              .join(_delivered_counts(shop_orders, start, end), "customer_id", "left")
              .groupBy(value_segment(count).alias("customer_segment"))
              .agg(F.count(F.lit(1)).alias("customers")))
    labels = shop_customers.sparkSession.createDataFrame(
        [(s,) for s in SEGMENTS], "customer_segment string")
    return (labels.join(counts, "customer_segment", "left")
            .select("customer_segment", count_or_zero("customers").alias("customers")))


def customer_profile(shop_customers: DataFrame, shop_orders: DataFrame,
                     order_payments: DataFrame) -> DataFrame:
    """One row per account: person id, all-time orders, paid value, span and segment."""
    accounts = (customer_identity(shop_customers)
                .groupBy("customer_id").agg(F.min("user_id").alias("user_id")))
    rows = (staged_shop_orders(shop_orders)
            .join(_order_totals(order_payments), "order_id", "left")
            .select("customer_id", "order_id", "order_purchase_timestamp",
                    (F.col("order_status") == DELIVERED).alias("_delivered"),
                    F.coalesce(F.col("_order_value"), F.lit(0)).alias("_v")))
    per_order = (rows.groupBy("customer_id", "order_id")
                 .agg(F.sum("_v").alias("_v"),
                      F.max(F.coalesce(F.col("_delivered"), F.lit(False))).alias("_delivered"),
                      F.min("order_purchase_timestamp").alias("_first"),
                      F.max("order_purchase_timestamp").alias("_last")))
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_orders"),
                         F.count_if(F.col("_delivered")).alias("_delivered_orders"),
                         F.sum("_v").alias("_v"), F.min("_first").alias("_first"),
                         F.max("_last").alias("_last")))
    delivered = count_or_zero("_delivered_orders")
    return (accounts.join(per_customer, "customer_id", "left")
            .select("customer_id", "user_id", count_or_zero("_orders").alias("orders"),
                    delivered.alias("delivered_orders"),
                    money_or_zero("_v").alias("paid_value"),
                    F.col("_first").alias("first_order_date"),
                    F.col("_last").alias("last_order_date"),
                    value_segment(delivered).alias("customer_segment")))


# --- estimates --------------------------------------------------------------------------

def approx_customer_order_count(shop_orders: DataFrame) -> DataFrame:
    """Estimated distinct order ids per account (HyperLogLog sketch, well within 5%)."""
    return (shop_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(sketches.approx_distinct("order_id").alias("approx_orders")))


def approx_daily_buyers(shop_orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering accounts per purchase day."""
    return (shop_orders.where(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_day"))
            .agg(sketches.approx_distinct("customer_id").alias("buyers")))


# --- checks and late data ----------------------------------------------------------------

def audit_customer_key(shop_customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated in the customer source."""
    return key_violations(shop_customers, "customer_id").select("customer_id", "n")


def audit_shop_order_key(shop_orders: DataFrame) -> DataFrame:
    """Order ids that are NULL or repeated in the order source."""
    return key_violations(shop_orders, "order_id").select("order_id", "n")


def audit_model_grain(shop_customers: DataFrame) -> DataFrame:
    """Customer ids that would occupy more than one row of the customer payments mart."""
    return grain_violations(staged_customers(shop_customers), "customer_id",
                            CUSTOMER_COLUMNS).select("customer_id", "n")


def orphan_payments(order_payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Payment rows whose non-null order id matches no order."""
    known = shop_orders.where(F.col("order_id").isNotNull()).select("order_id")
    return (order_payments.where(F.col("order_id").isNotNull())
            .join(known, "order_id", "left_anti")
            .select("order_id", "payment_sequential", "payment_type", "payment_installments",
                    "payment_value"))


def unpaid_orders(shop_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Distinct order ids without any payment row (a NULL-valued payment still counts)."""
    paid = order_payments.where(F.col("order_id").isNotNull()).select("order_id")
    return (shop_orders.where(F.col("order_id").isNotNull()).select("order_id")
            .join(paid, "order_id", "left_anti")
            .distinct())


def lookback_close(purchase_time: str = "order_purchase_timestamp",
                   lookback_days: int = LOOKBACK_DAYS, run_hour: int = RUN_HOUR):
    """Start of the last nightly run whose lookback still covers the purchase day."""
    day = F.to_date(F.col(purchase_time))
    return (F.date_add(day, lookback_days + 1).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(run_hour)))


def late_orders_beyond_lookback(shop_orders: DataFrame,
                                lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Order rows that loaded after the last nightly run covering their purchase day."""
    return (shop_orders
            .where(F.col("order_purchase_timestamp").isNotNull()
                   & (F.col("ingested_at") > lookback_close(lookback_days=lookback_days)))
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "ingested_at",
                    F.datediff(F.to_date("ingested_at"), F.to_date("order_purchase_timestamp"))
                    .cast("int").alias("days_late")))


def late_rows_by_purchase_day(shop_orders: DataFrame,
                              lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per purchase day, the order rows no nightly run with the lookback included.

    For sizing the lookback: late_rows counts rows loaded after the last run that
    covers their purchase day, max_days_late is the largest gap in calendar days
    from purchase to load among them. Days without late rows are absent.
    """
    return (late_orders_beyond_lookback(shop_orders, lookback_days)
            .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_day"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("days_late").alias("max_days_late")))


def daily_delivered_orders(shop_orders: DataFrame, order_payments: DataFrame,
                           lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per purchase day: delivered orders, rows and payment value of rows loaded in time.

    A row counts when it is delivered, has a customer id and a purchase time, and
    loaded no later than the last nightly run covering its day.
    """
    counted = counted_delivered_rows(shop_orders, order_payments, lookback_days)
    return daily_totals(counted)


def counted_delivered_rows(shop_orders: DataFrame, order_payments: DataFrame,
                           lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Delivered rows loaded in time, each with its purchase day and order payment total."""
    totals = (staged_valued_payments(order_payments).groupBy("order_id")
              .agg(F.sum("payment_value").alias("_paid")))
    return (shop_orders
            .where((F.col("order_status") == DELIVERED) & F.col("customer_id").isNotNull()
                   & F.col("order_purchase_timestamp").isNotNull()
                   & (F.col("ingested_at") <= lookback_close(lookback_days=lookback_days)))
            .join(totals, "order_id", "left")
            .select(F.to_date("order_purchase_timestamp").alias("purchase_day"), "order_id",
                    F.coalesce(F.col("_paid"), F.lit(0)).alias("_paid")))


def daily_totals(counted: DataFrame) -> DataFrame:
    """Per purchase day over counted rows: distinct orders, rows and payment value."""
    per_order = (counted.groupBy("purchase_day", "order_id")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_paid").alias("_paid")))
    return (per_order.groupBy("purchase_day")
            .agg(F.count("order_id").alias("delivered_orders"),
                 F.sum("_rows").cast("long").alias("order_rows"),
                 money_or_zero(F.sum("_paid")).alias("payment_value")))

