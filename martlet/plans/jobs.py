"""Runnable jobs: one function per query, each taking (spark, source folder).

Each job reads the source tables from the folder, runs its query and returns the
result as a DataFrame. Jobs that maintain a stored mart write it under the store
root (``spark.martlet.store.dir``, else a folder under ``spark.checkpoint.dir``) in a
store of their own per source folder, and return the run's rows or the stored
mart, as documented per job.

Run parameters (interval, run day, backfill range) are keyword arguments; their
defaults are the reporting period the marts are set up for: calendar year 2024,
the nightly run of 2024-06-30 and the backfill of June 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans import commerce, incremental, reports, vehicle
from martlet.sources.store import MartStore
from martlet.sources import tables
from martlet.sources.tables import NAMESPACES, Sources
from martlet.streaming import arrival

# Default reporting parameters.
REPORT_START = "2024-01-01 00:00:00"
REPORT_END = "2024-12-31 23:59:59.999999"
RUN_DAY = dt.date(2024, 6, 30)
SEGMENT_BACKFILL = (dt.date(2024, 6, 1), dt.date(2024, 6, 30))
LAST_EXPORT = dt.date(2024, 6, 23)
CAR_MODEL_BACKFILL = (dt.date(2024, 12, 25), dt.date(2024, 12, 31))


def sql_parameters(name: str) -> dict[str, str]:
    """The run parameters a query's SQL statement needs, at the jobs' defaults."""
    report = {"start": REPORT_START, "end": REPORT_END}
    refresh = dict(zip(("start", "end"), commerce.lookback_interval(RUN_DAY)))
    backfill_end = dict(zip(("start", "end"), commerce.lookback_interval(SEGMENT_BACKFILL[1])))
    return {
        "staged_delivered_orders": report,
        "customer_segments": report,
        "segment_distribution": report,
        "customer_segments_lookback_refresh": refresh,
        "customer_segments_backfill": backfill_end,
        "car_model_orders_daily_upserts": {"last_day": CAR_MODEL_BACKFILL[1].isoformat()},
        "upsert_by_key": {"split_day": RUN_DAY.isoformat()},
        "customer_segments_history": dict(zip(("first_day", "last_day"), (day.isoformat() for day in SEGMENT_BACKFILL))),
    }.get(name, {})


def _store(spark: SparkSession, folder: str, job: str) -> MartStore:
    return MartStore.for_source(spark, folder, job)


# --- sources ----------------------------------------------------------------------------

def scan_table(spark: SparkSession, folder: str, name: str = "shop_orders") -> DataFrame:
    """A source table by bare name, schema-checked, rows unchanged."""
    return tables.scan_table(spark, folder, name)


def scan_qualified_table(spark: SparkSession, folder: str,
                         qualified_name: str = "commerce.orders") -> DataFrame:
    """A namespaced source table; both namespaces live in ``folder``."""
    return tables.scan_qualified_table(spark, qualified_name, {ns: folder for ns in NAMESPACES})


# --- vehicle shop -------------------------------------------------------------------------

def staged_car_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the car model mart can use: order, car and user ids all present."""
    return vehicle.staged_car_orders(Sources(spark, folder).car_orders)


def staged_cars_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cars with a known, named model: (car_id, model_id, name_en), one row per car row."""
    src = Sources(spark, folder)
    return vehicle.staged_cars_models(src.cars, src.car_models)


def car_orders_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable order with its car's model id and name; repeats on either side multiply."""
    src = Sources(spark, folder)
    return vehicle.car_orders_with_model(src.car_orders, src.cars, src.car_models)


def car_model_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Audit, compute and upsert the car model mart by id; returns this run's rows."""
    src = Sources(spark, folder)
    return incremental.run_car_model_orders(src, _store(spark, folder, "car_model_orders")).result


def car_model_orders_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored car model mart in full; returns the stored mart."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "car_model_orders_replace")
    result = vehicle.car_model_orders(src.car_orders, src.cars, src.car_models)
    incremental.publish(store, "car_model_orders", result, None)
    return store.read("car_model_orders")


def car_model_orders_daily_upserts(spark: SparkSession, folder: str,
                                   first_day: dt.date = CAR_MODEL_BACKFILL[0],
                                   last_day: dt.date = CAR_MODEL_BACKFILL[1]) -> DataFrame:
    """Backfill the car model mart day by day as loaded by each day; returns the stored mart."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "car_model_orders_daily_upserts")
    return incremental.backfill_car_model_orders(src, store, first_day, last_day)


def car_model_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and revenue per model name and order month, for seasonality."""
    src = Sources(spark, folder)
    return vehicle.car_model_orders_by_month(src.car_orders, src.cars, src.car_models)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Audit, compute and upsert the lifetime value mart by user_id; returns this run's rows."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "customer_lifetime_value")
    return incremental.run_customer_lifetime_value(src, store).result


def user_value_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: lifetime value, order count (non-null ids) and first and last order time."""
    return vehicle.user_value_totals(Sources(spark, folder).car_orders)


def user_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's orders numbered from newest to oldest (order_rank 1 = newest)."""
    return vehicle.user_order_sequence(Sources(spark, folder).car_orders)


def previous_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the grand total of the same user's previous order."""
    return vehicle.previous_order_value(Sources(spark, folder).car_orders)


def latest_order_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The newest row of each user; a later-loaded correction of it wins."""
    return vehicle.latest_order_per_user(Sources(spark, folder).car_orders)


def order_value_percent_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Percent rank of every order's grand total among all orders with a total."""
    return vehicle.order_value_percent_rank(Sources(spark, folder).car_orders)


def order_value_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean grand total of each order and the 29 orders before it, in time order."""
    return vehicle.order_value_moving_average(Sources(spark, folder).car_orders)


def user_ltv_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Users numbered 1..n by lifetime value, highest first, ties by user id."""
    return vehicle.user_ltv_ordinal(Sources(spark, folder).car_orders)


def approx_ltv_percent_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: lifetime value and its estimated percent rank (within 0.01)."""
    return vehicle.approx_ltv_percent_rank(Sources(spark, folder).car_orders)


def approx_ltv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of per-user lifetime value, one row per probability."""
    return vehicle.approx_ltv_quantiles(Sources(spark, folder).car_orders)


def audit_car_model_orders_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The car model mart's four not-null audits on the raw tables (report only)."""
    src = Sources(spark, folder)
    return vehicle.audit_car_model_orders_raw(src.car_orders, src.car_models)


def audit_car_model_orders_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The same four audits on the staged relations that carry the columns (the gate)."""
    src = Sources(spark, folder)
    return vehicle.audit_car_model_orders_staged(src.car_orders, src.cars, src.car_models)


def audit_lifetime_value_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """must_have_data on user_id and created_at: raw orders (report) and staged (gate)."""
    return vehicle.audit_lifetime_value_inputs(Sources(spark, folder).car_orders)


def audit_car_order_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that are NULL or repeated, with their row counts."""
    return vehicle.audit_car_order_key(Sources(spark, folder).car_orders)


def unmatched_car_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose car id matches no car (the car model mart drops them)."""
    src = Sources(spark, folder)
    return vehicle.unmatched_car_orders(src.car_orders, src.cars)


# --- marketplace --------------------------------------------------------------------------

def staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with an account id, repeats kept, columns unchanged."""
    return commerce.staged_customers(Sources(spark, folder).shop_customers)


def staged_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows with both an order id and a customer id, any status, repeats kept."""
    return commerce.staged_shop_orders(Sources(spark, folder).shop_orders)


def staged_delivered_orders(spark: SparkSession, folder: str, start=REPORT_START,
                            end=REPORT_END) -> DataFrame:
    """Rows with status exactly 'delivered', a customer id and a purchase time in [start, end]."""
    return commerce.staged_delivered_orders(Sources(spark, folder).shop_orders, start, end)


def staged_valued_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows with an order id and a value, repeats kept."""
    return commerce.staged_valued_payments(Sources(spark, folder).order_payments)


def customer_orders_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Every (customer row, order row) pair of one account, with the person id."""
    src = Sources(spark, folder)
    return commerce.customer_orders_joined(src.shop_customers, src.shop_orders)


def order_payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows fanned out to their valued payments; unpaid rows once at value 0."""
    src = Sources(spark, folder)
    return commerce.order_payment_rows(src.shop_orders, src.order_payments)


def orders_with_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable order row with its paid total and number of payment entries (0 if unpaid)."""
    src = Sources(spark, folder)
    return commerce.orders_with_payment_totals(src.shop_orders, src.order_payments)


def order_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id: paid total (NULL as 0), raw sum, distinct entries, payment rows."""
    return commerce.order_payment_summary(Sources(spark, folder).order_payments)


def customer_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: orders, orders paid partly by credit card, orders paid in installments."""
    src = Sources(spark, folder)
    return commerce.customer_payment_mix(src.shop_orders, src.order_payments)


def customer_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, grain-check and upsert the payments mart by customer_id; returns this run's rows."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "customer_payments")
    return incremental.run_customer_payments(src, store).result


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, grain-check and upsert the order count mart; returns this run's rows."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "customer_order_counts")
    return incremental.run_customer_order_counts(src, store).result


def customer_segments(spark: SparkSession, folder: str, start=REPORT_START,
                      end=REPORT_END) -> DataFrame:
    """Compute the segment mart for [start, end] and upsert it; returns this run's rows."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "customer_segments")
    return incremental.run_customer_segments(src, store, start, end).result


def customer_segments_lookback_refresh(spark: SparkSession, folder: str,
                                       run_day: dt.date = RUN_DAY) -> DataFrame:
    """Nightly segment refresh for ``run_day`` with the 5-day lookback; returns this run's rows."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "customer_segments_lookback_refresh")
    return incremental.run_segments_for_day(src, store, run_day).result


def customer_segments_backfill(spark: SparkSession, folder: str,
                               first_day: dt.date = SEGMENT_BACKFILL[0],
                               last_day: dt.date = SEGMENT_BACKFILL[1]) -> DataFrame:
    """Run the nightly segment refresh for every day of a range; returns the stored mart."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "customer_segments_backfill")
    return incremental.backfill_segments(src, store, first_day, last_day)


def segment_distribution(spark: SparkSession, folder: str, start=REPORT_START,
                         end=REPORT_END) -> DataFrame:
    """Number of customer rows in each of the four value segments for [start, end]."""
    src = Sources(spark, folder)
    return commerce.segment_distribution(src.shop_customers, src.shop_orders, start, end)


def all_time_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Value segment of every customer row from all delivered orders ever."""
    src = Sources(spark, folder)
    return commerce.all_time_customer_segments(src.shop_customers, src.shop_orders)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account: person id, all-time orders, paid value, span and segment."""
    src = Sources(spark, folder)
    return commerce.customer_profile(src.shop_customers, src.shop_orders, src.order_payments)


def customer_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (account, person) pairs."""
    return commerce.customer_identity_map(Sources(spark, folder).shop_customers)


def accounts_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct accounts per known person."""
    return commerce.accounts_per_person(Sources(spark, folder).shop_customers)


def approx_customer_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct order ids per account (HyperLogLog sketch, well within 5%)."""
    return commerce.approx_customer_order_count(Sources(spark, folder).shop_orders)


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering accounts per purchase day."""
    return commerce.approx_daily_buyers(Sources(spark, folder).shop_orders)


def audit_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that are NULL or repeated in the customer source."""
    return commerce.audit_customer_key(Sources(spark, folder).shop_customers)


def audit_shop_order_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that are NULL or repeated in the order source."""
    return commerce.audit_shop_order_key(Sources(spark, folder).shop_orders)


def audit_model_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that would occupy more than one row of the customer payments mart."""
    return commerce.audit_model_grain(Sources(spark, folder).shop_customers)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows whose non-null order id matches no order."""
    src = Sources(spark, folder)
    return commerce.orphan_payments(src.order_payments, src.shop_orders)


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order ids without any payment row (a NULL-valued payment still counts)."""
    src = Sources(spark, folder)
    return commerce.unpaid_orders(src.shop_orders, src.order_payments)


def late_orders_beyond_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that loaded after the last nightly run covering their purchase day."""
    return commerce.late_orders_beyond_lookback(Sources(spark, folder).shop_orders)


def late_rows_by_purchase_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase day, the order rows no nightly run with the lookback included."""
    return commerce.late_rows_by_purchase_day(Sources(spark, folder).shop_orders)


# --- stored-mart maintenance ----------------------------------------------------------------

def upsert_by_key(spark: SparkSession, folder: str,
                  split_day: dt.date = RUN_DAY) -> DataFrame:
    """Merge late loads into a stored order count mart by customer_id; returns the stored mart.

    The target holds the order counts over rows loaded by the end of ``split_day``;
    the batch holds the counts over rows loaded later. Both are computed on every run, so
    neither an earlier split day nor files that arrived since leave traces. They are kept
    beside the mart, which changes only when the merged table is complete.
    """
    src = Sources(spark, folder)
    store = _store(spark, folder, "upsert_by_key")
    target, batch = [
        store.materialize("customer_order_counts", commerce.customer_order_counts(src.shop_customers, orders))
        for orders in (incremental.loaded_by(src.shop_orders, split_day), incremental.loaded_after(src.shop_orders, split_day))]
    return store.rebuild("customer_order_counts", target, batch, ["customer_id"])


def nightly_model_run(spark: SparkSession, folder: str, run_day: dt.date = RUN_DAY) -> DataFrame:
    """Run all six marts for ``run_day`` and report per mart: result_rows and written."""
    src = Sources(spark, folder)
    store = _store(spark, folder, "nightly_model_run")
    return incremental.outcome_report(spark, incremental.nightly_run(src, store, run_day))


# --- streaming ------------------------------------------------------------------------------
# Each stream job processes the files that have arrived and returns its result; with
# ``every`` (seconds) it keeps running instead, starting a micro-batch at that interval.

def car_model_totals_stream(spark: SparkSession, folder: str,
                            every: int | None = None) -> DataFrame:
    """Stream car orders into running per-model-name totals; returns the stored totals."""
    return arrival.car_model_totals_stream(
        spark, folder, _store(spark, folder, "car_model_totals_stream"), every=every)


def user_value_totals_stream(spark: SparkSession, folder: str,
                             every: int | None = None) -> DataFrame:
    """Stream car orders into running per-user totals; returns the current totals."""
    return arrival.user_value_totals_stream(
        spark, folder, _store(spark, folder, "user_value_totals_stream"), every=every)


def daily_delivered_orders_stream(spark: SparkSession, folder: str,
                                  every: int | None = None) -> DataFrame:
    """Stream shop orders into per-day delivered totals; returns the stored mart."""
    return arrival.daily_delivered_orders_stream(
        spark, folder, _store(spark, folder, "daily_delivered_orders_stream"), every=every)


def payment_intake_quarantine(spark: SparkSession, folder: str,
                              every: int | None = None) -> DataFrame:
    """Stream payments into a clean table and a quarantine; returns the clean rows."""
    return arrival.payment_intake_quarantine(
        spark, folder, _store(spark, folder, "payment_intake_quarantine"), every=every)


def customer_payments_on_arrival(spark: SparkSession, folder: str,
                                 every: int | None = None) -> DataFrame:
    """Keep the customer payments mart current as order files arrive; returns its rows."""
    return arrival.customer_payments_on_arrival(
        spark, folder, _store(spark, folder, "customer_payments_on_arrival"), every=every)


def customer_order_counts_on_arrival(spark: SparkSession, folder: str,
                                     every: int | None = None) -> DataFrame:
    """Keep the order count mart current as order files arrive; returns its rows."""
    return arrival.customer_order_counts_on_arrival(
        spark, folder, _store(spark, folder, "customer_order_counts_on_arrival"), every=every)


# --- reports ----------------------------------------------------------------------------

def customer_segments_history(spark: SparkSession, folder: str, first_day: dt.date = SEGMENT_BACKFILL[0],
                              last_day: dt.date = SEGMENT_BACKFILL[1]) -> DataFrame:
    """Store the segment that each customer held after each nightly run of a range; returns these days.

    The range's days replace what the history held for them; other days stay as they are.
    """
    src = Sources(spark, folder)
    store = _store(spark, folder, "customer_segments_history")
    history = commerce.segments_after_runs(src.shop_customers, src.shop_orders, first_day, last_day)
    store.write_days("customer_segments_history", history, first_day, last_day, rows_per_day=src.shop_customers.count())
    return (store.read_days("customer_segments_history", history.schema)
            .where(F.col("run_day").between(F.lit(first_day), F.lit(last_day))))


def car_model_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of car models ordered by the same users, with the lift over chance."""
    src = Sources(spark, folder)
    return reports.car_model_affinity(src.car_orders, src.cars, src.car_models)


def monthly_payment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per purchase month and payment type, adding up to the payment table."""
    src = Sources(spark, folder)
    return reports.monthly_payment_report(src.shop_orders, src.order_payments)


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first purchase, how many people bought again in each later month."""
    src = Sources(spark, folder)
    return reports.customer_retention_cohorts(src.shop_customers, src.shop_orders, src.order_payments)


def lifetime_value_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose lifetime value is misstated by orders that were loaded more than once."""
    return reports.lifetime_value_restatement(Sources(spark, folder).car_orders)


def lifetime_value_changes(spark: SparkSession, folder: str, last_export: dt.date = LAST_EXPORT,
                           run_day: dt.date = RUN_DAY) -> DataFrame:
    """Users whose lifetime value or order count changed since the last exported nightly run."""
    return reports.lifetime_value_changes(Sources(spark, folder).car_orders, last_export, run_day)
