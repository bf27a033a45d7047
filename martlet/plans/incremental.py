"""Keeping stored marts current: audited publishes, lookback refreshes, backfills, nightly runs.

A mart run computes the mart's query, stores that run's rows beside the mart
(cutting the lineage and giving an exact row count from Parquet footers), checks
the mart's gating audits, and only then merges the rows into the stored mart, by
key (upsert) or in full (replace). A blocked or failed run leaves the stored mart
as it was: the write goes to a new version folder that becomes current only once
it is complete.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.audits import all_passed
from martlet.plans import commerce, stub, vehicle
from martlet.sources.store import MartStore
from martlet.sources.tables import Sources

log = logging.getLogger(__name__)

# Stored marts and their upsert keys (None: replaced in full). Only the
# interval-bounded segment mart uses the lookback; the others read all history on
# every run, so their lookback changes nothing.
MART_KEYS: dict[str, tuple[str, ...] | None] = {
    "car_model_orders": ("id",),
    "customer_lifetime_value": ("user_id",),
    "customer_payments": ("customer_id",),
    "customer_order_counts": ("customer_id",),
    "customer_segments": ("customer_id",),
    "empty_model": None,
}
NIGHTLY_MARTS = ("car_model_orders", "customer_lifetime_value", "customer_payments",
                 "customer_order_counts", "customer_segments_lookback_refresh", "empty_model")
# Marts of a nightly run computed at the same time.
NIGHTLY_PARALLEL = 3


@dataclass
class RunOutcome:
    """What one mart run did: its rows, how many, and whether the stored mart changed."""

    mart: str
    result: DataFrame | None
    result_rows: int | None
    written: bool
    audit: DataFrame | None = None


def publish(store: MartStore, mart: str, result: DataFrame, keys: Sequence[str] | None,
            gate: DataFrame | None = None, tag: str | None = None,
            keep_run: bool = True, grain_key: str | None = None) -> RunOutcome:
    """Store one run of ``mart``: materialize, gate on ``gate``, then upsert or replace.

    With ``grain_key``, the keys that occupy several rows of the run are reported before
    the stored mart changes; if that report fails, the mart stays as it was.

    ``gate`` is an audit report with a ``passed`` column; any failed row blocks the
    write. ``keys`` None replaces the mart in full. With ``keep_run`` False the run
    is merged straight into the mart in one job (no stored copy of the run and no
    row count), as backfills do for their intermediate days.
    """
    if not keep_run:
        if gate is not None and not all_passed(gate):
            return RunOutcome(mart, None, None, False, gate)
        stored = (store.write(mart, result, tag) if keys is None
                  else store.upsert(mart, result, keys, tag))
        return RunOutcome(mart, stored, None, True, gate)
    rows = store.materialize(mart, result)
    count = rows.count()
    if grain_key:
        report_grain(store, mart, rows, grain_key)
    if gate is not None and not all_passed(gate):
        log.warning("audit failed for %s; stored mart left unchanged", mart)
        return RunOutcome(mart, rows, count, False, gate)
    if keys is None:
        store.write(mart, rows, tag)
    else:
        store.upsert(mart, rows, keys, tag)
    return RunOutcome(mart, rows, count, True, gate)


def report_grain(store: MartStore, mart: str, rows: DataFrame, key: str) -> DataFrame:
    """Store (and return) the keys that occupy more than one row of a mart run."""
    grain = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return store.write(f"{mart}__grain", grain)


# --- one run of each mart ----------------------------------------------------------------

def run_car_model_orders(src: Sources, store: MartStore, tag: str | None = None,
                         car_orders: DataFrame | None = None,
                         keep_run: bool = True) -> RunOutcome:
    """Audit, compute and upsert the car model mart by id.

    The four not-null audits run on the staged relations as the gate and on the
    raw tables as a stored, non-blocking report. One scan of the orders sums them up per
    car and counts what the audits need; both are read from the stored sums.
    """
    orders = src.car_orders if car_orders is None else car_orders
    sums = store.materialize("car_model_orders__sums", vehicle.audited_car_sums(orders))
    report = vehicle.car_model_orders_audit(sums, src.cars, src.car_models)
    # One job writes both reports; the gate reads the stored staged rows back.
    gate = store.write("car_model_orders__audit", report).where(F.col("stage") == "staged")
    totals = vehicle.totals_of_cars(sums.where("_orders > 0"), src.cars, src.car_models)
    return publish(store, "car_model_orders", vehicle.number_car_models(totals), MART_KEYS["car_model_orders"], gate, tag,
                   keep_run)


def run_customer_lifetime_value(src: Sources, store: MartStore,
                                tag: str | None = None) -> RunOutcome:
    """Gate on must_have_data of the staged orders, compute and upsert by user_id.

    One scan of the orders gives the users' totals and the audits' counts.
    """
    sums = store.materialize("customer_lifetime_value__sums", vehicle.audited_user_sums(src.car_orders))
    audit = store.write("customer_lifetime_value__audit", vehicle.lifetime_value_audit(sums))
    gate = audit.where(F.col("stage") == "staged")
    result = vehicle.lifetime_values(sums.where("user_id is not null and last_order_date is not null"))
    return publish(store, "customer_lifetime_value", result,
                   MART_KEYS["customer_lifetime_value"], gate, tag)


def run_customer_payments(src: Sources, store: MartStore, tag: str | None = None) -> RunOutcome:
    """Compute, report the grain check and upsert by customer_id."""
    result = commerce.customer_payments(src.shop_customers, src.shop_orders, src.order_payments)
    return publish(store, "customer_payments", result, MART_KEYS["customer_payments"], None, tag,
                   grain_key="customer_id")


def run_customer_order_counts(src: Sources, store: MartStore, tag: str | None = None,
                              shop_orders: DataFrame | None = None) -> RunOutcome:
    """Compute, report the grain check and upsert the order count mart by customer_id."""
    orders = src.shop_orders if shop_orders is None else shop_orders
    result = commerce.customer_order_counts(src.shop_customers, orders)
    return publish(store, "customer_order_counts", result, MART_KEYS["customer_order_counts"], None, tag,
                   grain_key="customer_id")


def run_customer_segments(src: Sources, store: MartStore, start, end,
                          tag: str | None = None, single_run: bool = True) -> RunOutcome:
    """Compute the segment mart for [start, end] and upsert it by customer_id.

    Every customer row is in the result, so a customer idle in the interval is
    reset to 'No Orders'. A single run keeps its rows and a grain report; a day of
    a backfill (``single_run`` False) merges straight into the mart.
    """
    result = commerce.customer_segments(src.shop_customers, src.shop_orders, src.order_payments,
                                        start, end)
    return publish(store, "customer_segments", result, MART_KEYS["customer_segments"], None, tag,
                   keep_run=single_run, grain_key="customer_id")


def run_segments_for_day(src: Sources, store: MartStore, run_day: dt.date,
                         lookback_days: int = commerce.LOOKBACK_DAYS,
                         single_run: bool = True) -> RunOutcome:
    """Nightly refresh of the segment mart for ``run_day``, widened back by the lookback."""
    start, end = commerce.lookback_interval(run_day, lookback_days)
    return run_customer_segments(src, store, start, end, tag=run_day.isoformat(),
                                 single_run=single_run)


def run_empty_model(src: Sources, store: MartStore) -> RunOutcome:
    return publish(store, "empty_model", stub.empty_model(src.spark), None)


# --- multi-run jobs --------------------------------------------------------------------

def days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def pending_days(store: MartStore, mart: str, first: dt.date, last: dt.date) -> list[dt.date]:
    """Days of [first, last] that a backfill still has to run.

    Runs are tagged with their day. If the newest runs of ``mart`` are the range's first
    days in order, a backfill was stopped there and resumes at the next day. Otherwise,
    also after a finished one, every day runs, so the mart ends at the last day's result.
    """
    wanted = days(first, last)
    written = [dt.date.fromisoformat(t) for t in store.tags(mart) if _is_day(t)]
    done = next((n for n in range(len(wanted) - 1, 0, -1) if written[-n:] == wanted[:n]), 0)
    return wanted[done:]


def _is_day(text: str) -> bool:
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def backfill(store: MartStore, mart: str, first: dt.date, last: dt.date,
             run: Callable[[dt.date], RunOutcome]) -> DataFrame:
    """Run ``run(day)`` for each pending day in ascending order; return the stored mart."""
    for day in pending_days(store, mart, first, last):
        outcome = run(day)
        if not outcome.written:
            raise RuntimeError(f"backfill of {mart} blocked on {day}")
    return store.read(mart)


def backfill_segments(src: Sources, store: MartStore, first_day: dt.date, last_day: dt.date,
                      lookback_days: int = commerce.LOOKBACK_DAYS) -> DataFrame:
    """Run the nightly segment refresh for each pending day of a range, in order.

    The interval metrics of all pending days come from one pass over orders and
    payments, stored partitioned by run day. Each day then stores only the customers
    that its run changed (``customer_segments__changes``), tagged with the day, so a stopped
    backfill resumes where it stopped. As every run gives every customer a row, the
    last run decides about all of them, and the mart is written once, after the last
    day. Returns the stored mart, after storing its grain report.
    """
    changes = "customer_segments__changes"
    pending = pending_days(store, changes, first_day, last_day)
    start = max(first_day, pending[0] - dt.timedelta(days=1))
    metrics = store.materialize(
        "customer_segments__daily_metrics",
        commerce.daily_segment_metrics(src.shop_orders, src.order_payments, start, last_day, lookback_days),
        partition_by="run_day")

    def of_day(day: dt.date) -> DataFrame:
        return metrics.where(F.col("run_day") == F.lit(day)).drop("run_day")

    for day in pending:
        before = of_day(day - dt.timedelta(days=1)) if day > first_day else None
        store.write(changes, commerce.changed_metrics(before, of_day(day)), tag=day.isoformat())
    result = commerce.segments_from_metrics(src.shop_customers, of_day(last_day))
    publish(store, "customer_segments", result, MART_KEYS["customer_segments"], tag=last_day.isoformat(), keep_run=False)
    final = store.read("customer_segments")
    report_grain(store, "customer_segments", final, "customer_id")
    return final


def backfill_car_model_orders(src: Sources, store: MartStore, first_day: dt.date,
                              last_day: dt.date) -> DataFrame:
    """Upsert the car model mart by id for each pending day, as loaded by that day.

    The per-name totals of all pending days come from one pass over the orders,
    stored partitioned by run day; each day numbers its names and upserts them by
    id, tagged with the day. The mart's audits gate the backfill once, on the rows
    loaded by the last day, which contain every earlier day's rows.
    """
    pending = pending_days(store, "car_model_orders", first_day, last_day)
    if pending:
        orders = loaded_by(src.car_orders, last_day)
        gate = vehicle.audit_car_model_orders_staged(orders, src.cars, src.car_models)
        if not all_passed(gate):
            raise RuntimeError("car model audits failed; backfill not written")
        totals = store.materialize(
            "car_model_orders__daily_totals",
            vehicle.daily_car_model_totals(src.car_orders, src.cars, src.car_models,
                                           pending[0], last_day),
            partition_by="run_day")

        def run(day: dt.date) -> RunOutcome:
            day_totals = totals.where(F.col("run_day") == F.lit(day)).drop("run_day")
            result = vehicle.number_car_models(day_totals)
            return publish(store, "car_model_orders", result, MART_KEYS["car_model_orders"],
                           tag=day.isoformat(), keep_run=False)

        backfill(store, "car_model_orders", first_day, last_day, run)
    return store.read("car_model_orders")


def loaded_by(table: DataFrame, day: dt.date) -> DataFrame:
    """Rows as the table stood after ``day``'s loads (ingested by the end of the day)."""
    end = f"{day.isoformat()} 23:59:59.999999"
    return table.where(F.col("ingested_at") <= F.lit(end).cast("timestamp_ntz"))


def loaded_after(table: DataFrame, day: dt.date) -> DataFrame:
    """Rows loaded after ``day`` ended: the complement of ``loaded_by``."""
    end = f"{day.isoformat()} 23:59:59.999999"
    return table.where(F.col("ingested_at") > F.lit(end).cast("timestamp_ntz"))


def nightly_run(src: Sources, store: MartStore, run_day: dt.date,
                parallel: int = NIGHTLY_PARALLEL) -> list[RunOutcome]:
    """Run all six marts for ``run_day``; a failing mart does not stop the others.

    The marts share no tables, so up to ``parallel`` of them run at once: their
    Spark jobs are scheduled side by side, which keeps a large cluster busy while a
    small mart's stages run. Outcomes come back in the order of NIGHTLY_MARTS.
    """
    tag = run_day.isoformat()
    runs: dict[str, Callable[[], RunOutcome]] = {
        "car_model_orders": lambda: run_car_model_orders(src, store, tag),
        "customer_lifetime_value": lambda: run_customer_lifetime_value(src, store, tag),
        "customer_payments": lambda: run_customer_payments(src, store, tag),
        "customer_order_counts": lambda: run_customer_order_counts(src, store, tag),
        "customer_segments_lookback_refresh": lambda: run_segments_for_day(src, store, run_day),
        "empty_model": lambda: run_empty_model(src, store),
    }
    def run(mart: str) -> RunOutcome:
        try:
            outcome = runs[mart]()
        except Exception:
            log.exception("mart %s failed; its stored table is unchanged", mart)
            outcome = RunOutcome(mart, None, None, False)
        # Report under the nightly name (the lookback refresh stores customer_segments).
        outcome.mart = mart
        return outcome

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(run, NIGHTLY_MARTS))


def outcome_report(spark, outcomes: Sequence[RunOutcome]) -> DataFrame:
    """One row per mart run: mart, result_rows, written."""
    return spark.createDataFrame(
        [(o.mart, o.result_rows, o.written) for o in outcomes],
        "mart string, result_rows bigint, written boolean")
