"""The nightly run: one report row per mart, rerun safety, and a blocked mart."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from martlet.plans import incremental
from martlet.sources.store import MartStore
from martlet.sources.tables import Sources

RUN_DAY = dt.date(2024, 6, 30)
TABLES = ("car_models", "cars", "car_orders", "shop_customers", "shop_orders", "order_payments")


def _sql_counts(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    count = {
        "car_model_orders": """count(DISTINCT name_en) FROM car_orders o JOIN cars c ON o.car_id = c.id
            JOIN car_models m ON c.model_id = m.id WHERE o.id IS NOT NULL AND user_id IS NOT NULL""",
        "customer_lifetime_value": """count(DISTINCT user_id) FROM car_orders WHERE created_at IS NOT NULL""",
        "customer_payments": "count(*) FROM (SELECT DISTINCT * FROM shop_customers WHERE customer_id IS NOT NULL)",
        "customer_order_counts": """count(*) FROM (SELECT DISTINCT customer_id, coalesce(customer_unique_id, customer_id)
            FROM shop_customers JOIN shop_orders USING (customer_id) WHERE order_id IS NOT NULL)""",
        "customer_segments_lookback_refresh": "count(customer_id) FROM shop_customers",
    }
    return {mart: con.execute(f"SELECT {query}").fetchone()[0] for mart, query in count.items()} | {"empty_model": 0}


def _stored(store):
    out = {}
    for mart in ("car_model_orders", "customer_lifetime_value", "customer_payments",
                 "customer_order_counts", "customer_segments", "empty_model"):
        df = store.read(mart)
        out[mart] = None if df is None else sorted(map(str, df.collect()))
    return out


def test_nightly_run_reports_and_reruns(spark, odd_folder, scratch):
    store = MartStore(spark, scratch)
    src = Sources(spark, odd_folder)
    report = incremental.outcome_report(spark, incremental.nightly_run(src, store, RUN_DAY))
    rows = {r.mart: (r.result_rows, r.written) for r in report.collect()}
    assert list(rows) == list(incremental.NIGHTLY_MARTS)
    assert rows == {m: (n, True) for m, n in _sql_counts(odd_folder).items()}
    before = _stored(store)
    assert before["empty_model"] == []
    again = incremental.outcome_report(spark, incremental.nightly_run(src, store, RUN_DAY))
    assert {r.mart: (r.result_rows, r.written) for r in again.collect()} == rows
    assert _stored(store) == before


def test_blocked_mart_does_not_stop_the_others(spark, odd_folder, scratch):
    folder = f"{scratch}/source"
    for t in TABLES:
        df = spark.read.parquet(f"{odd_folder}/{t}.parquet")
        if t == "car_orders":
            # Made-up damage for the test: every order loses its order time.
            df = df.withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
        df.write.parquet(f"{folder}/{t}")
    store = MartStore(spark, f"{scratch}/store")
    outcomes = {o.mart: o for o in incremental.nightly_run(Sources(spark, folder), store, RUN_DAY)}
    assert not outcomes["customer_lifetime_value"].written
    assert outcomes["customer_lifetime_value"].result_rows == 0
    assert store.read("customer_lifetime_value") is None
    assert all(o.written for m, o in outcomes.items() if m != "customer_lifetime_value")


def test_audited_marts_read_the_orders_once(spark, odd_folder, scratch):
    """An accumulator counts the order rows that a whole mart run reads, audits included."""
    class Counted(Sources):
        @property
        def car_orders(self):
            rows = spark.read.parquet(f"{odd_folder}/car_orders.parquet")

            def count(batches):
                for batch in batches:
                    read.add(batch.num_rows)
                    yield batch

            return rows.mapInArrow(count, rows.schema)

    total = spark.read.parquet(f"{odd_folder}/car_orders.parquet").count()
    for run in (incremental.run_car_model_orders, incremental.run_customer_lifetime_value):
        read = spark.sparkContext.accumulator(0)
        outcome = run(Counted(spark, odd_folder), MartStore(spark, f"{scratch}/{run.__name__}"))
        assert outcome.written and outcome.result.count() > 0
        assert read.value == total


def test_audits_gathered_by_the_marts_equal_their_own_scans(spark, odd_folder):
    from martlet.plans import vehicle

    src = Sources(spark, odd_folder)

    def rows(frame):
        return sorted(map(str, frame.collect()))

    assert rows(vehicle.lifetime_value_audit(vehicle.audited_user_sums(src.car_orders))) == rows(
        vehicle.audit_lifetime_value_inputs(src.car_orders))
    assert rows(vehicle.car_model_orders_audit(vehicle.audited_car_sums(src.car_orders), src.cars, src.car_models)) == rows(
        vehicle.audit_car_model_orders_stages(src.car_orders, src.cars, src.car_models))
