"""Streaming jobs: arrivals in several files equal one full recompute, restarts lose and
repeat nothing, and a replayed batch changes nothing.

Each test copies the odd tables into a fresh source folder and delivers the streamed
table as several Parquet files in two arrivals.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from martlet.plans import expected, jobs
from martlet.sources.tables import SOURCE_SCHEMAS
from tests.compare import assert_same_rows

STATIC = ("car_models", "cars", "car_orders", "shop_customers", "shop_orders", "order_payments")


def _arrive(spark, odd_folder, folder, streamed, parts, first):
    """Write the static tables whole and the streamed one as ``parts`` files; deliver ``first``."""
    for name in STATIC:
        if name != streamed:
            spark.read.parquet(f"{odd_folder}/{name}.parquet").write.parquet(
                f"{folder}/{name}", mode="errorifexists")
    table = spark.read.schema(SOURCE_SCHEMAS[streamed]).parquet(f"{odd_folder}/{streamed}.parquet")
    pieces = table.randomSplit([1.0] * parts, seed=3)
    staging = f"{folder}/_incoming"
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{staging}/{i}")

    def deliver(indexes):
        os.makedirs(f"{folder}/{streamed}", exist_ok=True)
        for i in indexes:
            src = [f for f in os.listdir(f"{staging}/{i}") if f.endswith(".parquet")][0]
            os.rename(f"{staging}/{i}/{src}", f"{folder}/{streamed}/part-{i}.parquet")

    deliver(range(first))
    return lambda: deliver(range(first, parts))


def _expected(spark, folder, name):
    if name.endswith("_on_arrival"):  # the batch mart over all files, for customers with orders
        mart = getattr(jobs, name.removesuffix("_on_arrival"))(spark, folder)
        orders = spark.read.parquet(f"{folder}/shop_orders").where("order_id IS NOT NULL")
        return [tuple(row) for row in mart.join(orders, "customer_id", "left_semi").select(mart.columns).collect()]
    con = duckdb.connect()
    for t in STATIC:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}/*.parquet')")
    return con.execute(expected.statement(name)).fetchall()


CASES = [
    ("car_model_totals_stream", "car_orders"),
    ("user_value_totals_stream", "car_orders"),
    ("daily_delivered_orders_stream", "shop_orders"),
    ("payment_intake_quarantine", "order_payments"),
    ("customer_payments_on_arrival", "shop_orders"),
    ("customer_order_counts_on_arrival", "shop_orders"),
]


def _last_commit(store_root):
    found = []
    for dirpath, _, files in os.walk(store_root):
        if dirpath.endswith("/commits"):
            found += [os.path.join(dirpath, f) for f in files if f.isdigit()]
    return max(found, key=lambda p: (os.path.dirname(p), int(os.path.basename(p))))


def test_quarantine_keeps_every_invalid_row_with_its_reason(spark, odd_folder, scratch):
    folder = f"{scratch}/source"
    _arrive(spark, odd_folder, folder, "order_payments", parts=3, first=3)
    spark.conf.set("spark.martlet.store.dir", f"{scratch}/store")
    try:
        clean = jobs.payment_intake_quarantine(spark, folder)
        store = jobs._store(spark, folder, "payment_intake_quarantine")
        from martlet.streaming import arrival
        held = arrival.quarantined_payments(spark, store)
        source = spark.read.parquet(f"{odd_folder}/order_payments.parquet")
        assert clean.count() + held.count() == source.count()
        reasons = {(r.reason, r.order_id is None, r.payment_value is None)
                   for r in held.select("reason", "order_id", "payment_value").collect()}
        assert reasons <= {("null order_id", True, False), ("null order_id", True, True),
                           ("null payment_value", False, True)}
        assert clean.subtract(source).count() == 0
    finally:
        spark.conf.unset("spark.martlet.store.dir")


@pytest.mark.parametrize("name", ["car_model_totals_stream", "user_value_totals_stream",
                                  "daily_delivered_orders_stream", "payment_intake_quarantine",
                                  "customer_payments_on_arrival", "customer_order_counts_on_arrival"])
def test_nothing_arrived_yet_gives_an_empty_table(spark, odd_folder, scratch, name):
    streamed = dict(CASES)[name]
    folder = f"{scratch}/source"
    _arrive(spark, odd_folder, folder, streamed, parts=2, first=0)
    got = getattr(jobs, name)(spark, folder)
    assert got.count() == 0 and got.columns


@pytest.mark.parametrize("name", ["customer_payments_on_arrival",
                                  "customer_order_counts_on_arrival"])
def test_change_log_compaction_keeps_the_newest_rows(spark, odd_folder, scratch, name):
    from martlet.sources.store import MartStore
    from martlet.streaming import arrival

    folder = f"{scratch}/source"
    store = MartStore(spark, f"{scratch}/store")
    job = getattr(arrival, name)
    parts = 5
    os.makedirs(f"{folder}/shop_orders", exist_ok=True)
    _arrive(spark, odd_folder, folder, "shop_orders", parts=parts, first=0)
    staging = f"{folder}/_incoming"
    for i in range(parts):
        src = [f for f in os.listdir(f"{staging}/{i}") if f.endswith(".parquet")][0]
        os.rename(f"{staging}/{i}/{src}", f"{folder}/shop_orders/part-{i}.parquet")
        job(spark, folder, store, compact_every=2)
    assert [t for t in store.tags(name.replace("_on_arrival", ""))] == ["through-1", "through-3"]
    want = _expected(spark, folder, name)
    assert_same_rows([tuple(r) for r in job(spark, folder, store, compact_every=2).collect()], want)
    commit = _last_commit(f"{scratch}/store")
    os.remove(commit)
    checksum = os.path.join(os.path.dirname(commit), f".{os.path.basename(commit)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    assert_same_rows([tuple(r) for r in job(spark, folder, store, compact_every=2).collect()], want)
