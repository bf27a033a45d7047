"""Streaming jobs over source files as they arrive.

Every job reads one source table as a file stream with the table's declared
schema, records its progress in a checkpoint under the store root (so a stopped
job restarts after the last committed batch), and writes through
``foreachBatch`` in a way that makes replaying a batch harmless:

- running totals (per model name, per user) use Spark's stateful streaming
  aggregation; each batch emits the full new totals of the keys it changed. The
  few hundred model names are upserted by key into the stored mart; the per-user
  totals go to a change log (below), so a batch writes only the users it changed;
- jobs that need history or exact distinct counts keep *partials* (see
  ``martlet.streaming.partials``): each batch stores its totals per key, overwriting
  them if the batch is replayed, and the touched keys are then recomputed from the
  partials of all batches, never from old order rows;
- a *change log* keeps each batch's rows for the keys it changed in its own
  ``batch_id`` folder; the mart is read as the newest rows per key and compacted
  into a base version every few batches (the on-arrival marts and the per-user
  totals).

``run_available`` processes everything that has arrived and returns; with
``every`` (seconds) the same query keeps running on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.columns import money_or_zero
from martlet.plans import commerce, vehicle
from martlet.sources import fs
from martlet.sources.store import MartStore
from martlet.sources.tables import SOURCE_SCHEMAS, Sources, table_path
from martlet.streaming.partials import Partials


# Files per micro-batch: a backlog of arrived files is worked off in bounded batches.
# The session setting spark.martlet.stream.filesPerBatch overrides it.
FILES_PER_BATCH = 256
FILES_PER_BATCH_CONF = "spark.martlet.stream.filesPerBatch"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Source table ``name`` of ``folder`` as a stream of arriving Parquet files.

    A table stored as a folder streams its files; a table stored as a single
    ``<name>.parquet`` file streams from its folder, filtered to that file name.
    """
    if max_files_per_trigger is None:
        max_files_per_trigger = int(spark.conf.get(FILES_PER_BATCH_CONF, str(FILES_PER_BATCH)))
    path = table_path(spark, folder, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        parent, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(parent)
    return reader.parquet(path)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    Running totals keep one state row per user; Spark's default provider holds all
    of them in executor memory, RocksDB keeps them on local disk with a bounded
    cache. A query records its provider in its checkpoint, so restarts keep it.
    """
    current = spark.conf.get(_STATE_PROVIDER, _IN_MEMORY_STATE)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_STATE)


def run_available(query_df: DataFrame, checkpoint: str,
                  handle_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append", every: int | None = None) -> StreamingQuery:
    """Process every file that has arrived, in micro-batches, then stop.

    With ``every`` (seconds) the query instead keeps running, starting a
    micro-batch for newly arrived files at that interval until it is stopped or
    fails.
    """
    writer = (query_df.writeStream
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle_batch))
    writer = (writer.trigger(processingTime=f"{every} seconds") if every
              else writer.trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows to ``folder/batch_id=<n>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _read_ledger(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """All batches of a ledger, or an empty table of ``schema`` before the first one."""
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)


def _no_rows(spark: SparkSession, table: str) -> DataFrame:
    """An empty source table with its declared schema."""
    return spark.createDataFrame([], SOURCE_SCHEMAS[table])


def _stored_or_empty(spark: SparkSession, store: MartStore, mart: str, schema) -> DataFrame:
    """The stored mart, or an empty table of its schema before any file has arrived."""
    stored = store.read(mart)
    return stored if stored is not None else spark.createDataFrame([], schema)


def _upserter(store: MartStore, mart: str, keys: list[str], null_safe: bool = False):
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.upsert(mart, store.materialize(mart, batch), keys, null_safe=null_safe)
    return handle


# --- running totals with streaming state ----------------------------------------------------

def car_model_totals_stream(spark: SparkSession, folder: str, store: MartStore,
                            every: int | None = None) -> DataFrame:
    """Running order count and revenue per model name; returns the stored totals.

    The static car and model dimensions join each batch of orders; the per-name
    totals live in the streaming state (bounded by the number of names), and
    every batch upserts the names it changed.
    """
    src = Sources(spark, folder)
    use_disk_backed_state(spark)
    orders = vehicle.staged_car_orders(stream_table(spark, folder, "car_orders"))
    totals = (orders.join(vehicle.staged_cars_models(src.cars, src.car_models), "car_id")
              .groupBy("name_en")
              .agg(F.count(F.lit(1)).alias("count_of_orders"),
                   F.sum("grand_total").alias("_value"))
              .select("name_en", "count_of_orders",
                      money_or_zero("_value").alias("life_time_value")))
    run_available(totals, f"{store.root}/_checkpoints/car_model_totals",
                  _upserter(store, "car_model_totals", ["name_en"]), "update", every)
    return _stored_or_empty(spark, store, "car_model_totals", totals.schema)


def user_value_totals_stream(spark: SparkSession, folder: str, store: MartStore,
                             compact_every: int | None = None,
                             every: int | None = None) -> DataFrame:
    """Running lifetime value, order count and order span per user; returns the totals.

    Partial aggregation inside each batch keeps the fleet user one small state
    entry per task. Each batch emits the users it changed, written to a change log
    (see ``keyed_view``) so a batch writes only those users.
    """
    compact_every = _compact_every(spark, compact_every)
    use_disk_backed_state(spark)
    orders = vehicle.staged_lifetime_orders(stream_table(spark, folder, "car_orders"))
    totals = (orders.groupBy("user_id")
              .agg(F.sum("grand_total").alias("_value"),
                   F.count("id").alias("count_of_orders"),
                   F.min("created_at").alias("first_order_date"),
                   F.max("created_at").alias("last_order_date"))
              .select("user_id", money_or_zero("_value").alias("life_time_value"),
                      "count_of_orders", "first_order_date", "last_order_date"))
    run_available(totals, f"{store.root}/_checkpoints/user_value_totals",
                  _change_log_sink(spark, store, "user_value_totals", "user_id", compact_every),
                  "update", every)
    view = keyed_view(spark, store, "user_value_totals", "user_id")
    return view if view is not None else spark.createDataFrame([], totals.schema)


# --- partials and recomputation -----------------------------------------------------------

def daily_delivered_orders_stream(spark: SparkSession, folder: str, store: MartStore,
                                  lookback_days: int = commerce.LOOKBACK_DAYS,
                                  every: int | None = None) -> DataFrame:
    """Delivered orders, rows and payment value per purchase day; returns the stored mart.

    Rows that load after the last nightly run covering their day are kept out of
    the totals and counted per day in ``daily_delivered_orders__late``. Each batch
    adds its totals per (day, order) to the partials, bucketed by purchase month, then
    recomputes the days it touched from them and upserts those days.
    """
    partials = Partials(spark, f"{store.root}/_partials/daily_delivered_orders", ["purchase_day", "order_id", "late"],
                        {"_rows": F.sum, "_paid": F.sum}, F.expr("year(purchase_day) * 12 + month(purchase_day)"))
    delivered = (stream_table(spark, folder, "shop_orders")
                 .where((F.col("order_status") == commerce.DELIVERED)
                        & F.col("customer_id").isNotNull()
                        & F.col("order_purchase_timestamp").isNotNull())
                 .withColumn("late", F.col("ingested_at")
                             > commerce.lookback_close(lookback_days=lookback_days)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Payments are totalled only for the orders of this batch.
        rows = batch.persist()
        try:
            # Read anew for each batch, so payment files that arrived since are in.
            paid = (commerce.staged_valued_payments(Sources(spark, folder).order_payments)
                    .join(rows.select("order_id"), "order_id", "left_semi")
                    .groupBy("order_id").agg(F.sum("payment_value").alias("_order_paid")))
            matched = rows.where(F.col("order_id").isNotNull()).join(paid, "order_id", "left")
            partial = (matched.unionByName(rows.where(F.col("order_id").isNull()), allowMissingColumns=True)
                       .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_day"),
                                "order_id", "late")
                       .agg(F.count(F.lit(1)).alias("_rows"),
                            money_or_zero(F.sum(F.coalesce(F.col("_order_paid"), F.lit(0))))
                            .alias("_paid")))
            touched = partials.add(partial, batch_id)
        finally:
            rows.unpersist()
        in_days = partials.history(touched, ["purchase_day"], batch_id)
        counted = in_days.where(~F.col("late"))
        per_order = (counted.groupBy("purchase_day", "order_id")
                     .agg(F.sum("_rows").alias("_rows"), F.sum("_paid").alias("_paid")))
        days = (per_order.groupBy("purchase_day")
                .agg(F.count("order_id").alias("delivered_orders"),
                     F.sum("_rows").cast("long").alias("order_rows"),
                     money_or_zero(F.sum("_paid")).alias("payment_value")))
        late = (in_days.where(F.col("late")).groupBy("purchase_day")
                .agg(F.sum("_rows").cast("long").alias("late_rows")))
        store.upsert("daily_delivered_orders", store.materialize("daily_delivered_orders", days),
                     ["purchase_day"])
        store.upsert("daily_delivered_orders__late",
                     store.materialize("daily_delivered_orders__late", late), ["purchase_day"])
        partials.merge_segments(batch_id)

    run_available(delivered, f"{store.root}/_checkpoints/daily_delivered_orders", handle,
                  every=every)
    result = store.read("daily_delivered_orders")
    if result is None:
        return spark.createDataFrame([], "purchase_day date, delivered_orders bigint, "
                                         "order_rows bigint, payment_value decimal(28,2)")
    return result


def payment_intake_quarantine(spark: SparkSession, folder: str, store: MartStore,
                              every: int | None = None) -> DataFrame:
    """Split streamed payment rows into a clean table and a quarantine with reasons.

    Valid rows (order id and value present) go unchanged to ``clean``; others go
    to ``quarantine`` with reason 'null order_id' or 'null payment_value'. Both
    are written per batch id, so a replayed batch replaces its own output.
    Returns the clean rows.
    """
    clean = f"{store.root}/payment_intake/clean"
    quarantine = f"{store.root}/payment_intake/quarantine"
    payments = stream_table(spark, folder, "order_payments")
    reason = (F.when(F.col("order_id").isNull(), F.lit("null order_id"))
              .when(F.col("payment_value").isNull(), F.lit("null payment_value")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", reason).persist()
        try:
            _write_batch(tagged.where(F.col("reason").isNull()).drop("reason"), clean, batch_id)
            _write_batch(tagged.where(F.col("reason").isNotNull()), quarantine, batch_id)
        finally:
            tagged.unpersist()

    run_available(payments, f"{store.root}/_checkpoints/payment_intake", handle, every=every)
    columns = [f.name for f in SOURCE_SCHEMAS["order_payments"].fields]
    return _read_ledger(spark, clean, SOURCE_SCHEMAS["order_payments"]).select(*columns)


def quarantined_payments(spark: SparkSession, store: MartStore) -> DataFrame:
    """The quarantine written by ``payment_intake_quarantine``, with reasons."""
    columns = [f.name for f in SOURCE_SCHEMAS["order_payments"].fields] + ["reason"]
    folder = f"{store.root}/payment_intake/quarantine"
    schema = T.StructType([*SOURCE_SCHEMAS["order_payments"].fields,
                           T.StructField("reason", T.StringType())])
    return _read_ledger(spark, folder, schema).select(*columns)


# Hash buckets of customer_id in the partials of arrived orders; a batch's recompute
# reads only the buckets of the customers it touched.
CUSTOMER_BUCKETS = 64


# Micro-batches between compactions of a change log; the session setting
# spark.martlet.stream.compactEvery overrides it.
COMPACT_EVERY = 16
COMPACT_EVERY_CONF = "spark.martlet.stream.compactEvery"
_THROUGH = "through-"


def _compact_every(spark: SparkSession, given: int | None) -> int:
    if given is not None:
        return given
    return int(spark.conf.get(COMPACT_EVERY_CONF, str(COMPACT_EVERY)))


def _compacted_through(store: MartStore, mart: str) -> int:
    """Last batch id folded into the compacted base of ``mart``, or -1 without one."""
    done = [int(t[len(_THROUGH):]) for t in store.tags(mart) if t.startswith(_THROUGH)]
    return max(done, default=-1)


def keyed_view(spark: SparkSession, store: MartStore, mart: str,
               key: str = "customer_id") -> DataFrame | None:
    """The current rows of an on-arrival mart: for each key, its newest batch's rows.

    The compacted base counts as the batch it was compacted through; change batches
    after it are read by partition pruning on ``batch_id``. A key's rows from older
    batches are replaced as a whole, as a keyed upsert would.
    """
    through = _compacted_through(store, mart)
    parts = []
    base = store.read(mart)
    if base is not None:
        parts.append(base.withColumn("batch_id", F.lit(through)))
    changes = f"{store.root}/_ledgers/{mart}_changes"
    if fs.exists(spark, changes):
        parts.append(spark.read.parquet(changes).where(F.col("batch_id") > through))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = F.max("batch_id").over(Window.partitionBy(key))
    return (rows.withColumn("_newest", newest)
            .where(F.col("batch_id") == F.col("_newest"))
            .drop("batch_id", "_newest"))


def _change_log_sink(spark: SparkSession, store: MartStore, mart: str, key: str,
                     compact_every: int = COMPACT_EVERY):
    """A batch handler writing each batch's rows as a change-log folder of ``mart``.

    Every ``compact_every`` batches the newest rows per ``key`` become the compacted
    base. A replayed batch overwrites its own folder, so replays change nothing.
    """
    changes = f"{store.root}/_ledgers/{mart}_changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, changes, batch_id)
        if (batch_id + 1) % max(1, compact_every) == 0:
            store.write(mart, keyed_view(spark, store, mart, key), tag=f"{_THROUGH}{batch_id}")

    return handle


def _recompute_on_arrival(spark: SparkSession, folder: str, store: MartStore, mart: str,
                          spans: Callable[[DataFrame], DataFrame], keys: list[str],
                          recompute: Callable[[DataFrame, DataFrame], DataFrame],
                          compact_every: int | None = None,
                          every: int | None = None) -> DataFrame | None:
    """Keep ``mart`` current for the customers each batch of order rows touches.

    ``spans`` sums up a batch's order rows per ``keys``, which start with the customer id. These
    partials are stored, and ``recompute`` gets the touched customers' partials over everything that has
    arrived, merged to one row per key, and the touched customer ids.

    The recomputed rows go to the mart's change log as that batch's folder, so a
    batch writes only the customers it touched, and a replayed batch overwrites
    its own folder. Every ``compact_every`` batches the current view is written as
    the mart's compacted base, after which reads skip the older change folders.
    """
    partials = Partials(spark, f"{store.root}/_partials/{mart}_orders", keys,
                        {"_rows": F.sum, "_first": F.min, "_last": F.max},
                        F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)))
    sink = _change_log_sink(spark, store, mart, "customer_id", _compact_every(spark, compact_every))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = partials.add(spans(batch), batch_id)
        arrived = partials.history(touched, ["customer_id"], batch_id)
        sink(recompute(arrived, touched.select("customer_id").distinct()), batch_id)
        partials.merge_segments(batch_id)

    run_available(stream_table(spark, folder, "shop_orders"), f"{store.root}/_checkpoints/{mart}", handle, every=every)
    return keyed_view(spark, store, mart)


def customer_payments_on_arrival(spark: SparkSession, folder: str, store: MartStore,
                                 compact_every: int | None = None,
                                 every: int | None = None) -> DataFrame:
    """The customer payments mart, kept current as order rows arrive; returns its rows."""
    src = Sources(spark, folder)

    def recompute(arrived: DataFrame, touched: DataFrame) -> DataFrame:
        now = Sources(spark, folder)  # with the files that arrived since the last batch
        customers = now.shop_customers.join(touched, "customer_id", "left_semi")
        payments = now.order_payments.join(arrived.select("order_id"), "order_id", "left_semi")
        return commerce.payments_from_spans(customers, arrived, payments)

    result = _recompute_on_arrival(spark, folder, store, "customer_payments", commerce.order_spans,
                                   ["customer_id", "order_id"], recompute, compact_every, every)
    return result if result is not None else commerce.customer_payments(
        src.shop_customers, _no_rows(spark, "shop_orders"), src.order_payments).where(F.lit(False))


def customer_order_counts_on_arrival(spark: SparkSession, folder: str, store: MartStore,
                                     compact_every: int | None = None,
                                     every: int | None = None) -> DataFrame:
    """The customer order count mart, kept current as order rows arrive; returns its rows."""
    src = Sources(spark, folder)

    def recompute(arrived: DataFrame, touched: DataFrame) -> DataFrame:
        now = Sources(spark, folder)  # with the files that arrived since the last batch
        customers = now.shop_customers.join(touched, "customer_id", "left_semi")
        return commerce.order_counts_from_spans(customers, arrived)

    result = _recompute_on_arrival(spark, folder, store, "customer_order_counts", commerce.account_spans,
                                   ["customer_id"], recompute, compact_every, every)
    return result if result is not None else commerce.customer_order_counts(
        src.shop_customers, _no_rows(spark, "shop_orders")).where(F.lit(False))
