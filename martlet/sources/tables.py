"""Source tables: where they live, what they must contain, and how to read them.

A source folder holds one table per name, either as a single Parquet file
``<folder>/<name>.parquet`` or as a folder of Parquet files ``<folder>/<name>/``.
Reads go through ``spark.read.parquet`` so that Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlet.sources import fs

# Full schemas of the six source tables, used to enforce the schema of streams.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "car_models": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name_en", T.StringType()),
    ]),
    "cars": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("model_id", T.LongType()),
    ]),
    "car_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("grand_total", T.DecimalType(18, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    "shop_customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_unique_id", T.LongType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", T.DecimalType(18, 2)),
    ]),
}

# Kinds of column the marts rely on; each kind accepts a family of Spark types.
_ID = "id"
_TEXT = "text"
_TIME = "time"
_MONEY = "money"
_COUNT = "count"

_ACCEPTED = {
    _ID: (T.LongType, T.IntegerType, T.ShortType, T.StringType),
    _TEXT: (T.StringType,),
    _TIME: (T.TimestampNTZType, T.TimestampType),
    _MONEY: (T.DecimalType, T.DoubleType, T.FloatType, T.LongType, T.IntegerType),
    _COUNT: (T.IntegerType, T.LongType, T.ShortType),
}

# Columns each table must carry for the marts to read it (loading bookkeeping such
# as ingested_at is optional).
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "car_models": {"id": _ID, "name_en": _TEXT},
    "cars": {"id": _ID, "model_id": _ID},
    "car_orders": {"id": _ID, "user_id": _ID, "car_id": _ID, "grand_total": _MONEY,
                   "created_at": _TIME},
    "shop_customers": {"customer_id": _ID, "customer_unique_id": _ID,
                       "customer_zip_code_prefix": _TEXT, "customer_city": _TEXT,
                       "customer_state": _TEXT},
    "shop_orders": {"order_id": _ID, "customer_id": _ID, "order_status": _TEXT,
                    "order_purchase_timestamp": _TIME, "order_approved_at": _TIME,
                    "order_delivered_customer_date": _TIME},
    "order_payments": {"order_id": _ID, "payment_sequential": _COUNT,
                       "payment_type": _TEXT, "payment_installments": _COUNT,
                       "payment_value": _MONEY},
}

# Namespaces group the tables of one source system; inside a namespace a table has
# the short name its queries use. Both systems call their order table "orders".
NAMESPACES: dict[str, dict[str, str]] = {
    "vehicle": {"orders": "car_orders", "cars": "cars", "models": "car_models",
                "car_models": "car_models"},
    "commerce": {"customers": "shop_customers", "orders": "shop_orders",
                 "order_payments": "order_payments"},
}


class SchemaMismatch(ValueError):
    """A source table lacks a required column or holds it with an unusable type."""


class UnknownTable(KeyError):
    """A table or namespace name that resolves to nothing."""

    def __str__(self) -> str:
        return str(self.args[0]) if self.args else "unknown table"


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: a single Parquet file or a folder."""
    single = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.exists(spark, single):
        return single
    many = f"{folder.rstrip('/')}/{name}"
    if fs.exists(spark, many):
        return many
    raise UnknownTable(f"table {name!r} not found in {folder}")


def check_schema(df: DataFrame, name: str, required: dict[str, str] | None = None) -> DataFrame:
    """Fail, naming the column, unless ``df`` has every column ``name`` requires."""
    needed = REQUIRED_COLUMNS.get(name, {}) if required is None else required
    fields = {f.name: f.dataType for f in df.schema.fields}
    for column, kind in needed.items():
        if column not in fields:
            raise SchemaMismatch(f"table {name!r} is missing column {column!r}")
        if not isinstance(fields[column], _ACCEPTED[kind]):
            raise SchemaMismatch(
                f"table {name!r} column {column!r} has type {fields[column].simpleString()},"
                f" expected a {kind} type")
    return df


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` after checking its schema.

    The check reads only Parquet footers, so a wrong table fails before any rows
    are read. Rows come back exactly as stored; extra columns pass through.
    """
    df = spark.read.parquet(table_path(spark, folder, name))
    return check_schema(df, name)


def resolve_qualified(qualified_name: str, locations: dict[str, str]) -> tuple[str, str]:
    """Map ``namespace.table`` to (folder, stored table name), failing by name."""
    parts = qualified_name.split(".")
    if len(parts) != 2 or not all(parts):
        raise UnknownTable(f"expected namespace.table, got {qualified_name!r}")
    namespace, short = parts
    if namespace not in NAMESPACES or namespace not in locations:
        raise UnknownTable(f"unknown namespace {namespace!r} in {qualified_name!r}")
    tables = NAMESPACES[namespace]
    if short not in tables:
        raise UnknownTable(f"unknown table {short!r} in namespace {namespace!r}")
    return locations[namespace], tables[short]


def scan_qualified_table(spark: SparkSession, qualified_name: str,
                         locations: dict[str, str]) -> DataFrame:
    """Read a namespaced table such as ``commerce.orders``.

    ``locations`` maps each namespace to the folder holding its tables, so the two
    unrelated ``orders`` tables never mix.
    """
    folder, stored = resolve_qualified(qualified_name, locations)
    return scan_table(spark, folder, stored)


class Sources:
    """The six source tables of one source folder, read lazily and schema-checked.

    Each table is resolved and checked once; later uses share the same lazy
    DataFrame, so a job touching a table several times lists its files once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def table(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = scan_table(self.spark, self.folder, name)
            return self._tables[name]

    @property
    def car_models(self) -> DataFrame:
        return self.table("car_models")

    @property
    def cars(self) -> DataFrame:
        return self.table("cars")

    @property
    def car_orders(self) -> DataFrame:
        return self.table("car_orders")

    @property
    def shop_customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")
