"""Source tables: schema checks fail by column name and namespaces never mix."""

from __future__ import annotations

import pytest

from martlet.sources.tables import (
    NAMESPACES,
    SchemaMismatch,
    UnknownTable,
    scan_qualified_table,
    scan_table,
)


def test_scan_table_returns_rows_unchanged(spark, odd_folder):
    df = scan_table(spark, odd_folder, "shop_orders")
    raw = spark.read.parquet(f"{odd_folder}/shop_orders.parquet")
    assert df.schema == raw.schema and df.count() == raw.count()


def test_missing_column_is_named(spark, scratch, odd_folder):
    raw = spark.read.parquet(f"{odd_folder}/shop_orders.parquet")
    raw.drop("order_status").write.parquet(f"{scratch}/shop_orders")
    with pytest.raises(SchemaMismatch, match="order_status"):
        scan_table(spark, scratch, "shop_orders")


def test_mistyped_column_is_named(spark, scratch, odd_folder):
    raw = spark.read.parquet(f"{odd_folder}/shop_orders.parquet")
    raw.withColumn("order_purchase_timestamp", raw.order_status).write.parquet(
        f"{scratch}/shop_orders")
    with pytest.raises(SchemaMismatch, match="order_purchase_timestamp"):
        scan_table(spark, scratch, "shop_orders")


def test_qualified_names_keep_families_apart(spark, odd_folder):
    locations = {ns: odd_folder for ns in NAMESPACES}
    commerce_orders = scan_qualified_table(spark, "commerce.orders", locations)
    vehicle_orders = scan_qualified_table(spark, "vehicle.orders", locations)
    assert "order_status" in commerce_orders.columns and "grand_total" not in commerce_orders.columns
    assert "grand_total" in vehicle_orders.columns and "order_status" not in vehicle_orders.columns


@pytest.mark.parametrize("name,word", [("retail.orders", "retail"), ("commerce.carts", "carts"),
                                       ("orders", "orders")])
def test_unknown_names_fail_by_name(spark, odd_folder, name, word):
    with pytest.raises(UnknownTable, match=word):
        scan_qualified_table(spark, name, {ns: odd_folder for ns in NAMESPACES})
