"""Column expressions shared by the marts. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value segments by number of orders: (minimum orders, label), highest tier first;
# customers below every tier get NO_ORDERS.
SEGMENT_TIERS = ((5, "High Value"), (2, "Medium Value"), (1, "Low Value"))
NO_ORDERS = "No Orders"
SEGMENTS = tuple(label for _, label in SEGMENT_TIERS) + (NO_ORDERS,)

# Exact category values the marts test for.
DELIVERED = "delivered"
CREDIT_CARD = "credit_card"

MONEY = "decimal(28,2)"


def value_segment(order_count: Column | str) -> Column:
    """Label from an order count: first tier reached wins; NULL falls to NO_ORDERS."""
    count = F.col(order_count) if isinstance(order_count, str) else order_count
    expr = None
    for minimum, label in SEGMENT_TIERS:
        expr = (F.when(count >= minimum, F.lit(label)) if expr is None
                else expr.when(count >= minimum, F.lit(label)))
    return expr.otherwise(F.lit(NO_ORDERS))


def person_id(unique_id: str = "customer_unique_id", account_id: str = "customer_id") -> Column:
    """The person an account belongs to, falling back to the account itself."""
    return F.coalesce(F.col(unique_id), F.col(account_id))


def money(column: Column | str) -> Column:
    """Cast to the marts' money type, decimal(28,2)."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(MONEY)


def money_or_zero(column: Column | str) -> Column:
    return F.coalesce(money(column), F.lit(0).cast(MONEY))


def count_or_zero(column: Column | str) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint"))


def mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` as a double, NULL when the count is zero or NULL."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(t.cast("double"), n.cast("double"))


def mean_or_zero(total: Column | str, count: Column | str) -> Column:
    return F.coalesce(mean(total, count), F.lit(0.0))


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal; bound as text so no session time zone applies."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def typed_null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)
