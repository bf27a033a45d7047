"""Column expressions shared by the marts."""

from martlet.functions.columns import (
    CREDIT_CARD,
    DELIVERED,
    MONEY,
    NO_ORDERS,
    SEGMENT_TIERS,
    SEGMENTS,
    count_or_zero,
    mean,
    mean_or_zero,
    money,
    money_or_zero,
    person_id,
    timestamp_literal,
    typed_null,
    value_segment,
)

__all__ = [
    "CREDIT_CARD", "DELIVERED", "MONEY", "NO_ORDERS", "SEGMENTS", "SEGMENT_TIERS",
    "count_or_zero", "mean", "mean_or_zero", "money", "money_or_zero", "person_id",
    "timestamp_literal", "typed_null", "value_segment",
]
