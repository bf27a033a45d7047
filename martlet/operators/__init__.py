"""Relational building blocks shared by the marts and reports."""

from martlet.operators.audits import (
    all_passed,
    audit_has_data,
    audit_has_data_by_stage,
    audit_not_null,
    audit_not_null_by_stage,
    grain_violations,
    key_violations,
)
from martlet.operators.filters import all_not_null, in_interval, not_null, time_between
from martlet.operators.ranking import (
    sorted_blocks,
    with_global_position,
    with_group_row_number,
    with_lag_in_group,
    with_percent_rank,
    with_preceding_frame,
    with_row_number,
)
from martlet.operators.sketches import approx_distinct, approx_quantiles, with_approx_percent_rank

__all__ = [
    "all_not_null", "all_passed", "approx_distinct", "approx_quantiles", "audit_has_data",
    "audit_has_data_by_stage", "audit_not_null", "audit_not_null_by_stage", "grain_violations",
    "in_interval", "key_violations", "not_null", "sorted_blocks", "time_between",
    "with_approx_percent_rank", "with_global_position", "with_group_row_number",
    "with_lag_in_group", "with_percent_rank", "with_preceding_frame", "with_row_number",
]
