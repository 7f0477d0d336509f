"""Column expressions shared by all jobs (JVM-side, code-generated)."""

from sparkmart.functions.parsing import (
    PAID_STATUSES,
    FULFILLED_STATUSES,
    parse_day,
    parse_money,
    blank_to_null,
    status_is_paid,
)
from sparkmart.functions.ratios import safe_div, pct_change

__all__ = [
    "PAID_STATUSES",
    "FULFILLED_STATUSES",
    "parse_day",
    "parse_money",
    "blank_to_null",
    "status_is_paid",
    "safe_div",
    "pct_change",
]
