"""Safe arithmetic: ratios that are NULL instead of failing on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    d = _col(den)
    return F.when(d != 0, _col(num) / d)


def pct_change(current, previous) -> Column:
    """(current - previous) / abs(previous); NULL when either is NULL or previous is 0."""
    p = _col(previous)
    return F.when(p != 0, (_col(current) - p) / F.abs(p))
