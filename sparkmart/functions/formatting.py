"""Display text of metric values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown when a metric cannot be computed.
NOT_COMPUTABLE = "无法计算"


def format_metric(value: Column, unit: Column | str) -> Column:
    """Display text by unit: currency ``¥1,234.00``, percent ``12.34%``, ratio ``1.23``, count ``1,234``."""
    u = F.lit(unit) if isinstance(unit, str) else unit
    text = (
        F.when(u == "currency", F.concat(F.lit("¥"), F.format_number(value, 2)))
        .when(u == "percent", F.concat(F.format_string("%.2f", value * 100), F.lit("%")))
        .when(u == "ratio", F.format_string("%.2f", value))
        .when(u == "count", F.format_number(F.round(value, 0), 0))
        .otherwise(F.format_string("%.2f", value))
    )
    return F.when(value.isNull(), F.lit(NOT_COMPUTABLE)).otherwise(text)


def kpi_display(value: Column) -> Column:
    """Headline number: ``x.xx 亿`` from 1e8, ``x.x 万`` from 1e4, integer digits, else two decimals."""
    a = F.abs(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(a >= 100000000, F.concat(F.format_string("%.2f", value / 100000000), F.lit(" 亿")))
        .when(a >= 10000, F.concat(F.format_string("%.1f", value / 10000), F.lit(" 万")))
        .when(value == F.floor(value), F.format_string("%d", value.cast("long")))
        .otherwise(F.format_string("%.2f", value))
    )
