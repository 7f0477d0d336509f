"""Date ranges of the retail tables and the current/previous comparison periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions.parsing import parse_day


def day_range(df: DataFrame, day_text: str, source: str) -> DataFrame:
    """One row ``(source, first_day, last_day)`` over the readable days of a table."""
    d = parse_day(day_text)
    return df.agg(F.min(d).alias("first_day"), F.max(d).alias("last_day")).select(
        F.lit(source).alias("source"), "first_day", "last_day"
    )


def retail_day_ranges(order_lines: DataFrame, traffic: DataFrame, ads: DataFrame) -> DataFrame:
    """First and last readable day per retail table and over all three (``all``).

    Each table is reduced to one row by a global aggregate (partial
    aggregation in every task); only three rows meet at the end.
    """
    per_table = (
        day_range(order_lines, "order_date", "order_lines")
        .unionByName(day_range(traffic, "stat_date", "traffic_daily"))
        .unionByName(day_range(ads, "stat_date", "ad_daily"))
    )
    overall = per_table.agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).select(
        F.lit("all").alias("source"), "first_day", "last_day"
    )
    return per_table.unionByName(overall)


def comparison_window(first: Column, last: Column, days: int) -> list[Column]:
    """Current span of the latest ``days`` days and the equal span before it."""
    cur_end = last
    cur_start = F.greatest(first, F.date_sub(last, days - 1))
    span = F.datediff(cur_end, cur_start) + 1
    prev_end = F.date_sub(cur_start, 1)
    prev_start = F.date_sub(prev_end, span - 1)
    return [
        cur_start.alias("current_start"),
        cur_end.alias("current_end"),
        prev_start.alias("previous_start"),
        prev_end.alias("previous_end"),
        F.coalesce(prev_start >= first, F.lit(False)).alias("has_comparison"),
    ]


def comparison_periods(order_lines: DataFrame, traffic: DataFrame, ads: DataFrame, days: int = 7) -> DataFrame:
    """Exactly one row: current_start, current_end, previous_start, previous_end, has_comparison."""
    if days < 1:
        raise ValueError("days must be at least 1")
    overall = retail_day_ranges(order_lines, traffic, ads).where(F.col("source") == "all")
    return overall.select(*comparison_window(F.col("first_day"), F.col("last_day"), days))


@dataclass(frozen=True)
class Periods:
    """Comparison periods as driver-side values (one tiny row, read once)."""

    current_start: date | None
    current_end: date | None
    previous_start: date | None
    previous_end: date | None
    has_comparison: bool

    def tag(self, day: Column) -> Column:
        """``current`` / ``previous`` for days inside a period, else NULL."""
        if self.current_start is None:
            return F.lit(None).cast(T.StringType())
        return F.when(day.between(F.lit(self.current_start), F.lit(self.current_end)), F.lit("current")).when(
            day.between(F.lit(self.previous_start), F.lit(self.previous_end)), F.lit("previous")
        )

    def in_current(self, day: Column) -> Column:
        if self.current_start is None:
            return F.lit(False)
        return F.coalesce(day.between(F.lit(self.current_start), F.lit(self.current_end)), F.lit(False))


def resolve_periods(order_lines: DataFrame, traffic: DataFrame, ads: DataFrame, days: int = 7) -> Periods:
    """Compute the comparison periods and bring the single row to the driver.

    The row is a bounded statistic (five values); having it as literals lets
    the period filters run as plain predicates in every later scan.
    """
    row = comparison_periods(order_lines, traffic, ads, days).first()
    return Periods(row["current_start"], row["current_end"], row["previous_start"], row["previous_end"],
                   bool(row["has_comparison"]))
