"""Data-quality checks of the retail tables.

All per-row rules of a table are evaluated in one aggregation pass
(conditional sums).  Duplicate order ids need the count of each id over
the whole table; that count is taken on ``(shop_id, order_id)`` groups
first, so a hot order id is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.functions.parsing import (
    FULFILLED_STATUSES,
    money_or_zero,
    parse_day,
    parse_money,
)

# Per-line order rules: name, severity.
ORDER_LINE_RULES = (
    ("invalid_date", "critical"),
    ("non_numeric_payment", "critical"),
    ("non_numeric_refund", "critical"),
    ("negative_quantity", "warning"),
    ("negative_payment", "warning"),
    ("negative_refund", "warning"),
    ("duplicate_order_id", "warning"),
    ("empty_product_id", "critical"),
    ("refund_gt_payment", "warning"),
    ("zero_payment_completed", "warning"),
)

# Columns each retail role must have.
REQUIRED_FIELDS = {
    "order_lines": ("order_date", "order_id", "product_id", "buyer_id", "quantity", "payment_amount", "order_status"),
    "traffic_daily": ("stat_date", "product_id", "visitors", "payment_buyers"),
    "ad_daily": ("stat_date", "campaign_id", "product_id", "ad_spend", "ad_revenue"),
}

# Money columns whose unreadable values are critical.
CRITICAL_NUMERIC = ("payment_amount", "refund_amount", "ad_spend", "ad_revenue")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def order_line_flags(order_lines: DataFrame) -> DataFrame:
    """One row per line with a 0/1 flag per line rule (duplicates excluded)."""
    pay_text, refund_text = F.col("payment_amount"), F.col("refund_amount")
    pay, refund = parse_money(pay_text), parse_money(refund_text)
    status = F.trim("order_status")
    return order_lines.select(
        "shop_id", "order_id",
        _flag(parse_day("order_date").isNull()).alias("invalid_date"),
        _flag(pay_text.isNotNull() & pay.isNull()).alias("non_numeric_payment"),
        _flag(refund_text.isNotNull() & refund.isNull()).alias("non_numeric_refund"),
        _flag(F.col("quantity") < 0).alias("negative_quantity"),
        _flag(pay < 0).alias("negative_payment"),
        _flag(refund < 0).alias("negative_refund"),
        _flag(F.col("product_id").isNull() | (F.trim("product_id") == "")).alias("empty_product_id"),
        _flag(money_or_zero(refund_text) > money_or_zero(pay_text)).alias("refund_gt_payment"),
        _flag((money_or_zero(pay_text) == 0) & F.coalesce(status.isin(*FULFILLED_STATUSES), F.lit(False)))
        .alias("zero_payment_completed"),
    )


def order_quality_counts(order_lines: DataFrame) -> DataFrame:
    """Per shop and broken rule: lines breaking it (count > 0 only) and the shop's line count."""
    per_line = [r for r, _ in ORDER_LINE_RULES if r != "duplicate_order_id"]
    flags = order_line_flags(order_lines)
    # Collapse lines to (shop, order) groups: partial aggregation absorbs hot ids.
    per_order = flags.groupBy("shop_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(r).alias(r) for r in per_line]
    )
    id_lines = F.sum("lines").over(Window.partitionBy("order_id"))
    per_order = per_order.withColumn(
        "duplicate_order_id", F.when(F.col("order_id").isNull() | (id_lines > 1), F.col("lines")).otherwise(0)
    )
    per_shop = per_order.groupBy("shop_id").agg(
        F.sum("lines").alias("total"),
        *[F.sum(r).alias(r) for r, _ in ORDER_LINE_RULES],
    )
    stacked = F.inline(F.array(*[
        F.struct(F.lit(r).alias("issue"), F.lit(sev).alias("severity"), F.col(r).cast("long").alias("count"))
        for r, sev in ORDER_LINE_RULES
    ]))
    return (
        per_shop.select("shop_id", F.col("total").cast("long").alias("total"), stacked)
        .where(F.col("count") > 0)
        .select("shop_id", "issue", "severity", "count", "total")
    )
