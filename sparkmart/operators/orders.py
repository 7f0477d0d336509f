"""Order lines to orders.

An order is exported again on later lines whenever its status, amount or
refund changes; the line with the greatest ``line_id`` is the order's
current state.  :func:`latest_line_per_order` picks it with one grouped
``max`` over a struct that leads with ``line_id``.  That is an aggregate,
not a window, so Spark combines each order's lines inside every map task
before the shuffle: an order exported a million times still costs one row
per task in the exchange, and no task ever holds a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.parsing import money_or_zero, parse_day, parse_money, status_is_paid

# Columns of the standard order table that the retail jobs read.
ORDER_FACT_COLUMNS = (
    "order_id", "line_id", "shop_id", "order_day", "product_id", "buyer_id",
    "quantity", "payment_amount", "refund_amount", "order_status",
)


def latest_line_per_order(lines: DataFrame, columns: list[str] | tuple[str, ...], where: Column | None = None,
                          key: str | list[str] = "order_id") -> DataFrame:
    """One row per order: the requested columns of its line with the greatest line_id.

    ``where`` restricts which lines compete (for example only lines of a
    period); orders without such a line disappear.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys and c != "line_id"]
    packed = F.struct(F.col("line_id"), *[F.col(c) for c in payload])
    if where is not None:
        packed = F.when(where, packed)
    latest = lines.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    if where is not None:
        latest = latest.where(F.col("_latest").isNotNull())
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in ["line_id", *payload]])


def order_facts(order_lines: DataFrame) -> DataFrame:
    """Order lines with parsed day and money, ready for the latest-line pick.

    Money that is not a plain decimal counts 0, a missing quantity counts 0;
    ``paid`` tells whether the trimmed status is a paid status.
    """
    return order_lines.select(
        "order_id", "line_id", "shop_id",
        parse_day("order_date").alias("order_day"),
        "product_id", "buyer_id",
        F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"),
        F.coalesce(parse_money("payment_amount"), F.lit(0.0)).alias("payment_amount"),
        F.coalesce(parse_money("refund_amount"), F.lit(0.0)).alias("refund_amount"),
        F.trim("order_status").alias("order_status"),
        "channel", "ship_city", "product_name",
    )


def effective_orders(order_lines: DataFrame, extra: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Current state of every paid order.

    For each order_id the line with the greatest line_id wins, whatever its
    status; the order is kept only when that line's trimmed status is a paid
    status.  ``extra`` adds raw columns (``channel``, ``ship_city``,
    ``product_name``); ``where`` filters lines before the pick and may use
    ``order_day``.  Day and money texts are parsed after the pick, so the
    parsing runs once per order rather than once per exported line.
    """
    raw = ["order_id", "line_id", "shop_id", "order_date", "product_id", "buyer_id", "quantity",
           "payment_amount", "refund_amount", "order_status", *extra]
    src = order_lines
    if where is not None:
        src = src.withColumn("order_day", parse_day("order_date"))
    latest = latest_line_per_order(src, raw, where=where).where(status_is_paid("order_status"))
    return latest.select(
        "order_id", "line_id", "shop_id", parse_day("order_date").alias("order_day"), "product_id", "buyer_id",
        F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"),
        money_or_zero("payment_amount").alias("payment_amount"),
        money_or_zero("refund_amount").alias("refund_amount"),
        F.trim("order_status").alias("order_status"),
        *extra,
    )
