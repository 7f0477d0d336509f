"""Retail metric definitions and their aggregation.

Each metric family is defined once, as expressions over a few additive base
sums.  Jobs aggregate the base sums (partial aggregation before the shuffle)
and derive the ratios afterwards, so the same definitions serve totals per
shop, per product, per campaign, per period and per streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.ratios import safe_div

# Order metrics, in report order.
ORDER_METRICS = (
    "paid_gmv", "paid_orders", "paid_buyers", "units_sold",
    "refund_amount", "net_sales", "average_order_value", "refund_rate",
)
# Traffic metrics, in report order.
TRAFFIC_METRICS = (
    "impressions", "clicks", "visitors", "add_to_cart_users", "payment_buyers",
    "ctr", "add_to_cart_rate", "payment_conversion_rate",
)
# Advertising metrics, in report order.
AD_METRICS = (
    "ad_spend", "ad_revenue", "ad_ctr", "cpc", "ad_conversion_rate", "roas", "ad_net_return_rate",
)

TRAFFIC_COUNTS = ("impressions", "clicks", "visitors", "add_to_cart_users", "payment_buyers")
AD_COUNTS = ("impressions", "clicks", "ad_spend", "ad_orders", "ad_revenue")

Getter = Callable[[str], Column]


def order_base_aggs(prefix: str = "", cond: Column | None = None) -> list[Column]:
    """Additive sums behind the order metrics, over effective orders.

    Rows are effective orders (one per order id), so counting rows counts
    distinct orders.  ``cond`` restricts the rows (conditional aggregation).
    """
    def s(c):
        v = F.col(c) if cond is None else F.when(cond, F.col(c))
        return F.coalesce(F.sum(v), F.lit(0.0))
    one = F.lit(1) if cond is None else F.when(cond, F.lit(1))
    buyer = F.col("buyer_id") if cond is None else F.when(cond, F.col("buyer_id"))
    return [
        s("payment_amount").alias(f"{prefix}gmv"),
        F.count(one).cast("double").alias(f"{prefix}orders"),
        F.countDistinct(buyer).cast("double").alias(f"{prefix}buyers"),
        s("quantity").alias(f"{prefix}units"),
        s("refund_amount").alias(f"{prefix}refund"),
    ]


def order_metric_exprs(g: Getter) -> dict[str, Column]:
    """The eight order metrics from the base sums (``g(name)`` gives a sum column)."""
    return {
        "paid_gmv": g("gmv"),
        "paid_orders": g("orders"),
        "paid_buyers": g("buyers"),
        "units_sold": g("units"),
        "refund_amount": g("refund"),
        "net_sales": g("gmv") - g("refund"),
        "average_order_value": safe_div(g("gmv"), g("orders")),
        "refund_rate": safe_div(g("refund"), g("gmv")),
    }


def count_sums(columns: tuple[str, ...], prefix: str = "", cond: Column | None = None) -> list[Column]:
    """Sums of count columns with NULL counted as 0 (conditional when ``cond``)."""
    out = []
    for c in columns:
        v = F.coalesce(F.col(c), F.lit(0.0))
        if cond is not None:
            v = F.when(cond, v).otherwise(F.lit(0.0))
        out.append(F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{prefix}{c}"))
    return out


def traffic_metric_exprs(g: Getter) -> dict[str, Column]:
    """The eight traffic metrics from the count sums."""
    out = {c: g(c) for c in TRAFFIC_COUNTS}
    out["ctr"] = safe_div(g("clicks"), g("impressions"))
    out["add_to_cart_rate"] = safe_div(g("add_to_cart_users"), g("visitors"))
    out["payment_conversion_rate"] = safe_div(g("payment_buyers"), g("visitors"))
    return out


def ad_metric_exprs(g: Getter) -> dict[str, Column]:
    """The seven advertising metrics from the sums."""
    return {
        "ad_spend": g("ad_spend"),
        "ad_revenue": g("ad_revenue"),
        "ad_ctr": safe_div(g("clicks"), g("impressions")),
        "cpc": safe_div(g("ad_spend"), g("clicks")),
        "ad_conversion_rate": safe_div(g("ad_orders"), g("clicks")),
        "roas": safe_div(g("ad_revenue"), g("ad_spend")),
        "ad_net_return_rate": safe_div(g("ad_revenue") - g("ad_spend"), g("ad_spend")),
    }


def to_long(wide: DataFrame, keys: list[str], metrics: tuple[str, ...] | list[str],
            value_name: str = "value") -> DataFrame:
    """Wide metric columns to ``(keys…, metric, value)`` rows, one per metric."""
    return wide.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        keys, list(metrics), "metric", value_name
    )


def order_metrics_by(effective: DataFrame, keys: list[str]) -> DataFrame:
    """Order metrics per group of effective orders (wide: one column per metric)."""
    base = effective.groupBy(*keys).agg(*order_base_aggs())
    return base.select(*keys, *[e.alias(n) for n, e in order_metric_exprs(F.col).items()])


def traffic_metrics_by(traffic: DataFrame, keys: list[str]) -> DataFrame:
    """Traffic metrics per group of traffic rows (wide)."""
    base = traffic.groupBy(*keys).agg(*count_sums(TRAFFIC_COUNTS))
    return base.select(*keys, *[e.alias(n) for n, e in traffic_metric_exprs(F.col).items()])


def ad_metrics_by(ads: DataFrame, keys: list[str]) -> DataFrame:
    """Advertising metrics per group of ad rows (wide)."""
    base = ads.groupBy(*keys).agg(*count_sums(AD_COUNTS))
    return base.select(*keys, *[e.alias(n) for n, e in ad_metric_exprs(F.col).items()])
