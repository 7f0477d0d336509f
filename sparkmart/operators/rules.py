"""Period-over-period diagnosis rules.

Rules are boolean expressions over one row per shop that carries the
current value and the relative change of every metric.  A comparison with
a NULL change is false, never unknown.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.metrics import AD_METRICS, ORDER_METRICS, TRAFFIC_METRICS

ALL_METRICS = tuple(dict.fromkeys(ORDER_METRICS + TRAFFIC_METRICS + AD_METRICS))


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def c(metric: str) -> Column:
    return F.col(f"chg_{metric}")


def cur(metric: str) -> Column:
    return F.col(f"cur_{metric}")


class Rule(NamedTuple):
    """A rule's texts, how strongly a hit counts (None: by the size of the drops), the metrics
    that a hit reports with their change, and the job whose table breaks that change down."""

    name: str
    id: str
    title: str
    severity: str
    strength: float | None
    metrics: tuple[str, ...]
    details: str


RULE_INFO = (
    Rule("gmv_drop_conversion", "R1", "Same visitors, fewer sales", "high", None, ("paid_gmv", "visitors", "payment_conversion_rate"),
         "gmv_change_drivers by conversion_effect"),
    Rule("traffic_up_sales_flat", "R2", "New visitors do not buy", "medium", 0.8, ("visitors", "paid_gmv", "payment_conversion_rate"),
         "gmv_change_drivers, products with a high traffic_effect and a negative conversion_effect"),
    Rule("ad_efficiency_drop", "R3", "Advertising earns less per yuan", "high", 0.9, ("ad_spend", "ad_revenue", "roas"),
         "campaign_portfolio by spend_share and roas"),
    Rule("refund_risk", "R5", "Refunds are high", "high", 0.85, ("refund_rate", "refund_amount", "paid_gmv"), "product_order_metrics by refund_rate"),
    Rule("ctr_drop", "R7", "Fewer viewers click", "medium", 0.7, ("ctr", "impressions", "clicks"), "product_traffic_metrics by impressions and ctr"),
    Rule("checkout_drop", "R8", "Carts are left unpaid", "medium", 0.75, ("add_to_cart_users", "payment_buyers"), "channel_step_funnel by loss"),
)


def percent(share: Column) -> Column:
    return F.format_string("%.1f %%", share * 100)


def advice(rule: Rule) -> Column:
    """What moved, in numbers, and where to look next."""
    moved = [F.concat(F.lit(f"{m} "), F.when(c(m) >= 0, "+").otherwise(""), F.coalesce(percent(c(m)), F.lit("without earlier value"))) for m in rule.metrics]
    return F.concat(F.concat_ws(", ", *moved), F.lit(f": see {rule.details}"))


RULE_NAMES = tuple(r.name for r in RULE_INFO)


def rule_conditions() -> dict[str, Column]:
    """The comparison rules as boolean columns (NULL-safe)."""
    return {
        "gmv_drop_conversion": _true(c("paid_gmv") < -0.20) & _true(F.abs(c("visitors")) <= 0.05)
        & _true(c("payment_conversion_rate") < -0.15),
        "traffic_up_sales_flat": _true(c("visitors") > 0.20) & _true(c("paid_gmv") < 0.05)
        & _true(c("payment_conversion_rate") < -0.10),
        "ad_efficiency_drop": (_true(c("ad_spend") > 0.20) & _true(c("ad_revenue") < 0)) | _true(c("roas") < -0.20),
        "refund_risk": _true(cur("refund_rate") > 0.15) | _true(c("refund_rate") > 0.02),
        "ctr_drop": _true(cur("impressions") > 0) & _true(c("ctr") < -0.15),
        "checkout_drop": _true(c("add_to_cart_users") >= -0.05) & _true(c("payment_buyers") < -0.15),
    }


def rule_strength(rule: str) -> Column:
    """How strongly a fired rule matches (0…1), used by the confidence score."""
    for info in RULE_INFO:
        if info.name == rule and info.strength is not None:
            return F.lit(info.strength)
    # The conversion rule grows with the size of both drops.
    return F.least(F.lit(1.0), F.abs(c("paid_gmv")) / 0.35 + F.abs(c("payment_conversion_rate")) / 0.35)


def comparison_wide(comparison_long: DataFrame) -> DataFrame:
    """Long period comparison to one row per shop with ``cur_<m>`` and ``chg_<m>`` columns.

    Conditional aggregation with a fixed metric list (no pivot discovery job).
    """
    aggs = []
    for m in ALL_METRICS:
        is_m = F.col("metric") == m
        aggs.append(F.max(F.when(is_m, F.col("current_value"))).alias(f"cur_{m}"))
        aggs.append(F.max(F.when(is_m, F.col("previous_value"))).alias(f"prev_{m}"))
        aggs.append(F.max(F.when(is_m, F.col("change"))).alias(f"chg_{m}"))
    return comparison_long.groupBy("shop_id").agg(*aggs)


def rule_hits(wide: DataFrame) -> DataFrame:
    """One row per shop and rule: ``fired``."""
    conds = rule_conditions()
    return wide.select(
        "shop_id",
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), conds[r].alias("fired")) for r in RULE_NAMES])),
    )
