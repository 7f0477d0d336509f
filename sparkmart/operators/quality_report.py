"""The full quality report over the three retail tables.

Per table, one aggregation pass computes every rule count, the null count
of every column and approximate quartiles of the numeric fields; a second
pass counts extreme outliers against those quartiles.  Both passes reduce
the table to a single row of fixed width, so only a bounded row of numbers
reaches the driver, where the (bounded) issue list is assembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions.parsing import (
    FULFILLED_STATUSES,
    blank_to_null,
    money_or_zero,
    parse_day,
    parse_money,
)
from sparkmart.functions.ratios import safe_div
from sparkmart.operators.periods import resolve_periods, retail_day_ranges
from sparkmart.operators.quality import REQUIRED_FIELDS

# Numeric fields checked per table (value expression builders).
_ORDER_NUMERIC = {
    "quantity": lambda: F.col("quantity"),
    "payment_amount": lambda: parse_money("payment_amount"),
    "refund_amount": lambda: parse_money("refund_amount"),
}
_TRAFFIC_NUMERIC = {c: (lambda c=c: F.col(c)) for c in
                    ("impressions", "clicks", "visitors", "add_to_cart_users", "payment_buyers")}
_AD_NUMERIC = {c: (lambda c=c: F.col(c)) for c in ("impressions", "clicks", "ad_spend", "ad_orders", "ad_revenue")}
_DAY_COLUMN = {"order_lines": "order_date", "traffic_daily": "stat_date", "ad_daily": "stat_date"}

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("fields", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("auto_fixed", T.BooleanType()),
])


def coverage_checks(order_lines: DataFrame, traffic: DataFrame, ads: DataFrame) -> DataFrame:
    """Product id coverage between tables (trimmed ids; NULL and empty ignored)."""

    def ids(df: DataFrame) -> DataFrame:
        return df.select(blank_to_null("product_id").alias("pid")).where(F.col("pid").isNotNull()).distinct()

    def check(name: str, base: DataFrame, other: DataFrame) -> DataFrame:
        covered = base.join(other.withColumn("hit", F.lit(1)), "pid", "left")
        agg = covered.agg(F.count(F.lit(1)).alias("base"), F.count("hit").alias("covered"))
        cov = safe_div(F.col("covered").cast("double"), F.col("base"))
        return agg.select(F.lit(name).alias("check"), F.col("base").cast("long"), F.col("covered").cast("long"),
                          cov.alias("coverage"), F.coalesce(cov < 0.8, F.lit(False)).alias("warning"))

    t, o, a = ids(traffic), ids(order_lines), ids(ads)
    return check("traffic_to_orders", t, o).unionByName(check("ads_to_traffic", a, t))


def _table_pass(name: str, df: DataFrame, numeric: dict) -> dict:
    """First pass: rule counts, null counts and approximate quartiles of one table."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    day = parse_day(_DAY_COLUMN[name])
    aggs.append(F.count(F.when(day.isNull(), 1)).alias("invalid_date"))
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}"))
    for c, v in numeric.items():
        val = v()
        aggs.append(F.count(F.when(val < 0, 1)).alias(f"neg__{c}"))
        if isinstance(df.schema[c].dataType, T.StringType):
            aggs.append(F.count(F.when(F.col(c).isNotNull() & val.isNull(), 1)).alias(f"nonnum__{c}"))
        aggs.append(F.count(val).alias(f"n__{c}"))
        aggs.append(F.percentile_approx(val, [0.25, 0.75], 10000).alias(f"q__{c}"))
    aggs.append(F.count(F.when(blank_to_null("product_id").isNull(), 1)).alias("empty_product_id"))
    if name == "order_lines":
        pay, refund = money_or_zero("payment_amount"), money_or_zero("refund_amount")
        fulfilled = F.coalesce(F.trim("order_status").isin(*FULFILLED_STATUSES), F.lit(False))
        aggs.append(F.count(F.when(refund > pay, 1)).alias("refund_gt_payment"))
        aggs.append(F.count(F.when((pay == 0) & fulfilled, 1)).alias("zero_payment_completed"))
    stats = df.agg(*aggs).first().asDict()
    dup = 0
    if name == "order_lines":
        per_id = df.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        dup = per_id.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("d")).first()["d"] or 0
    stats["duplicate_order_id"] = int(dup)
    return stats


def _outlier_pass(df: DataFrame, numeric: dict, stats: dict) -> dict:
    """Second pass: values beyond 3×IQR of each numeric field (needs ≥ 8 values and IQR ≠ 0)."""
    aggs = []
    for c, v in numeric.items():
        q = stats.get(f"q__{c}")
        if not q or q[0] is None or stats[f"n__{c}"] < 8:
            continue
        q1, q3 = q
        iqr = q3 - q1
        if iqr == 0:
            continue
        val = v()
        aggs.append(F.count(F.when((val < q1 - 3 * iqr) | (val > q3 + 3 * iqr), 1)).alias(c))
    return df.agg(*aggs).first().asDict() if aggs else {}


def _table_issues(name: str, df: DataFrame, numeric: dict) -> list[tuple]:
    issues: list[tuple] = []
    missing = [f for f in REQUIRED_FIELDS[name] if f not in df.columns]
    if missing:
        return [(name, "missing_required_fields", "critical", ",".join(missing), len(missing), 0, False)]
    stats = _table_pass(name, df, numeric)
    total = int(stats["rows"])

    def add(issue, sev, fields, count, fixed=False):
        if count:
            issues.append((name, issue, sev, fields, int(count), total, fixed))

    add("invalid_date", "critical", _DAY_COLUMN[name], stats["invalid_date"])
    for c in numeric:
        if f"nonnum__{c}" in stats:
            sev = "critical" if c in ("payment_amount", "refund_amount", "ad_spend", "ad_revenue") else "warning"
            add("non_numeric_value", sev, c, stats[f"nonnum__{c}"])
        add("negative_value", "warning", c, stats[f"neg__{c}"])
    add("duplicate_order_id", "warning", "order_id", stats["duplicate_order_id"], fixed=True)
    add("empty_product_id", "critical", "product_id", stats["empty_product_id"])
    add("refund_gt_payment", "warning", "refund_amount,payment_amount", stats.get("refund_gt_payment", 0))
    add("zero_payment_completed", "warning", "payment_amount,order_status", stats.get("zero_payment_completed", 0))
    for c in df.columns:
        nulls = stats[f"null__{c}"]
        if total and nulls / total >= 0.30:
            add("high_null_ratio", "warning", c, nulls)
    if total < 20:
        issues.append((name, "too_few_rows", "warning", "", total, total, False))
    for c, n in _outlier_pass(df, numeric, stats).items():
        add("extreme_outlier", "info", c, n)
    return issues


def retail_quality_report(order_lines: DataFrame, traffic: DataFrame, ads: DataFrame) -> DataFrame:
    """All quality issues of the three tables plus cross-table checks, with ``blocking``.

    ``blocking`` (same on every row) is true when any critical issue is not
    auto-fixed: analysis must stop before the diagnosis rules.  A table that
    lacks required columns ends the checks across tables; tables without any
    issue give one row ``none``.
    """
    spark = order_lines.sparkSession
    issues = (
        _table_issues("order_lines", order_lines, _ORDER_NUMERIC)
        + _table_issues("traffic_daily", traffic, _TRAFFIC_NUMERIC)
        + _table_issues("ad_daily", ads, _AD_NUMERIC)
    )
    if not any(i[1] == "missing_required_fields" for i in issues):
        issues += _cross_table_issues(order_lines, traffic, ads)
    blocking = any(i[2] == "critical" and not i[6] for i in issues)
    report = spark.createDataFrame(issues or [("all", "none", "info", "", 0, 0, False)], REPORT_SCHEMA)
    return report.withColumn("blocking", F.lit(blocking))


def _cross_table_issues(order_lines: DataFrame, traffic: DataFrame, ads: DataFrame) -> list[tuple]:
    """Periods and products that don't fit together between the tables."""
    issues = []
    periods = resolve_periods(order_lines, traffic, ads, 7)
    if periods.current_start is not None and not periods.has_comparison:
        issues.append(("all", "missing_comparison_period", "warning", "date", 0, 0, False))
    bounds = [(r["first_day"], r["last_day"]) for r in retail_day_ranges(order_lines, traffic, ads)
              .where(F.col("source") != "all").collect() if r["first_day"] is not None]
    if len(bounds) >= 2 and (len({b[0] for b in bounds}) > 1 or len({b[1] for b in bounds}) > 1):
        issues.append(("all", "date_range_mismatch", "warning", "date", 0, 0, False))
    for row in coverage_checks(order_lines, traffic, ads).collect():
        if row["warning"]:
            name = "traffic_order_product_coverage" if row["check"] == "traffic_to_orders" else "ad_traffic_product_coverage"
            issues.append(("all", name, "warning", "product_id", int(row["covered"]), int(row["base"]), False))
    return issues
