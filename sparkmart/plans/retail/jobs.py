"""Retail metric jobs: orders, traffic, ads, periods, rankings and funnels.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Orders are
always reduced to their effective state first (latest exported line per
order, kept when its status counts as paid); traffic and ad rows count as
exported, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.functions.formatting import format_metric, kpi_display
from sparkmart.functions.parsing import (
    money_or_zero,
    parse_day,
    parse_money,
    status_is_fulfilled,
    status_is_paid,
    channel_key,
    blank_to_null,
)
from sparkmart.functions.ratios import pct_change, safe_div
from sparkmart.operators import metrics as M
from sparkmart.operators.orders import (
    ORDER_FACT_COLUMNS,
    effective_orders as _effective,
    latest_line_per_order,
    order_facts,
)
from sparkmart.operators.periods import (
    Periods,
    comparison_periods as _comparison_periods,
    resolve_periods,
    retail_day_ranges,
)
from sparkmart.operators.quality import order_quality_counts as _order_quality_counts
from sparkmart.sources.tables import read_table, table_path


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "traffic_daily"),
        read_table(spark, data_dir, "ad_daily"),
    )


# --------------------------------------------------------------------------- ingest

def normalized_orders(order_lines: DataFrame) -> DataFrame:
    """The standard order table: one row per exported line, parsed and normalised."""
    return order_lines.select(
        "line_id", "shop_id",
        parse_day("order_date").alias("order_day"),
        "order_id",
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("buyer_id").alias("buyer_id"),
        "quantity",
        parse_money("payment_amount").alias("payment_amount"),
        parse_money("refund_amount").alias("refund_amount"),
        F.trim("order_status").alias("order_status"),
        status_is_paid("order_status").alias("status_valid"),
    )


def ingest_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised order table (see :func:`write_order_table` for the persisted form)."""
    return normalized_orders(read_table(spark, data_dir, "order_lines"))


def write_order_table(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the normalised order table partitioned by order day, and its quality report.

    Both outputs are replaced on every run (dynamic partition overwrite is
    not used: a rerun must also drop days that vanished from the input).
    """
    from sparkmart.operators.quality_report import retail_quality_report as _report

    orders = ingest_order_exports(spark, data_dir)
    target = f"{out_dir.rstrip('/')}/orders"
    report_path = f"{out_dir.rstrip('/')}/quality_report"
    (orders.repartition("order_day").write.mode("overwrite").partitionBy("order_day").parquet(target))
    ol, tr, ad = _tables(spark, data_dir)
    _report(ol, tr, ad).coalesce(1).write.mode("overwrite").parquet(report_path)
    return {"orders": target, "quality_report": report_path}


# --------------------------------------------------------------------------- totals

def effective_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every paid order, one row per order id."""
    return _effective(read_table(spark, data_dir, "order_lines")).select(*ORDER_FACT_COLUMNS)


def order_metrics_wide(order_lines: DataFrame) -> DataFrame:
    return M.order_metrics_by(_effective(order_lines), ["shop_id"])


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight order metrics per shop over all days (long: shop_id, metric, value)."""
    wide = order_metrics_wide(read_table(spark, data_dir, "order_lines"))
    return M.to_long(wide, ["shop_id"], M.ORDER_METRICS)


def traffic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight traffic metrics per shop over all rows (long)."""
    wide = M.traffic_metrics_by(read_table(spark, data_dir, "traffic_daily"), ["shop_id"])
    return M.to_long(wide, ["shop_id"], M.TRAFFIC_METRICS)


def ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven advertising metrics per shop over all rows (long)."""
    wide = M.ad_metrics_by(read_table(spark, data_dir, "ad_daily"), ["shop_id"])
    return M.to_long(wide, ["shop_id"], M.AD_METRICS)


def daily_order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paid GMV, refunds and net sales per shop; orders without a readable day are left out."""
    eff = _effective(read_table(spark, data_dir, "order_lines")).where(F.col("order_day").isNotNull())
    return daily_series_of(eff)


def daily_series_of(effective: DataFrame) -> DataFrame:
    agg = effective.groupBy("shop_id", F.col("order_day").alias("day")).agg(
        F.sum("payment_amount").alias("paid_gmv"), F.sum("refund_amount").alias("refund_amount")
    )
    return agg.select("shop_id", "day", "paid_gmv", "refund_amount",
                      (F.col("paid_gmv") - F.col("refund_amount")).alias("net_sales"))


def _product_orders(effective: DataFrame) -> DataFrame:
    keys = ["product_id", "product_name"]
    base = effective.groupBy(*keys).agg(
        F.sum("payment_amount").alias("paid_gmv"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum("quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("paid_orders"),
    )
    return base.withColumn("refund_rate", safe_div("refund_amount", "paid_gmv"))


def product_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported product id and name: GMV, refunds, units, orders, refund rate."""
    eff = _effective(read_table(spark, data_dir, "order_lines"), extra=("product_name",))
    return _product_orders(eff).select(
        "product_id", "product_name", "paid_gmv", "refund_amount", "units_sold", "paid_orders", "refund_rate"
    )


def _product_traffic(traffic: DataFrame) -> DataFrame:
    wide = M.traffic_metrics_by(traffic, ["product_id", "product_name"])
    return wide.select("product_id", "product_name", *M.TRAFFIC_COUNTS, "ctr", "payment_conversion_rate")


def product_traffic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported product id and name: traffic sums, CTR and payment conversion."""
    return _product_traffic(read_table(spark, data_dir, "traffic_daily"))


def _campaigns(ads: DataFrame) -> DataFrame:
    keys = ["campaign_id", "campaign_name", "product_id"]
    base = ads.groupBy(*keys).agg(*M.count_sums(M.AD_COUNTS))
    return base.select(*keys, *M.AD_COUNTS, safe_div("ad_revenue", "ad_spend").alias("roas"),
                       safe_div("clicks", "impressions").alias("ad_ctr"))


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, campaign name and promoted product: ad sums, ROAS, CTR."""
    return _campaigns(read_table(spark, data_dir, "ad_daily"))


def product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product traffic left-joined with product order results on product id.

    Both sides are aggregates (one row per product id and name), so the join
    is between two tables bounded by the product catalogue; Spark's adaptive
    planner broadcasts the order side when its measured size allows.
    """
    ol, tr, _ = _tables(spark, data_dir)
    left = _product_traffic(tr)
    right = product_order_metrics(spark, data_dir).select(
        "product_id", F.col("product_name").alias("order_product_name"), "paid_gmv", "refund_amount", "refund_rate"
    )
    joined = left.join(right, on="product_id", how="left")
    return joined.select(
        "product_id", "product_name", *M.TRAFFIC_COUNTS, "ctr", "payment_conversion_rate",
        "order_product_name", "paid_gmv", "refund_amount", "refund_rate",
    )


# --------------------------------------------------------------------------- periods

def data_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last readable day per retail table and over all three."""
    return retail_day_ranges(*_tables(spark, data_dir))


def comparison_periods(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Current period of the latest ``days`` days and the equal span before it."""
    return _comparison_periods(*_tables(spark, data_dir), days=days)


def _compare(wide: DataFrame, exprs_cur: dict[str, Column], exprs_prev: dict[str, Column],
             names: tuple[str, ...], has_comparison: bool) -> DataFrame:
    rows = []
    for n in names:
        prev = exprs_prev[n].cast("double") if has_comparison else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(n).alias("metric"), exprs_cur[n].cast("double").alias("current_value"),
                             prev.alias("previous_value")))
    long = wide.select("shop_id", F.inline(F.array(*rows)))
    return long.withColumn("change", pct_change("current_value", "previous_value"))


def order_period_metrics(order_lines: DataFrame, periods: Periods) -> DataFrame:
    """Order metrics per shop for both periods (long, with change).

    Lines are filtered to the two periods first; the latest line per order is
    then picked inside each period.  Every shop of the table gets its eight
    rows, with zero sums when it has no order in a period.
    """
    facts = order_facts(order_lines).withColumn("period", periods.tag(F.col("order_day")))
    facts = facts.where(F.col("period").isNotNull())
    eff = latest_line_per_order(facts, list(ORDER_FACT_COLUMNS) + ["period"], key=["order_id", "period"])
    eff = eff.where(status_is_paid("order_status"))
    is_cur, is_prev = F.col("period") == "current", F.col("period") == "previous"
    base = eff.groupBy("shop_id").agg(*M.order_base_aggs("c_", is_cur), *M.order_base_aggs("p_", is_prev))
    shops = order_lines.select("shop_id").distinct()
    sums = [f"{p}{b}" for p in ("c_", "p_") for b in ("gmv", "orders", "buyers", "units", "refund")]
    wide = shops.join(base, "shop_id", "left").na.fill(0.0, subset=sums)
    cur = M.order_metric_exprs(lambda b: F.col(f"c_{b}"))
    prev = M.order_metric_exprs(lambda b: F.col(f"p_{b}"))
    return _compare(wide, cur, prev, M.ORDER_METRICS, periods.has_comparison)


def _day_period_sums(df: DataFrame, counts: tuple[str, ...], periods: Periods) -> DataFrame:
    day = parse_day("stat_date")
    tag = periods.tag(day)
    return df.groupBy("shop_id").agg(
        *M.count_sums(counts, "c_", tag == "current"), *M.count_sums(counts, "p_", tag == "previous")
    )


def traffic_period_metrics(traffic: DataFrame, periods: Periods) -> DataFrame:
    wide = _day_period_sums(traffic, M.TRAFFIC_COUNTS, periods)
    cur = M.traffic_metric_exprs(lambda b: F.col(f"c_{b}"))
    prev = M.traffic_metric_exprs(lambda b: F.col(f"p_{b}"))
    return _compare(wide, cur, prev, M.TRAFFIC_METRICS, periods.has_comparison)


def ad_period_metrics(ads: DataFrame, periods: Periods) -> DataFrame:
    wide = _day_period_sums(ads, M.AD_COUNTS, periods)
    cur = M.ad_metric_exprs(lambda b: F.col(f"c_{b}"))
    prev = M.ad_metric_exprs(lambda b: F.col(f"p_{b}"))
    return _compare(wide, cur, prev, M.AD_METRICS, periods.has_comparison)


def period_comparison_of(order_lines: DataFrame, traffic: DataFrame, ads: DataFrame,
                         periods: Periods) -> DataFrame:
    return (
        order_period_metrics(order_lines, periods)
        .unionByName(traffic_period_metrics(traffic, periods))
        .unionByName(ad_period_metrics(ads, periods))
    )


def period_comparison(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per shop, every order, traffic and ad metric in both periods with relative change."""
    ol, tr, ad = _tables(spark, data_dir)
    periods = resolve_periods(ol, tr, ad, days)
    return period_comparison_of(ol, tr, ad, periods)


# Headline cards: metric and display unit, in card order.
KPI_CARDS = (
    ("paid_gmv", "currency"),
    ("net_sales", "currency"),
    ("paid_orders", "count"),
    ("average_order_value", "currency"),
    ("visitors", "count"),
    ("payment_conversion_rate", "percent"),
    ("refund_rate", "percent"),
    ("ad_spend", "currency"),
    ("roas", "ratio"),
)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine headline cards per shop in fixed order, with display text of the current value."""
    comp = period_comparison(spark, data_dir)
    position = F.create_map(*[x for i, (m, _) in enumerate(KPI_CARDS, 1) for x in (F.lit(m), F.lit(i))])
    unit = F.create_map(*[x for m, u in KPI_CARDS for x in (F.lit(m), F.lit(u))])
    cards = comp.where(F.col("metric").isin(*[m for m, _ in KPI_CARDS]))
    return cards.select(
        "shop_id",
        position[F.col("metric")].cast("int").alias("position"),
        "metric", "current_value", "previous_value", "change",
        format_metric(F.col("current_value"), unit[F.col("metric")]).alias("formatted"),
    )


FUNNEL_STAGES = ("impressions", "clicks", "visitors", "add_to_cart_users", "payment_buyers")


def funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, the five traffic stages of the current period with stage-to-stage rates."""
    ol, tr, ad = _tables(spark, data_dir)
    periods = resolve_periods(ol, tr, ad, 7)
    in_cur = periods.in_current(parse_day("stat_date"))
    sums = tr.groupBy("shop_id").agg(*M.count_sums(FUNNEL_STAGES, "", in_cur))
    rows = []
    for i, s in enumerate(FUNNEL_STAGES):
        rate = F.lit(None).cast("double") if i == 0 else safe_div(F.col(s), F.col(FUNNEL_STAGES[i - 1]))
        rows.append(F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"),
                             F.col(s).alias("value"), rate.alias("rate_from_previous")))
    return sums.select("shop_id", F.inline(F.array(*rows)))


def _top(df: DataFrame, ranking: str, order: list[Column], value: Column, n: int = 20) -> DataFrame:
    """First ``n`` rows by ``order`` (distributed top-k, then ranks on ≤ n rows)."""
    ordered = df.orderBy(*order, F.col("entity_id").asc_nulls_last(), F.col("entity_name").asc_nulls_last()).limit(n)
    w = Window.orderBy(*order, F.col("entity_id").asc_nulls_last(), F.col("entity_name").asc_nulls_last())
    return ordered.select(
        F.lit(ranking).alias("ranking"), F.row_number().over(w).alias("rank"),
        "entity_id", "entity_name", F.round(value, 6).alias("value"),
    )


def metric_rankings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top products by GMV, high-traffic low-conversion products, weakest campaigns, top refunds."""
    ol, tr, ad = _tables(spark, data_dir)
    periods = resolve_periods(ol, tr, ad, 7)
    eff = _effective(ol, extra=("product_name",), where=periods.in_current(F.col("order_day")))
    prod = _product_orders(eff).select(F.col("product_id").alias("entity_id"),
                                       F.col("product_name").alias("entity_name"), "paid_gmv", "refund_amount")
    traffic = _product_traffic(tr.where(periods.in_current(parse_day("stat_date")))).select(
        F.col("product_id").alias("entity_id"), F.col("product_name").alias("entity_name"),
        "visitors", "payment_conversion_rate")
    camps = _campaigns(ad.where(periods.in_current(parse_day("stat_date")))).select(
        F.col("campaign_id").alias("entity_id"), F.col("campaign_name").alias("entity_name"), "roas")
    return (
        _top(prod, "gmv", [F.col("paid_gmv").desc()], F.col("paid_gmv"), n)
        .unionByName(_top(traffic, "traffic_low_conversion",
                          [F.col("visitors").desc(), F.col("payment_conversion_rate").asc_nulls_last()],
                          F.col("visitors"), n))
        .unionByName(_top(camps, "roas", [F.col("roas").asc_nulls_last()], F.col("roas"), n))
        .unionByName(_top(prod, "refund", [F.col("refund_amount").desc()], F.col("refund_amount"), n))
    )


FUNNEL_ORDER_STAGES = ("placed", "paid", "fulfilled", "kept")


def channel_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed → paid → fulfilled → kept orders per sales channel, judged by each order's latest line."""
    ol = read_table(spark, data_dir, "order_lines")
    latest = latest_line_per_order(ol, ["order_id", "line_id", "channel", "order_status", "refund_amount"])
    paid = status_is_paid("order_status")
    fulfilled = status_is_fulfilled("order_status")
    kept = fulfilled & (money_or_zero("refund_amount") == 0)
    counts = latest.groupBy(channel_key("channel").alias("segment")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count(F.when(paid, 1)).alias("paid"),
        F.count(F.when(fulfilled, 1)).alias("fulfilled"),
        F.count(F.when(kept, 1)).alias("kept"),
    )
    rows = []
    for i, s in enumerate(FUNNEL_ORDER_STAGES):
        prev = F.col(FUNNEL_ORDER_STAGES[i - 1]) if i else F.col(s)
        step = F.lit(1.0) if i == 0 else safe_div(F.col(s).cast("double"), prev)
        lost = F.lit(0).cast("long") if i == 0 else (prev - F.col(s)).cast("long")
        rows.append(F.struct(
            F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(s).cast("long").alias("orders"),
            step.cast("double").alias("step_rate"),
            safe_div(F.col(s).cast("double"), F.col("placed")).alias("cumulative_rate"),
            lost.alias("lost"),
        ))
    return counts.select("segment", F.inline(F.array(*rows)))


def order_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, lines breaking each order data-quality rule, before deduplication."""
    return _order_quality_counts(read_table(spark, data_dir, "order_lines"))


def kpi_value_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each shop's paid GMV (亿 / 万 units, integers or two decimals)."""
    wide = order_metrics_wide(read_table(spark, data_dir, "order_lines"))
    return wide.select("shop_id", F.col("paid_gmv").alias("value"), kpi_display(F.col("paid_gmv")).alias("display"))


def top_shops_bar(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` shops with the highest paid GMV, ranked."""
    wide = order_metrics_wide(read_table(spark, data_dir, "order_lines"))
    order = [F.col("paid_gmv").desc(), F.col("shop_id").asc()]
    top = wide.select("shop_id", "paid_gmv").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "shop_id",
                      F.col("paid_gmv").alias("value"))


def net_sales_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: paid GMV, minus refunds, ending at net sales."""
    wide = order_metrics_wide(read_table(spark, data_dir, "order_lines"))
    g, r, n = F.col("paid_gmv"), F.col("refund_amount"), F.col("net_sales")
    def step(i: int, label: str, kind: str, delta: Column, running: Column) -> Column:
        return F.struct(F.lit(i).alias("step"), F.lit(label).alias("label"), F.lit(kind).alias("kind"),
                        delta.alias("delta"), running.alias("running"))

    steps = F.array(
        step(1, "paid_gmv", "absolute", g, g),
        step(2, "refunds", "relative", -r, g - r),
        step(3, "net_sales", "total", n, n),
    )
    return wide.select("shop_id", F.inline(steps))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of traffic products that have orders, and of advertised products that have traffic."""
    from sparkmart.operators.quality_report import coverage_checks

    return coverage_checks(*_tables(spark, data_dir))


def retail_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full quality report over the three retail tables, with ``blocking``."""
    from sparkmart.operators.quality_report import retail_quality_report as _report

    names = ("order_lines", "traffic_daily", "ad_daily")
    stored = [spark.read.parquet(table_path(data_dir, n)).columns for n in names]
    # Reading by the declared schema adds columns that the files lack; the report must miss them.
    return _report(*[t.select(*[c for c in t.columns if c in s]) for t, s in zip(_tables(spark, data_dir), stored)])


def approx_distinct_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per shop and month (HyperLogLog++, relative error ``rsd``)."""
    ol = read_table(spark, data_dir, "order_lines")
    day = parse_day("order_date")
    rows = ol.where(F.col("buyer_id").isNotNull()).select("shop_id", "buyer_id", F.trunc(day, "month").alias("month"))
    rows = rows.where(F.col("month").isNotNull())
    return rows.groupBy("shop_id", "month").agg(F.approx_count_distinct("buyer_id", rsd).alias("buyers"))
