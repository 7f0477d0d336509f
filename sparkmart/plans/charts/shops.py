"""Charts of shops and campaigns: sales beside traffic and advertising, by day, category, campaign and place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.parsing import blank_to_null, parse_day, status_is_paid
from sparkmart.functions.ratios import safe_div
from sparkmart.operators.dimensions import with_category
from sparkmart.operators.metrics import ad_metrics_by, order_metrics_by, traffic_metrics_by
from sparkmart.operators.orders import effective_orders, latest_line_per_order, order_facts
from sparkmart.operators.periods import Periods, resolve_periods
from sparkmart.sources.tables import read_table


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, data_dir, t) for t in ("order_lines", "traffic_daily", "ad_daily"))


def _together(*sources: DataFrame) -> DataFrame:
    """Rows of all sources under each other; what a source lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)


def _counted(*columns: str) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns]


def shop_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, traffic and advertising of each shop side by side, day by day; null where a source has no row."""
    lines, traffic, ads = _sources(spark, data_dir)
    orders = effective_orders(lines).select("shop_id", F.col("order_day").alias("day"), F.col("payment_amount").alias("paid_gmv"), F.lit(1).alias("paid_orders"))
    day = parse_day("stat_date").alias("day")
    rows = _together(orders, traffic.select("shop_id", day, *_counted("visitors", "payment_buyers")),
                     ads.select("shop_id", day, *_counted("ad_spend", "ad_revenue"))).where("day is not null")
    sums = rows.groupBy("shop_id", "day").agg(*[F.sum(c).alias(c) for c in rows.columns[2:]])
    return sums.select("shop_id", "day", "paid_gmv", "paid_orders", "visitors", "payment_buyers",
                       safe_div("payment_buyers", "visitors").alias("payment_conversion_rate"), "ad_spend", "ad_revenue",
                       safe_div("ad_revenue", "ad_spend").alias("roas"))


def _orders_by_period(lines: DataFrame, periods: Periods) -> DataFrame:
    """The order lines of both periods, reduced to the effective orders of each."""
    facts = order_facts(lines).withColumn("period", periods.tag(F.col("order_day"))).where("period is not null")
    columns = ["shop_id", "product_id", "payment_amount", "refund_amount", "order_status"]
    return latest_line_per_order(facts, columns, key=["order_id", "period"]).where(status_is_paid("order_status"))


WEEK_MEASURES = ("paid_gmv", "refund_amount", "visitors", "payment_buyers", "ad_spend", "ad_revenue")


def category_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six measures of every product category, this week against last."""
    lines, traffic, ads = _sources(spark, data_dir)
    periods = resolve_periods(lines, traffic, ads)
    period = periods.tag(parse_day("stat_date")).alias("period")
    rows = _together(
        _orders_by_period(lines, periods).select("product_id", "period", F.col("payment_amount").alias("paid_gmv"), "refund_amount"),
        traffic.select("product_id", period, *_counted("visitors", "payment_buyers")),
        ads.select("product_id", period, *_counted("ad_spend", "ad_revenue"))).where("period is not null" if periods.has_comparison else "period = 'current'")
    by_category = with_category(rows, read_table(spark, data_dir, "products")).groupBy("category").agg(
        *[F.coalesce(F.sum(F.when(F.col("period") == p, F.col(m))), F.lit(0.0)).alias(f"{p}_{m}") for p in ("current", "previous") for m in WEEK_MEASURES])
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(f"current_{m}").alias("current_value"),
                      (F.col(f"previous_{m}") if periods.has_comparison else F.lit(None).cast("double")).alias("previous_value")) for m in WEEK_MEASURES]
    now, then = F.col("current_value"), F.col("previous_value")
    return by_category.select("category", F.inline(F.array(*pairs))).select(
        "measure", "category", now, then, (now - then).alias("change"), ((now + then) / 2).alias("midpoint"))


def gmv_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share in a shop's change of GMV since last week, split into traffic, conversion and order value.

    Where a product lacks visitors or earlier orders nothing can be split, and all its change is unexplained.
    """
    lines, traffic, ads = _sources(spark, data_dir)
    periods = resolve_periods(lines, traffic, ads)
    product = F.coalesce(F.trim("product_id"), F.lit("")).alias("product_id")
    rows = _together(
        _orders_by_period(lines, periods).select("shop_id", product, "period", F.col("payment_amount").alias("g"), F.lit(1.0).alias("o")),
        traffic.select("shop_id", product, periods.tag(parse_day("stat_date")).alias("period"), F.coalesce("visitors", F.lit(0.0)).alias("v")))
    if not periods.has_comparison:
        rows = rows.where(F.lit(False))
    sums = rows.where("period is not null").groupBy("shop_id", "product_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("period") == p, F.col(c))), F.lit(0.0)).alias(f"{c}{i}") for i, p in enumerate(("previous", "current")) for c in "gov"])
    g0, g1, o0, o1, v0, v1 = (F.col(c) for c in ("g0", "g1", "o0", "o1", "v0", "v1"))
    known = (v0 > 0) & (v1 > 0) & (o0 > 0)

    def effect(value: Column) -> Column:
        return F.round(F.when(known, value).otherwise(0.0), 6)

    return sums.select(
        "shop_id", "product_id", g0.alias("previous_gmv"), g1.alias("current_gmv"), effect(g0 * (v1 / v0 - 1)).alias("traffic_effect"),
        effect(g0 * (o1 / o0 - v1 / v0)).alias("conversion_effect"), effect(g1 - g0 * o1 / o0).alias("order_value_effect"),
        F.round(F.when(known, 0.0).otherwise(g1 - g0), 6).alias("unexplained"))


def campaign_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, return and budget share of every campaign, with the diameter of its bubble (18 to 80)."""
    named = read_table(spark, data_dir, "ad_daily").groupBy("shop_id", "campaign_id", blank_to_null("campaign_name").alias("name")).agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("ad_spend", "ad_revenue")])
    campaigns = named.groupBy("shop_id", "campaign_id").agg(
        F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))["name"].alias("campaign_name"),
        F.sum("ad_spend").alias("ad_spend"), F.sum("ad_revenue").alias("ad_revenue"))
    low, high = campaigns.agg(F.min("ad_revenue"), F.max("ad_revenue")).first()
    size = F.lit(40.0) if low == high else 18 + 62 * (F.col("ad_revenue") - F.lit(low)) / F.lit((high or 0) - (low or 0))
    of_shop = F.sum("ad_spend").over(Window.partitionBy("shop_id"))
    return campaigns.select("shop_id", "campaign_id", "campaign_name", "ad_spend", "ad_revenue", safe_div("ad_revenue", "ad_spend").alias("roas"),
                            safe_div("ad_spend", of_shop).alias("spend_share"), size.alias("diameter"))


SHOP_RATES = ("average_order_value", "refund_rate", "ctr", "add_to_cart_rate", "payment_conversion_rate", "ad_ctr", "cpc", "ad_conversion_rate", "roas")


def shop_benchmark_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the rates of each shop compare with those of all shops that have every rate."""
    lines, traffic, ads = _sources(spark, data_dir)
    rates = (order_metrics_by(effective_orders(lines), ["shop_id"]).join(traffic_metrics_by(traffic, ["shop_id"]), "shop_id")
             .join(ad_metrics_by(ads, ["shop_id"]), "shop_id").select("shop_id", *SHOP_RATES).dropna())
    long = rates.unpivot(["shop_id"], list(SHOP_RATES), "metric", "value")
    spread = long.groupBy("metric").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.median("value").alias("median"))
    scaled = F.coalesce(safe_div(F.col("value") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.5))
    return long.join(spread, "metric").select("shop_id", "metric", "value", scaled.alias("scaled"), "median")


def order_place_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid GMV and orders of every place shipped to, with coordinates where the place is known.

    A city is looked up as written, then without its last 市, 县, 区 or 镇, then with 市.
    """
    orders = effective_orders(read_table(spark, data_dir, "order_lines"), extra=("ship_city",))
    cities = (orders.groupBy(blank_to_null("ship_city").alias("city")).agg(F.sum("payment_amount").alias("gmv"), F.count("*").alias("orders"))
              .where("city is not null"))
    names = F.array("city", F.regexp_replace("city", "[市县区镇]$", ""), F.concat("city", F.lit("市")))
    points = read_table(spark, data_dir, "place_points")
    found = (cities.select("city", F.posexplode(names).alias("at", "name")).join(points, "name")
             .groupBy("city").agg(F.min(F.struct("at", "name", "longitude", "latitude")).alias("point")))
    placed = cities.join(found, "city", "left")
    return placed.groupBy(F.coalesce("point.name", "city").alias("place"), F.col("point.longitude"), F.col("point.latitude")).agg(
        F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"))
