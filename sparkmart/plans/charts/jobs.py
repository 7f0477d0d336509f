"""Chart data jobs over orders, buyers and KPI readings.

Each job returns the table a chart draws from, already aggregated: shares,
running totals, ranks and full grids.  Running totals and ranks are only
taken over aggregated rows (categories, channels, months), never over raw
rows, so no window ever pulls a large table into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.functions.parsing import channel_key, status_is_paid
from sparkmart.functions.ratios import safe_div
from sparkmart.operators.dimensions import UNKNOWN, with_category
from sparkmart.operators.orders import effective_orders, latest_line_per_order
from sparkmart.operators.quantiles import exact_quantiles
from sparkmart.operators.series import first_readings
from sparkmart.sources.tables import read_table


def _eff(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return effective_orders(read_table(spark, data_dir, "order_lines"), extra=extra)


def _eff_with_category(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return with_category(_eff(spark, data_dir, extra), read_table(spark, data_dir, "products"))


def _fill_grid(agg: DataFrame, row_key: str, col_key: str, value: str, columns: list, fill) -> DataFrame:
    """Complete a (row_key × col_key) grid without a cross join.

    Each row_key's cells are gathered into a small map (at most one entry per
    column value, a bounded set), then the full column list is walked with
    ``transform``: missing cells get ``fill``.
    """
    per_row = agg.groupBy(row_key).agg(F.map_from_entries(F.collect_list(F.struct(col_key, value))).alias("_m"))
    cols = F.array(*[F.lit(c) for c in columns])
    cells = F.transform(cols, lambda c: F.struct(c.alias(col_key), F.coalesce(F.col("_m")[c], F.lit(fill)).alias(value)))
    return per_row.select(row_key, F.inline(cells))


def _distinct_values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality attribute (channel names), sorted."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


# --------------------------------------------------------------------------- order charts

def channel_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of paid GMV within each month."""
    eff = _eff(spark, data_dir, ("channel",)).where(F.col("order_day").isNotNull())
    agg = eff.groupBy(F.trunc("order_day", "month").alias("month"), channel_key("channel").alias("channel")).agg(
        F.sum("payment_amount").alias("gmv"))
    total = F.sum("gmv").over(Window.partitionBy("month"))
    return agg.select("month", "channel", "gmv", F.coalesce(safe_div(F.col("gmv"), total), F.lit(0.0)).alias("share"))


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid GMV by category: sorted, cumulative value and cumulative percent."""
    agg = _eff_with_category(spark, data_dir).groupBy("category").agg(F.sum("payment_amount").alias("gmv"))
    w = Window.orderBy(F.col("gmv").desc(), F.col("category").asc())
    cum = F.sum("gmv").over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("gmv").over(Window.partitionBy())
    return agg.select(
        F.row_number().over(w).alias("rank"), "category", "gmv", cum.alias("cumulative"),
        F.round(safe_div(cum, total) * 100, 2).alias("cumulative_pct"),
    )


def daily_channel_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paid GMV per channel on the full day × channel grid, channels ranked by total."""
    eff = _eff(spark, data_dir, ("channel",)).where(F.col("order_day").isNotNull())
    agg = eff.groupBy(F.col("order_day").alias("day"), channel_key("channel").alias("channel")).agg(
        F.sum("payment_amount").alias("gmv")).cache()
    channels = _distinct_values(agg, "channel")
    grid = _fill_grid(agg, "day", "channel", "gmv", channels, 0.0)
    totals = agg.groupBy("channel").agg(F.sum("gmv").alias("t"))
    ranks = totals.select("channel", F.rank().over(Window.orderBy(F.col("t").desc(), F.col("channel"))).alias(
        "channel_rank"))
    return grid.join(ranks, "channel").select("day", "channel", "gmv", "channel_rank")


def monthly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily marketplace GMV per year and month."""
    eff = _eff(spark, data_dir).where(F.col("order_day").isNotNull())
    daily = eff.groupBy("order_day").agg(F.sum("payment_amount").alias("gmv"))
    return daily.groupBy(F.year("order_day").alias("year"), F.month("order_day").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("gmv").alias("mean_daily_gmv"))


SUNBURST_LEVELS = ("category", "sub_category", "brand")


def category_sunburst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid GMV over every prefix of category › sub-category › brand (one ROLLUP)."""
    eff = _eff(spark, data_dir).where(F.col("payment_amount") > 0)
    products = read_table(spark, data_dir, "products")
    dim = products.select(
        F.trim("product_id").alias("_pid"),
        *[F.coalesce(F.trim(c), F.lit(UNKNOWN)).alias(c) for c in SUNBURST_LEVELS],
    )
    rows = eff.join(dim, F.trim(eff["product_id"]) == dim["_pid"], "inner")
    rolled = rows.rollup(*SUNBURST_LEVELS).agg(F.sum("payment_amount").alias("value"), F.grouping_id().alias("_g"))
    depth = (F.lit(3) - (F.col("_g").bitwiseAND(1) + F.shiftright("_g", 1).bitwiseAND(1) + F.shiftright("_g", 2)))
    rolled = rolled.withColumn("depth", depth.cast("int")).where(F.col("depth") > 0)
    parts = [F.concat(F.lit(f"{c}="), F.col(c)) for c in SUNBURST_LEVELS]

    def path(k: int) -> Column:
        return F.concat_ws("|", *parts[:k])

    ident = F.when(F.col("depth") == 1, path(1)).when(F.col("depth") == 2, path(2)).otherwise(path(3))
    parent = F.when(F.col("depth") == 1, F.lit("")).when(F.col("depth") == 2, path(1)).otherwise(path(2))
    label = F.when(F.col("depth") == 1, F.col("category")).when(F.col("depth") == 2, F.col("sub_category")).otherwise(
        F.col("brand"))
    return rolled.select(ident.alias("id"), parent.alias("parent"), "depth", label.alias("label"), "value")


def channel_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective orders per channel and ISO weekday (1 = Monday), every cell filled."""
    eff = _eff(spark, data_dir, ("channel",)).where(F.col("order_day").isNotNull())
    agg = eff.groupBy(channel_key("channel").alias("channel"), (F.weekday("order_day") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"))
    grid = _fill_grid(agg, "channel", "weekday", "orders", list(range(1, 8)), 0)
    return grid.select("channel", F.col("weekday").cast("int"), F.col("orders").cast("long"))


def order_flow_sankey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders flowing channel → category → status group, judged by each order's latest line."""
    ol = read_table(spark, data_dir, "order_lines")
    latest = latest_line_per_order(ol, ["order_id", "line_id", "channel", "product_id", "order_status"])
    rows = with_category(latest, read_table(spark, data_dir, "products")).select(
        F.concat(F.lit("channel:"), channel_key("channel")).alias("c"),
        F.concat(F.lit("category:"), F.col("category")).alias("k"),
        F.when(status_is_paid("order_status"), "status:paid").otherwise("status:other").alias("s"),
    )
    flows = rows.groupBy("c", "k", "s").count()
    first = flows.groupBy(F.col("c").alias("source"), F.col("k").alias("target")).agg(
        F.sum("count").alias("value")).withColumn("layer", F.lit(0))
    second = flows.groupBy(F.col("k").alias("source"), F.col("s").alias("target")).agg(
        F.sum("count").alias("value")).withColumn("layer", F.lit(1))
    return first.unionByName(second).where(F.col("value") > 0).select(
        "source", "target", F.col("value").cast("long"), F.col("layer").cast("int"))


def _weekly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    eff = _eff_with_category(spark, data_dir).where(F.col("order_day").isNotNull())
    return eff.groupBy(F.date_trunc("week", "order_day").cast("date").alias("week"), "category").agg(
        F.sum("payment_amount").alias("gmv"))


def category_bump_ranks(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Weekly GMV rank of each category, tracked for the top ``top`` of the last week."""
    weekly = _weekly_category(spark, data_dir).cache()
    ranked = weekly.withColumn("rank", F.rank().over(Window.partitionBy("week").orderBy(F.col("gmv").desc())))
    last_week = weekly.agg(F.max("week").alias("week"))
    tracked = ranked.join(last_week, "week").orderBy("rank", "category").limit(top).select("category")
    return ranked.join(tracked, "category").select("week", "category", "gmv", F.col("rank").cast("int"))


def category_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid GMV per category in the first and the last month, with the change."""
    eff = _eff_with_category(spark, data_dir).where(F.col("order_day").isNotNull())
    monthly = eff.groupBy(F.trunc("order_day", "month").alias("month"), "category").agg(
        F.sum("payment_amount").alias("gmv"))
    bounds = eff.agg(F.trunc(F.min("order_day"), "month").alias("m0"), F.trunc(F.max("order_day"), "month").alias("m1"))
    m1 = bounds.first()
    m = monthly.withColumn("m0", F.lit(m1["m0"])).withColumn("m1", F.lit(m1["m1"]))
    out = m.groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("month") == F.col("m0"), F.col("gmv"))), F.lit(0.0)).alias("start_gmv"),
        F.coalesce(F.sum(F.when(F.col("month") == F.col("m1"), F.col("gmv"))), F.lit(0.0)).alias("end_gmv"),
    )
    return out.withColumn("change", F.col("end_gmv") - F.col("start_gmv"))


def category_channel_marimekko(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category columns sized by GMV share, split into channel segments."""
    eff = _eff_with_category(spark, data_dir, ("channel",))
    pairs = eff.groupBy("category", channel_key("channel").alias("channel")).agg(F.sum("payment_amount").alias("value"))
    cats = pairs.groupBy("category").agg(F.sum("value").alias("cat_gmv"))
    w = Window.orderBy(F.col("cat_gmv").desc(), F.col("category"))
    width = safe_div(F.col("cat_gmv"), F.sum("cat_gmv").over(Window.partitionBy()))
    cats = cats.withColumn("width", width).withColumn(
        "left", F.coalesce(F.sum("width").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    cats = cats.withColumn("centre", F.col("left") + F.col("width") / 2)
    return pairs.join(cats, "category").select(
        "category", "channel", "value", safe_div(F.col("value"), F.col("cat_gmv")).alias("share"),
        "width", "left", "centre")


def city_value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid GMV and orders per shipping city, suffix variants (市/县/区) folded together."""
    eff = _eff(spark, data_dir, ("ship_city",))
    city = F.regexp_replace(F.trim("ship_city"), "[市县区]$", "")
    rows = eff.select(city.alias("city"), "payment_amount").where(F.col("city").isNotNull() & (F.col("city") != ""))
    return rows.groupBy("city").agg(F.round(F.sum("payment_amount"), 2).alias("gmv"),
                                    F.count(F.lit(1)).alias("orders"))


# --------------------------------------------------------------------------- buyer charts

def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "buyer_profiles").select("member_level", "spend_90d").where(
        F.col("spend_90d").isNotNull())


def spend_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary, whiskers and outlier count of 90-day spend per member level."""
    spend = _spend(spark, data_dir)
    stats = spend.groupBy("member_level").agg(
        F.count(F.lit(1)).alias("n"), F.min("spend_90d").alias("min"),
        F.max("spend_90d").alias("max"),
    )
    quartiles = exact_quantiles(spend, ["spend_90d"], [0.25, 0.5, 0.75], ["member_level"])
    stats = stats.join(quartiles.select("member_level", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))]), "member_level")
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumn("lo", F.col("q1") - 1.5 * iqr).withColumn("hi", F.col("q3") + 1.5 * iqr)
    v = F.col("spend_90d")
    inside = (v >= F.col("lo")) & (v <= F.col("hi"))
    fences = spend.join(stats.select("member_level", "lo", "hi"), "member_level").groupBy(
        "member_level").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"), F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count(F.when(~inside, 1)).alias("outliers"))
    return stats.join(fences, "member_level").select(
        "member_level", "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outliers")


GRID_POINTS = 300


def spend_density_curves(spark: SparkSession, data_dir: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of 90-day spend per member level on a 300-point grid.

    Values are first counted in bins of 1/40 bandwidth, which keeps the error
    far below 1 % of the peak.  Every bin then adds its kernel to the grid
    points within nine bandwidths.  Levels whose values are all equal have no
    bandwidth; their densities are NULL.
    """
    spend = _spend(spark, data_dir).where(F.col("member_level").isNotNull())
    stats = spend.groupBy("member_level").agg(
        F.count(F.lit(1)).alias("n"), F.min("spend_90d").alias("lo"), F.max("spend_90d").alias("hi"),
        F.stddev_samp("spend_90d").alias("sd"),
    ).where(F.col("n") >= 2)
    stats = stats.select("member_level", "n", "lo", (F.col("sd") * F.pow(F.col("n"), -0.2)).alias("h"),
                         (F.col("lo") - (F.col("hi") - F.col("lo")) * 0.05).alias("start"),
                         ((F.col("hi") - F.col("lo")) * 1.1 / (points - 1)).alias("step"))
    bins = (spend.join(stats.where("h > 0"), "member_level")
            .groupBy("member_level", "lo", "h", "start", "step", F.floor((F.col("spend_90d") - F.col("lo")) / (F.col("h") / 40)).alias("bin"))
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumn("centre", F.col("lo") + (F.col("bin") + 0.5) * F.col("h") / 40))
    nearest = F.ceil((F.col("centre") - 9 * F.col("h") - F.col("start")) / F.col("step"))
    farthest = F.floor((F.col("centre") + 9 * F.col("h") - F.col("start")) / F.col("step"))
    first, last = F.greatest(F.lit(0), nearest), F.least(F.lit(points - 1), farthest)
    distance = (F.col("start") + F.col("point") * F.col("step") - F.col("centre")) / F.col("h")
    kernels = (bins.withColumn("point", F.explode(F.when(first <= last, F.sequence(first, last))))
               .groupBy("member_level", "point").agg(F.sum(F.col("count") * F.exp(-0.5 * distance * distance)).alias("mass")))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).join(kernels, ["member_level", "point"], "left")
    density = F.when(F.col("h") > 0, F.coalesce("mass", F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
    return grid.select("member_level", F.col("point").cast("int").alias("point"),
                       (F.col("start") + F.col("point") * F.col("step")).alias("x"), density.alias("density"))


def visits_spend_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line, Pearson correlation and R² of spend against visits."""
    bp = read_table(spark, data_dir, "buyer_profiles").where(
        F.col("visits_90d").isNotNull() & F.col("spend_90d").isNotNull())
    x, y = F.col("visits_90d").cast("double"), F.col("spend_90d")
    out = bp.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                 F.regr_intercept(y, x).alias("intercept"), F.corr(x, y).alias("r"))
    return out.withColumn("r2", F.col("r") * F.col("r"))


# --------------------------------------------------------------------------- KPI charts

def kpi_horizon_bands(spark: SparkSession, data_dir: str, bands: int = 3) -> DataFrame:
    """Hourly visitor series folded into ``bands`` stacked bands of equal height."""
    readings = first_readings(read_table(spark, data_dir, "kpi_readings")).where(F.col("series_id").endswith(":1h"))
    top = readings.agg(F.max(F.abs("value")).alias("m")).first()["m"]
    b = (top or 0.0) / bands
    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")
    rows = readings.select("series_id", "ts", "value", band)
    v, k = F.col("value"), F.col("band")

    def clip(x: Column) -> Column:
        return F.least(F.greatest(x - k * b, F.lit(0.0)), F.lit(b))

    return rows.select("series_id", "ts", F.col("band").cast("int"), clip(v).alias("positive"), clip(-v).alias("negative"))
