"""Charts of products: what is bought together, weekly trends, prices paid, visitors around the year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.parsing import blank_to_null, parse_day, parse_money, status_is_paid
from sparkmart.functions.ratios import safe_div
from sparkmart.operators.dimensions import with_category
from sparkmart.operators.orders import effective_orders, latest_line_per_order
from sparkmart.sources.tables import read_table

BASKET_PART = 500  # products of one buyer that a task pairs with the others


def co_bought(bought: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """(product_a, product_b, buyers_both) of all pairs that a buyer has both of.

    ``bought`` has distinct (buyer_id, product_id).  Each buyer's products are
    dealt into parts, and a task pairs one part with all of that buyer's
    products, so a buyer of very many products keeps many tasks busy.  Pairs
    are counted before they are shuffled.
    """
    parts = bought.groupBy("buyer_id").agg(F.ceil(F.count("*") / part).alias("parts")).where("parts > 1")
    dealt = bought.join(parts, "buyer_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    first = dealt.select("buyer_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("product_a"))
    second = dealt.select("buyer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    return first.join(second, ["buyer_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("buyers_both"))


def product_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products that a buyer has both bought, with support and lift."""
    orders = effective_orders(read_table(spark, data_dir, "order_lines"))
    # Every count below starts from the same rows by buyer, so Spark shuffles them once; dropna() would keep it from seeing that they are the same.
    bought = (orders.select(blank_to_null("buyer_id").alias("buyer_id"), blank_to_null("product_id").alias("product_id"))
              .where("buyer_id is not null and product_id is not null").distinct().repartition("buyer_id"))
    buyers = bought.agg(F.countDistinct("buyer_id")).scalar()
    of_product = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (co_bought(bought).join(of_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("buyers_a")), "product_a")
             .join(of_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("buyers_b")), "product_b"))
    both = F.col("buyers_both")
    return pairs.select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", (both / buyers).alias("support"),
                        (both.cast("double") * buyers / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


def product_weekly_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly paid GMV of every product from the first to the last week of the data, as one list."""
    orders = effective_orders(read_table(spark, data_dir, "order_lines")).where("order_day is not null")
    week = F.trunc("order_day", "week")
    span = orders.agg(F.min(week), F.max(week)).first()
    if span[0] is None:
        return spark.createDataFrame([], "product_id string, weekly_gmv array<double>, start_value double, end_value double, change double, trend string")
    weeks = (span[1] - span[0]).days // 7 + 1
    number = (F.datediff(week, F.lit(span[0])) / 7).cast("int")
    by_week = (orders.select(blank_to_null("product_id").alias("product_id"), number.alias("week"), "payment_amount").where("product_id is not null")
               .groupBy("product_id", "week").agg(F.sum("payment_amount").alias("gmv")))
    sparse = by_week.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "gmv"))).alias("gmv"))
    line = sparse.select("product_id", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.col("gmv")[w], F.lit(0.0))).alias("weekly_gmv"))
    start, end = F.element_at("weekly_gmv", 1), F.element_at("weekly_gmv", -1)
    return line.select("product_id", "weekly_gmv", start.alias("start_value"), end.alias("end_value"), (end - start).alias("change"),
                       F.when(end >= start, "up").otherwise("down").alias("trend"))


def product_price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price paid per unit against the list price; orders without a readable price or quantity say nothing."""
    current = latest_line_per_order(read_table(spark, data_dir, "order_lines"), ["product_id", "quantity", "payment_amount", "order_status"])
    priced = current.where(status_is_paid("order_status")).select(F.trim("product_id").alias("product_id"), "quantity", parse_money("payment_amount").alias("paid"))
    sold = priced.where("quantity > 0 and paid >= 0").groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum("paid").alias("paid"))
    listed = read_table(spark, data_dir, "products").where("list_price >= 0").select(F.trim("product_id").alias("product_id"), "list_price")
    price = F.col("paid") / F.col("units")
    return sold.join(listed, "product_id").select("product_id", "units", price.alias("actual_price"), "list_price",
                                                  safe_div(price, "list_price").alias("attainment"))


def category_month_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per category and calendar month, gaps between months filled along a straight line."""
    traffic = read_table(spark, data_dir, "traffic_daily").select("product_id", F.month(parse_day("stat_date")).alias("month"), "visitors")
    sums = (with_category(traffic.where("month is not null"), read_table(spark, data_dir, "products"))
            .groupBy("category", "month").agg(F.coalesce(F.sum("visitors"), F.lit(0.0)).alias("visitors")))
    months = sorted(r[0] for r in sums.select("month").distinct().collect())
    if not months:
        return spark.createDataFrame([], "category string, month int, angle double, visitors double, filled boolean")
    number = F.create_map(*[F.lit(x) for i, m in enumerate(months) for x in (m, i)])
    ring = sums.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct(number[F.col("month")].alias("i"), "visitors"))).alias("known"))

    def place(i: int):
        before = F.array_max(F.filter(F.map_keys("known"), lambda k: k <= i))
        after = F.array_min(F.filter(F.map_keys("known"), lambda k: k >= i))
        low, high = F.col("known")[F.coalesce(before, after)], F.col("known")[F.coalesce(after, before)]
        value = F.when(before < after, low + (high - low) * (F.lit(i) - before) / (after - before)).otherwise(low)
        return F.struct(F.lit(months[i]).alias("month"), F.lit(360 * i / len(months)).alias("angle"), value.alias("visitors"),
                        (~F.map_contains_key("known", F.lit(i))).alias("filled"))

    return ring.select("category", F.inline(F.array(*[place(i) for i in range(len(months))])))
