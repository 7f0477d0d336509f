"""Retention of buyers after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.parsing import blank_to_null
from sparkmart.operators.orders import effective_orders
from sparkmart.sources.tables import read_table


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first orders and month since: buyers still active, and the value they brought so far."""
    orders = effective_orders(read_table(spark, data_dir, "order_lines")).where("order_day is not null")
    months = (orders.select(blank_to_null("buyer_id").alias("buyer"), F.trunc("order_day", "month").alias("month"), "payment_amount").where("buyer is not null")
              .groupBy("buyer", "month").agg(F.sum("payment_amount").alias("gmv")))
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("buyer")))
    active = joined.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("gmv").alias("gmv"))
    of_cohort = active.groupBy("cohort").agg(F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).alias("buyers"),
                                             F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "gmv")))).alias("by_month"))
    last = of_cohort.agg(F.max(F.array_max(F.map_keys("by_month")))).first()[0]
    every = F.sequence("cohort", F.lit(last), F.expr("interval 1 month"))
    rows = of_cohort.select("cohort", "buyers", "by_month", F.posexplode(every).alias("months_since", "month"))
    found = F.col("by_month")[F.col("month")]
    rows = rows.select("cohort", "months_since", "buyers", F.coalesce(found["active"], F.lit(0)).alias("active_buyers"), F.coalesce(found["gmv"], F.lit(0.0)).alias("gmv"))
    so_far = F.sum("gmv").over(Window.partitionBy("cohort").orderBy("months_since"))
    return rows.select("cohort", "months_since", "buyers", "active_buyers", (F.col("active_buyers") / F.col("buyers")).alias("retention"), "gmv",
                       (so_far / F.col("buyers")).alias("value_per_buyer"))
