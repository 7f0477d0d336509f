"""Refreshing a saved board: many widget queries over shared inputs, errors isolated per widget."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sparkmart.plans.retail.jobs import daily_series_of
from sparkmart.operators.orders import effective_orders
from sparkmart.sources.tables import read_table

# The default board: widget name → statement over the shared views.
DEFAULT_WIDGETS = {
    "gmv_total": "SELECT sum(payment_amount) AS value FROM board_orders",
    "orders_total": "SELECT count(*) AS value FROM board_orders",
    "gmv_by_shop": "SELECT shop_id, sum(payment_amount) AS gmv FROM board_orders GROUP BY shop_id",
    "daily_net_sales": "SELECT day, sum(net_sales) AS net_sales FROM board_daily GROUP BY day",
    "traffic_visitors": "SELECT sum(coalesce(visitors, 0)) AS value FROM traffic_daily",
    "ad_roas": "SELECT try_divide(sum(ad_revenue), sum(ad_spend)) AS value FROM ad_daily",
}


def refresh_board(spark: SparkSession, data_dir: str, widgets: dict[str, str], parallelism: int = 4) -> DataFrame:
    """Run every widget statement; one row per widget with status, row count, first value and error.

    The effective orders every widget shares are computed once and cached;
    widgets run concurrently as separate Spark jobs, and a failing widget
    only fails its own row.
    """
    orders = effective_orders(read_table(spark, data_dir, "order_lines")).cache()
    orders.createOrReplaceTempView("board_orders")
    daily_series_of(orders.where("order_day IS NOT NULL")).createOrReplaceTempView("board_daily")
    read_table(spark, data_dir, "traffic_daily").createOrReplaceTempView("traffic_daily")
    read_table(spark, data_dir, "ad_daily").createOrReplaceTempView("ad_daily")

    def run(item):
        name, statement = item
        try:
            df = spark.sql(statement).cache()
            n = df.count()
            first = df.first()
            value = None if first is None else str(first[0])
            df.unpersist()
            return (name, "ok", int(n), value, None)
        except Exception as exc:
            return (name, "error", None, None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, widgets.items()))
    orders.unpersist()
    return spark.createDataFrame(rows, "widget string, status string, row_count bigint, first_value string, "
                                       "error string")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the default board over the retail tables."""
    return refresh_board(spark, data_dir, DEFAULT_WIDGETS)
