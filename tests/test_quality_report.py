"""The quality report on clean tables and on tables that lack columns, and what findings advise."""

from __future__ import annotations

import pytest

from sparkmart.plans.retail import jobs


@pytest.fixture
def clean(spark, tmp_path) -> str:
    """Made-up tables of 30 days without faults."""
    days = [f"2026-03-{d:02}" for d in range(1, 31)]
    orders = [(i, "s", d, f"o{i}", "P1", "sku", "Tea", f"b{i}", 1.0, "5.00", "0", "paid", "app", "Ulm") for i, d in enumerate(days)]
    traffic = [(i, "s", d, "P1", "Tea", 50.0, 20.0, 9.0, 3.0, 1.0) for i, d in enumerate(days)]
    ads = [(i, "s", d, "c", "Spring", "P1", 50.0, 20.0, 4.0, 1.0, 9.0) for i, d in enumerate(days)]
    for name, rows, schema in (
            ("order_lines", orders, "line_id long, shop_id string, order_date string, order_id string, product_id string, sku_id string, product_name string, "
             "buyer_id string, quantity double, payment_amount string, refund_amount string, order_status string, channel string, ship_city string"),
            ("traffic_daily", traffic, "row_id long, shop_id string, stat_date string, product_id string, product_name string, impressions double, "
             "clicks double, visitors double, add_to_cart_users double, payment_buyers double"),
            ("ad_daily", ads, "row_id long, shop_id string, stat_date string, campaign_id string, campaign_name string, product_id string, "
             "impressions double, clicks double, ad_spend double, ad_orders double, ad_revenue double")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_clean_tables_need_no_stop(spark, clean):
    assert [(r.issue, r.blocking) for r in jobs.retail_quality_report(spark, clean).collect()] == [("none", False)]


def test_missing_columns_are_reported(spark, clean, tmp_path):
    spark.read.parquet(f"{clean}/ad_daily.parquet").drop("ad_spend", "campaign_name").write.parquet(f"{tmp_path}/other/ad_daily.parquet")
    for name in ("order_lines", "traffic_daily"):
        spark.read.parquet(f"{clean}/{name}.parquet").write.parquet(f"{tmp_path}/other/{name}.parquet")
    rows = jobs.retail_quality_report(spark, f"{tmp_path}/other").collect()
    assert [(r.table_name, r.issue, r.fields, r.blocking) for r in rows] == [("ad_daily", "missing_required_fields", "ad_spend", True)]
