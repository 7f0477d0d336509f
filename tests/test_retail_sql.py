"""Retail jobs against their SQL statements, on the regular and the odd data."""

from __future__ import annotations

import pytest

from sparkmart.plans.retail import derived_sql
from sparkmart.plans.retail import jobs as J
from sparkmart.plans.sql import statement
from tests.compare import assert_same, duck

CASES = [
    (J.ingest_order_exports, "ingest_order_exports"),
    (J.effective_orders, "effective_orders"),
    (J.order_metrics, "order_metrics"),
    (J.traffic_metrics, "traffic_metrics"),
    (J.ad_metrics, "ad_metrics"),
    (J.daily_order_series, "daily_order_series"),
    (J.product_order_metrics, "product_order_metrics"),
    (J.product_traffic_metrics, "product_traffic_metrics"),
    (J.campaign_metrics, "campaign_metrics"),
    (J.product_view, "product_view"),
    (J.data_date_range, "data_date_range"),
    (J.comparison_periods, "comparison_periods"),
    (J.period_comparison, "period_comparison"),
    (J.funnel_overview, "funnel_overview"),
    (J.metric_rankings, "metric_rankings"),
    (J.channel_step_funnel, "channel_step_funnel"),
    (J.order_quality_counts, "order_quality_counts"),
    (J.kpi_value_display, "kpi_value_display"),
    (J.top_shops_bar, "top_shops_bar"),
    (J.net_sales_waterfall, "net_sales_waterfall"),
    (J.product_coverage, "product_coverage"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir, statement("sparkmart.plans.retail", name)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kpi_cards(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(J.kpi_cards(spark, data_dir), duck(data_dir, derived_sql.KPI_CARDS_SQL))
