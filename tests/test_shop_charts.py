"""Charts of shops and campaigns against their SQL statements."""

from __future__ import annotations

import pytest

from sparkmart.plans.charts import shops as S
from sparkmart.plans.sql import statement
from tests.compare import assert_same, duck

JOBS = [S.shop_daily_scorecard, S.category_week_comparison, S.gmv_change_drivers, S.campaign_portfolio, S.shop_benchmark_profile, S.order_place_map]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_chart_matches_sql(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir, statement("sparkmart.plans.charts", job.__name__)))
