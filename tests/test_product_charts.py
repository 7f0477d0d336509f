"""Product charts against their SQL statements, and cases that the tables lack."""

from __future__ import annotations

import datetime
import itertools
from collections import Counter

import pytest

from sparkmart.plans.charts import products as P
from sparkmart.plans.sql import statement
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [P.product_affinity_pairs, P.product_weekly_sparklines, P.product_price_realisation, P.category_month_ring],
                         ids=lambda j: j.__name__)
def test_chart_matches_sql(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir, statement("sparkmart.plans.charts", job.__name__)))


def test_pairs_of_a_buyer_of_many_products(spark):
    baskets = {"heavy": [f"p{i:02}" for i in range(40)], "b": ["p01", "p07", "x"], "c": ["p07"]}
    bought = spark.createDataFrame([(b, p) for b, products in baskets.items() for p in products], "buyer_id string, product_id string")
    expected = Counter(pair for products in baskets.values() for pair in itertools.combinations(sorted(products), 2))
    assert {(r.product_a, r.product_b): r.buyers_both for r in P.co_bought(bought, part=7).collect()} == expected


def test_orders_are_brought_together_once_for_all_counts_of_pairs(spark, sf001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows which shuffles are shared before anything runs
    try:
        plan = P.product_affinity_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 1
    assert sum("Aggregate(key=[order_id" in line for line in plan.splitlines()) == 2  # before and after the shuffle


def test_pairs_of_orders_with_missing_blank_and_repeated_ids(spark, tmp_path):
    schema = "line_id long, order_id string, buyer_id string, product_id string, order_status string"
    rows = [(1, "o1", "b1", "x", "paid"), (1, "o1", "b1", "x", "paid"), (2, "o2", " b1 ", "y", "paid"), (3, "o3", "b1", "y ", "paid"),
            (4, "o4", None, "x", "paid"), (5, "o5", "  ", "y", "paid"), (6, "o6", "b2", None, "paid"), (7, "o7", "b2", "", "paid"),
            (8, "o8", "b2", "x", "paid"), (9, "o8", "b2", "x", "closed"), (10, "o9", "b3", "x", "paid"), (11, None, "b3", "z", "paid")]  # made-up orders
    for name, some in (("some", rows), ("none", [])):
        spark.createDataFrame(some, schema).write.parquet(str(tmp_path / name / "order_lines.parquet"))
    assert [tuple(r) for r in P.product_affinity_pairs(spark, str(tmp_path / "some")).orderBy("product_a", "product_b").collect()] == [
        ("x", "y", 1, 2, 1, 0.5, 1.0), ("x", "z", 1, 2, 1, 0.5, 1.0)]
    assert P.product_affinity_pairs(spark, str(tmp_path / "none")).count() == 0


def test_months_between_others_are_filled(spark, tmp_path):
    rows = [("P1", "2025-12-30", 50.0), ("P1", "2026-01-03", 10.0), ("P1", "2026-03-03", None), ("P1", "2026-06-03", 40.0),
            ("P2", "2026-03-09", 7.0), ("P2", "N/A", 9.0)]  # made-up traffic
    spark.createDataFrame(rows, "product_id string, stat_date string, visitors double").write.parquet(str(tmp_path / "traffic_daily.parquet"))
    spark.createDataFrame([("P1", "tea"), ("P2", "cups")], "product_id string, category string").write.parquet(str(tmp_path / "products.parquet"))
    got = {(r.category, r.month): (r.angle, r.visitors, r.filled) for r in P.category_month_ring(spark, str(tmp_path)).collect()}
    assert got == {("tea", 1): (0, 10, False), ("tea", 3): (90, 0, False), ("tea", 6): (180, 40, False), ("tea", 12): (270, 50, False),
                   ("cups", 1): (0, 7, True), ("cups", 3): (90, 7, False), ("cups", 6): (180, 7, True), ("cups", 12): (270, 7, True)}
    more = spark.createDataFrame([("P2", datetime.date(2026, 12, 1).isoformat(), 1.0)], "product_id string, stat_date string, visitors double")
    more.write.mode("append").parquet(str(tmp_path / "traffic_daily.parquet"))
    again = {(r.category, r.month): r.visitors for r in P.category_month_ring(spark, str(tmp_path)).collect()}
    assert again["cups", 6] == 4 and again["cups", 1] == 7
