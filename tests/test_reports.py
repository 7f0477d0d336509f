"""Traffic and advertising reports with columns of any name, on small made-up tables."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
from sparkmart.sources.reports import load_reports

DAY = datetime.date(2026, 3, 1)


def test_reports_of_any_header(spark, tmp_path):
    reports = [
        ("a", "traffic", 1, {"UV": "7", "商品 ID": "P1", "统计日期": "2026/03/01", "支付买家数": "2", "col7": "1,5", "点击量": ""}),
        ("a", "traffic", 1, {"UV": "7", "商品 ID": "P1", "统计日期": "2026/03/01", "支付买家数": "2", "col7": "15", "点击量": None}),
        ("b", "traffic", 2, {"Paying-Buyers": "1", "visitors": "3", "STAT_DATE": "N/A", "item id": "P2", "clicks": "9"}),
        ("c", "traffic", 3, {"date": "2026-03-01", "visitors": "3"}),
        ("a", "advertising", 4, {"消耗": "1.5", "计划编号": "C1", "日期": "2026-03-01", "商品编号": "P1", "成交金额": "9", "col7": "summer"}),
        ("b", "advertising", 5, {"cost": "1", "date": "2026-03-01", "campaign id": "C1", "revenue": "2"})]
    df = spark.createDataFrame(reports, "report string, role string, row_id long, cells map<string,string>")
    choices = spark.createDataFrame([("a", "traffic", "col7", "impressions"), ("a", "advertising", "col7", "campaign_name")],
                                    "report string, role string, column_name string, field string")
    paths = load_reports(df, choices, str(tmp_path / "loaded"))
    traffic = sorted((r.asDict() for r in spark.read.parquet(paths["traffic"]).collect()), key=lambda r: (r["report"], r["impressions"] or 0))
    first = {"report": "a", "row_id": 1, "day": DAY, "product_id": "P1", "impressions": 15.0, "clicks": None, "product_name": None,
             "visitors": 7.0, "add_to_cart_users": None, "payment_buyers": 2.0}
    assert traffic == [first, first, first | {"report": "b", "row_id": 2, "day": None, "product_id": "P2", "impressions": None, "clicks": 9.0,
                                              "visitors": 3.0, "payment_buyers": 1.0}]
    ads = spark.read.parquet(paths["advertising"]).collect()
    assert [(r.report, r.campaign_id, r.campaign_name, r.ad_spend, r.ad_revenue) for r in ads] == [("a", "C1", "summer", 1.5, 9.0)]
    assert {(r.report, r.role): r.missing for r in spark.read.parquet(paths["held_back"]).collect()} == {
        ("c", "traffic"): ["payment_buyers", "product_id"], ("b", "advertising"): ["product_id"]}
    mapping = {(r.report, r.role, r.field): r for r in spark.read.parquet(paths["field_mapping"]).collect()}
    assert mapping["a", "traffic", "impressions"].confirmed and mapping["c", "traffic", "product_id"].missing


def test_choices_win_over_names(spark, tmp_path):
    df = spark.createDataFrame([("a", "traffic", 1, {"date": "2026-03-01", "id": "P1", "visitors": "3", "uv": "5", "buyers": "1"})],
                               "report string, role string, row_id long, cells map<string,string>")
    choices = spark.createDataFrame([("a", "traffic", "visitors", "clicks"), ("a", "traffic", "buyers", "payment_buyers"), ("a", "traffic", "id", "product_id")],
                                    "report string, role string, column_name string, field string")
    row = spark.read.parquet(load_reports(df, choices, str(tmp_path / "loaded"))["traffic"]).first()
    assert (row.clicks, row.visitors) == (3.0, 5.0)
