"""Boards refresh every widget, and a broken one fails alone."""

from __future__ import annotations

from sparkmart.plans.retail.jobs import effective_orders
from sparkmart.plans.uploads import dashboard


def test_a_broken_widget_fails_alone(spark, sf001):
    board = {"broken": "SELECT no_such_column FROM board_orders", "orders": dashboard.DEFAULT_WIDGETS["orders_total"]}
    got = {r.widget: r for r in dashboard.refresh_board(spark, sf001, board).collect()}
    assert got["broken"].status == "error" and "no_such_column" in got["broken"].error
    assert (got["orders"].status, got["orders"].row_count, int(got["orders"].first_value)) == ("ok", 1, effective_orders(spark, sf001).count())


def test_the_default_board_works(spark, sf001):
    assert {r.status for r in dashboard.dashboard_refresh(spark, sf001).collect()} == {"ok"}
