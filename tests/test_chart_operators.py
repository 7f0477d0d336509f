"""Generic chart-data, cleaning and mapping operators on small hand-built tables."""

from __future__ import annotations

import math

import pytest
from sparkmart.operators import charts as CH


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sales rows with a NULL value and a text number.
    return spark.createDataFrame(
        [("A", "g1", "100"), ("B", "g1", "200"), ("C", "g2", "150"), ("A", "g2", "110"), ("B", "g2", None),
         ("D", "g1", "x")], "category string, grp string, amount string")


def test_bar_and_pareto(spark, sales):
    top = CH.bar(sales, "category", "amount", 2).collect()
    assert [(r["x"], r["y"]) for r in top] == [("B", 200.0), ("C", 150.0)] and not top[0]["is_ratio"]
    p = CH.pareto(sales, "category", "amount").collect()
    assert p[0]["category"] == "A" and p[0]["value"] == 210
    assert p[-1]["cumulative"] == 560 and math.isclose(p[-2]["cumulative_pct"], 100.0)


def test_shares_and_grids(spark, sales):
    s = {(r["category"], r["grp"]): r["share"] for r in CH.stacked_share(sales, "category", "grp", "amount").collect()}
    assert math.isclose(s[("A", "g1")], 100 / 210)
    area = CH.stacked_area(sales, "category", "grp", "amount").collect()
    assert len(area) == 4 * 2
    assert {r["value"] for r in area if r["category"] == "D"} == {0.0}
    pie = CH.pie(sales, "category", "amount").collect()
    assert math.isclose(sum(r["share"] for r in pie), 1.0)
    w = {r["label"]: r["cells"] for r in CH.waffle(sales, "category", "amount").collect()}
    assert w["A"] == round(210 / 560 * 100)


def test_box_and_error_bars(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    b = CH.box(df, "g", "v").first()
    assert (b["q1"], b["median"], b["q3"], b["outliers"]) == (2.0, 3.0, 4.0, 1)
    e = CH.error_bars(df, "g", "v").first()
    assert (e["minus"], e["plus"], e["n"]) == (1.0, 1.0, 5)


def test_network_and_chord(spark):
    df = spark.createDataFrame([("a", "b", 1.0), ("a", "b", 2.0), ("b", "c", 0.0), ("c", "a", 4.0)],
                               "s string, t string, w double")
    edges, nodes = CH.network(df, "s", "t", "w")
    assert {(r["source"], r["target"]): r["weight"] for r in edges.collect()} == {("a", "b"): 3.0, ("c", "a"): 4.0}
    assert {r["node"]: r["strength"] for r in nodes.collect()} == {"a": 7.0, "b": 3.0, "c": 4.0}
    sym = {(r["source"], r["target"]): r["value"] for r in CH.chord(df, "s", "t", "w", symmetric=True).collect()}
    assert sym[("b", "a")] == 3.0


def test_shapes(spark):
    df = spark.createDataFrame([("x", 10.0, 20.0), ("y", -5.0, 5.0)], "k string, a double, b double")
    d = CH.dumbbell(df, "k", "a", "b").collect()
    assert [r["label"] for r in d] == ["y", "x"] and d[1]["change"] == 10.0
    assert CH.pyramid(df, "k", "a", "b").first()["left"] == -10.0
    assert [r["label"] for r in CH.diverging(df, "k", "a").collect()] == ["x", "y"]
    pc = {r["k"]: (r["a"], r["b"]) for r in CH.parallel_coordinates(df, ["a", "b"], ["k"]).collect()}
    assert pc["x"] == (1.0, 1.0) and pc["y"] == (0.0, 0.0)
    sp = CH.sparkline(df, "k", ["a", "b"]).collect()
    assert sp[0]["direction"] == "up" and sp[0]["change"] == 10.0
    bb = CH.bubble(df, "a", "b", "b", category="k").collect()
    assert sorted(r["diameter"] for r in bb) == [18.0, 80.0]
    bl = CH.bullet(df, "k", "a", "b").collect()
    assert len(bl) == 1 and bl[0]["attainment"] == 0.5


def test_hierarchy_order(spark):
    # Made-up levels: each brand belongs to one sub-category, each sub-category to one category.
    rows = [("b1", "s1", "c1"), ("b2", "s1", "c1"), ("b3", "s2", "c1"), ("b4", "s3", "c2"), ("b5", "s3", "c2")]
    df = spark.createDataFrame(rows, "brand string, sub string, cat string")
    assert CH.hierarchy_order(df, ["brand", "sub", "cat"]) == ["cat", "sub", "brand"]
