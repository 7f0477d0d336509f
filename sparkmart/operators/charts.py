"""Generic chart-data operators: the aggregated table behind each common chart type.

Each takes a DataFrame and column names and returns the rows the chart
draws from.  Ranks, running totals and shares are computed over the
aggregated rows (one per category, x value or node), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.functions.ratios import safe_div


def _num(c: str) -> Column:
    return F.col(c).try_cast("double")


def bar(df: DataFrame, x: str, y: str, n: int | None = None) -> DataFrame:
    """Bars by value, the top n if given (numbers coerced, NULLs dropped) and whether values look like ratios (≥ 80 % in [0, 1])."""
    rows = df.select(F.col(x).alias("x"), _num(y).alias("y")).where(F.col("y").isNotNull())
    share01 = rows.agg(F.avg(F.when(F.col("y").between(0, 1), 1.0).otherwise(0.0)).alias("s")).first()["s"]
    ranked = rows.orderBy(F.col("y").desc(), F.col("x"))
    top = ranked if n is None else ranked.limit(n)
    return top.withColumn("is_ratio", F.lit(bool(share01 is not None and share01 >= 0.8)))


def wide_to_long(df: DataFrame, ids: list[str], value_cols: list[str], name: str = "series", value: str = "value") -> DataFrame:
    """Grouped-bar / beeswarm input: value columns unpivoted to (ids…, series, value), NULL values dropped."""
    casted = df.select(*ids, *[_num(c).alias(c) for c in value_cols])
    return casted.unpivot(ids, value_cols, name, value).where(F.col(value).isNotNull())


def stacked_share(df: DataFrame, x: str, group: str, y: str) -> DataFrame:
    """Value per (x, group) and its share of the x total (0 when the total is 0)."""
    agg = df.groupBy(x, group).agg(F.sum(_num(y)).alias("value"))
    total = F.sum("value").over(Window.partitionBy(x))
    return agg.withColumn("share", F.coalesce(safe_div(F.col("value"), total), F.lit(0.0)))


def percentage_bar(df: DataFrame, x: str, y: str) -> DataFrame:
    """Percent per bar: values ≤ 1 kept, ≤ 100 with ``%`` in the column name divided by 100, else share of total."""
    v = _num(y)
    stats = df.agg(F.max(v).alias("mx"), F.sum(v).alias("tot")).first()
    if stats["mx"] is not None and stats["mx"] <= 1:
        pct = v
    elif stats["mx"] is not None and stats["mx"] <= 100 and "%" in y:
        pct = v / 100
    else:
        pct = v / F.lit(stats["tot"]) if stats["tot"] else F.lit(None).cast("double")
    return df.select(F.col(x).alias("x"), v.alias("value"), pct.alias("pct"))


def pareto(df: DataFrame, category: str, y: str) -> DataFrame:
    """Values per category sorted descending with cumulative value and cumulative percent (2 dp)."""
    agg = df.groupBy(category).agg(F.sum(_num(y)).alias("value"))
    w = Window.orderBy(F.col("value").desc(), F.col(category))
    cum = F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return agg.select(category, "value", cum.alias("cumulative"),
                      F.round(cum / F.sum("value").over(Window.partitionBy()) * 100, 2).alias("cumulative_pct"))


def box(df: DataFrame, group: str, y: str, whisker: float = 1.5) -> DataFrame:
    """Five numbers, fences and outlier count per group (exact interpolated quartiles)."""
    v = _num(y)
    rows = df.select(F.col(group).alias("g"), v.alias("v")).where(F.col("v").isNotNull())
    st = rows.groupBy("g").agg(F.min("v").alias("min"), F.percentile("v", 0.25).alias("q1"),
                               F.percentile("v", 0.5).alias("median"), F.percentile("v", 0.75).alias("q3"),
                               F.max("v").alias("max"), F.count(F.lit(1)).alias("n"))
    st = st.withColumn("lo", F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).withColumn(
        "hi", F.col("q3") + whisker * (F.col("q3") - F.col("q1")))
    out = rows.join(st.select("g", "lo", "hi"), "g").groupBy("g").agg(
        F.count(F.when((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")), 1)).alias("outliers"))
    return st.join(out, "g").withColumnRenamed("g", group)


def error_bars(df: DataFrame, group: str, y: str) -> DataFrame:
    """Median with 25 %/75 % quantiles (minus / plus distances) and count per group, sorted by median."""
    v = _num(y)
    st = df.groupBy(group).agg(F.percentile(v, 0.25).alias("q25"), F.percentile(v, 0.5).alias("q50"),
                               F.percentile(v, 0.75).alias("q75"), F.count(v).alias("n"))
    return st.select(group, "q25", "q50", "q75", "n", (F.col("q50") - F.col("q25")).alias("minus"),
                     (F.col("q75") - F.col("q50")).alias("plus")).orderBy("q50")


def bubble(df: DataFrame, x: str, y: str, size: str, category: str | None = None) -> DataFrame:
    """Bubble diameters 18 + 62·(v - min)/(max - min), 6 % padded axis ranges and a category index."""
    st = df.agg(*[f(_num(c)).alias(f"{n}_{c}") for c in (x, y, size) for f, n in ((F.min, "lo"), (F.max, "hi"))]).first()
    lo, hi = st[f"lo_{size}"], st[f"hi_{size}"]
    span = (hi - lo) if (lo is not None and hi is not None and hi > lo) else None
    diameter = (F.lit(18.0) + 62 * (_num(size) - F.lit(lo)) / F.lit(span)) if span else F.lit(40.0)
    cols = [_num(x).alias("x"), _num(y).alias("y"), _num(size).alias("size"), diameter.alias("diameter")]
    out = df.select(*cols, *([F.col(category).alias("category")] if category else []))
    if category:
        # Index over the distinct categories only (a small table), joined back.
        index = df.select(F.col(category).alias("category")).distinct().select(
            "category", (F.dense_rank().over(Window.orderBy("category")) - 1).alias("category_index"))
        out = out.join(index, "category", "left")
    for c, name in ((x, "x"), (y, "y")):
        a, b = st[f"lo_{c}"], st[f"hi_{c}"]
        pad = ((b - a) * 0.06) if (a is not None and b is not None) else 0.0
        out = out.withColumn(f"{name}_range_lo", F.lit(a - pad if a is not None else None)).withColumn(
            f"{name}_range_hi", F.lit(b + pad if b is not None else None))
    return out


def connected_scatter(df: DataFrame, order: str, x: str, y: str) -> DataFrame:
    """Points in path order: numeric order when any order value reads as a number, else text order."""
    any_num = df.agg(F.max(F.col(order).try_cast("double").isNotNull().cast("int")).alias("m")).first()["m"]
    key = F.col(order).try_cast("double") if any_num else F.col(order).cast("string")
    return df.select(F.col(order).alias("order"), _num(x).alias("x"), _num(y).alias("y"), key.alias("_k")).orderBy(
        "_k").drop("_k")


def stacked_area(df: DataFrame, x: str, series: str, y: str) -> DataFrame:
    """Sum per (x, series) with missing pairs filled by 0; series ranked by total (descending)."""
    agg = df.groupBy(x, series).agg(F.sum(_num(y)).alias("value"))
    names = sorted(r[0] for r in agg.select(series).distinct().collect() if r[0] is not None)
    per_x = agg.groupBy(x).agg(F.map_from_entries(F.collect_list(F.struct(series, "value"))).alias("m"))
    cells = F.transform(F.array(*[F.lit(s) for s in names]), lambda s: F.struct(
        s.alias(series), F.coalesce(F.col("m")[s], F.lit(0.0)).alias("value")))
    grid = per_x.select(x, F.inline(cells))
    ranks = agg.groupBy(series).agg(F.sum("value").alias("t")).select(
        series, F.row_number().over(Window.orderBy(F.col("t").desc(), F.col(series))).alias("series_rank"))
    return grid.join(ranks, series)


def cycle(df: DataFrame, ts: str, y: str) -> DataFrame:
    """Mean per year and month (columns 1–12 as rows: year, month, mean)."""
    return df.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(F.avg(_num(y)).alias("mean"))


def sparkline(df: DataFrame, label: str, value_cols: list[str]) -> DataFrame:
    """Per row: values in column order, first, last, change and direction."""
    vals = F.filter(F.array(*[_num(c) for c in value_cols]), lambda v: v.isNotNull())
    first, last = F.element_at(vals, 1), F.element_at(vals, -1)
    change = last - first
    return df.select(F.col(label).alias("label"), vals.alias("values"), first.alias("first"), last.alias("last"),
                     change.alias("change"),
                     F.when(change > 0, "up").when(change < 0, "down").otherwise("flat").alias("direction"))


def pie(df: DataFrame, label: str, y: str) -> DataFrame:
    """Non-negative, non-null slices sorted descending with their share."""
    rows = df.select(F.col(label).alias("label"), _num(y).alias("value")).where(F.col("value") >= 0)
    total = rows.agg(F.sum("value").alias("t")).first()["t"]
    share = F.col("value") / F.lit(total) if total else F.lit(None).cast("double")
    return rows.withColumn("share", share).orderBy(F.col("value").desc())


def waffle(df: DataFrame, label: str, y: str, cells: int = 100) -> DataFrame:
    """Cells per category: round(value / total · cells) (the total may miss ``cells`` by rounding)."""
    rows = df.groupBy(F.col(label).alias("label")).agg(F.sum(_num(y)).alias("value"))
    share = F.col("value") / F.sum("value").over(Window.partitionBy())
    return rows.withColumn("cells", F.round(share * cells).cast("int"))


def hierarchy_order(df: DataFrame, levels: list[str]) -> list[str]:
    """Order level columns from coarse to fine: by distinct count, swapping neighbours when the
    child-to-one-parent share improves by more than 0.05."""
    counts = df.agg(*[F.countDistinct(c).alias(c) for c in levels]).first()
    order = sorted(levels, key=lambda c: (counts[c], levels.index(c)))

    def one_parent_share(parent: str, child: str) -> float:
        per_child = df.groupBy(child).agg(F.countDistinct(parent).alias("p"))
        r = per_child.agg(F.avg(F.when(F.col("p") <= 1, 1.0).otherwise(0.0)).alias("s")).first()["s"]
        return float(r or 0.0)

    for i in range(len(order) - 1):
        a, b = order[i], order[i + 1]
        if one_parent_share(b, a) - one_parent_share(a, b) > 0.05:
            order[i], order[i + 1] = b, a
    return order


def chord(df: DataFrame, source: str, target: str, y: str, symmetric: bool = False) -> DataFrame:
    """Flow matrix in long form (source, target, value); symmetric adds the reversed flows."""
    edges = df.select(F.col(source).alias("source"), F.col(target).alias("target"), _num(y).alias("value"))
    if symmetric:
        edges = edges.unionByName(edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "value"))
    return edges.groupBy("source", "target").agg(F.sum("value").alias("value"))


def network(df: DataFrame, source: str, target: str, y: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Merged positive edges (weight summed) and the node list with index and strength."""
    w = _num(y) if y else F.lit(1.0)
    edges = df.select(F.col(source).alias("source"), F.col(target).alias("target"), w.alias("weight")).where(
        F.col("weight") > 0).groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    ends = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node"), "weight"))
    nodes = ends.groupBy("node").agg(F.sum("weight").alias("strength"))
    nodes = nodes.withColumn("index", F.dense_rank().over(Window.orderBy("node")) - 1)
    return edges, nodes


def arc(df: DataFrame, source: str, target: str, y: str, top: int | None = None, min_value: float | None = None) -> DataFrame:
    """Arc diagram edges: self loops dropped, optional minimum, the strongest ``top`` edges if given."""
    e = df.select(F.col(source).alias("source"), F.col(target).alias("target"), _num(y).alias("value")).where(
        F.col("source") != F.col("target"))
    if min_value is not None:
        e = e.where(F.col("value") >= min_value)
    ranked = e.orderBy(F.col("value").desc(), "source", "target")
    return ranked if top is None else ranked.limit(top)


def dumbbell(df: DataFrame, label: str, start: str, end: str) -> DataFrame:
    """Dot / slope rows: change (end - start) and midpoint, sorted by midpoint."""
    s, e = _num(start), _num(end)
    return df.select(F.col(label).alias("label"), s.alias("start"), e.alias("end"), (e - s).alias("change"),
                     ((s + e) / 2).alias("midpoint")).orderBy("midpoint")


def diverging(df: DataFrame, label: str, y: str) -> DataFrame:
    """Bars sorted by absolute value, with the sign kept."""
    v = _num(y)
    return df.select(F.col(label).alias("label"), v.alias("value"), F.abs(v).alias("magnitude"),
                     F.when(v < 0, "negative").otherwise("positive").alias("side")).orderBy(F.col("magnitude").desc())


def pyramid(df: DataFrame, label: str, left: str, right: str) -> DataFrame:
    """Population-pyramid rows: left side negated."""
    return df.select(F.col(label).alias("label"), (-_num(left)).alias("left"), _num(right).alias("right"))


def bullet(df: DataFrame, label: str, actual: str, target: str) -> DataFrame:
    """Actual against target with attainment; rows with NULL or negative values dropped."""
    a, t = _num(actual), _num(target)
    rows = df.select(F.col(label).alias("label"), a.alias("actual"), t.alias("target")).where(
        F.col("actual").isNotNull() & F.col("target").isNotNull() & (F.col("actual") >= 0) & (F.col("target") >= 0))
    return rows.withColumn("attainment", safe_div(F.col("actual"), F.col("target")))


def parallel_coordinates(df: DataFrame, dims: list[str], keep: list[str] = ()) -> DataFrame:
    """Min-max scaled dimensions (a constant dimension becomes 0.5)."""
    st = df.agg(*[e for c in dims for e in (F.min(_num(c)).alias(f"lo_{c}"), F.max(_num(c)).alias(f"hi_{c}"))]).first()
    cols = []
    for c in dims:
        lo, hi = st[f"lo_{c}"], st[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            cols.append(F.when(_num(c).isNotNull(), F.lit(0.5)).alias(c))
        else:
            cols.append(((_num(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*keep, *cols)


def radar(df: DataFrame, label: str, y: str, series: str | None = None) -> DataFrame:
    """Label, value (coerced) and series rows with NULL values dropped."""
    cols = [F.col(label).alias("label"), _num(y).alias("value")]
    if series:
        cols.append(F.col(series).alias("series"))
    return df.select(*cols).where(F.col("value").isNotNull())
