"""Quantile bins (deciles) with right-closed edges and dropped duplicate edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.functions.ratios import safe_div
from sparkmart.operators.quantiles import exact_quantiles, quantiles_of


def quantile_edges(df: DataFrame, column: str, n: int = 10) -> list[float]:
    """Distinct values among the quantiles at 0, 1/n, …, 1 (exact, linearly interpolated)."""
    return sorted(set(quantiles_of(df, [column], [i / n for i in range(n + 1)])[column] or []))


def bin_of(x: Column, edges: list[float]) -> Column:
    """1 + number of inner edges strictly below x (NULL for NULL x)."""
    inner = edges[1:-1]
    b = F.lit(1)
    for e in inner:
        b = b + F.when(x > F.lit(e), 1).otherwise(0)
    return F.when(x.isNotNull(), b)


def bin_count(edges: list[float]) -> int:
    return max(1, len(edges) - 1)


def bin_label(b: Column, bins: int) -> Column:
    """``D`` + zero-padded bin number, with （最低） / （最高） on the first and last bin."""
    digits = len(str(bins))
    text = F.concat(F.lit("D"), F.lpad(b.cast("string"), digits, "0"))
    text = F.when(b == 1, F.concat(text, F.lit("（最低）"))).when(b == bins, F.concat(text, F.lit("（最高）"))).otherwise(text)
    return F.when(b.isNotNull(), text)


def decile_summary(df: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Per non-empty bin: count, sum, mean, median, std, min, max, share of total and cumulative share."""
    x = F.col(column).cast("double")
    rows = df.where(x.isNotNull()).select(bin_of(x, edges).alias("bin"), x.alias("x"))
    agg = rows.groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"), F.sum("x").alias("sum"), F.avg("x").alias("mean"),
        F.coalesce(F.stddev_samp("x"), F.lit(0.0)).alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    # Bins are at most n rows: the running share is taken over that tiny table.
    total = F.sum("sum").over(Window.partitionBy())
    pct = F.round(safe_div("sum", total) * 100, 2)
    agg = agg.withColumn("pct_of_total", pct)
    cum = F.sum("pct_of_total").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    medians = exact_quantiles(rows, ["x"], [0.5], ["bin"]).select("bin", F.col("quantiles")[0].alias("median"))
    return agg.withColumn("cumulative_pct", cum).join(medians, "bin").select(
        F.col("bin").cast("int"), "count", "sum", "mean", "median", "std", "min", "max", "pct_of_total", "cumulative_pct")
