"""Multiway classification trees whose nodes are tables.

Each level takes two counts over the rows: classes per node, and classes per
node, feature and value.  Entropies, gain ratios and the choice of a split are
sums over these counts, and the result is a small table of nodes.  Rows reach
the next level by a join with it.  Nothing but the number of levels shows in the
plan, however many values a feature has.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.sources.results import save_tables

ROOT = "root"
MISSING = "∅"


class Tree(NamedTuple):
    """``levels``: node, split, gain of the nodes split on each level; ``nodes``: node, size, predicted, purity of all."""

    features: list[str]
    levels: list[DataFrame]
    nodes: DataFrame


def _bits(count: Column) -> Column:
    """count · log2(count); sums of it give entropies."""
    return count * F.log2(count)


def _nodes(rows: DataFrame, target: str) -> DataFrame:
    classes = rows.groupBy("node", target).agg(F.count("*").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("n"), F.col(target).alias("predicted")))
    return classes.groupBy("node").agg(F.sum("n").alias("size"), (F.log2(F.sum("n")) - F.sum(_bits(F.col("n"))) / F.sum("n")).alias("entropy"), most.alias("most")).select(
        "node", "size", "entropy", "most.predicted", (-F.col("most.n") / F.col("size")).alias("purity"))


def _splits(rows: DataFrame, nodes: DataFrame, target: str, features: list[str], min_size: int) -> DataFrame:
    """The split with the best gain ratio of every node that has one; ties go to the first feature by name."""
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("split"), F.coalesce(F.col(f), F.lit(MISSING)).alias("value")) for f in features]))
    counts = (rows.select("node", "used", target, cells).where(~F.array_contains("used", F.col("split")))
              .groupBy("node", "split", "value", target).agg(F.count("*").alias("n")))
    values = counts.groupBy("node", "split", "value").agg(F.sum("n").alias("n"), F.sum(_bits(F.col("n"))).alias("inner"))
    sums = values.groupBy("node", "split").agg(F.sum(_bits(F.col("n"))).alias("outer"), F.sum("inner").alias("inner"), F.count("*").alias("values"))
    gain = F.col("entropy") - (F.col("outer") - F.col("inner")) / F.col("size")
    known = F.log2("size") - F.col("outer") / F.col("size")
    scored = (sums.where("values > 1").join(nodes.where((F.col("size") >= min_size) & (F.col("purity") < 1)), "node")
              .withColumn("gain", gain).where("gain > 1e-12").withColumn("ratio", F.round(F.col("gain") / known, 12)))
    best = scored.groupBy("node").agg(F.min(F.struct((-F.col("ratio")).alias("order"), "split", (F.col("gain") * F.col("size")).alias("gain"))).alias("best"))
    return best.select("node", "best.split", "best.gain")


def _child(features: list[str]) -> Column:
    """Name of the node below, by the row's value of the node's split."""
    value = F.lit(None).cast("string")
    for f in features:
        value = F.when(F.col("split") == f, F.coalesce(F.col(f), F.lit(MISSING))).otherwise(value)
    return F.concat("node", F.lit("|"), "split", F.lit("="), value)


def grow(df: DataFrame, target: str, features: list[str], out_dir: str, max_depth: int = 4, min_size: int = 2) -> Tree:
    """Grow a tree by gain ratio; ``df`` holds string features and the target.

    Each level's tables are written to ``out_dir``, so that later levels read
    them instead of growing the tree anew.
    """
    spark = df.sparkSession
    rows = df.select(target, *features, F.lit(ROOT).alias("node"), F.array().cast("array<string>").alias("used"))
    levels, tables = [], []
    for depth in range(max_depth + 1):
        nodes = spark.read.parquet(save_tables(f"{out_dir}/level-{depth}", nodes=_nodes(rows, target))["nodes"])
        tables.append(nodes)
        if depth == max_depth:
            break
        level = spark.read.parquet(save_tables(f"{out_dir}/level-{depth}", splits=_splits(rows, nodes, target, features, min_size))["splits"])
        if level.isEmpty():
            break
        levels.append(level)
        rows = rows.join(level.drop("gain"), "node").select(target, *features, _child(features).alias("node"), F.array_append("used", F.col("split")).alias("used"))
    nodes = tables[0]
    for table in tables[1:]:
        nodes = nodes.unionByName(table)
    return Tree(features, levels, nodes.drop("entropy"))


def assign_nodes(df: DataFrame, tree: Tree, out: str = "node") -> DataFrame:
    """``df`` with the deepest node that each row reaches.

    A row stops above a value that the tree has not met, and the majority of the
    node where it stops speaks for it.
    """
    known = tree.nodes.select(F.col("node").alias("child"))
    rows = df.withColumn("node", F.lit(ROOT))
    for level in tree.levels:
        below = rows.join(level.drop("gain"), "node", "left").withColumn("child", _child(tree.features))
        rows = below.join(known.withColumn("met", F.lit(True)), "child", "left").withColumn("node", F.when(F.col("met"), F.col("child")).otherwise(F.col("node"))).drop(
            "child", "met", "split")
    return rows.withColumnRenamed("node", out)
