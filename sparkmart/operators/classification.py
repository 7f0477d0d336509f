"""Classifier evaluation and split statistics.

ROC curves are built without a global sort of raw rows: scores are first
reduced to one row per distinct score (a grouped count), those rows are
range-bucketed by approximate quantiles, cumulative counts are taken inside
each bucket and shifted by the bucket offsets (a table of at most a few
hundred rows).  The area is a plain sum of per-score trapezoids, so no step
ever needs all rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def roc_curve(df: DataFrame, score: str, label: str, buckets: int = 256) -> DataFrame:
    """One row per distinct score: threshold, fpr, tpr and the overall auc.

    Positives are rows with label 1.  Tied scores form one point.  No rows
    when there are no positives or no negatives.
    """
    s = F.col(score).cast("double")
    pts = df.where(s.isNotNull()).groupBy(s.alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"),
    ).cache()
    totals = pts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("D")).first()
    P, N = totals["P"] or 0, totals["N"] or 0
    spark = df.sparkSession
    if P == 0 or N == 0:
        return spark.createDataFrame([], "threshold double, fpr double, tpr double, auc double")
    k = max(1, min(buckets, int(math.sqrt(totals["D"])) + 1))
    cuts = pts.agg(F.percentile_approx("threshold", [i / k for i in range(1, k)], 10000).alias("c")).first()["c"] or []
    cuts = sorted(set(cuts))
    # Bucket 0 holds the highest scores; buckets follow in descending score order.
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col("threshold") <= F.lit(c), 1).otherwise(0)
    pts = pts.withColumn("bucket", bucket)
    sizes = pts.groupBy("bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("bp").over(order), F.lit(0)).alias("op"),
                           F.coalesce(F.sum("bn").over(order), F.lit(0)).alias("on"))
    within = Window.partitionBy("bucket").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = pts.join(F.broadcast(offsets), "bucket").select(
        "threshold", "pos", "neg",
        (F.sum("pos").over(within) + F.col("op")).alias("cp"),
        (F.sum("neg").over(within) + F.col("on")).alias("cn"),
    )
    # Trapezoid between this point and the previous (higher) threshold.
    area = cum.agg(F.sum(F.col("neg") / N * (2 * F.col("cp") - F.col("pos")) / (2.0 * P)).alias("auc")).first()["auc"]
    return cum.select("threshold", (F.col("cn") / N).alias("fpr"), (F.col("cp") / P).alias("tpr"),
                      F.lit(area).alias("auc"))


def split_scores(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Entropy before, information gain, split information, gain ratio and Gini after, per feature.

    A NULL feature value is a value of its own.  Only counts per
    (feature, value, class) are shuffled.
    """
    long = df.select(F.col(target).alias("y"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("v")) for f in features
    ])))
    counts = long.groupBy("feature", "v", "y").agg(F.count(F.lit(1)).alias("c"))
    w_fv = Window.partitionBy("feature", "v")
    w_f = Window.partitionBy("feature")
    per = counts.select(
        "feature", "v", "y", "c",
        F.sum("c").over(w_fv).alias("nv"), F.sum("c").over(w_f).alias("n"),
    )
    per_value = per.groupBy("feature", "v", "nv", "n").agg(
        (-F.sum((F.col("c") / F.col("nv")) * F.log2(F.col("c") / F.col("nv")))).alias("hv"),
        (1 - F.sum(F.pow(F.col("c") / F.col("nv"), 2))).alias("gv"),
    )
    class_counts = per.groupBy("feature", "y").agg(F.sum("c").alias("cy"), F.first("n").alias("n"))
    before = class_counts.groupBy("feature").agg(
        (-F.sum((F.col("cy") / F.col("n")) * F.log2(F.col("cy") / F.col("n")))).alias("entropy_before"))
    w = F.col("nv") / F.col("n")
    after = per_value.groupBy("feature").agg(
        F.sum(w * F.col("hv")).alias("conditional"),
        (-F.sum(w * F.log2(w))).alias("split_info"),
        F.sum(w * F.col("gv")).alias("gini_after"),
    )
    out = before.join(after, "feature")
    gain = F.col("entropy_before") - F.col("conditional")
    return out.select(
        "feature", "entropy_before", gain.alias("info_gain"), "split_info",
        F.when(F.col("split_info") != 0, gain / F.col("split_info")).alias("gain_ratio"), "gini_after",
    )
