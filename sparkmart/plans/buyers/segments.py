"""Buyer segments: how many clusters there are, and which known segment a buyer belongs to."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.classification import roc_curve
from sparkmart.operators.clusters import compare_cluster_counts
from sparkmart.plans.buyers.models import CHURN_NUMERIC, KMEANS_FEATURES, _buyers, _standardised, fit_design, fit_ridge, training_mark
from sparkmart.session import scratch_dir
from sparkmart.sources.results import save_tables


def cluster_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and silhouette of k-means for 1 to 10 clusters; the greatest silhouette is recommended."""
    rows = _standardised(_buyers(spark, data_dir))[0].select(F.col("buyer_id").alias("id"), F.array(*KMEANS_FEATURES).alias("x"))
    found = compare_cluster_counts(rows)
    best = max((c for c in found if c.silhouette is not None), key=lambda c: (c.silhouette, -c.k), default=None)
    return spark.createDataFrame([(*c, c == best) for c in found], "k int, inertia double, silhouette double, recommended boolean")


class SegmentModel(NamedTuple):
    probabilities: DataFrame
    coefficients: DataFrame
    confusion: DataFrame
    roc: DataFrame


def fit_segments(buyers: DataFrame, out_dir: str, strength: float = 0.01) -> SegmentModel:
    """One logistic model over all segments at once, fitted on about 70 % of the buyers.

    ``strength`` weighs half the squared coefficients against the mean log loss.
    The other buyers give the confusion counts and the ROC curve of each
    segment against the rest.  Scores are written to ``out_dir`` once and read
    from there.
    """
    spark = buyers.sparkSession
    segments = sorted(r[0] for r in buyers.select("segment").distinct().collect())
    marked = buyers.withColumn("held_out", ~training_mark(F.col("buyer_id")))
    train = marked.where("not held_out")
    design = fit_design(train, CHURN_NUMERIC, ("member_level",))
    label = F.array_position(F.array(*map(F.lit, segments)), F.col("segment")).cast("double") - 1
    table = VectorAssembler(inputCols=design.names(), outputCol="features").transform(
        marked.select("buyer_id", "segment", "held_out", label.alias("label"), *design.columns()))
    fit = LogisticRegression(family="multinomial", regParam=strength, standardization=False, maxIter=200, tol=1e-7)
    model = fit.fit(table.where("not held_out"))
    scored = model.transform(table).select("buyer_id", "segment", "held_out", vector_to_array("probability").alias("p"))
    scores = save_tables(out_dir, scores=scored.withColumn("best", F.array_position("p", F.array_max("p")).cast("int") - 1))["scores"]
    scored = spark.read.parquet(scores)

    def each(value):
        return F.inline(F.array(*[F.struct(F.lit(s).alias("segment"), *value(i)) for i, s in enumerate(segments)]))

    probabilities = scored.select("buyer_id", "held_out", each(lambda i: [F.get("p", F.lit(i)).alias("probability"), (F.col("best") == i).alias("predicted")]))
    weights = model.coefficientMatrix.toArray()
    share = 100 * np.abs(weights) / np.maximum(np.abs(weights).sum(1, keepdims=True), 1e-300)
    coefficients = spark.createDataFrame(
        [(s, t, float(w), float(i)) for s, ws, of in zip(segments, weights, share) for t, w, i in zip(design.names(), ws, of)]
        + [(s, "intercept", float(b), None) for s, b in zip(segments, model.interceptVector)],
        "segment string, term string, coefficient double, importance_pct double")
    held = scored.where("held_out")
    counts = held.groupBy("segment", "best").count()
    confusion = spark.createDataFrame([(a, i, b) for a in segments for i, b in enumerate(segments)], "segment string, best int, predicted string")
    confusion = confusion.join(counts, ["segment", "best"], "left").select(F.col("segment").alias("actual"), "predicted", F.coalesce("count", F.lit(0)).alias("count"))
    curves = [roc_curve(held.select(F.get("p", F.lit(i)).alias("score"), (F.col("segment") == s).cast("int").alias("is")), "score", "is")
              .withColumn("segment", F.lit(s)) for i, s in enumerate(segments)]
    return SegmentModel(probabilities.select("buyer_id", "segment", "held_out", "probability", "predicted"), coefficients, confusion,
                        reduce(DataFrame.unionByName, curves))


def segment_logistic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of every segment for each buyer; coefficients, confusion and ROC are saved in ``out_dir``."""
    out_dir = out_dir or scratch_dir(spark, "segment-model")
    model = fit_segments(_buyers(spark, data_dir), out_dir)
    save_tables(out_dir, coefficients=model.coefficients, confusion=model.confusion, roc=model.roc)
    return model.probabilities


def spend_prediction_residuals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spend of each buyer against what the linear model expects; its errors are saved in ``out_dir``."""
    model = fit_ridge(spark, data_dir)
    save_tables(out_dir or scratch_dir(spark, "spend-model"), metrics=model.metrics, coefficients=model.coefficients)
    rows = model.residuals.select("buyer_id", F.col("is_train").alias("training"), "actual", "predicted", "residual")
    spread = {r[0]: r[1] or 1.0 for r in rows.groupBy("training").agg(F.stddev_pop("residual")).collect()}
    of_group = F.when(F.col("training"), spread.get(True, 1.0)).otherwise(spread.get(False, 1.0))
    return rows.withColumn("std_residual", F.col("residual") / of_group)
