"""Cluster counts, segment probabilities, residuals and cohorts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.operators import clusters
from sparkmart.plans.buyers import retention, segments
from sparkmart.plans.sql import statement
from tests.compare import assert_same, duck


def exact_silhouette(x: np.ndarray, near: np.ndarray) -> float:
    far = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    values = []
    for i, own in enumerate(near):
        means = {c: far[i, near == c].sum() / (np.sum(near == c) - (c == own)) for c in set(near) if np.sum(near == c) > (c == own)}
        if own not in means:
            values.append(0.0)
            continue
        a, b = means.pop(own), min(means.values())
        values.append((b - a) / max(a, b))
    return float(np.mean(values))


@pytest.mark.parametrize("size", [clusters.SAMPLE, 400])
def test_silhouettes_are_near_the_exact_ones(spark, monkeypatch, size):
    monkeypatch.setattr(clusters, "SAMPLE", size)
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 0.5, size=(n, 2)) for c, n in ((0, 500), (3, 300), (7, 400))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>")
    found = clusters.compare_cluster_counts(rows, 4)
    assert [c.k for c in found] == [1, 2, 3, 4] and found[0].silhouette is None
    assert np.isclose(found[0].inertia, ((x - x.mean(0)) ** 2).sum()) and all(a.inertia >= b.inertia for a, b in zip(found, found[1:]))
    assert max(found[1:], key=lambda c: c.silhouette).k == 3
    groups = np.repeat([0, 1, 2], [500, 300, 400])
    assert abs(found[2].silhouette - exact_silhouette(x, groups)) < (1e-3 if size > len(x) else 0.03)


def test_few_different_rows(spark):
    rows = spark.createDataFrame([(i, [float(i % 2), 1.0]) for i in range(9)], "id long, x array<double>")
    assert [(c.k, round(c.inertia, 6)) for c in clusters.compare_cluster_counts(rows)] == [(1, 2.222222), (2, 0.0)]
    assert clusters.compare_cluster_counts(rows.where("id > 99")) == []


def test_cluster_count_of_buyers(spark, sf001):
    got = segments.cluster_count_choice(spark, sf001).toPandas()
    assert list(got.k) == list(range(1, 11)) and got.recommended.sum() == 1 and got.inertia.is_monotonic_decreasing
    assert np.isclose(got.inertia[0], spark.read.parquet(f"{sf001}/buyer_profiles.parquet").count() * 5)


def test_segment_model(spark, sf001, tmp_path):
    got = segments.segment_logistic_model(spark, sf001, str(tmp_path))
    buyers = spark.read.parquet(f"{sf001}/buyer_profiles.parquet").select("buyer_id", F.col("segment").alias("actual"))
    by_buyer = got.groupBy("buyer_id").agg(F.sum("probability").alias("p"), F.count_if("predicted").alias("n"), F.count("*").alias("rows"))
    assert by_buyer.where("abs(p - 1) > 1e-9 or n <> 1 or rows <> 4").count() == 0 and by_buyer.count() == buyers.count()
    held = got.where("held_out and predicted").join(buyers, "buyer_id").cache()
    assert held.where("segment = actual").count() >= 0.75 * held.count()
    confusion = spark.read.parquet(f"{tmp_path}/confusion").toPandas()
    assert len(confusion) == 16 and confusion["count"].sum() == held.count()
    assert confusion[confusion.actual == confusion.predicted]["count"].sum() == held.where("segment = actual").count()
    assert spark.read.parquet(f"{tmp_path}/roc").where("auc < 0.75").count() == 0
    assert spark.read.parquet(f"{tmp_path}/coefficients").groupBy("segment").agg(F.sum("importance_pct").alias("s")).where("abs(s - 100) > 1e-6").count() == 0


def test_residuals(spark, sf001, tmp_path):
    got = segments.spend_prediction_residuals(spark, sf001, str(tmp_path)).toPandas()
    train = got[got.training]
    assert abs(train.residual.sum()) < 1e-3 and 0.65 < got.training.mean() < 0.75
    for part in (train, got[~got.training]):
        assert np.allclose(part.std_residual, part.residual / part.residual.std(ddof=0))
    metrics = spark.read.parquet(f"{tmp_path}/metrics").toPandas().set_index("split")
    assert np.isclose(metrics.rmse["train"], np.sqrt((train.residual ** 2).mean())) and np.isclose(metrics.mae["train"], train.residual.abs().mean())
    assert np.isclose(metrics.r2["train"], 1 - (train.residual ** 2).sum() / ((train.actual - train.actual.mean()) ** 2).sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(retention.buyer_cohort_retention(spark, data_dir), duck(data_dir, statement("sparkmart.plans.buyers", "buyer_cohort_retention")))
