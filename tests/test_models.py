"""Buyer models checked by their laws, against numpy, and against known table values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from sparkmart.functions.distributions import f_sf, normal_sf, t_two_sided_p
from sparkmart.plans.buyers import models as MD


def test_distribution_tails_match_tables():
    # Critical values from standard statistical tables.
    assert math.isclose(t_two_sided_p(2.086, 20), 0.05, abs_tol=2e-4)
    assert math.isclose(t_two_sided_p(2.576, 1e6), 0.01, abs_tol=2e-4)
    assert math.isclose(t_two_sided_p(12.706, 1), 0.05, abs_tol=2e-4)
    assert math.isclose(f_sf(3.10, 3, 20), 0.05, abs_tol=5e-4)
    assert math.isclose(f_sf(4.35, 1, 20), 0.05, abs_tol=5e-4)
    assert math.isclose(2 * normal_sf(1.959964), 0.05, abs_tol=1e-6)


def test_univariate_screening_against_numpy(spark, sf001):
    got = MD.univariate_screening(spark, sf001).toPandas().set_index("feature")
    bp = pd.read_parquet(f"{sf001}/buyer_profiles.parquet")
    for feat in MD.SCREEN_CANDIDATES:
        d = bp[[feat, "spend_90d"]].dropna()
        x, y = d[feat].to_numpy(float), d["spend_90d"].to_numpy(float)
        if len(d) < 10 or x.var() == 0:
            assert feat not in got.index
            continue
        slope, intercept = np.polyfit(x, y, 1)
        row = got.loc[feat]
        assert row["n"] == len(d)
        assert math.isclose(row["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-6)
        assert 0 <= row["p_value"] <= 1


def test_ridge_laws_and_ols(spark, sf001):
    res = MD.fit_ridge(spark, sf001, lam=0.0)
    coef = res.coefficients.toPandas().set_index("term")
    assert coef.index[0] == "intercept"
    assert ((coef["p_value"] >= 0) & (coef["p_value"] <= 1)).all()
    assert (coef["vif"].dropna() >= 1).all()
    assert coef.loc["orders_90d", "coefficient"] > 0
    metrics = res.metrics.toPandas().set_index("split")
    assert set(metrics.index) == {"train", "test"}
    share = res.split.toPandas()["is_train"].mean()
    assert 0.6 < share < 0.8
    ridge = MD.fit_ridge(spark, sf001, lam=1000.0).coefficients.toPandas().set_index("term")
    slopes = coef.drop("intercept")["coefficient"].abs().sum()
    assert ridge.drop("intercept")["coefficient"].abs().sum() < slopes


def test_churn_laws(spark, sf001):
    res = MD.fit_churn(spark, sf001)
    coef = res.coefficients.toPandas().set_index("term")
    assert coef.loc["days_since_last", "coefficient"] > 0
    assert coef.loc["avg_discount", "coefficient"] > 0
    assert coef.loc["orders_90d", "coefficient"] < 0
    assert math.isclose(coef["importance_pct"].dropna().sum(), 100.0, rel_tol=1e-9)
    auc = res.roc.select("auc").first()["auc"]
    assert auc >= 0.75
    conf = res.confusion.toPandas()
    assert len(conf) == 4


def test_roc_against_pairwise_definition(spark):
    # Made-up scores with ties across labels.
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.5, 1), (0.1, 0), (None, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    from sparkmart.operators.classification import roc_curve

    out = roc_curve(df, "s", "y", buckets=2).toPandas().sort_values("threshold", ascending=False)
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0 and s is not None]
    pairs = [(1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg]
    assert math.isclose(out["auc"].iloc[0], sum(pairs) / len(pairs))
    assert list(out["threshold"]) == [0.9, 0.8, 0.5, 0.1]
    assert math.isclose(out["tpr"].iloc[-1], 1.0) and math.isclose(out["fpr"].iloc[-1], 1.0)


def test_tree_laws(spark, sf001, tmp_path):
    res = MD.fit_segment_tree(spark, sf001, str(tmp_path))
    pred = res.predictions.toPandas()
    bp = pd.read_parquet(f"{sf001}/buyer_profiles.parquet")
    assert len(pred) == len(bp)
    assert set(pred["predicted_segment"]) <= set(bp["segment"])
    assert (pred.groupby("leaf")["predicted_segment"].nunique() == 1).all()
    merged = pred.merge(bp[["buyer_id", "segment"]], on="buyer_id")
    accuracy = (merged["segment"] == merged["predicted_segment"]).mean()
    assert accuracy >= bp["segment"].value_counts(normalize=True).max()
    assert all(leaf.count("|") <= 4 for leaf in pred["leaf"])
    imp = res.importance.toPandas()
    assert math.isclose(imp["percent"].sum(), 100.0, rel_tol=1e-9)


def test_kmeans_laws(spark, sf001):
    out = MD.buyer_kmeans_clusters(spark, sf001).toPandas()
    bp = pd.read_parquet(f"{sf001}/buyer_profiles.parquet")
    assert len(out) == len(bp)
    assert set(out["cluster"]) == {0, 1, 2, 3}
    feats = list(MD.KMEANS_FEATURES)
    x = bp[feats].astype(float)
    x = x.fillna(x.median())
    sd = x.std(ddof=0).replace(0, 1.0)
    z = ((x - x.mean()) / sd).to_numpy()
    lab = out.set_index("buyer_id").loc[bp["buyer_id"], "cluster"].to_numpy()
    centres = np.stack([z[lab == k].mean(axis=0) for k in range(4)])
    d = np.sqrt(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    assert (np.argmin(d, axis=1) == lab).mean() > 0.999
    dist = out.set_index("buyer_id").loc[bp["buyer_id"], "distance"].to_numpy()
    assert np.allclose(dist, d[np.arange(len(lab)), lab], atol=1e-6)


@pytest.mark.parametrize("folder", ["odd"])
def test_models_run_on_odd_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    for job in (MD.univariate_screening, MD.ridge_regression_spend, MD.churn_logistic_model,
                MD.segment_decision_tree, MD.buyer_kmeans_clusters):
        job(spark, data_dir).collect()


def test_ridge_matches_numpy_least_squares(spark, sf001):
    import numpy as np
    from pyspark.sql import functions as F

    res = MD.fit_ridge(spark, sf001, lam=0.0, degree=2)
    coef = res.coefficients.toPandas().set_index("term")
    assert "orders_90d^2" in coef.index
    bp = MD._buyers(spark, sf001).where(F.col("spend_90d").isNotNull()).withColumn(
        "is_train", MD.training_mark(F.col("buyer_id")))
    train = bp.where("is_train")
    design = MD.fit_design(train, MD.RIDGE_NUMERIC, MD.RIDGE_CATEGORICAL)
    design.degree = 2
    pdf = train.select(*design.columns(), "spend_90d").toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[design.names()].to_numpy(float)])
    beta = np.linalg.lstsq(x, pdf["spend_90d"].to_numpy(float), rcond=None)[0]
    assert np.allclose(coef["coefficient"].to_numpy(), beta, rtol=1e-6, atol=1e-6)


def test_tree_predicts_unseen_values_from_the_deepest_node(spark, tmp_path):
    from sparkmart.operators import trees as TR

    # Made-up training rows: colour decides the class; a new colour appears only at prediction time.
    train = spark.createDataFrame([("red", "a")] * 5 + [("blue", "b")] * 5, "colour string, y string")
    tree = TR.grow(train, "y", ["colour"], str(tmp_path), max_depth=2)
    assert [[(r.node, r.split) for r in level.collect()] for level in tree.levels] == [[("root", "colour")]]
    new = spark.createDataFrame([("red",), ("green",)], "colour string")
    assert {r["node"] for r in TR.assign_nodes(new, tree).collect()} == {"root|colour=red", "root"}


def test_tree_splits_have_the_best_gain_ratio(spark, tmp_path):
    from sparkmart.operators import trees as TR

    rng = np.random.default_rng(5)
    table = pd.DataFrame({"a": rng.choice(["x", "y"], 300), "b": rng.choice(["p", "q", "r"], 300), "c": rng.choice(list("stuvw"), 300)})
    table["y"] = np.where(rng.random(300) < 0.2, "no", np.where(table.a == "x", table.b, "yes"))
    tree = TR.grow(spark.createDataFrame(table), "y", ["a", "b", "c"], str(tmp_path), max_depth=2)

    def entropy(values) -> float:
        share = values.value_counts(normalize=True)
        return -(share * np.log2(share)).sum()

    def best(rows, features):
        gains = {f: entropy(rows.y) - sum(len(g) / len(rows) * entropy(g.y) for _, g in rows.groupby(f)) for f in features}
        f = max(features, key=lambda f: gains[f] / entropy(rows[f]))
        return f, gains[f] * len(rows)

    splits = {r.node: (r.split, r.gain) for level in tree.levels for r in level.collect()}
    first, gain = best(table, ["a", "b", "c"])
    assert splits["root"][0] == first and math.isclose(splits["root"][1], gain)
    for value, rows in table.groupby(first):
        f, gain = best(rows, [c for c in "abc" if c != first])
        assert splits[f"root|{first}={value}"][0] == f and math.isclose(splits[f"root|{first}={value}"][1], gain)
    sizes = {r.node: r["size"] for r in tree.nodes.collect()}
    assert sizes["root"] == 300 == sum(n for node, n in sizes.items() if node.count("|") == 2)


def test_models_save_their_side_tables(spark, sf001, tmp_path):
    MD.churn_logistic_model(spark, sf001, str(tmp_path / "churn"))
    MD.ridge_regression_spend(spark, sf001, out_dir=str(tmp_path / "ridge"))
    buyers = pd.read_parquet(f"{sf001}/buyer_profiles.parquet")
    probabilities = spark.read.parquet(f"{tmp_path}/churn/probabilities").toPandas()
    held = probabilities[~probabilities.is_train]
    assert len(probabilities) == len(buyers) and probabilities.churn_probability.between(0, 1).all()
    confusion = spark.read.parquet(f"{tmp_path}/churn/confusion").toPandas()
    assert len(confusion) == 4 and confusion["count"].sum() == len(held)
    assert spark.read.parquet(f"{tmp_path}/churn/roc").first().auc >= 0.75
    residuals = spark.read.parquet(f"{tmp_path}/ridge/residuals").toPandas()
    assert len(residuals) == buyers.spend_90d.notna().sum() and np.isclose(residuals.standardized_residual, residuals.residual / residuals.residual.std(ddof=0)).all()
    assert set(spark.read.parquet(f"{tmp_path}/ridge/metrics").toPandas().split) == {"train", "test"}
