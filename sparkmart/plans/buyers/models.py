"""Statistical analyses of buyers: spend bins, linear and logistic models, trees, clusters."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.operators import binning as B
from sparkmart.operators import regression as R
from sparkmart.operators import trees as TR
from sparkmart.operators.classification import roc_curve, split_scores as _split_scores
from sparkmart.operators.quantiles import medians_of, quantiles_of
from sparkmart.session import scratch_dir
from sparkmart.sources.results import save_tables
from sparkmart.sources.tables import read_table

TARGET = "spend_90d"
SEED = 42


def _buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "buyer_profiles")


def training_mark(key: Column, share: float = 0.7, seed: int = SEED) -> Column:
    """Reproducible split: True for about ``share`` of keys (hash of key and seed)."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10000)) < int(share * 10000)


# --------------------------------------------------------------------------- spend bins

def decile_analysis(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Quantile bins of 90-day spend with count, sum, spread and share of total per bin."""
    bp = _buyers(spark, data_dir)
    edges = B.quantile_edges(bp, TARGET, n)
    if not edges:
        return spark.createDataFrame([], "bin int, count bigint, sum double, mean double, median double, std double, "
                                         "min double, max double, pct_of_total double, cumulative_pct double")
    return B.decile_summary(bp, TARGET, edges)


def decile_category_breakdown(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Buyer counts and spend per spend bin and member level."""
    bp = _buyers(spark, data_dir)
    edges = B.quantile_edges(bp, TARGET, n)
    x = F.col(TARGET)
    rows = bp.where(x.isNotNull()).select(B.bin_of(x, edges).alias("bin"), "member_level", x.alias("x"))
    return rows.groupBy(F.col("bin").cast("int").alias("bin"), "member_level").agg(
        F.count(F.lit(1)).alias("count"), F.sum("x").alias("sum"))


def decile_row_labels(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every buyer with its spend bin and readable bin name (NULL when spend is NULL)."""
    bp = _buyers(spark, data_dir)
    edges = B.quantile_edges(bp, TARGET, n)
    if not edges:
        return bp.select("buyer_id", F.lit(None).cast("int").alias("bin"), F.lit(None).cast("string").alias("label"))
    b = B.bin_of(F.col(TARGET), edges).cast("int")
    return bp.select("buyer_id", b.alias("bin"), B.bin_label(b, B.bin_count(edges)).alias("label"))


# --------------------------------------------------------------------------- linear models

SCREEN_CANDIDATES = ("age", "visits_90d", "orders_90d", "refund_count", "avg_discount", "days_since_last", "churned")


def univariate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-variable least-squares fit of spend on every other numeric attribute."""
    rows = R.screening(_buyers(spark, data_dir), TARGET, list(SCREEN_CANDIDATES))
    schema = ("feature string, n bigint, intercept double, slope double, std_err double, t_value double, "
              "p_value double, r2 double")
    return spark.createDataFrame([(r["feature"], r["n"], r["intercept"], r["slope"], r["std_err"], r["t_value"],
                                   r["p_value"], r["r2"]) for r in rows], schema)


RIDGE_NUMERIC = ("age", "visits_90d", "orders_90d", "refund_count", "avg_discount", "days_since_last")
RIDGE_CATEGORICAL = ("member_level", "gender")


@dataclass
class Design:
    """Feature expressions fitted on training rows: medians, means, deviations, levels."""

    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    dummies: list[tuple[str, str]]
    degree: int = 1

    def columns(self) -> list[Column]:
        out = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            sd = self.stds[c] or 1.0
            z = (x - F.lit(self.means[c])) / F.lit(sd)
            out.append(z.alias(c))
            # Polynomial terms are powers of the standardised numeric features only.
            out += [F.pow(z, k).alias(f"{c}^{k}") for k in range(2, self.degree + 1)]
        for c, level in self.dummies:
            v = F.coalesce(F.col(c), F.lit("unknown"))
            out.append(F.when(v == level, 1.0).otherwise(0.0).alias(f"{c}_{level}"))
        return out

    def names(self) -> list[str]:
        powers = [n for c in self.numeric for n in [c] + [f"{c}^{k}" for k in range(2, self.degree + 1)]]
        return powers + [f"{c}_{lvl}" for c, lvl in self.dummies]


def fit_design(train: DataFrame, numeric: tuple[str, ...], categorical: tuple[str, ...]) -> Design:
    """Medians, then mean and sample std of the median-filled values, and dummy levels (first dropped)."""
    med = medians_of(train, list(numeric))
    medians = {c: (med[c] if med[c] is not None else 0.0) for c in numeric}
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in numeric]
    mom = train.agg(*[e for c, x in zip(numeric, filled) for e in (F.avg(x).alias(f"m_{c}"),
                                                                   F.stddev_samp(x).alias(f"s_{c}"))]).first()
    levels = train.agg(*[F.collect_set(F.coalesce(F.col(c), F.lit("unknown"))).alias(c) for c in categorical]).first()
    dummies = [(c, lvl) for c in categorical for lvl in sorted(levels[c])[1:]]
    return Design(list(numeric), medians, {c: mom[f"m_{c}"] or 0.0 for c in numeric},
                  {c: mom[f"s_{c}"] or 1.0 for c in numeric}, dummies)


@dataclass
class RidgeResult:
    coefficients: DataFrame
    split: DataFrame
    metrics: DataFrame
    residuals: DataFrame


def fit_ridge(spark: SparkSession, data_dir: str, lam: float = 0.0, degree: int = 1) -> RidgeResult:
    """Ridge regression of spend on buyer attributes with every side table.

    ``degree`` (1–5) adds powers of the standardised numeric features.
    """
    if not 1 <= degree <= 5:
        raise ValueError("degree must be within 1..5")
    bp = _buyers(spark, data_dir).where(F.col(TARGET).isNotNull())
    marked = bp.withColumn("is_train", training_mark(F.col("buyer_id")))
    train = marked.where("is_train")
    design = fit_design(train, RIDGE_NUMERIC, RIDGE_CATEGORICAL)
    design.degree = degree
    feats = design.columns()
    names = design.names()
    xtx, xty, yy, n = R.gram_sums(train.select(*feats, F.col(TARGET).alias("y")), [F.col(f"`{c}`") for c in names],
                                  F.col("y"))
    fit = R.ridge_from_sums(xtx, xty, yy, n, lam, ["intercept"] + names)
    coef = spark.createDataFrame(R.coefficient_rows(fit), "term string, coefficient double, std_err double, "
                                                          "t_value double, p_value double, vif double")
    beta = fit.coefficients
    pred = F.lit(float(beta[0]))
    for i, c in enumerate(names, 1):
        pred = pred + F.col(f"`{c}`") * F.lit(float(beta[i]))
    scored = marked.select("buyer_id", "is_train", *feats, F.col(TARGET).alias("actual")).select(
        "buyer_id", "is_train", "actual", pred.alias("predicted"))
    err = F.col("actual") - F.col("predicted")
    metrics = scored.groupBy(F.when(F.col("is_train"), "train").otherwise("test").alias("split")).agg(
        (1 - F.sum(err * err) / (F.sum(F.col("actual") * F.col("actual"))
                                 - F.pow(F.sum("actual"), 2) / F.count(F.lit(1)))).alias("r2"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err / F.col("actual")))).alias("mape"),
    )
    sd = scored.agg(F.stddev_pop(err).alias("s")).first()["s"] or 1.0
    residuals = scored.select("buyer_id", "is_train", "actual", "predicted", err.alias("residual"),
                              (err / F.lit(sd)).alias("standardized_residual"))
    return RidgeResult(coef, marked.select("buyer_id", "is_train"), metrics, residuals)


def ridge_regression_spend(spark: SparkSession, data_dir: str, lam: float = 0.0, out_dir: str | None = None) -> DataFrame:
    """Coefficient table of the ridge model of spend (intercept first); split, metrics and residuals are saved in ``out_dir``."""
    model = fit_ridge(spark, data_dir, lam)
    save_tables(out_dir or scratch_dir(spark, "ridge-model"), split=model.split, metrics=model.metrics, residuals=model.residuals)
    return model.coefficients


# --------------------------------------------------------------------------- churn model

CHURN_NUMERIC = ("visits_90d", "orders_90d", "spend_90d", "refund_count", "avg_discount", "days_since_last", "age")


@dataclass
class ChurnResult:
    coefficients: DataFrame
    probabilities: DataFrame
    confusion: DataFrame
    roc: DataFrame


def fit_churn(spark: SparkSession, data_dir: str, strength: float = 1.0) -> ChurnResult:
    """L2 logistic regression of churn; evaluation on about 30 % held-out buyers."""
    bp = _buyers(spark, data_dir)
    marked = bp.withColumn("is_train", training_mark(F.col("buyer_id")))
    train = marked.where("is_train")
    design = fit_design(train, CHURN_NUMERIC, ("member_level",))
    names = design.names()
    table = marked.select("buyer_id", "is_train", F.col("churned").cast("double").alias("label"), *design.columns())
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(table).cache()
    n_train = vec.where("is_train").count()
    # Penalty ½‖w‖²/strength on the summed log-loss, i.e. regParam = 1/(strength·n) per row.
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (strength * max(n_train, 1)),
                            elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-10)
    model = lr.fit(vec.where("is_train"))
    w = model.coefficients.toArray()
    total = float(np.abs(w).sum()) or 1.0
    rows = [("intercept", float(model.intercept), float(np.exp(model.intercept)), None)]
    rows += [(n, float(c), float(np.exp(c)), float(abs(c) / total * 100)) for n, c in zip(names, w)]
    coef = spark.createDataFrame(rows, "term string, coefficient double, odds_ratio double, importance_pct double")
    scored = model.transform(vec).select(
        "buyer_id", "is_train", F.col("label").cast("int").alias("actual"),
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("prediction").cast("int").alias("predicted"))
    held = scored.where(~F.col("is_train"))
    pairs = held.groupBy("actual", "predicted").count()
    labels = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    confusion = labels.join(pairs, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).alias("count"))
    roc = roc_curve(held, "churn_probability", "actual")
    return ChurnResult(coef, scored.select("buyer_id", "is_train", "churn_probability", "predicted"), confusion, roc)


def churn_logistic_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients, odds ratios and importance of the churn model; probabilities, confusion and ROC are saved in ``out_dir``."""
    model = fit_churn(spark, data_dir)
    save_tables(out_dir or scratch_dir(spark, "churn-model"), probabilities=model.probabilities, confusion=model.confusion, roc=model.roc)
    return model.coefficients


def roc_auc_by_score(spark: SparkSession, data_dir: str, score: str = "days_since_last",
                     label: str = "churned") -> DataFrame:
    """ROC points per distinct score and the area under the curve, ties together."""
    return roc_curve(_buyers(spark, data_dir), score, label)


# --------------------------------------------------------------------------- trees

SPLIT_FEATURES = ("member_level", "gender", "city")


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy, information gain, gain ratio and Gini of splitting buyers by each attribute."""
    return _split_scores(_buyers(spark, data_dir), "segment", list(SPLIT_FEATURES))


TREE_NUMERIC = ("visits_90d", "orders_90d", "spend_90d", "avg_discount", "days_since_last")


def tree_features(bp: DataFrame) -> tuple[DataFrame, list[str]]:
    """String features for the tree: categorical as is, numeric as quartile labels when > 10 distinct values."""
    distinct = bp.agg(*[F.count_distinct(c).alias(c) for c in TREE_NUMERIC]).first()
    quartile_cols = [c for c in TREE_NUMERIC if (distinct[c] or 0) > 10]
    edges = quantiles_of(bp, quartile_cols, [0.25, 0.5, 0.75]) if quartile_cols else {}
    cols = [F.col(c).cast("string").alias(c) for c in SPLIT_FEATURES]
    for c in TREE_NUMERIC:
        x = F.col(c).cast("double")
        if c in quartile_cols and edges[c]:
            q = F.lit(1)
            for e in edges[c]:
                q = q + F.when(x > F.lit(e), 1).otherwise(0)
            cols.append(F.when(x.isNull(), F.lit(None)).otherwise(F.concat(F.lit("Q"), q.cast("string"))).alias(c))
        else:
            cols.append(x.cast("string").alias(c))
    return bp.select("buyer_id", "segment", *cols), list(SPLIT_FEATURES) + list(TREE_NUMERIC)


@dataclass
class TreeResult:
    predictions: DataFrame
    rules: DataFrame
    importance: DataFrame
    confusion: DataFrame


def fit_segment_tree(spark: SparkSession, data_dir: str, out_dir: str, max_depth: int = 4) -> TreeResult:
    """Tree of buyer segments; its levels are kept in ``out_dir``."""
    buyers, features = tree_features(_buyers(spark, data_dir))
    tree = TR.grow(buyers, "segment", features, out_dir, max_depth=max_depth)
    nodes = tree.nodes.select(F.col("node").alias("leaf"), F.col("predicted").alias("predicted_segment"), F.col("purity").alias("leaf_purity"), "size")
    predictions = TR.assign_nodes(buyers, tree, "leaf").join(nodes.drop("size"), "leaf")
    splits = reduce(DataFrame.unionByName, tree.levels, spark.createDataFrame([], "node string, split string, gain double"))
    gains = splits.groupBy(F.col("split").alias("feature")).agg(F.sum("gain").alias("gain"))
    order = Window.orderBy(F.desc("gain"), "feature")  # a row for each feature
    importance = gains.select("feature", "gain", F.row_number().over(order).alias("rank"), (100 * F.col("gain") / F.sum("gain").over(Window.partitionBy())).alias("percent"))
    rule = F.replace(F.regexp_replace("leaf", r"^root\|?", ""), F.lit("|"), F.lit(" AND "))
    rules = nodes.join(splits.select(F.col("node").alias("leaf")), "leaf", "left_anti").select("leaf", rule.alias("rule"), "predicted_segment", "leaf_purity", "size")
    confusion = predictions.groupBy(F.col("segment").alias("actual"), F.col("predicted_segment").alias("predicted")).count()
    return TreeResult(predictions.select("buyer_id", "leaf", "predicted_segment", "leaf_purity"), rules, importance, confusion)


def segment_decision_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted segment, leaf and leaf purity per buyer; rules, importance and confusion are saved in ``out_dir``."""
    out_dir = out_dir or scratch_dir(spark, "segment-tree")
    result = fit_segment_tree(spark, data_dir, out_dir)
    save_tables(out_dir, rules=result.rules, importance=result.importance, confusion=result.confusion)
    return result.predictions


# --------------------------------------------------------------------------- clusters

KMEANS_FEATURES = ("visits_90d", "orders_90d", "spend_90d", "avg_discount", "days_since_last")


@dataclass
class ClusterResult:
    assignments: DataFrame
    centres: DataFrame
    silhouette: float
    wcss: DataFrame


def _standardised(bp: DataFrame) -> tuple[DataFrame, dict, dict, dict]:
    med = medians_of(bp, list(KMEANS_FEATURES))
    medians = {c: med[c] if med[c] is not None else 0.0 for c in KMEANS_FEATURES}
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in KMEANS_FEATURES}
    mom = bp.agg(*[e for c in KMEANS_FEATURES for e in (F.avg(filled[c]).alias(f"m_{c}"),
                                                        F.stddev_pop(filled[c]).alias(f"s_{c}"))]).first()
    means = {c: mom[f"m_{c}"] or 0.0 for c in KMEANS_FEATURES}
    stds = {c: (mom[f"s_{c}"] or 0.0) or 1.0 for c in KMEANS_FEATURES}
    z = bp.select("buyer_id", "segment", *[((filled[c] - means[c]) / stds[c]).alias(c) for c in KMEANS_FEATURES])
    return VectorAssembler(inputCols=list(KMEANS_FEATURES), outputCol="features").transform(z), medians, means, stds


def _kmeans(data: DataFrame, k: int):
    """k-means run to convergence, and each row's cluster with its Euclidean distance to the centre."""
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=1e-9, initMode="k-means||").fit(data)
    centres = [np.asarray(c) for c in model.clusterCenters()]
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    scored = model.transform(data).withColumn("x", vector_to_array("features"))
    sq = F.zip_with(F.col("x"), F.element_at(centre_arr, F.col("prediction") + 1), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))
    assigned = scored.select("buyer_id", F.col("prediction").cast("int").alias("cluster"), dist.alias("distance"))
    return model, centres, assigned


def fit_clusters(spark: SparkSession, data_dir: str, k: int = 4, k_max: int = 10) -> ClusterResult:
    """k-means on standardised attributes; assignments, centres, silhouette and the elbow curve.

    The silhouette is Spark's (squared Euclidean distances, all rows).
    """
    data, _, means, stds = _standardised(_buyers(spark, data_dir))
    data = data.cache()
    model, centres, assignments = _kmeans(data, k)
    centre_rows = [(i, *[float(c[j] * stds[f] + means[f]) for j, f in enumerate(KMEANS_FEATURES)])
                   for i, c in enumerate(centres)]
    centres_df = spark.createDataFrame(centre_rows, "cluster int, " + ", ".join(f"{f} double" for f in KMEANS_FEATURES))
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="prediction").evaluate(
        model.transform(data))
    wcss_rows = []
    for kk in range(1, k_max + 1):
        m = KMeans(k=kk, seed=SEED, maxIter=50, initMode="k-means||").fit(data)
        wcss_rows.append((kk, float(m.summary.trainingCost)))
    wcss = spark.createDataFrame(wcss_rows, "k int, wcss double")
    return ClusterResult(assignments, centres_df, float(silhouette), wcss)


def buyer_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster and distance to its centre (standardised units) for every buyer."""
    data, _, _, _ = _standardised(_buyers(spark, data_dir))
    _, _, assigned = _kmeans(data.cache(), k)
    return assigned


def cluster_profile_summary(spark: SparkSession, data_dir: str, group: str = "member_level") -> DataFrame:
    """Size, share, mean attributes, dominant segment and purity per group of buyers."""
    bp = _buyers(spark, data_dir)
    total = bp.count()
    stats = bp.groupBy(group).agg(
        F.count(F.lit(1)).alias("count"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in
          ("visits_90d", "orders_90d", "spend_90d", "days_since_last")])
    seg = bp.groupBy(group, "segment").agg(F.count(F.lit(1)).alias("c"))
    dom = seg.groupBy(group).agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col("segment"))).alias("d"))
    out = stats.join(dom, group, "left")
    return out.select(
        group, "count", (F.col("count") / F.lit(total) * 100).alias("pct"),
        "mean_visits_90d", "mean_orders_90d", "mean_spend_90d", "mean_days_since_last",
        F.col("d.segment").alias("dominant_segment"), (-F.col("d.neg") / F.col("count")).alias("purity"))
