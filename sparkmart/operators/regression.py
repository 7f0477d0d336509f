"""Linear models from distributed sums.

Ordinary least squares, ridge and the one-variable screening fits are all
solved from sums of products (XᵀX, Xᵀy, yᵀy) that Spark accumulates in a
single aggregation with partial combining in every task.  Only the small
(p+1)×(p+1) matrix reaches the driver, where numpy solves it; the cost of a
fit therefore grows with the number of rows only through one scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.distributions import normal_sf, t_two_sided_p


def screening(df: DataFrame, target: str, candidates: list[str], min_n: int = 10) -> list[dict]:
    """One-variable OLS of the target on each candidate (pairwise complete rows).

    Returns one dict per kept candidate: n, intercept, slope, std_err,
    t_value, p_value (two-sided Student t with n-2 df), r2.  Candidates with
    n < ``min_n`` or zero variance are left out.
    """
    y = F.col(target).cast("double")
    aggs = []
    for c in candidates:
        x = F.col(c).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n_{c}"), F.regr_slope(y, x).alias(f"b_{c}"),
                 F.regr_intercept(y, x).alias(f"a_{c}"), F.regr_sxx(y, x).alias(f"sxx_{c}"),
                 F.regr_syy(y, x).alias(f"syy_{c}"), F.regr_sxy(y, x).alias(f"sxy_{c}")]
    row = df.agg(*aggs).first()
    out = []
    for c in candidates:
        n, sxx, syy, sxy = row[f"n_{c}"], row[f"sxx_{c}"], row[f"syy_{c}"], row[f"sxy_{c}"]
        if n is None or n < min_n or not sxx:
            continue
        slope, intercept = row[f"b_{c}"], row[f"a_{c}"]
        sse = max(syy - sxy * sxy / sxx, 0.0)
        se = math.sqrt(sse / (n - 2) / sxx) if n > 2 else float("nan")
        t = slope / se if se > 0 else (math.inf if slope else float("nan"))
        out.append({
            "feature": c, "n": int(n), "intercept": intercept, "slope": slope, "std_err": se, "t_value": t,
            "p_value": t_two_sided_p(t, n - 2), "r2": (1 - sse / syy) if syy else None,
        })
    return out


@dataclass
class LinearFit:
    terms: list[str]
    coefficients: np.ndarray
    std_errors: np.ndarray
    vif: list[float | None]
    n: int


def gram_sums(df: DataFrame, features: list[Column], y: Column) -> tuple[np.ndarray, np.ndarray, float, int]:
    """XᵀX (with an intercept column), Xᵀy, yᵀy and n in one aggregation."""
    cols = [F.lit(1.0)] + features
    p = len(cols)
    aggs = [F.sum(cols[i] * cols[j]).alias(f"g_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(cols[i] * y).alias(f"v_{i}") for i in range(p)]
    aggs += [F.sum(y * y).alias("yy"), F.count(F.lit(1)).alias("n")]
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"g_{i}_{j}"] or 0.0
    xty = np.array([row[f"v_{i}"] or 0.0 for i in range(p)])
    return xtx, xty, float(row["yy"] or 0.0), int(row["n"])


def ridge_from_sums(xtx: np.ndarray, xty: np.ndarray, yy: float, n: int, lam: float, terms: list[str]) -> LinearFit:
    """Ridge (intercept not penalised) from the sums; λ = 0 gives OLS."""
    p = xtx.shape[0]
    pen = np.eye(p) * lam
    pen[0, 0] = 0.0
    a = xtx + pen
    a_inv = np.linalg.pinv(a)
    beta = a_inv @ xty
    sse = float(yy - 2 * beta @ xty + beta @ xtx @ beta)
    dof = max(n - p, 1)
    sigma2 = max(sse, 0.0) / dof
    cov = sigma2 * a_inv @ xtx @ a_inv
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    # Variance inflation: diagonal of the inverse correlation matrix of the features.
    vif: list[float | None] = [None]
    if p > 1:
        mean = xtx[0, 1:] / n
        cov_x = xtx[1:, 1:] / n - np.outer(mean, mean)
        sd = np.sqrt(np.clip(np.diag(cov_x), 0.0, None))
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = cov_x / np.outer(sd, sd)
        try:
            inv = np.linalg.inv(corr)
            vif += [float(min(max(v, 1.0), 999.0)) if np.isfinite(v) else 999.0 for v in np.diag(inv)]
        except np.linalg.LinAlgError:
            vif += [999.0] * (p - 1)
    return LinearFit(terms, beta, se, vif, n)


def coefficient_rows(fit: LinearFit) -> list[tuple]:
    """(term, coefficient, std_err, t_value, p_value by normal approximation, vif)."""
    rows = []
    for i, term in enumerate(fit.terms):
        b, se = float(fit.coefficients[i]), float(fit.std_errors[i])
        t = b / se if se > 0 else None
        p = 2 * normal_sf(abs(t)) if t is not None else None
        rows.append((term, b, se, t, p, fit.vif[i]))
    return rows
