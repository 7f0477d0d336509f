"""Kernel density of spend per level against a direct numpy sum over all values."""

from __future__ import annotations

import numpy as np
import pandas as pd

from sparkmart.plans.charts.jobs import spend_density_curves


def brute_force(values: np.ndarray, points: int = 300) -> tuple[np.ndarray, np.ndarray]:
    n = len(values)
    h = values.std(ddof=1) * n ** (-0.2)
    lo, hi = values.min(), values.max()
    pad = (hi - lo) * 0.05
    grid = np.linspace(lo - pad, hi + pad, points)
    z = (grid[:, None] - values[None, :]) / h
    return grid, np.exp(-0.5 * z * z).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))


def test_density_within_one_percent_of_peak(spark, sf001):
    got = spend_density_curves(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/buyer_profiles.parquet", columns=["member_level", "spend_90d"]).dropna()
    for level, grp in raw.groupby("member_level"):
        if len(grp) < 2:
            continue
        grid, dens = brute_force(grp["spend_90d"].to_numpy(float))
        mine = got[got.member_level == level].sort_values("point")
        assert len(mine) == 300
        assert np.allclose(mine["x"].to_numpy(), grid)
        assert np.max(np.abs(mine["density"].to_numpy() - dens)) <= 0.01 * dens.max()


def test_density_with_planted_levels(spark):
    # Made-up buyers: one level with a single value (no curve), one with a constant pair, one spread.
    rows = [("a", 10.0), ("b", 5.0), ("b", 5.0)] + [("c", float(v)) for v in range(50)]
    df = spark.createDataFrame(rows, "member_level string, spend_90d double")
    from sparkmart.plans.charts import jobs

    original = jobs._spend
    jobs._spend = lambda spark_, data_dir: df
    try:
        out = jobs.spend_density_curves(spark, "unused").toPandas()
    finally:
        jobs._spend = original
    assert set(out.member_level) == {"b", "c"}
    c = out[out.member_level == "c"].sort_values("point")
    grid, dens = brute_force(np.arange(50, dtype=float))
    assert np.max(np.abs(c["density"].to_numpy() - dens)) <= 0.01 * dens.max()
