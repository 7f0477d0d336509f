"""Exact quantiles against sorted values, with ties, gaps and nulls."""

from __future__ import annotations

import random

import numpy as np

from sparkmart.operators import binning


def test_deciles_of_zeros(spark):
    df = spark.createDataFrame([(0.0,)] * 5, "x double")
    row = binning.decile_summary(df, "x", binning.quantile_edges(df, "x")).first()
    assert (row["count"], row["median"], row["pct_of_total"]) == (5, 0.0, None)
