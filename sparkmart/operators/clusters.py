"""k-means for many numbers of clusters at once, and their silhouettes.

Random starts are tried on ``STARTS_ON`` of the rows.  The best start of every K then
runs over all rows, all K in the same pass; a pass returns only sums per cluster.

The silhouette needs mean distances between rows and clusters.  They are
measured from every row to a sample of ``SAMPLE`` rows: exact up to that many
rows, and beyond it off by a few thousandths for clusters of usual size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 10_000
STARTS = 10
STARTS_ON = 3000  # rows
ROUNDS = 100


class Clustering(NamedTuple):
    k: int
    inertia: float
    silhouette: float | None


def _squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _spread_start(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k rows, each drawn with a chance that grows with its distance from those before."""
    centres = x[rng.integers(len(x), size=1)]
    while len(centres) < k:
        far = _squared(x, centres).min(1)
        centres = np.vstack([centres, x[rng.choice(len(x), p=far / far.sum())] if far.sum() > 0 else x[rng.integers(len(x))]])
    return centres


def _moved(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)


def _refined(x: np.ndarray, centres: np.ndarray, rounds: int = 30) -> tuple[float, np.ndarray]:
    for _ in range(rounds):
        near = _squared(x, centres).argmin(1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, weights=c, minlength=len(centres)) for c in x.T], axis=1)
        new = _moved(centres, counts, sums)
        if np.allclose(new, centres):
            break
        centres = new
    return float(_squared(x, centres).min(1).sum()), centres


def starts(x: np.ndarray, most: int, seed: int = 7) -> list[np.ndarray]:
    """For each K up to ``most`` the best of several runs on the sample, one of which adds a centre to K - 1."""
    rng, found = np.random.default_rng(seed), []
    for k in range(1, most + 1):
        tried = [_spread_start(x, k, rng) for _ in range(STARTS)]
        if found:
            tried.append(np.vstack([found[-1], x[_squared(x, found[-1]).min(1).argmax()]]))
        found.append(min((_refined(x, t) for t in tried), key=lambda run: run[0])[1])
    return found


def _pass(models: list[np.ndarray]):
    """Rows, cost and sums of every cluster of every model, a part for each batch."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.stack(frame["x"]) if len(frame) else np.zeros((0, models[0].shape[1]))
            for centres in models:
                far = _squared(x, centres)
                near = far.argmin(1)
                out = {"k": len(centres), "cluster": np.arange(len(centres)), "n": np.bincount(near, minlength=len(centres)),
                       "cost": np.bincount(near, weights=((x - centres[near]) ** 2).sum(1), minlength=len(centres))}
                yield pd.DataFrame(out | {f"s{i}": np.bincount(near, weights=c, minlength=len(centres)) for i, c in enumerate(x.T)})

    return run


def _silhouettes(models: list[np.ndarray], sample: np.ndarray, last: int):
    """Sum of the silhouettes of every batch, by K.  Rows up to the mark ``last`` are in the sample themselves."""
    members = [np.eye(len(c))[_squared(sample, c).argmin(1)] for c in models]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at: at + 256]
                x, inside = np.stack(part["x"]), (part["mark"] <= last).to_numpy()
                far = np.sqrt(_squared(x, sample))
                for centres, member in zip(models, members):
                    own = _squared(x, centres).argmin(1)
                    rows, sizes = np.arange(len(x)), member.sum(0)
                    others = sizes[own] - inside
                    sums = far @ member
                    a = sums[rows, own] / np.maximum(others, 1)
                    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), np.inf)
                    means[rows, own] = np.inf
                    b = means.min(1)
                    s = np.where((others > 0) & np.isfinite(b), (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
                    yield pd.DataFrame({"k": [len(centres)], "total": [s.sum()], "n": [len(x)]})

    return run


def compare_cluster_counts(rows: DataFrame, most: int = 10) -> list[Clustering]:
    """Inertia and silhouette of k-means for K = 1 to ``most``, or to the number of different rows.

    ``rows`` has ``id`` and ``x``, an array of standardised values without nulls.
    """
    data = rows.select("x", F.xxhash64("id").alias("mark")).repartition("mark").persist()
    most = min(most, data.select("x").distinct().limit(most).count())
    if not most:
        data.unpersist()
        return []
    first = data.orderBy("mark").limit(SAMPLE).toPandas()
    sample, last = np.stack(first["x"]), int(first["mark"].max())
    models, before = starts(sample[:STARTS_ON], most), None
    columns = [f"s{i}" for i in range(sample.shape[1])]
    schema = "k int, cluster int, n long, cost double, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(ROUNDS):
        found = data.mapInPandas(_pass(models), schema).groupBy("k", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "cost", *columns)]).toPandas()
        found = found.sort_values(["k", "cluster"])
        inertia = found.groupby("k")["cost"].sum().to_numpy()
        if before is not None and np.allclose(inertia, before, rtol=1e-6, atol=1e-9):
            break
        before = inertia
        models = [_moved(c, f["n"].to_numpy(), f[columns].to_numpy()) for c, (_, f) in zip(models, found.groupby("k"))]
    scores = {}
    if most > 1:
        totals = data.mapInPandas(_silhouettes(models[1:], sample, last), "k int, total double, n long").groupBy("k").agg(F.sum("total"), F.sum("n"))
        scores = {k: total / n for k, total, n in totals.collect()}
    data.unpersist()
    return [Clustering(k, float(inertia[k - 1]), scores.get(k)) for k in range(1, most + 1)]
