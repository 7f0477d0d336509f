"""Near-duplicate embeddings by product quantisation.

Unit vectors go to the nearest of a number of coarse centroids (the inverted
lists); the rest of each vector is stored as one code per subspace.  A search
compares a vector with the codes of a list through distance tables and checks
what may be close enough by exact cosine.

Two bounds make the search complete.  A vector also probes every list whose
border is nearer than half the largest distance of a link, so each link is met
in at least one list.  And a code is only passed over when its distance exceeds
that of a link by more than the code's own error.

The centroids and codewords are fitted on at most ``SAMPLE`` vectors; they only
set how fast the search is.  All vectors are indexed and searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.components import connected_components
from sparkmart.llm.tables import load, written

SAMPLE = 8192
SUBSPACES = 8
CODEWORDS = 256
PART = 1500


def _unit(vectors: pd.Series, dim: int) -> np.ndarray:
    """Unit rows, padded with zeros to ``dim``."""
    out = np.zeros((len(vectors), dim))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _kmeans(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = _squared(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        count = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


class Index:
    """Coarse centroids and the codewords of each subspace."""

    def __init__(self, sample: np.ndarray, lists: int, reach: float) -> None:
        self.reach = reach
        self.dim = sample.shape[1]
        self.centres = _kmeans(sample, lists)
        rest = sample - self.centres[_squared(sample, self.centres).argmin(1)]
        self.spans = np.array_split(np.arange(self.dim), min(SUBSPACES, self.dim))
        self.words = [_kmeans(rest[:, s], CODEWORDS) for s in self.spans]
        self.between = np.sqrt(_squared(self.centres, self.centres))

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Home list, codes, code error, and which lists each vector has to probe."""
        far = _squared(x, self.centres)
        home = far.argmin(1)
        rest = x - self.centres[home]
        codes = np.stack([_squared(rest[:, s], w).argmin(1) for s, w in zip(self.spans, self.words)], 1).astype(np.uint8)
        error = np.sqrt(sum(((rest[:, s] - w[codes[:, m]]) ** 2).sum(1) for m, (s, w) in enumerate(zip(self.spans, self.words))))
        own = far[np.arange(len(x)), home][:, None]
        probes = far - own <= self.reach * self.between[home] + 1e-9
        probes[np.arange(len(x)), home] = True
        return home, codes, error, probes

    def close(self, x: np.ndarray, at: int, codes: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of x, row of codes) of list ``at`` that may be within reach."""
        rest = x - self.centres[at]
        total = np.zeros((len(x), len(codes)))
        for m, (s, w) in enumerate(zip(self.spans, self.words)):
            total += _squared(rest[:, s], w)[:, codes[:, m]]
        return np.nonzero(total <= (self.reach + error + 1e-9) ** 2)


def _encoder(index: Index):
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                home, codes, error, probes = index.encode(_unit(f["embedding"], index.dim))
                yield f.assign(home=home, codes=[c.tobytes() for c in codes], error=error,
                               probes=[np.flatnonzero(p).tolist() for p in probes])

    return encode


def _roots(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of n rows over the links (x, y)."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, x, low[y])
        np.minimum.at(low, y, low[x])
        low = low[low]
        if (low == before).all():
            return low


def _matcher(index: Index, least: float):
    def match(block: pd.DataFrame) -> pd.DataFrame:
        at, i, j = (int(block[c].iloc[0]) for c in ("list", "i", "j"))
        block = block.sort_values("head", ignore_index=True)
        ids, weight, home, part = (block[c].to_numpy() for c in ("head", "n", "home", "part"))
        x = _unit(block["embedding"], index.dim)
        own = np.flatnonzero(home == at)
        codes = np.frombuffer(b"".join(block["codes"].iloc[own]), dtype=np.uint8).reshape(len(own), len(index.spans))
        error = block["error"].to_numpy()[own]
        lists = len(index.centres)
        met = np.concatenate([[-1], *(r * lists + np.asarray(block["probes"].iloc[r], dtype=np.int64) for r in own)])
        links = np.zeros(len(ids), dtype=np.int64)
        low = np.arange(len(ids))
        for a in range(0, len(ids), 128):
            p, q = index.close(x[a: a + 128], at, codes, error)
            p, q = p + a, own[q]
            # each pair counts in one place: both at home here, or in the smaller of two lists that meet it
            once = np.where(home[p] == at, p < q, (at < home[p]) | ~np.isin(q * lists + home[p], met))
            once &= (np.minimum(part[p], part[q]) == i) & (np.maximum(part[p], part[q]) == j)
            p, q = p[once], q[once]
            near = np.concatenate([np.einsum("ij,ij->i", x[p[k: k + 50_000]], x[q[k: k + 50_000]]) >= least
                                   for k in range(0, len(p), 50_000)] or [np.zeros(0, dtype=bool)])
            p, q = p[near], q[near]
            np.add.at(links, p, weight[q])
            np.add.at(links, q, weight[p])
            low = np.minimum(low, _roots(len(ids), np.concatenate([p, np.arange(len(ids))]), np.concatenate([q, low])))
        some = links > 0
        return pd.DataFrame({"head": ids[some], "links": links[some], "root": ids[low[some]]})

    return match


def vector_components(vectors: DataFrame, least: float = 0.98, key: str = "vec_id",
                      embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors of equal label and length link at a cosine of ``least`` or more.
    A vector links with nothing when it or its label is null, when it is all
    zeros, or when it holds a null, NaN or infinite component.  Equal vectors
    are searched once and counted as often as they occur.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"),
                          F.col(label).cast("string").alias("label"))
    sound = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                       & F.exists("embedding", lambda v: v != 0), F.lit(False))
    usable = rows.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    heads = written(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("head"), F.count("*").alias("n")), "vectors")
    count, dim = heads.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = heads.orderBy(F.xxhash64("head")).select("embedding").limit(SAMPLE).toPandas()["embedding"]
    index = Index(_unit(sample, dim), max(1, min(1024, round(math.sqrt(count) / 4))), math.sqrt(2 - 2 * least))

    schema = "label string, embedding array<double>, head long, n long, home int, codes binary, error double, probes array<int>"
    stored = written(heads.repartition("head").mapInPandas(_encoder(index), schema), "codes")
    place = ["label", "dim", "list"]
    met = stored.withColumn("dim", F.size("embedding")).withColumn("list", F.explode("probes"))
    parts = met.groupBy(*place).agg(F.ceil(F.count("*") / PART).alias("parts"))
    split = (met.join(parts, place).withColumn("part", F.pmod(F.xxhash64("head"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))
    found = written(split.drop("other", "parts").groupBy(*place, "i", "j")
                    .applyInPandas(_matcher(index, least), "head long, links long, root long"), "matches")
    joined = connected_components(found, "head", "root").withColumnRenamed("node", "head")
    linked = found.groupBy("head").agg(F.sum("links").alias("links"))
    named = (heads.join(linked, "head", "left").join(joined, "head", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "head").alias("component_id")))
    inside = usable.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    outside = rows.where(~sound | F.col("label").isNull() | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return inside.unionByName(outside).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of a label, at a cosine of 0.98 or more."""
    return vector_components(load(spark, data_dir, "embeddings"))
