"""Lloyd's k-means over vectors that are cut into blocks of columns.

A task holds some rows of one column block and the centroids' slice of those
columns.  It computes exact partial distances in whole numbers; adding the
blocks of a row gives its distances, and so its nearest centroid.  That answer,
a number a row, goes back to the blocks, and each sums its own columns and
moves its own slice.  Long vectors thus never meet in one place, and only
distances and cluster numbers are shuffled in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import load, written

COLUMNS = 16  # in a block
ROWS = 4096
LARGEST = 1 << 26  # components beyond this are held at it, so that distances of up to 256 columns fit 64 bits
RESULT = "vec_id long, cluster int, distance long"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, shard, ids, block) of a partition; the first column block also has the ids."""
    part = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            values = rows.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            shards = range(0, values.shape[1], COLUMNS)
            ids = rows.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(shards), pa.int64()), pa.array(range(len(shards)), pa.int32()),
                 pa.array([ids] + [None] * (len(shards) - 1), pa.list_(pa.int64())),
                 pa.array([values[:, a: a + COLUMNS].astype("<i4").tobytes() for a in shards], pa.binary())],
                names=["part", "shard", "ids", "block"])
            part += 1


def _partial(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances over the block's columns: a row for each vector, a column for each centroid."""
    return np.stack([((block - c) ** 2).sum(1) for c in centroids], axis=1)


def _distances(blocks: RDD, slices: dict[int, np.ndarray]) -> RDD:
    """(part, distances) over all columns."""
    return blocks.map(lambda b: (b[0][0], _partial(b[1], slices[b[0][1]]))).reduceByKey(np.add)


def _sums(block: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """Sum of each cluster's rows, and their number in a last column."""
    out = np.zeros((k, block.shape[1] + 1), dtype=np.int64)
    for c in range(k):
        rows = block[nearest == c]
        out[c, :-1], out[c, -1] = rows.sum(0), len(rows)
    return out


def _moved(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def _round(blocks: RDD, slices: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Every shard's slice of the centroids after one round."""
    k, shards = len(slices[0]), list(slices)
    nearest = _distances(blocks, slices).flatMap(lambda d: [((d[0], s), d[1].argmin(1).astype(np.int32)) for s in shards])
    sums = blocks.join(nearest, blocks.getNumPartitions()).map(lambda b: (b[0][1], _sums(*b[1], k))).reduceByKey(np.add)
    return slices | sums.map(lambda s: (s[0], _moved(slices[s[0]], s[1]))).collectAsMap()


def _assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, found in zip(batch.column(0), batch.column(1)):
            distances = np.frombuffer(found.as_py(), dtype=np.int64).reshape(len(ids), -1)
            yield pa.RecordBatch.from_arrays([ids.values, pa.array(distances.argmin(1).astype(np.int32)), pa.array(distances.min(1))],
                                             names=["vec_id", "cluster", "distance"])


def _whole_numbers(embedding: Column, scale: int) -> Column:
    return F.transform(embedding, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dim: int = 64, scale: int = 1024,
                    key: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the final centroids.

    Components are taken times ``scale``, rounded down, and held within
    ``LARGEST``.  Left out are vectors that are null, of another length than
    ``dim``, or that hold a null, NaN or infinite component.  The start is the
    ``k`` vectors whose ids have the smallest hashes with ``seed``, fewer if
    there are fewer.  Ties go to the lower cluster; clusters without vectors
    stay where they are.  Other columns are not read.
    """
    spark = vectors.sparkSession
    sound = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where((F.size(embedding) == dim) & sound).select(
        F.col(key).cast("long").alias("vec_id"), _whole_numbers(F.col(embedding), scale).alias("embedding"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = usable.orderBy(first.asc_nulls_last(), "embedding").limit(k).select("embedding").collect()
    if not start:
        return spark.createDataFrame([], RESULT), np.zeros((0, dim), dtype=np.int64)
    centroids = np.array([r.embedding for r in start], dtype=np.int64)
    slices = {s: centroids[:, a: a + COLUMNS] for s, a in enumerate(range(0, dim, COLUMNS))}

    stored = written(usable.mapInArrow(_blocks, "part long, shard int, ids array<long>, block binary"), "column-blocks")
    widths = {s: c.shape[1] for s, c in slices.items()}
    blocks = (stored.select("part", "shard", "block").rdd
              .map(lambda r: ((r[0], r[1]), np.frombuffer(r[2], dtype="<i4").reshape(-1, widths[r[1]]).astype(np.int64)))
              .partitionBy(int(spark.conf.get("spark.sql.shuffle.partitions"))).persist(StorageLevel.MEMORY_AND_DISK))
    for _ in range(rounds):
        slices = _round(blocks, slices)
    nearest = spark.createDataFrame(_distances(blocks, slices).map(lambda d: (d[0], d[1].tobytes())), "part long, distances binary")
    found = written(stored.where("ids is not null").join(nearest, "part").select("ids", "distances").mapInArrow(_assigned, RESULT), "clusters")
    blocks.unpersist()
    return found, np.concatenate([slices[s] for s in sorted(slices)], axis=1)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with the spread of each and a hash of its centre."""
    found, centroids = cluster_vectors(load(spark, data_dir, "embeddings"))
    spread = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for i, c in enumerate(centroids)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
