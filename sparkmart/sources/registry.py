"""A registry of file versions already seen in a shared folder, kept across runs.

Each run writes a new snapshot folder ``<registry>/snapshot=<n>`` holding
every version seen so far; readers take the highest snapshot.  Spark only
makes a snapshot's files visible when its write job commits, so a run that
stops half-way leaves nothing readable behind and the next run resumes from
the last committed snapshot: nothing already registered is loaded twice.
Everything goes through Spark's file APIs, so the registry can live on any
shared file system the cluster uses.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.sources.uploads import classify_versions

REGISTRY_SCHEMA = "file_id bigint, path string, modified_at timestamp, hash string"


def _latest(spark: SparkSession, registry_dir: str) -> tuple[DataFrame, int]:
    try:
        all_snaps = spark.read.parquet(registry_dir)
        top = all_snaps.agg(F.max("snapshot").alias("m")).first()["m"]
    except AnalysisException:
        return spark.createDataFrame([], REGISTRY_SCHEMA), -1
    if top is None:
        return spark.createDataFrame([], REGISTRY_SCHEMA), -1
    return all_snaps.where(F.col("snapshot") == top).drop("snapshot"), int(top)


def read_registry(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Versions seen so far (empty before the first run)."""
    return _latest(spark, registry_dir)[0]


def pick_up(spark: SparkSession, files: DataFrame, registry_dir: str, load_dir: str | None = None) -> DataFrame:
    """Classify the folder's versions against the registry, load new/changed ones, extend the registry.

    Returns the classification (file_id, path, hash, status, load).  Loaded
    versions go to ``load_dir`` (content included) when given, each run's to a
    folder of the same number as its snapshot.  A run that stops before its
    snapshot is written is repeated under that number and replaces the folder.
    """
    registry, top = _latest(spark, registry_dir)
    registry = registry.cache()
    status = classify_versions(files, registry).cache()
    if load_dir:
        files.join(status.where("load").select("file_id"), "file_id", "left_semi").write.mode("overwrite").parquet(
            f"{load_dir.rstrip('/')}/snapshot={top + 1}")
    seen_now = status.join(files.select("file_id", "modified_at"), "file_id").select(
        "file_id", "path", "modified_at", "hash")
    merged = registry.unionByName(seen_now).dropDuplicates(["file_id"])
    merged.write.mode("overwrite").parquet(f"{registry_dir.rstrip('/')}/snapshot={top + 1}")
    return status
