"""A workspace: one table per uploaded CSV path, replaced whenever its file changes.

``<workspace>/tables/run=<n>/path=<path>`` holds the cells of tables filled in run n, and
``<workspace>/versions/run=<n>`` every file version seen up to then, with the run and the
shape of the table that it filled.  Tables are written first and the list of versions last.
Spark shows a list only once it is whole, so a run that stops before leaves the former
state in place, and the next run has the same number and replaces what was begun.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.sources.uploads import classify_versions, csv_files, csv_long, csv_shapes

VERSIONS = ("file_id bigint, path string, modified_at timestamp, hash string, load boolean, filled_in int, "
            "column_names array<string>, row_count bigint")


def _versions(spark: SparkSession, workspace: str) -> tuple[DataFrame, int]:
    """Versions seen so far and the number of the last run, -1 before the first."""
    try:
        runs = spark.read.schema(f"{VERSIONS}, run int").parquet(f"{workspace.rstrip('/')}/versions")
    except AnalysisException:
        return spark.createDataFrame([], VERSIONS), -1
    last = runs.agg(F.max("run")).first()[0]
    return runs.where(F.col("run") == F.lit(last)).drop("run"), -1 if last is None else last


def _filling(versions: DataFrame) -> DataFrame:
    """Per path: how often its table was filled, and the version that last did."""
    newest = F.max_by(F.struct("file_id", "filled_in", "column_names", "row_count"), F.struct("modified_at", "file_id"))
    return versions.where("load").groupBy("path").agg(newest.alias("last"), F.count("*").alias("loads"))


def tables(spark: SparkSession, workspace: str) -> DataFrame:
    """What can be queried now: path, file_id, loads, row_count and column_names of every table."""
    return _filling(_versions(spark, workspace)[0]).select("path", "last.file_id", "loads", "last.row_count", "last.column_names")


def refresh(spark: SparkSession, files: DataFrame, workspace: str) -> DataFrame:
    """Fill the tables of new and changed CSV files; returns :func:`tables`.

    Several new versions of a path count as that many loads, but only the
    newest content is written.  Files without changes cost no write.
    """
    known, last = _versions(spark, workspace)
    given = csv_files(files)
    seen = known.select("file_id")
    status = classify_versions(given, known).select("file_id", "hash", "load")
    fresh = given.select("file_id", "path", "modified_at").join(status, "file_id").join(seen, "file_id", "left_anti")
    if fresh.isEmpty():
        return tables(spark, workspace)
    new = last + 1
    fresh = fresh.withColumn("filled_in", F.lit(new)).join(csv_shapes(given), "file_id")
    merged = known.unionByName(fresh)
    current = _filling(merged).where(F.col("last.filled_in") == new).select("path", "last.file_id")
    (csv_long(given).join(current, "file_id").repartition("path")
     .write.mode("overwrite").partitionBy("path").parquet(f"{workspace.rstrip('/')}/tables/run={new}"))
    merged.write.mode("overwrite").parquet(f"{workspace.rstrip('/')}/versions/run={new}")
    return tables(spark, workspace)


def read(spark: SparkSession, workspace: str, path: str) -> DataFrame:
    """The table of a path: a text column for each of its columns, rows in no order."""
    found = _filling(_versions(spark, workspace)[0]).where(F.col("path") == path).select("last.*").first()
    if found is None:
        raise ValueError(f"no table for {path}")
    names = found["column_names"]
    if not found["row_count"]:
        return spark.createDataFrame([], ", ".join(f"`{n}` string" for n in names))
    cells = spark.read.option("recursiveFileLookup", "false").parquet(f"{workspace.rstrip('/')}/tables/run={found['filled_in']}")
    return cells.where(F.col("path") == path).groupBy("row_number").pivot("column_name", names).agg(F.first("value")).drop("row_number")
