"""Pick up files arriving in a shared folder, each path once, into an append-only table."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkmart.sources.tables import TABLE_SCHEMAS
from sparkmart.sources.uploads import is_hidden
from sparkmart.streaming.common import parquet_stream, run_available

OUTPUT = "file_id long, path string, modified_at timestamp, content string"


def _first_version(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a path's earliest version the first time the path is seen; later versions are ignored."""
    if state.exists:
        return
    first = None
    for rows in batches:
        rows = rows if first is None else pd.concat([first, rows])
        first = rows if len(rows) == 1 else rows.sort_values(["modified_at", "file_id"]).head(1)
    state.update((True,))
    yield first


def start(spark: SparkSession, source_dir: str, checkpoint: str, target_dir: str, files_per_batch: int | None = None):
    """Stream file rows; state per path remembers that it was taken; output appends to a Parquet table.

    Times pass through the state function as whole microseconds: pandas would
    convert their time zone path by path, which costs more than the work itself.
    """
    rows = parquet_stream(spark, source_dir, TABLE_SCHEMAS["upload_files"], files_per_batch)
    visible = rows.where(~is_hidden(F.col("path"))).select("file_id", "path", F.unix_micros("modified_at").alias("modified_at"), "content")
    first = visible.groupBy("path").applyInPandasWithState(
        _first_version, outputStructType=visible.schema, stateStructType="taken boolean", outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)
    taken = first.withColumn("modified_at", F.timestamp_micros("modified_at"))
    return (taken.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def run(spark: SparkSession, source_dir: str, checkpoint: str, target_dir: str, files_per_batch: int | None = None) -> DataFrame:
    run_available(start(spark, source_dir, checkpoint, target_dir, files_per_batch))
    return spark.read.schema(OUTPUT).parquet(target_dir)
