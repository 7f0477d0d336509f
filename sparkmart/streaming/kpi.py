"""Latest value of every KPI reading as readings and corrections stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.sources.tables import TABLE_SCHEMAS
from sparkmart.streaming.common import batch_writer, parquet_stream, run_available


def start(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, files_per_batch: int | None = None):
    """Keyed by (series_id, ts): the reading with the greatest received_at wins, NULL values included."""
    rows = parquet_stream(spark, source_dir, TABLE_SCHEMAS["kpi_readings"], files_per_batch)
    latest = rows.groupBy("series_id", "ts").agg(
        F.max(F.struct("received_at", "value")).alias("l"), F.count(F.lit(1)).alias("versions"))
    out = latest.select("series_id", "ts", F.col("l.value").alias("value"),
                        F.col("l.received_at").alias("received_at"), "versions")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_writer(out_dir)(batch.withColumn("_batch", F.lit(batch_id)), batch_id)

    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reading table: one row per (series_id, ts) from the most recent batch that touched it."""
    log = spark.read.parquet(out_dir)
    latest = log.groupBy("series_id", "ts").agg(F.max(F.struct("_batch", "value", "received_at", "versions")).alias("l"))
    return latest.select("series_id", "ts", F.col("l.value").alias("value"),
                         F.col("l.received_at").alias("received_at"), F.col("l.versions").alias("versions"))


def run(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    run_available(start(spark, source_dir, checkpoint, out_dir, files_per_batch))
    return read_latest(spark, out_dir)
