"""Daily traffic totals per shop from a stream of traffic exports, repeated rows counted once.

The stream's only state is the set of row ids already seen
(``dropDuplicates`` on ``row_id``, checkpointed).  Each micro-batch appends
its first-seen rows to its own folder of a row log (a replayed batch
overwrites its folder), so every row id is in the log exactly once and the
daily totals are plain sums over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.parsing import parse_day
from sparkmart.sources.tables import TABLE_SCHEMAS
from sparkmart.streaming.common import batch_writer, parquet_stream, run_available

COUNTS = ("impressions", "clicks", "visitors", "payment_buyers")


def start(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, files_per_batch: int | None = None):
    """Start the stream: drop row ids seen before, log each new row with its readable day."""
    rows = parquet_stream(spark, source_dir, TABLE_SCHEMAS["traffic_daily"], files_per_batch)
    unique = rows.dropDuplicates(["row_id"]).select(
        "row_id", "shop_id", parse_day("stat_date").alias("day"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in COUNTS])
    return (unique.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(out_dir)).trigger(availableNow=True).start())


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per shop and readable day."""
    log = spark.read.parquet(out_dir).where(F.col("day").isNotNull())
    return log.groupBy("shop_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])


def run(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    run_available(start(spark, source_dir, checkpoint, out_dir, files_per_batch))
    return read_totals(spark, out_dir)
