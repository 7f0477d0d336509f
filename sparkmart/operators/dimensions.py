"""Attaching dimension attributes (product category, channel) to effective orders.

Dimension joins are written as plain equi-joins.  Spark plans a broadcast
when the dimension's scan is below ``spark.sql.autoBroadcastJoinThreshold``
(a size check made from file statistics at planning time) and adaptive
execution re-checks the measured size at run time; a larger dimension falls
back to a sort-merge join, where adaptive skew handling splits hot product
ids.  No side is broadcast without that size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def with_category(effective: DataFrame, products: DataFrame, levels: tuple[str, ...] = ("category",)) -> DataFrame:
    """Add product levels of the trimmed product id; unmatched orders get ``unknown``."""
    dim = products.select(F.trim("product_id").alias("_pid"), *[F.col(c).alias(f"_dim_{c}") for c in levels])
    joined = effective.join(dim, F.trim(effective["product_id"]) == dim["_pid"], "left")
    for c in levels:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_dim_{c}"), F.lit(UNKNOWN)))
    return joined.drop("_pid", *[f"_dim_{c}" for c in levels])
