"""The raw marketplace tables and how to read them.

Every table is read with an explicit schema, so a job never infers types
from data (inference needs an extra pass and changes with the data).  Only
the columns a job selects are read: Parquet column pruning and filter
push-down happen in the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DT, _B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        ("line_id", _L), ("shop_id", _S), ("order_date", _S), ("order_id", _S),
        ("product_id", _S), ("sku_id", _S), ("product_name", _S), ("buyer_id", _S),
        ("quantity", _D), ("payment_amount", _S), ("refund_amount", _S),
        ("order_status", _S), ("channel", _S), ("ship_city", _S), ("exported_at", _TS),
    ),
    "traffic_daily": _schema(
        ("row_id", _L), ("shop_id", _S), ("stat_date", _S), ("product_id", _S),
        ("product_name", _S), ("impressions", _D), ("clicks", _D), ("visitors", _D),
        ("add_to_cart_users", _D), ("payment_buyers", _D),
    ),
    "ad_daily": _schema(
        ("row_id", _L), ("shop_id", _S), ("stat_date", _S), ("campaign_id", _S),
        ("campaign_name", _S), ("product_id", _S), ("impressions", _D), ("clicks", _D),
        ("ad_spend", _D), ("ad_orders", _D), ("ad_revenue", _D),
    ),
    "products": _schema(
        ("product_id", _S), ("product_name", _S), ("category", _S), ("sub_category", _S),
        ("brand", _S), ("list_price", _D), ("launch_date", _DT),
    ),
    "place_points": _schema(("name", _S), ("longitude", _D), ("latitude", _D)),
    "buyer_profiles": _schema(
        ("buyer_id", _S), ("signup_date", _DT), ("city", _S), ("gender", _S), ("age", _D),
        ("member_level", _S), ("visits_90d", _L), ("orders_90d", _L), ("spend_90d", _D),
        ("refund_count", _L), ("avg_discount", _D), ("days_since_last", _D),
        ("churned", _I), ("segment", _S),
    ),
    "kpi_readings": _schema(
        ("series_id", _S), ("shop_id", _S), ("metric", _S), ("ts", _TS),
        ("value", _D), ("received_at", _TS),
    ),
    "kb_docs": _schema(
        ("doc_id", _L), ("source", _S), ("version", _I), ("updated_at", _TS),
        ("lang", _S), ("enabled", _B), ("body", _S),
    ),
    "kb_entries": _schema(
        ("entry_id", _L), ("kind", _S), ("name", _S), ("aliases", T.ArrayType(_S)),
        ("definition", _S), ("formula", _S), ("updated_at", _TS), ("is_deleted", _B),
    ),
    "kb_questions": _schema(("question_id", _L), ("asked_at", _TS), ("text", _S)),
    "upload_files": _schema(
        ("file_id", _L), ("path", _S), ("modified_at", _TS), ("content", _S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema.

    Tables without a declared schema (other shared tables) are read with
    the schema stored in the Parquet footer.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
