"""Uploaded order files as rows of the standard order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.parsing import blank_to_null, parse_day, parse_money
from sparkmart.operators.mapping import ORDER_FIELDS, infer_mapping
from sparkmart.sources.uploads import csv_files, csv_long, is_hidden


def newest_versions(files: DataFrame) -> DataFrame:
    """The newest version of every visible CSV path."""
    visible = csv_files(files).where(~is_hidden(F.col("path")))
    newest = visible.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("newest")).select("newest.file_id")
    return visible.join(newest, "file_id", "left_semi")


def standard_orders(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standard order rows, and the files held back with the required fields that they lack."""
    cells = csv_long(newest_versions(files))
    mapping = infer_mapping(cells)
    lacking = mapping.where("missing").groupBy("file_id").agg(F.sort_array(F.collect_list("field")).alias("missing"))
    fields = mapping.where("source_column is not null").select("file_id", F.col("source_column").alias("column_name"), "field")
    named = cells.join(lacking, "file_id", "left_anti").join(fields, ["file_id", "column_name"], "left")
    rows = named.groupBy("file_id", "row_number").agg(*[F.max(F.when(F.col("field") == f.name, F.col("value"))).alias(f.name) for f in ORDER_FIELDS])
    return rows.select(
        "file_id", "row_number", parse_day("date").alias("order_day"), blank_to_null("order_id").alias("order_id"),
        blank_to_null("product_id").alias("product_id"), blank_to_null("buyer_id").alias("buyer_id"), parse_money("quantity").alias("quantity"),
        parse_money("payment_amount").alias("payment_amount"), parse_money("refund_amount").alias("refund_amount"),
        F.trim("order_status").alias("order_status")), lacking
