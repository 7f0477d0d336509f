"""Traffic and advertising reports under any column names, loaded into the standard tables.

A report is a text table: its rows hold ``report`` (whose table it is), ``role``
(``traffic`` or ``advertising``), ``row_id`` and ``cells``, a map from column name to text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.parsing import parse_day
from sparkmart.operators.mapping import AD_FIELDS, TRAFFIC_FIELDS, Field, infer_mapping

ROLES: dict[str, tuple[Field, ...]] = {"traffic": TRAFFIC_FIELDS, "advertising": AD_FIELDS}


def field_mapping(reports: DataFrame, choices: DataFrame) -> DataFrame:
    """Column of every standard field of every report, with confidence, confirmed and missing.

    ``choices`` (report, role, column_name, field) holds what people decided.
    """
    cells = reports.select("report", "role", F.explode("cells").alias("column_name", "value"), F.lit(0).alias("column_position"))
    of_roles = [infer_mapping(cells.where(F.col("role") == role), fields, choices=choices.where(F.col("role") == role), files=("report", "role"))
                for role, fields in ROLES.items()]
    return reduce(DataFrame.unionByName, of_roles)


def held_back(mapping: DataFrame) -> DataFrame:
    """Reports that lack required fields, and which: (report, role, missing)."""
    return mapping.where("missing").groupBy("report", "role").agg(F.sort_array(F.collect_list("field")).alias("missing"))


def _value(field: Field) -> Column:
    text = F.element_at("cells", F.element_at("columns", field.name))
    if field.kind == "day":
        return parse_day(text).alias("day")
    if field.kind == "number":
        return F.regexp_replace(F.trim(text), r"^[¥$]|,", "").try_cast("double").alias(field.name)
    return F.when(text != "", text).alias(field.name)


def standard_rows(reports: DataFrame, mapping: DataFrame, role: str) -> DataFrame:
    """The rows of a role's complete reports under standard names; blank cells are null."""
    of_role = mapping.where(F.col("role") == role)
    complete = (of_role.groupBy("report").agg(F.map_from_entries(F.collect_list(F.when(
        F.col("source_column").isNotNull(), F.struct("field", "source_column")))).alias("columns"), F.max("missing").alias("incomplete"))
        .where("not incomplete"))
    return reports.where(F.col("role") == role).join(complete, "report").select("report", "row_id", *[_value(f) for f in ROLES[role]])


def load_reports(reports: DataFrame, choices: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the reports' field mapping, those held back, and a standard table per role; returns their folders.

    Each table is replaced as a whole.  Rows are read twice: once to know their
    columns, once to write them.
    """
    spark = reports.sparkSession
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("field_mapping", "held_back", *ROLES)}
    field_mapping(reports, choices).write.mode("overwrite").parquet(paths["field_mapping"])
    mapping = spark.read.parquet(paths["field_mapping"])
    held_back(mapping).write.mode("overwrite").parquet(paths["held_back"])
    for role in ROLES:
        standard_rows(reports, mapping, role).write.mode("overwrite").parquet(paths[role])
    return paths
