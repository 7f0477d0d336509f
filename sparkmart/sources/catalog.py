"""Loaded tables in one SQL namespace: views, prefixed multi-source views, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.sources.tables import read_table


def register_tables(spark: SparkSession, data_dir: str, names: list[str], prefix: str = "") -> dict[str, DataFrame]:
    """Temporary views ``<prefix><name>`` over the tables of a data folder (lazy, nothing is copied)."""
    out = {}
    for n in names:
        df = read_table(spark, data_dir, n)
        df.createOrReplaceTempView(f"{prefix}{n}")
        out[f"{prefix}{n}"] = df
    return out


def register_sources(spark: SparkSession, sources: list[dict[str, DataFrame]]) -> dict[str, str]:
    """Several sources in one namespace: source N's table T becomes view ``srcN__T`` (N from 1)."""
    names = {}
    for i, tables in enumerate(sources, 1):
        for t, df in tables.items():
            view = f"src{i}__{t}"
            df.createOrReplaceTempView(view)
            names[view] = t
    return names


def run_query(spark: SparkSession, statement: str) -> DataFrame:
    """A read-only statement over the registered views (Spark parses, plans and runs it)."""
    return spark.sql(statement)


def create_analysis_table(spark: SparkSession, name: str, statement: str) -> DataFrame:
    """A named derived table from a statement, replaceable and visible to later statements."""
    df = spark.sql(statement)
    df.createOrReplaceTempView(name)
    return df


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """At most n rows; Spark stops scanning once n rows are produced (no count, no full load)."""
    return df.limit(n)
