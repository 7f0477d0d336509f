"""Saving the tables that an analysis yields besides its main one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_tables(out_dir: str, **tables: DataFrame) -> dict[str, str]:
    """Each table as Parquet in a folder of its name below ``out_dir``, replaced as a whole; returns the folders."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(paths[name])
    return paths
