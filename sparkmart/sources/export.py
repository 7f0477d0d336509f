"""CSV exports with a header line and a UTF-8 byte-order mark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "﻿"


def export_csv(df: DataFrame, path: str, limit: int = 1_000_000) -> int:
    """Write at most ``limit`` rows as one CSV folder with one header line; returns rows written.

    The byte-order mark is placed before the first header name, so the file
    opens as UTF-8 in spreadsheet programs.  An earlier export at ``path``
    is replaced.  The cap bounds the output, so it is written as one file.
    """
    capped = df.limit(limit)
    cols = [F.col(f"`{c}`").cast("string").alias((BOM + c) if i == 0 else c) for i, c in enumerate(df.columns)]
    unchanged = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    capped.select(*cols).coalesce(1).write.mode("overwrite").options(header=True, encoding="UTF-8", **unchanged).csv(path)
    return capped.count()
