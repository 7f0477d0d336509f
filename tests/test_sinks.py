"""Jobs that write: the order table, CSV exports and the knowledge index are replaced, not appended."""

from __future__ import annotations

import os
from sparkmart.plans.retail.jobs import write_order_table
from sparkmart.plans.uploads.jobs import export_tables


def test_order_table_rerun_gives_same_table(spark, sf001, tmp_path):
    out = str(tmp_path / "retail")
    paths = write_order_table(spark, sf001, out)
    first = spark.read.parquet(paths["orders"]).count()
    write_order_table(spark, sf001, out)
    again = spark.read.parquet(paths["orders"])
    assert again.count() == first == spark.read.parquet(f"{sf001}/order_lines.parquet").count()
    assert "order_day" in again.columns
    assert spark.read.parquet(paths["quality_report"]).count() > 0


def test_export_has_bom_header_and_cap(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    res = {r["table"]: r["rows_written"] for r in export_tables(spark, sf001, out, limit=1000).collect()}
    assert res["order_lines"] == 1000
    export_tables(spark, sf001, out, limit=1000)
    files = [f for f in os.listdir(f"{out}/order_lines") if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{out}/order_lines/{files[0]}", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("﻿line_id,")
    assert len(lines) == 1001
