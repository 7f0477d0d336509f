"""Upload jobs against plain-Python versions of the same rules and against SQL."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest

from sparkmart.plans.sql import statement
from sparkmart.plans.uploads import jobs as UP
from sparkmart.sources import uploads as U
from tests.compare import assert_same, duck


def py_lines(content: str) -> list[str]:
    return [l[:-1] if l.endswith("\r") else l for l in content.lstrip("﻿").split("\n")]


def py_stats(line: str) -> tuple[int, int, int]:
    cells = line.split(",")
    nonempty = [c for c in cells if c.strip()]
    text = [c for c in nonempty if not re.fullmatch(r"[0-9]+", re.sub(r"[.\-%,]", "", c.strip()))]
    return len(cells), len(nonempty), len(text)


def py_header(lines: list[str]) -> int:
    cells, nonempty, text = py_stats(lines[0])
    if nonempty * 2 >= cells and text >= 2:
        return 0
    best, idx = text, 0
    for i, line in enumerate(lines[1:10], 1):
        t = py_stats(line)[2]
        if t > best and t >= 2:
            best, idx = t, i
    return idx


def py_clean(names: list[str]) -> list[str]:
    out = []
    for n in names:
        n = re.sub(r"[^\w]+", "_", n.strip())
        n = n.strip("_")
        if n and n[0].isdigit():
            n = "_" + n
        out.append(n or "col")
    seen: dict[str, int] = {}
    final = []
    for n in out:
        k = seen.get(n, 0)
        final.append(n if k == 0 else f"{n}_{k + 1}")
        seen[n] = k + 1
    return final


def py_csv_long(files: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for _, f in files[files.path.str.endswith(".csv")].iterrows():
        lines = py_lines(f.content)
        h = py_header(lines)
        names = py_clean(lines[h].split(","))
        r = 0
        for line in lines[h + 1:]:
            cells = line.split(",")
            if not any(c.strip() for c in cells):
                continue
            r += 1
            for j, name in enumerate(names):
                v = cells[j] if j < len(cells) else None
                rows.append((f.file_id, r, j + 1, name, v if v != "" else None))
    return pd.DataFrame(rows, columns=["file_id", "row_number", "column_position", "column_name", "value"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_rows(spark, data_root, folder):
    files = pd.read_parquet(f"{data_root}/{folder}/upload_files.parquet")
    got = UP.header_row_detection(spark, f"{data_root}/{folder}").toPandas().set_index("file_id")
    for _, f in files[files.path.str.endswith(".csv")].iterrows():
        assert got.loc[f.file_id, "header_row"] == py_header(py_lines(f.content)), f.path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_long(spark, data_root, folder):
    files = pd.read_parquet(f"{data_root}/{folder}/upload_files.parquet")
    assert_same(UP.csv_upload_load(spark, f"{data_root}/{folder}"), py_csv_long(files))


def test_csv_rules_on_made_up_files(spark):
    # Made-up uploads: a title row, repeated and odd headers, ragged and blank rows, a BOM, CRLF endings.
    content = ("﻿订单导出,,\r\nSales 2024,2024_Q1,,---,a,a\r\n1,2,3\r\n , ,\r\n4,5,6,7,8,9,10\r\n")
    files = spark.createDataFrame([(1, "x/a.csv", content)], "file_id long, path string, content string")
    got = U.csv_long(files).toPandas()
    pdf = pd.DataFrame({"file_id": [1], "path": ["x/a.csv"], "content": [content]})
    assert_same(U.csv_long(files), py_csv_long(pdf))
    assert list(got[got.row_number == 1].column_name) == ["Sales_2024", "_2024_Q1", "col", "col_2", "a", "a_2"]


def py_json(text: str) -> list[tuple]:
    doc = json.loads(text.lstrip("﻿"))
    if isinstance(doc, list):
        recs = doc
    else:
        lists = [v for v in doc.values() if isinstance(v, list) and v]
        recs = lists[0] if lists else [doc]

    def leaf(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, float) and v == int(v):
            return str(int(v))
        if isinstance(v, (int, float)):
            return repr(v)
        if isinstance(v, str):
            return v
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))

    def flat(o, p=""):
        for k, v in o.items():
            if isinstance(v, dict) and v:
                yield from flat(v, f"{p}{k}.")
            else:
                yield f"{p}{k}", leaf(v)

    return [(i, k, v) for i, r in enumerate(recs) for k, v in flat(r)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_flatten(spark, data_root, folder):
    files = pd.read_parquet(f"{data_root}/{folder}/upload_files.parquet")
    rows = [(f.file_id, *r) for _, f in files[files.path.str.endswith(".json")].iterrows() for r in py_json(f.content)]
    expected = pd.DataFrame(rows, columns=["file_id", "record_index", "field", "value"])
    assert_same(UP.json_records_flatten(spark, f"{data_root}/{folder}"), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["changed_file_pickup", "file_text_search"])
def test_upload_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(UP, name)(spark, data_dir), duck(data_dir, statement("sparkmart.plans.uploads", name)))


def test_registry_resumes(spark, sf001, tmp_path):
    from sparkmart.sources.registry import pick_up

    files = spark.read.parquet(f"{sf001}/upload_files.parquet")
    first = pick_up(spark, files, str(tmp_path / "registry"), str(tmp_path / "loaded")).toPandas()
    again = pick_up(spark, files, str(tmp_path / "registry"), str(tmp_path / "loaded")).toPandas()
    assert (again["status"] == "unchanged").all()
    assert first["load"].sum() == spark.read.parquet(str(tmp_path / "loaded")).count()


def test_preview_is_bounded(spark, sf001):
    rows = UP.bounded_preview(spark, sf001, 7).collect()
    assert len(rows) == 7 and len({r.line_id for r in rows}) == 7


def test_field_mapping(spark, sf001):
    got = UP.field_mapping_inference(spark, sf001).toPandas()
    zh = got[(got.field == "date") & (got.source_column == "支付日期")]
    assert len(zh) > 0
    assert set(got.field) == {"date", "order_id", "product_id", "sku_id", "product_name", "buyer_id", "quantity",
                              "payment_amount", "refund_amount", "order_status"}
