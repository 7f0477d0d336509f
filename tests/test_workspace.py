"""One table per uploaded path: contents, changes, and runs that stop half-way."""

from __future__ import annotations

import pandas as pd
import pytest

from sparkmart.plans.uploads import jobs
from sparkmart.plans.uploads.orders import standard_orders
from sparkmart.sources import workspace
from tests.test_uploads import py_csv_long, py_clean, py_header, py_lines


def expected(files: pd.DataFrame) -> dict[str, tuple]:
    out, last = {}, {}
    for f in files[files.path.str.endswith(".csv")].sort_values(["modified_at", "file_id"]).itertuples():
        if f.path.rsplit("/", 1)[-1][0] not in ".~" and last.get(f.path) != f.content:
            lines = py_lines(f.content)
            rows = py_csv_long(pd.DataFrame([{"file_id": f.file_id, "path": f.path, "content": f.content}])).row_number
            out[f.path] = (f.file_id, out[f.path][1] + 1 if f.path in out else 1, 0 if rows.empty else int(rows.max()),
                           py_clean(lines[py_header(lines)].split(",")))
            last[f.path] = f.content
    return out


def listed(df) -> dict[str, tuple]:
    return {r.path: (r.file_id, r.loads, r.row_count, r.column_names) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_of_all_files(spark, data_root, folder):
    files = pd.read_parquet(f"{data_root}/{folder}/upload_files.parquet")
    assert listed(jobs.workspace_tables(spark, f"{data_root}/{folder}")) == expected(files)


SCHEMA = "file_id long, path string, modified_at timestamp, content string"


def versions(spark, rows):
    """Made-up uploads, numbered in the order they came."""
    return spark.createDataFrame([(i, p, pd.Timestamp(2026, 1, 1 + i).to_pydatetime(), c) for i, p, c in rows], SCHEMA)


FIRST = [(1, "a.csv", "name,size\nx,1\ny,2"), (2, "A.csv", "name,size"), (3, "b.csv", "k,v\n1,2"), (4, "~$a.csv", "k,v\n1,2")]
LATER = [*FIRST, (5, "a.csv", "name,size\nx,1\ny,2"), (6, "a.csv", "name,size,more\nz,3,4"), (7, "c.csv", "p,q\n5,6")]


def test_changed_files_replace_their_tables(spark, tmp_path):
    folder = str(tmp_path / "w")
    workspace.refresh(spark, versions(spark, FIRST), folder)
    assert sorted(map(tuple, workspace.read(spark, folder, "a.csv").collect())) == [("x", "1"), ("y", "2")]
    assert workspace.read(spark, folder, "A.csv").columns == ["name", "size"] and workspace.read(spark, folder, "A.csv").isEmpty()
    found = listed(workspace.refresh(spark, versions(spark, LATER), folder))
    assert found == {"a.csv": (6, 2, 1, ["name", "size", "more"]), "A.csv": (2, 1, 0, ["name", "size"]),
                     "b.csv": (3, 1, 1, ["k", "v"]), "c.csv": (7, 1, 1, ["p", "q"])}
    assert [tuple(r) for r in workspace.read(spark, folder, "a.csv").collect()] == [("z", "3", "4")]
    assert [tuple(r) for r in workspace.read(spark, folder, "b.csv").collect()] == [("1", "2")]
    assert listed(workspace.refresh(spark, versions(spark, LATER), folder)) == found


def test_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "w")
    before = listed(workspace.refresh(spark, versions(spark, FIRST), folder))
    writer = type(spark.range(1).write)
    write = writer.parquet

    def stop(self, path, *args, **kwargs):
        if "/versions/" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", stop)
    with pytest.raises(RuntimeError):
        workspace.refresh(spark, versions(spark, LATER), folder)
    monkeypatch.undo()
    assert listed(workspace.tables(spark, folder)) == before
    assert sorted(map(tuple, workspace.read(spark, folder, "a.csv").collect())) == [("x", "1"), ("y", "2")]
    whole = workspace.refresh(spark, versions(spark, LATER), str(tmp_path / "other"))
    again = listed(workspace.refresh(spark, versions(spark, LATER), folder))
    assert again == listed(whole)


def test_uploaded_orders(spark):
    files = versions(spark, [  # made-up order exports
        (1, "old.csv", "支付日期,订单号\n2026-01-01,1"),
        (2, "a.csv", "Order Date,order-id,商品ID,用户ID,QTY,Paid,refund,Status,note\n2026/02/03, o1 ,P1,,2,1.50,N/A,paid ,x\n,,,,,,,,y"),
        (3, "b.csv", "实付金额,支付日期,订单号,商品ID,用户ID,购买数量,订单状态\n3,2026-02-04,o2,P2,u2,1,已支付")])
    rows, lacking = standard_orders(files)
    got = {(r.file_id, r.row_number): tuple(r)[2:] for r in rows.collect()}
    assert got == {(2, 1): (pd.Timestamp(2026, 2, 3).date(), "o1", "P1", None, 2.0, 1.5, None, "paid"), (2, 2): (None,) * 8,
                   (3, 1): (pd.Timestamp(2026, 2, 4).date(), "o2", "P2", "u2", 1.0, 3.0, None, "已支付")}
    assert [(r.file_id, len(r.missing)) for r in lacking.collect()] == [(1, 5)]
