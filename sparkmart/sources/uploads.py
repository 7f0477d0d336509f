"""Files dropped into a shared folder: CSV exports, JSON documents, wide sheets, notes.

Files arrive as rows ``(file_id, path, modified_at, content)`` (whole texts,
as ``spark.read.text(wholetext=True)`` or ``binaryFile`` give them).  Every
file is processed independently with Spark's array and string functions, so
the work spreads over files; one file is one row and never larger than the
file itself.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

HEADER_SCAN_LINES = 10


def read_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files of a folder (recursively) as whole texts: file_id, path, modified_at, content."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
           .load(folder))
    df = raw.select("path", F.col("modificationTime").alias("modified_at"),
                    F.decode("content", "UTF-8").alias("content"))
    return df.withColumn("file_id", F.xxhash64("path", "modified_at")).select("file_id", "path", "modified_at",
                                                                               "content")


def file_name(path: Column) -> Column:
    """Part of a path after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_hidden(path: Column) -> Column:
    """Hidden files (``.name``) and office lock files (``~name``)."""
    return file_name(path).startswith(".") | file_name(path).startswith("~")


def text_lines(content: Column) -> Column:
    """Lines of a text: leading byte-order mark dropped, split at LF, trailing CR removed."""
    body = F.regexp_replace(content, "^﻿", "")
    return F.transform(F.split(body, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))


def _cells(line: Column) -> Column:
    return F.split(line, ",", -1)


def _line_stats(line: Column) -> Column:
    cells = _cells(line)
    nonempty = F.size(F.filter(cells, lambda c: F.trim(c) != ""))
    text = F.size(F.filter(cells, lambda c: (F.trim(c) != "") & ~F.regexp_replace(F.trim(c), "[.\\-%,]", "")
                           .rlike("^[0-9]+$")))
    return F.struct(F.size(cells).alias("cells"), nonempty.alias("nonempty"), text.alias("text"))


def header_row(lines: Column) -> Column:
    """Index of the line holding the column names, looking at lines 0…9.

    Line 0 wins when at least half its cells are non-empty and it has two or
    more text cells; otherwise the first line with more text cells than any
    earlier one (and at least two) wins, starting from line 0.
    """
    head = F.slice(lines, 1, HEADER_SCAN_LINES)
    stats = F.transform(head, lambda line, i: F.struct(i.alias("i"), _line_stats(line).alias("s")))
    first = F.element_at(stats, 1)["s"]
    first_ok = (first["nonempty"] * 2 >= first["cells"]) & (first["text"] >= 2)
    init = F.struct(F.lit(0).alias("idx"), first["text"].alias("best"))
    scan = F.aggregate(
        F.slice(stats, 2, HEADER_SCAN_LINES), init,
        lambda acc, x: F.when((x["s"]["text"] > acc["best"]) & (x["s"]["text"] >= 2),
                              F.struct(x["i"].alias("idx"), x["s"]["text"].alias("best"))).otherwise(acc),
    )
    return F.when(first_ok, F.lit(0)).otherwise(scan["idx"])


def csv_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("path").endswith(".csv"))


def header_rows(files: DataFrame) -> DataFrame:
    """file_id, path and the header line index of every CSV file."""
    return csv_files(files).select("file_id", "path", header_row(text_lines(F.col("content"))).cast("int")
                                   .alias("header_row"))


def clean_name(c: Column) -> Column:
    """Column name rule: trim; non-word runs → ``_``; strip ``_``; leading digit → ``_`` prefix; empty → ``col``."""
    n = F.regexp_replace(F.trim(c), r"[^\p{L}\p{N}_]+", "_")
    n = F.regexp_replace(n, "^_+|_+$", "")
    n = F.when(n.rlike(r"^\p{N}"), F.concat(F.lit("_"), n)).otherwise(n)
    return F.when(n == "", F.lit("col")).otherwise(n)


def unique_names(names: Column) -> Column:
    """Repeats of a name, left to right, become ``name_2``, ``name_3``…"""
    return F.transform(names, lambda n, i: F.when(
        F.size(F.filter(F.slice(names, 1, i), lambda m: m == n)) > 0,
        F.concat(n, F.lit("_"), (F.size(F.filter(F.slice(names, 1, i), lambda m: m == n)) + 1).cast("string")),
    ).otherwise(n))


def _csv_tables(files: DataFrame) -> DataFrame:
    """file_id, column names and data lines of every CSV file; lines without any filled cell are left out."""
    f = csv_files(files).select("file_id", text_lines(F.col("content")).alias("lines")).withColumn("h", header_row(F.col("lines")))
    names = unique_names(F.transform(_cells(F.element_at("lines", F.col("h") + 1)), clean_name))
    body = F.slice("lines", F.col("h") + 2, F.greatest(F.size("lines") - F.col("h") - 1, F.lit(0)))
    kept = F.filter(body, lambda line: F.size(F.filter(_cells(line), lambda c: F.trim(c) != "")) > 0)
    return f.select("file_id", names.alias("names"), kept.alias("kept"))


def csv_shapes(files: DataFrame) -> DataFrame:
    """file_id, column_names from left to right and row_count of every CSV file."""
    return _csv_tables(files).select("file_id", F.col("names").alias("column_names"), F.size("kept").cast("long").alias("row_count"))


def csv_long(files: DataFrame) -> DataFrame:
    """Every CSV file as long cells: file_id, row_number, column_position, column_name, value.

    Rows above the header are discarded; short rows are padded with NULL,
    long rows lose extra cells; rows whose cells are all empty after trimming
    are dropped.  Values are the untrimmed cell text, NULL when empty.
    """
    rows = _csv_tables(files).select("file_id", "names", F.posexplode("kept").alias("r", "line"))
    k = F.size("names")
    cells = F.transform(F.sequence(F.lit(0), k - 1), lambda j: F.struct(
        (j + 1).alias("column_position"), F.element_at("names", j + 1).alias("column_name"),
        F.when(j < F.size(_cells(F.col("line"))), F.element_at(_cells(F.col("line")), j + 1)).alias("v")))
    out = rows.select("file_id", (F.col("r") + 1).alias("row_number"), F.inline(cells))
    return out.select("file_id", F.col("row_number").cast("int"), F.col("column_position").cast("int"),
                      "column_name", F.when(F.col("v") != "", F.col("v")).alias("value"))


# --------------------------------------------------------------------------- JSON

def _json_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer() and abs(v) < 1e16:
        return str(int(v))
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _flatten(obj: dict, prefix: str = "") -> list[tuple[str, str | None]]:
    out = []
    for k, v in obj.items():
        name = f"{prefix}{k}"
        if isinstance(v, dict) and v:
            out.extend(_flatten(v, name + "."))
        else:
            out.append((name, _json_text(v)))
    return out


def json_records(text: str) -> list[tuple[int, str, str | None]]:
    """Flat fields of the records of one JSON document (see :func:`json_flatten`)."""
    doc = json.loads(text.lstrip("﻿"))
    if isinstance(doc, list):
        records = doc
    elif isinstance(doc, dict):
        lists = [v for v in doc.values() if isinstance(v, list) and v]
        records = lists[0] if lists else [doc]
    else:
        records = [doc]
    rows = []
    for i, rec in enumerate(records):
        if isinstance(rec, dict):
            rows.extend((i, k, v) for k, v in _flatten(rec))
        else:
            rows.append((i, "value", _json_text(rec)))
    return rows


_RECORD = T.ArrayType(T.StructType([
    T.StructField("record_index", T.IntegerType()), T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType())]))


@F.pandas_udf(_RECORD)
def _json_records_udf(content: pd.Series) -> pd.Series:
    def records(text: str | None) -> list[dict] | None:
        try:
            return [{"record_index": i, "field": f, "value": v} for i, f, v in json_records(text or "")]
        except (ValueError, RecursionError):
            return None

    return content.map(records)


def json_flatten(files: DataFrame) -> DataFrame:
    """Records of every JSON file, one row per record and field.

    Records are the document itself when it is a list, else the first member
    holding a non-empty list, else the object as one record.  Nested objects
    become ``parent.child`` fields; lists stay compact JSON text.  Files that
    are no JSON give no rows; :func:`unreadable_json` lists them.
    """
    js = files.where(F.col("path").endswith(".json"))
    return js.select("file_id", F.inline(_json_records_udf("content")))


def unreadable_json(files: DataFrame) -> DataFrame:
    """(file_id, path) of the JSON files whose content is no JSON."""
    return files.where(F.col("path").endswith(".json")).where(_json_records_udf("content").isNull()).select("file_id", "path")


# --------------------------------------------------------------------------- wide sheets

def _is_day(c: Column) -> Column:
    return F.trim(c).rlike(r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$")


def wide_sheets(files: DataFrame) -> DataFrame:
    """Sheets laid out as metrics × dates, reshaped to (file_id, period, metric, value).

    A sheet qualifies when it has at least 5 columns, its first line is more
    than 60 % blank and more than half of its first cells (after that line)
    are text.  The first line with three or more dates holds the periods;
    below it, rows with more than 30 % numeric cells are metrics.
    """
    f = csv_files(files).select("file_id", text_lines(F.col("content")).alias("lines"))
    first = _cells(F.element_at("lines", 1))
    ncols = F.size(first)
    blank_share = F.size(F.filter(first, lambda c: F.trim(c) == "")) / ncols
    rest = F.filter(F.slice("lines", F.lit(2), F.size("lines")), lambda line: F.trim(line) != "")
    first_cells = F.transform(rest, lambda line: F.element_at(_cells(line), 1))
    text_share = F.size(F.filter(first_cells, lambda c: (F.trim(c) != "") & ~F.trim(c).rlike(r"^-?[0-9.]+$"))) / \
        F.greatest(F.size(first_cells), F.lit(1))
    f = f.where((ncols >= 5) & (blank_share > 0.6) & (text_share > 0.5))
    rows = f.select("file_id", F.posexplode("lines").alias("i", "line")).select(
        "file_id", "i", _cells(F.col("line")).alias("cells"))
    dated = rows.where(F.size(F.filter("cells", _is_day)) >= 3)
    head = dated.groupBy("file_id").agg(F.min(F.struct("i", "cells")).alias("h"))
    body = rows.join(head, "file_id").where(F.col("i") > F.col("h.i"))
    numeric_share = F.size(F.filter(F.slice("cells", F.lit(2), F.size("cells")), lambda c: F.trim(c).rlike(r"^-?[0-9]+(\.[0-9]+)?$"))) \
        / F.greatest(F.size("cells") - 1, F.lit(1))
    body = body.where(numeric_share > 0.3)
    pairs = F.arrays_zip(F.col("h.cells").alias("p"), F.col("cells").alias("v"))
    long = body.select("file_id", F.trim(F.element_at("cells", 1)).alias("metric"),
                       F.posexplode(pairs).alias("j", "pv")).where(F.col("j") > 0)
    period = F.try_to_date(F.regexp_replace(F.trim(F.col("pv.p")), "/", "-"), "yyyy-M-d")
    return long.select("file_id", period.alias("period"), "metric",
                       F.col("pv.v").try_cast("double").alias("value")).where(F.col("period").isNotNull())


def tidy_by_period(long: DataFrame) -> DataFrame:
    """One row per file and period with a column per metric (metric names collected first)."""
    metrics = sorted(r[0] for r in long.select("metric").distinct().collect())
    return long.groupBy("file_id", "period").pivot("metric", metrics).agg(F.first("value"))


# --------------------------------------------------------------------------- search

def glob_regex(glob: str) -> str:
    """File-name glob (``*``, ``?``) as an anchored regular expression."""
    out = []
    for ch in glob:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def text_search(files: DataFrame, pattern: str, name_glob: str = "*") -> DataFrame:
    """Every line matching ``pattern`` (Java regular expression) in files whose name matches the glob."""
    sel = files.where(file_name(F.col("path")).rlike(glob_regex(name_glob)))
    lines = sel.select("file_id", "path", F.posexplode(
        F.transform(F.split(F.col("content"), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))).alias("i", "line"))
    hits = lines.where(F.col("line").rlike(pattern))
    return hits.select("file_id", "path", (F.col("i") + 1).cast("int").alias("line_number"),
                       F.substring("line", 1, 500).alias("snippet"))


# --------------------------------------------------------------------------- change detection

def classify_versions(files: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Per file version: sha-256 of the content and status new / changed / unchanged.

    Versions of a path are ordered by modified_at, then file_id.  A version
    is ``new`` when no earlier version of its path is known, ``changed`` when
    its hash differs from the immediately earlier version, else
    ``unchanged``.  ``registry`` holds versions seen in earlier runs
    (file_id, path, modified_at, hash): those are reported ``unchanged`` and
    serve as earlier versions for the rest.  Hidden and lock files are skipped.
    """
    visible = files.where(~is_hidden(F.col("path")))
    hashed = visible.select("file_id", "path", "modified_at",
                            F.sha2(F.encode("content", "UTF-8"), 256).alias("hash"))
    w = Window.partitionBy("path").orderBy("modified_at", "file_id")
    if registry is None:
        prev = F.lag("hash").over(w)
        status = F.when(prev.isNull(), "new").when(prev != F.col("hash"), "changed").otherwise("unchanged")
        out = hashed.select("file_id", "path", "hash", status.alias("status"))
        return out.withColumn("load", F.col("status") != "unchanged")
    known = registry.select("file_id", "path", "modified_at", "hash")
    seen = hashed.join(known.select("file_id"), "file_id", "left_semi")
    fresh = hashed.join(known.select("file_id"), "file_id", "left_anti")
    history = fresh.withColumn("_fresh", F.lit(True)).unionByName(known.withColumn("_fresh", F.lit(False)))
    prev = F.lag("hash").over(w)
    status = F.when(prev.isNull(), "new").when(prev != F.col("hash"), "changed").otherwise("unchanged")
    classified = history.select("file_id", "path", "hash", "_fresh", status.alias("status")).where("_fresh").drop(
        "_fresh")
    out = classified.unionByName(seen.select("file_id", "path", "hash", F.lit("unchanged").alias("status")))
    return out.withColumn("load", F.col("status") != "unchanged")
