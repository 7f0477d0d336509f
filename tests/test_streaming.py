"""Streaming jobs end in the same state as the batch jobs, also across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkmart.plans.retail.jobs import daily_order_series
from sparkmart.sources.tables import read_table
from sparkmart.streaming import files as files_stream
from sparkmart.streaming import kpi as kpi_stream
from sparkmart.streaming import traffic as traffic_stream
from tests.compare import assert_same


def stage(df, order_col, folder, slices=5):
    ranked = df.withColumn("_s", F.ntile(slices).over(Window.orderBy(order_col)))
    for i in range(1, slices + 1):
        ranked.where(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_traffic_stream_counts_repeats_once(spark, sf001, tmp_path):
    tr = read_table(spark, sf001, "traffic_daily")
    src = str(tmp_path / "src")
    stage(tr, "row_id", src)
    got = traffic_stream.run(spark, f"{src}/*", str(tmp_path / "ck"), str(tmp_path / "out"), files_per_batch=2)
    from sparkmart.functions.parsing import parse_day

    cols = ("impressions", "clicks", "visitors", "payment_buyers")
    expected = tr.dropDuplicates(["row_id"]).select("shop_id", parse_day("stat_date").alias("day"), *cols).where(
        "day IS NOT NULL").groupBy("shop_id", "day").agg(*[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c)
                                                          for c in cols])
    assert_same(got, expected.toPandas())


def test_kpi_stream_keeps_latest(spark, sf001, tmp_path):
    kpi = read_table(spark, sf001, "kpi_readings")
    src = str(tmp_path / "src")
    stage(kpi, "received_at", src)
    got = kpi_stream.run(spark, f"{src}/*", str(tmp_path / "ck"), str(tmp_path / "out"), files_per_batch=1)
    expected = kpi.groupBy("series_id", "ts").agg(F.max(F.struct("received_at", "value")).alias("l"),
                                                  F.count(F.lit(1)).alias("versions")).select(
        "series_id", "ts", F.col("l.value").alias("value"), F.col("l.received_at").alias("received_at"), "versions")
    assert_same(got, expected.toPandas())


def test_file_stream_takes_each_path_once(spark, sf001, tmp_path):
    files = read_table(spark, sf001, "upload_files")
    src, ck, target = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "target")
    stage(files, "modified_at", src, slices=4)
    files_stream.run(spark, f"{src}/part=00[1-2]", ck, target, files_per_batch=1)
    got = files_stream.run(spark, f"{src}/*", ck, target, files_per_batch=1)
    pdf = files.toPandas()
    name = pdf.path.str.rsplit("/", n=1).str[-1]
    vis = pdf[~(name.str.startswith(".") | name.str.startswith("~"))]
    expected = vis.sort_values(["modified_at", "file_id"]).groupby("path").head(1)[
        ["file_id", "path", "modified_at", "content"]]
    assert_same(got, expected)


def test_file_stream_reads_no_versions_of_taken_paths():
    def versions():
        raise AssertionError("versions of a taken path were read")
        yield

    class Taken:
        exists = True

    assert list(files_stream._first_version(("a.csv",), versions(), Taken())) == []


def test_file_stream_takes_the_earliest_version_with_its_exact_time(spark, tmp_path):
    # Made-up files: versions out of order, without a time, of the same time, twice the same; 05:30 UTC is in the hour that New York has twice.
    rows = [(4, "in/a.csv", "2025-11-02 05:30:00.000001", "a4"), (3, "in/a.csv", None, "a3"), (5, "in/a.csv", "2025-11-02 06:30:00", "a5"),
            (7, "in/b.csv", "2025-01-01 00:00:00", "b7"), (6, "in/b.csv", "2025-01-01 00:00:00", None), (6, "in/b.csv", "2025-01-01 00:00:00", None),
            (8, "in/c.csv", None, "c8"), (9, "in/~c.csv", "2025-01-01 00:00:00", "hidden"), (10, None, "2025-01-01 00:00:00", "no path")]
    files = spark.createDataFrame(rows, "file_id long, path string, modified_at string, content string").withColumn("modified_at", F.col("modified_at").cast("timestamp"))
    files.coalesce(1).write.parquet(str(tmp_path / "src"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = files_stream.run(spark, str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "target"))
        found = {(r.file_id, r.path, r.at, r.content) for r in got.withColumn("at", F.unix_micros("modified_at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {(4, "in/a.csv", 1762061400000001, "a4"), (6, "in/b.csv", 1735689600000000, None), (8, "in/c.csv", None, "c8")}
