"""Upload and table-access jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.mapping import infer_mapping
from sparkmart.plans.uploads.orders import standard_orders
from sparkmart.session import scratch_dir
from sparkmart.sources import catalog as CAT
from sparkmart.sources import uploads as U
from sparkmart.sources.export import export_csv
from sparkmart.sources.tables import read_table
from sparkmart.sources.workspace import refresh


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def header_row_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the header line of every uploaded CSV file."""
    return U.header_rows(_files(spark, data_dir))


def csv_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded CSV file as long cells under cleaned, unique column names."""
    return U.csv_long(_files(spark, data_dir))


def json_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat records of every uploaded JSON document."""
    return U.json_flatten(_files(spark, data_dir))


def wide_sheet_to_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric × date sheets reshaped to one row per file and period with a column per metric."""
    return U.tidy_by_period(U.wide_sheets(_files(spark, data_dir)))


def changed_file_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """New / changed / unchanged status of every visible file version by content hash."""
    return U.classify_versions(_files(spark, data_dir))


def file_text_search(spark: SparkSession, data_dir: str, pattern: str = "退款|refund", name_glob: str = "*") -> DataFrame:
    """Lines of uploaded files matching a regular expression, with file, line number and snippet."""
    return U.text_search(_files(spark, data_dir), pattern, name_glob)


def field_mapping_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard order field → source column of every uploaded CSV file, with confidence."""
    return infer_mapping(U.csv_long(_files(spark, data_dir)))


def uploaded_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard order rows of the newest version of every uploaded order file."""
    return standard_orders(_files(spark, data_dir))[0]


def workspace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded CSV files as one table per path, in a new workspace, and what each holds now."""
    return refresh(spark, _files(spark, data_dir), scratch_dir(spark, "workspace"))


def bounded_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """At most n unchanged rows of order_lines, without counting or loading the table."""
    return CAT.preview(read_table(spark, data_dir, "order_lines"), n)


RETAIL_TABLES = ["order_lines", "traffic_daily", "ad_daily", "products"]

# A representative analyst statement: paid GMV and orders by product category and channel.
DEFAULT_STATEMENT = """
WITH latest AS (
    SELECT order_id, max_by(struct(product_id, channel, payment_amount, order_status), line_id) AS l
    FROM order_lines GROUP BY order_id
)
SELECT coalesce(p.category, 'unknown') AS category, lower(trim(l.channel)) AS channel,
       count(*) AS orders,
       sum(CASE WHEN trim(l.payment_amount) RLIKE '^-?[0-9]+([.][0-9]+)?$'
                THEN CAST(trim(l.payment_amount) AS DOUBLE) ELSE 0 END) AS gmv
FROM latest LEFT JOIN products p ON trim(l.product_id) = p.product_id
WHERE trim(l.order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
GROUP BY 1, 2
"""


def sql_query(spark: SparkSession, data_dir: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """A user's read-only SQL statement over the retail tables (registered as views)."""
    CAT.register_tables(spark, data_dir, RETAIL_TABLES)
    return CAT.run_query(spark, statement)


# Rows per shop across three sources joined in one statement.
MERGED_STATEMENT = """
SELECT shop_id, sum(order_lines) AS order_lines, sum(traffic_rows) AS traffic_rows, sum(ad_rows) AS ad_rows
FROM (
    SELECT shop_id, 1 AS order_lines, 0 AS traffic_rows, 0 AS ad_rows FROM src1__order_lines
    UNION ALL SELECT shop_id, 0, 1, 0 FROM src2__traffic_daily
    UNION ALL SELECT shop_id, 0, 0, 1 FROM src3__ad_daily
) GROUP BY shop_id
"""


def merged_source_views(spark: SparkSession, data_dir: str, statement: str = MERGED_STATEMENT) -> DataFrame:
    """Three sources in one namespace (``srcN__table``) and one statement across them."""
    sources = [{"order_lines": read_table(spark, data_dir, "order_lines")},
               {"traffic_daily": read_table(spark, data_dir, "traffic_daily")},
               {"ad_daily": read_table(spark, data_dir, "ad_daily")}]
    CAT.register_sources(spark, sources)
    return CAT.run_query(spark, statement)


def export_tables(spark: SparkSession, data_dir: str, out_dir: str, limit: int = 1_000_000,
                  tables: tuple[str, ...] = ("order_lines", "traffic_daily", "ad_daily")) -> DataFrame:
    """Each table as its own CSV folder under ``out_dir``; one row per table with rows written."""
    rows = []
    for t in tables:
        written = export_csv(read_table(spark, data_dir, t), f"{out_dir.rstrip('/')}/{t}", limit)
        rows.append((t, int(written)))
    return spark.createDataFrame(rows, "table string, rows_written bigint")


def export_tables_csv(spark: SparkSession, data_dir: str, limit: int = 1_000_000) -> DataFrame:
    """Export the retail tables as CSV folders in a fresh folder of the shared checkpoint area."""
    return export_tables(spark, data_dir, scratch_dir(spark, "export"), limit)
