"""Reading the order tables from a folder of Parquet tables.

Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes filters
into the Parquet scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
ORDER_LINE_FEED = "order_line_feed"
ORDER_CSV_LINES = "order_csv_lines"
CALENDAR_DAYS = "calendar_days"

# The 25 order-line columns in file order; the CSV extracts carry the same fields.
ORDER_LINE_COLUMNS = [
    "order_number", "quantity_ordered", "price_each", "order_line_number", "sales",
    "order_date", "status", "qtr_id", "month_id", "year_id", "product_line", "msrp",
    "product_code", "customer_name", "phone", "address_line1", "address_line2", "city",
    "state", "postal_code", "country", "territory", "contact_last_name",
    "contact_first_name", "deal_size",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. read_table(spark, "/data/sales", "order_lines")."""
    return spark.read.parquet(table_path(base_dir, name))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINES)


def order_line_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINE_FEED)


def order_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_CSV_LINES)


def calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CALENDAR_DAYS)
