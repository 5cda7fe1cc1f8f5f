"""Order report jobs over a folder of order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import reports
from orderlens.sources import tables


def first_product_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product on the earliest line of each stored year and month, in date order."""
    return reports.first_product_per_month(tables.order_lines(spark, base_dir))


def first_products_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product sold at the earliest timestamp of each stored year and month."""
    return reports.first_products_with_ties(tables.order_lines(spark, base_dir))


def top_customer_common_products(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Products bought by each of the two customers with the highest sales."""
    return reports.top_customer_common_products(tables.order_lines(spark, base_dir), k)


def top_customers_by_sales(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the highest total sales, ranked."""
    return reports.top_customers(tables.order_lines(spark, base_dir), k)


def quantity_increases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines ordering more than the customer's previous line of the same product."""
    return reports.quantity_increases(tables.order_lines(spark, base_dir))


def repeat_purchase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per customer and product."""
    return reports.repeat_purchase_counts(tables.order_lines(spark, base_dir))
