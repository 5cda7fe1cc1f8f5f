"""Profiling and data-quality jobs over a folder of order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import profiling, quality
from orderlens.session import new_work_dir
from orderlens.sources import tables
from orderlens.sources.files import write_csv_once


def column_quality_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One data-quality row per order-line column; also written as CSV."""
    result = profiling.column_quality_summary(tables.order_lines(spark, base_dir))
    return write_csv_once(result, out_dir or new_work_dir(spark, "column_quality_summary"))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_counts(tables.order_lines(spark, base_dir))


def numeric_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(tables.order_lines(spark, base_dir))


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.density_curve(tables.order_lines(spark, base_dir))


def column_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.column_distributions(tables.order_lines(spark, base_dir))


def duplicate_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_line_report(tables.order_lines(spark, base_dir))


def order_line_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_line_conflicts(tables.order_lines(spark, base_dir))


def customer_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.customer_name_variants(tables.order_lines(spark, base_dir))
