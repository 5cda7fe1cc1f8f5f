"""Ingest jobs: the live feed (first deliveries, validation, lateness, merge) and CSV extracts.

Outputs that a job stores go to fresh folders below the session's checkpoint
directory unless the caller passes paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import customers, feed, profiling
from orderlens.session import new_work_dir
from orderlens.sources import csv_extract, store, tables
from orderlens.sources.files import write_csv, write_csv_once

LINE_KEY = ["order_number", "order_line_number"]


def feed_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival batch: rows, rows dated before their arrival day and the largest delay."""
    return feed.late_rows_per_batch(tables.order_line_feed(spark, base_dir))


def feed_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks every delivered row; valid rows go to a clean table, the others to a quarantine
    table with the reason. Returns (delivery_id, is_valid, reason) per row."""
    out_dir = out_dir or new_work_dir(spark, "feed_validation")
    checked = feed.validate(tables.order_line_feed(spark, base_dir))
    store.create_table(checked.where(F.col("is_valid")).drop("is_valid", "reason"), f"{out_dir}/clean")
    store.create_table(checked.where(~F.col("is_valid")).drop("is_valid"), f"{out_dir}/quarantine")
    clean = spark.read.parquet(f"{out_dir}/clean").select("delivery_id", F.lit(True).alias("is_valid"),
                                                          F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select("delivery_id", F.lit(False).alias("is_valid"), "reason")
    return clean.unionByName(bad)


def merged_order_lines(spark: SparkSession, lines: DataFrame, additions_path: str) -> DataFrame:
    """The order lines with the rows that merges have stored at ``additions_path``."""
    if not store.table_exists(spark, additions_path):
        return lines
    return lines.unionByName(store.read_stored(spark, additions_path, lines.schema))


def merge_feed(spark: SparkSession, lines: DataFrame, additions_path: str, feed_df: DataFrame) -> DataFrame:
    """Adds first feed deliveries to the order lines, except lines that are there already.

    Only the new rows are written, to the table at ``additions_path``, which belongs to the
    order lines; ``merged_order_lines`` reads both. A rerun or retry appends nothing twice.
    Returns the rows it appended.
    """
    fresh = feed.merge_candidates(merged_order_lines(spark, lines, additions_path), feed_df)
    staged = new_work_dir(spark, "merge_stage")
    # Stage first: the appended set is fixed before the table it was computed from changes.
    fresh.write.parquet(staged)
    rows = store.read_stored(spark, staged, fresh.schema)
    whole = store.with_all_columns(rows, lines.schema)
    store.append_new(spark, whole, additions_path, LINE_KEY, schema=lines.schema)
    return rows


def feed_merge_into_order_lines(spark: SparkSession, base_dir: str, additions_path: str | None = None) -> DataFrame:
    """Merges the feed into the order lines and returns the new rows. Without a path, nothing was merged before."""
    return merge_feed(spark, tables.order_lines(spark, base_dir), additions_path or new_work_dir(spark, "order_line_additions"),
                      tables.order_line_feed(spark, base_dir))


def feed_dedup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery of each order line, read from the feed as a table."""
    return feed.first_deliveries(tables.order_line_feed(spark, base_dir))


def order_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw extract lines with more fields than the header."""
    return csv_extract.rejected_lines(tables.order_csv_lines(spark, base_dir))


def ingest_csv(spark: SparkSession, raw: DataFrame, out_dir: str) -> str:
    """Parses raw extract lines into a typed table, quarantines over-long lines and stores the
    reject count per file. Returns the typed table's path.

    The raw lines are read twice, once per stored table; the counts per file come from
    the stored quarantine, which holds only the rejected lines.
    """
    store.create_table(csv_extract.typed_lines(raw), f"{out_dir}/typed")
    store.create_table(csv_extract.rejected_lines(raw), f"{out_dir}/quarantine")
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    store.create_table(csv_extract.count_rejects(quarantined, raw), f"{out_dir}/reject_counts")
    return f"{out_dir}/typed"


def order_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines parsed from the raw CSV extract lines."""
    out_dir = new_work_dir(spark, "order_csv_ingest")
    return spark.read.parquet(ingest_csv(spark, tables.order_csv_lines(spark, base_dir), out_dir))


def customer_value_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploratory job end to end: ingest the extracts, write the column profile, customer
    lifetime and CVI breakdowns as CSV, and return the customer lifetime."""
    out_dir = out_dir or new_work_dir(spark, "customer_value_report")
    typed = spark.read.parquet(ingest_csv(spark, tables.order_csv_lines(spark, base_dir), out_dir))
    lines = typed.drop("file_name", "line_no")
    write_csv(profiling.column_quality_summary(lines), f"{out_dir}/column_quality_summary")
    lifetime = write_csv_once(customers.customer_lifetime(lines), f"{out_dir}/customer_lifetime")
    write_csv(customers.cvi_by(lines, "territory"), f"{out_dir}/cvi_by_territory")
    write_csv(customers.cvi_by(lines, "product_line", label_missing=False, drop_missing=True),
              f"{out_dir}/cvi_by_product_line")
    return lifetime
