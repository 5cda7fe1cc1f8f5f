"""Data-quality reports over order lines: exact copies, conflicting versions of a line,
and customer names that differ only in case, spacing or Unicode form."""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import row_digest

LINE_KEY = ["order_number", "order_line_number"]
COPY_COLUMNS = [*LINE_KEY, "product_code", "quantity_ordered", "sales", "order_date", "customer_name"]


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """One row per group of identical rows (all columns, null equal to null) stored more than once.

    Rows are grouped by the reported columns and a digest of the others, which takes far less
    memory than whole rows.
    """
    others = [c for c in lines.columns if c not in COPY_COLUMNS]
    groups = lines.groupBy(*COPY_COLUMNS, row_digest(*others).alias("others")).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") > 1).select(*COPY_COLUMNS, "n_copies")


def order_line_conflicts(lines: DataFrame) -> DataFrame:
    """Order lines stored in two or more differing versions.

    One grouped aggregate with a single distinct count: Spark first aggregates by
    (line, version) map-side, so repeated copies of a row collapse inside each task
    even when one group of copies holds a large share of the rows. A version is known
    by its digest, so whole rows are never shuffled: digests are, by (line, version),
    and then narrow per-line partial counts, by line.
    """
    version = row_digest(*[c for c in lines.columns if c not in LINE_KEY])
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count_distinct(version).alias("n_versions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("quantity_ordered").alias("min_quantity"),
        F.max("quantity_ordered").alias("max_quantity"),
    )
    return per_line.where(F.col("n_versions") >= 2)


def name_key_of(name: str | None) -> str | None:
    """NFC, trim, collapse white space to one space, then full Unicode lower case."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """name_key_of over an Arrow batch of names, worked out once for each different name."""
    return names.map(functools.cache(name_key_of), na_action="ignore")


def customer_name_variants(lines: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct raw names, with the raw names and their line count.

    Names are counted first, so the Python key function runs once per distinct
    name, not once per line.
    """
    names = lines.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = names.select("customer_name", "n", name_key(F.col("customer_name")).alias("name_key"))
    agg = keyed.groupBy("name_key").agg(
        F.sort_array(F.collect_list("customer_name")).alias("variants"),
        F.sum("n").alias("n_lines"),
    )
    return agg.where(F.size("variants") >= 2).select("name_key", "variants", "n_lines")
