"""Copying a table from an external relational database into the lake, in parallel ranges.

The numeric partition column's bounds are read first with one pushed-down
aggregate; Spark then opens ``num_partitions`` connections, each reading one range
of the column, and writes Parquet in parallel.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """(min, max) of ``column``, computed by the database; databases may upper-case the names."""
    query = f"(select min({column}) as lo, max({column}) as hi from {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    fields = {k.lower(): v for k, v in row.asDict().items()}
    return fields["lo"], fields["hi"]


def import_table(
    spark: SparkSession,
    url: str,
    table: str,
    out_path: str,
    partition_column: str = "order_number",
    num_partitions: int = 64,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> str:
    """Reads ``table`` in ``num_partitions`` parallel ranges of ``partition_column`` and writes it
    as Parquet at ``out_path`` (fails if something is stored there). Returns the path."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = column_bounds(spark, url, table, partition_column, props)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=num_partitions, properties=props,
        )
    df.write.mode("errorifexists").parquet(out_path)
    return out_path
