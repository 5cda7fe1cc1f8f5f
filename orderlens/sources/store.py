"""Stored Parquet tables: create once, append without duplicates, replace in one step.

Tables live at paths below a shared folder. Appends are keyed: rows whose key is
already stored are dropped first, so a retried or replayed append adds nothing.
Replacement writes a complete new snapshot folder and then repoints a catalog
table at it with one metadata operation, so readers see the old or the new
table, never a half-written one. A step that must be whole to count leaves a mark,
an empty file beside the data, once everything it wrote is in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new table; fails without writing if something is stored at ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """The table at ``path``; a partitioned table without rows can only be read with a ``schema``."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _folder(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _folder(spark, path)
    return bool(fs.exists(hpath))


def _names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, hpath = _folder(spark, path)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column of the table at ``path``, from one folder listing."""
    return _names(spark, path, f"{column}=")


def mark(spark: SparkSession, path: str, kind: str, value: str) -> None:
    """Notes in the folder ``path`` that the step ``value`` of this kind is whole. Readers of tables skip marks."""
    fs, hpath = _folder(spark, f"{path}/_{kind}-{value}")
    fs.create(hpath, True).close()


def marks(spark: SparkSession, path: str, kind: str) -> list[str]:
    """The marked values of a kind, in order."""
    return _names(spark, path, f"_{kind}-")


def with_all_columns(rows: DataFrame, schema: StructType, *kept: str) -> DataFrame:
    """``rows`` in the columns of a table, null where they have no value, so that every stored file holds all of them."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema], *kept)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def new_rows_only(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
                  stored_filter=None, schema: str | StructType | None = None) -> DataFrame:
    """Rows of ``df`` whose key (null equal to null) is not yet stored at ``path``.

    ``stored_filter`` limits the stored rows compared, for example to the partitions
    the new rows can fall in, so the check does not scan the whole table.
    """
    if not table_exists(spark, path):
        return df
    stored = read_stored(spark, path, schema)
    if stored_filter is not None:
        stored = stored.where(stored_filter)
    stored = stored.select(*keys)
    return df.join(stored, null_safe_match(df, stored, keys), "left_anti")


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
               partition_by: Sequence[str] = (), stored_filter=None, schema: str | StructType | None = None) -> None:
    """Append the rows of ``df`` whose key is not stored yet (idempotent on replay)."""
    writer = new_rows_only(spark, df, path, keys, stored_filter, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(spark: SparkSession, table: str, df: DataFrame, root: str) -> str:
    """Publish ``df`` as the new content of catalog table ``table`` in one step.

    The rows go to a fresh snapshot folder below ``root``; only after that write has
    committed is the table repointed. Earlier snapshots stay until the caller drops them
    with ``drop_snapshot``. Returns the snapshot path.
    """
    snapshot = f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(snapshot)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{snapshot}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=snapshot, source="parquet")
    return snapshot


def drop_snapshot(spark: SparkSession, snapshot: str) -> None:
    """Deletes a snapshot that ``replace_table`` wrote in this run and that no table points at any more."""
    fs, hpath = _folder(spark, snapshot)
    fs.delete(hpath, True)


def max_value(df: DataFrame, col: str):
    return df.agg(F.max(col).alias("m")).first()["m"]
