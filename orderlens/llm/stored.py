"""Intermediate results kept as Parquet in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` below the session's spark.checkpoint.dir and reads it back.

    Cuts the lineage, survives the loss of executors, and gives the optimizer the true
    size of the result, so that it broadcasts a join side only when that side is small.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
