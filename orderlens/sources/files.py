"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as CSV files with a header row; fields with commas or quotes are quoted,
    and spaces around a value are kept.

    Output is written in parallel, one file per partition, as any Spark sink.
    """
    df.write.mode(mode).option("header", True).option("escape", '"').options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_csv_once(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as CSV and returns the same rows without computing them a second time.

    The rows are checkpointed to the session's shared checkpoint folder first, so the
    CSV and the returned frame read one stored result and keep its row order.
    """
    kept = df.checkpoint(eager=True)
    write_csv(kept, path)
    return kept
