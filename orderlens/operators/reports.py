"""Order reports: first product of each month, top customers and their shared products,
quantity increases between a customer's consecutive lines of a product, repeat purchases.

Every status counts as sold. Names and codes are compared exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import asc_last, money_sum, nulls_last_key

# Order of lines within a month: earliest first, then the line identity; nulls last.
FIRST_LINE_ORDER = ["order_date", "order_number", "order_line_number", "product_code", "quantity_ordered", "sales"]
# Order of a customer's lines of one product.
PURCHASE_ORDER = ["order_date", "order_number", "order_line_number", "quantity_ordered", "sales"]
# Series are counted in so many buckets; one is busy with more rows than both limits, the second a share of all rows.
SERIES_BUCKETS = 10_000
BUSY_ROWS = 100_000
BUSY_SHARE = 0.001


def first_product_per_month(lines: DataFrame) -> DataFrame:
    """Product of the first line of each stored (year_id, month_id), in year and month order.

    A rank-1 filter over a per-month window: Spark keeps one row per month in each
    task before the shuffle, so a busy month never gathers its lines in one task.
    """
    w = Window.partitionBy("year_id", "month_id").orderBy(*asc_last(*FIRST_LINE_ORDER))
    return (
        lines.select("year_id", "month_id", *FIRST_LINE_ORDER)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("product_code", "month_id", "year_id")
        .orderBy(F.col("year_id").asc_nulls_last(), F.col("month_id").asc_nulls_last())
    )


def first_products_with_ties(lines: DataFrame) -> DataFrame:
    """Every distinct product sold at the earliest timestamp of each stored year and month.

    The month minimums have one row per (year, month), at most twelve per year of
    history, so they are broadcast: the lines stream past them and a day whose lines
    all share one timestamp is never gathered in one task by a shuffled join.
    """
    firsts = lines.groupBy("year_id", "month_id").agg(F.min("order_date").alias("order_date"))
    return (
        lines.select("year_id", "month_id", "order_date", "product_code")
        .join(F.broadcast(firsts), ["year_id", "month_id", "order_date"], "left_semi")
        .select("year_id", "month_id", "product_code")
        .distinct()
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """(customer_name, total_sales) for every non-null name; null sales ignored, 0 if all null."""
    return (
        lines.where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(money_sum("sales").alias("total_sales"))
    )


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest totals (ties: name ascending), ranked 1..k."""
    top = customer_totals(lines).orderBy(F.col("total_sales").desc(), F.col("customer_name").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    w = Window.orderBy(F.col("total_sales").desc(), F.col("customer_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_name", "total_sales")


def top_customer_common_products(lines: DataFrame, k: int = 2) -> DataFrame:
    """Non-null products bought by every one of the k customers with the highest totals.

    The top-k list has exactly k rows, so it is broadcast; the lines are only
    streamed past it. Fewer than k customers gives no rows.
    """
    top = F.broadcast(top_customers(lines, k).select("customer_name"))
    bought = (
        lines.where(F.col("product_code").isNotNull())
        .select("customer_name", "product_code")
        .join(top, "customer_name", "left_semi")
        .distinct()
    )
    return bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == k).select(
        "product_code"
    )


def previous_in_series(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_col: str,
    chunk: F.Column,
    out_col: str = "prev_value",
) -> DataFrame:
    """Adds the value of the row just before each row within its group (null for the first).

    Rows are ordered by ``order_cols`` ascending, nulls last. They are shuffled once, by
    group. Only groups that hold a large share of all rows are split further, by ``chunk``,
    so that none of them is a task of its own. ``chunk`` must be monotonic in the order of
    the rows (for example the day of the first order column), with nulls only where the
    first order column is null.
    """
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(SERIES_BUCKETS))
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).collect()
    limit = max(BUSY_ROWS, BUSY_SHARE * sum(r.n for r in counts))
    busy = [r.bucket for r in counts if r.n > limit]

    def within_group(rows: DataFrame) -> DataFrame:
        return rows.withColumn(out_col, F.lag(value_col).over(Window.partitionBy(*group_cols).orderBy(*asc_last(*order_cols))))

    if not busy:
        return within_group(df)
    return within_group(df.where(~bucket.isin(busy))).unionByName(
        _previous_across_chunks(df.where(bucket.isin(busy)), group_cols, order_cols, value_col, chunk, out_col))


def _previous_across_chunks(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str, chunk: F.Column, out_col: str
) -> DataFrame:
    """previous_in_series for large groups: no window partition is larger than one group's chunk.

    The rows are shuffled by (group, chunk) for the window. The last value of
    every chunk comes from a map-side partial aggregate, so only one row per chunk
    and task is shuffled for it; those summary rows are ordered per group to find
    each chunk's predecessor, which the first row of the next chunk then takes.
    """
    keyed = df.withColumn("_g", F.struct(*[F.col(c) for c in group_cols])).withColumn("_chunk", chunk)
    w = Window.partitionBy("_g", "_chunk").orderBy(*asc_last(*order_cols))
    ranked = keyed.select(
        "*",
        F.lag(value_col).over(w).alias("_prev"),
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
    )
    # The last value of each chunk, aggregated from the unshuffled rows: each task
    # sends one row per (group, chunk) it holds, so the lines are shuffled only once.
    summary = keyed.groupBy("_g", "_chunk").agg(
        F.max_by(F.col(value_col), nulls_last_key(*order_cols)).alias("_last")
    )
    ws = Window.partitionBy("_g").orderBy(F.col("_chunk").asc_nulls_last())
    carry = summary.select(
        F.col("_g").alias("_cg"), F.col("_chunk").alias("_cc"), F.lag("_last").over(ws).alias("_carry")
    )
    joined = ranked.join(
        carry, (F.col("_g") == F.col("_cg")) & (F.col("_chunk") == F.col("_cc")), "left"
    )
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out_col, prev).drop("_g", "_chunk", "_first", "_prev", "_cg", "_cc", "_carry")


def day_chunk(ts: str) -> F.Column:
    """The day of a timestamp as a non-null chunk key; a null timestamp sorts after every day."""
    return F.coalesce(F.to_date(ts), F.lit(dt.date(9999, 12, 31)))


def quantity_increases(lines: DataFrame) -> DataFrame:
    """Lines whose quantity is strictly above the same customer's previous line of the product."""
    base = lines.select("customer_name", "product_code", *PURCHASE_ORDER)
    with_prev = previous_in_series(
        base,
        ["customer_name", "product_code"],
        PURCHASE_ORDER,
        "quantity_ordered",
        day_chunk("order_date"),
        out_col="prev_qty",
    )
    return with_prev.where(F.col("quantity_ordered") > F.col("prev_qty")).select(
        "order_number",
        "order_line_number",
        "customer_name",
        "product_code",
        "order_date",
        F.col("quantity_ordered").alias("qty"),
        "prev_qty",
    )


def repeat_purchase_counts(lines: DataFrame) -> DataFrame:
    """Lines per (customer_name, product_code) pair where both are present."""
    return (
        lines.where(F.col("customer_name").isNotNull() & F.col("product_code").isNotNull())
        .groupBy("customer_name", "product_code")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
