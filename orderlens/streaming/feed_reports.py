"""Streaming reports over the feed: first deliveries, monthly performance, disrupted orders,
quantity increases, and the dense daily rollup kept current with late and redelivered lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import MONEY, day_of, is_disrupted, money_sum, month_start
from orderlens.operators import reports, rollup
from orderlens.session import new_work_dir
from orderlens.sources import store, tables
from orderlens.streaming.feed_stream import ORDER_RANGE, ORDERS_PER_RANGE, FirstDeliveryState, run_feed_stream


BASE_SUMS = "base_sums"


def dated_winners(state: FirstDeliveryState) -> DataFrame:
    return state.winners().where(F.col("order_date").isNotNull())


def _order_totals(lines: DataFrame, *keys: str | F.Column) -> DataFrame:
    return lines.groupBy(ORDER_RANGE, *keys).agg(
        money_sum("sales").alias("total_sales"),
        F.count_distinct("order_number").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def _over_ranges(sums: DataFrame, key: str, *columns: str) -> DataFrame:
    total = {"total_sales": money_sum("total_sales"), "n_orders": F.sum("n_orders"), "n_lines": F.sum("n_lines")}
    return sums.groupBy(key).agg(*[total[c].alias(c) for c in columns])


def monthly_performance(state: FirstDeliveryState) -> DataFrame:
    sums = state.sums_by_range("month-sums", lambda lines: _order_totals(
        lines.where(F.col("order_date").isNotNull()), month_start("order_date").alias("month_start")))
    return _over_ranges(sums, "month_start", "total_sales", "n_orders", "n_lines")


def disrupted_by_status(state: FirstDeliveryState) -> DataFrame:
    sums = state.sums_by_range("disrupted-sums", lambda lines: _order_totals(lines.where(is_disrupted("status")), "status"))
    return _over_ranges(sums, "status", "n_orders", "n_lines", "total_sales")


FEED_LINE_ORDER = ["order_date", "order_number", "order_line_number"]


def feed_quantity_increases(state: FirstDeliveryState) -> DataFrame:
    base = dated_winners(state).select("customer_name", "product_code", "quantity_ordered", *FEED_LINE_ORDER)
    prev = reports.previous_in_series(
        base, ["customer_name", "product_code"], FEED_LINE_ORDER, "quantity_ordered",
        reports.day_chunk("order_date"), out_col="prev_qty",
    )
    return prev.where(F.col("quantity_ordered") > F.col("prev_qty")).select(
        "order_number", "order_line_number", "customer_name", "product_code", "order_date",
        F.col("quantity_ordered").alias("qty"), "prev_qty",
    )


class StreamingRollup:
    """Keeps a dense daily product rollup of order lines plus streamed feed lines current.

    The order lines are reduced once to (product, day) sums, stored below the state
    folder, and the feed's first deliveries to such sums by order range. Each micro-batch
    counts only the ranges it touches again, so its work grows with these and the
    day x product grid, not with history.
    """

    def __init__(self, spark: SparkSession, base_dir: str, state_root: str):
        self.spark = spark
        self.calendar = tables.calendar_days(spark, base_dir)
        whole = store.marks(spark, state_root, BASE_SUMS)
        if not whole:
            # A fresh folder each time: sums that a stopped run left half-written are never read.
            whole = [uuid.uuid4().hex[:12]]
            sums = rollup.daily_sums(tables.order_lines(spark, base_dir), count_null_key=True)
            store.create_table(sums, f"{state_root}/{BASE_SUMS}-{whole[0]}")
            store.mark(spark, state_root, BASE_SUMS, whole[0])
        self.base_sums_path = f"{state_root}/{BASE_SUMS}-{whole[0]}"

    def publish(self, state: FirstDeliveryState) -> DataFrame:
        """The rollup of the order lines and the feed's dated first deliveries so far.

        The (product, day) sums of both are checkpointed, and the day range and the product
        list come from these few rows. Lines without a product widen the range and add the null product,
        whose series stays 0.
        """
        feed_sums = state.sums_by_range("day-sums", lambda lines: lines.where(F.col("order_date").isNotNull()).groupBy(
            ORDER_RANGE, "product_code", day_of("order_date").alias("date_actual")).agg(F.sum("sales").cast(MONEY).alias("total_sales")))
        both = self.spark.read.parquet(self.base_sums_path).unionByName(feed_sums.drop(ORDER_RANGE))
        # Summed again: a (product, day) may have both history and feed sales.
        sums = both.groupBy("product_code", "date_actual").agg(F.sum("total_sales").cast(MONEY).alias("total_sales")).checkpoint()
        lo, hi = sums.agg(F.min("date_actual"), F.max("date_actual")).first()
        if lo is None:
            return rollup.with_running_totals(sums.where(F.lit(False)))
        keys = sums.select("product_code").distinct()
        dense = rollup.dense_daily(sums.where(F.col("product_code").isNotNull()), keys, self.calendar, lo, hi)
        return rollup.with_running_totals(dense)


def _stream(spark: SparkSession, base_dir: str, label: str, fn, feed_path: str | None = None,
            state_root: str | None = None, table: str | None = None,
            max_files_per_trigger: int | None = None, orders_per_range: int = ORDERS_PER_RANGE) -> DataFrame:
    """Runs ``fn`` over the feed files not seen yet and returns the result table.

    With a ``state_root``, a later run continues where this one ended, in this session or
    another; without one, the run starts anew. ``table`` names the result in the catalog.
    """
    root = state_root or new_work_dir(spark, label)
    table = table or f"{label}_{root[-12:]}"
    run_feed_stream(spark, feed_path or tables.table_path(base_dir, tables.ORDER_LINE_FEED), root,
                    {table: fn}, max_files_per_trigger, orders_per_range)
    return spark.table(table)


def feed_dedup(spark: SparkSession, base_dir: str, **stream) -> DataFrame:
    """First delivery of each order line, read from the feed as a stream. ``stream``: see ``_stream``."""
    return _stream(spark, base_dir, "feed_dedup", lambda s: s.winners(), **stream)


def streaming_sales_performance(spark: SparkSession, base_dir: str, **stream) -> DataFrame:
    return _stream(spark, base_dir, "streaming_sales_performance", monthly_performance, **stream)


def streaming_disrupted_orders(spark: SparkSession, base_dir: str, **stream) -> DataFrame:
    return _stream(spark, base_dir, "streaming_disrupted_orders", disrupted_by_status, **stream)


def streaming_quantity_increases(spark: SparkSession, base_dir: str, **stream) -> DataFrame:
    return _stream(spark, base_dir, "streaming_quantity_increases", feed_quantity_increases, **stream)


def streaming_daily_rollup(spark: SparkSession, base_dir: str, feed_path: str | None = None,
                           state_root: str | None = None, table: str | None = None,
                           max_files_per_trigger: int | None = None, orders_per_range: int = ORDERS_PER_RANGE) -> DataFrame:
    """The rollup of the order lines, kept current as the feed streams in. Resumes like ``_stream``."""
    root = state_root or new_work_dir(spark, "streaming_daily_rollup")
    keeper = StreamingRollup(spark, base_dir, root)
    return _stream(spark, base_dir, "streaming_daily_rollup", keeper.publish, feed_path, root, table,
                   max_files_per_trigger, orders_per_range)
