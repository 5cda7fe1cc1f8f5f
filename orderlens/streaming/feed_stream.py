"""The order-line feed as a stream, with first-delivery state kept across micro-batches.

Each micro-batch (``foreachBatch``) keeps, per order line, only deliveries that are
earlier than the one already stored, and appends them to a candidate table under
the state folder. The first delivery of each line is the earliest candidate. The
table is partitioned by ranges of order numbers. New orders get higher numbers, so a
micro-batch touches the latest ranges and those of redelivered lines, and reads no others.
Reports that add up over orders keep their sums by range and recount only the touched ones.

The stream's checkpoint records which input files were processed; a batch replayed
after a failure finds its rows already stored and adds nothing, and duplicate
candidates would not change the earliest one, so a restart neither loses nor double
counts a line.

After every batch the job republishes its result tables from the state, each as a
new snapshot swapped in with one catalog operation (``store.replace_table``), so
readers always see a complete, current result. The run keeps the last two snapshots it
published and drops older ones of its own. Late lines take their place by
order date when the result is recomputed.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators.feed import LINE_KEY, first_deliveries
from orderlens.sources import store

ORDER_RANGE = "order_range"
ORDERS_PER_RANGE = 1_000_000
RANGE_SIZE, BATCH = "orders-per-range", "batch"  # kinds of marks in the state folder


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def feed_source(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the feed: a folder of Parquet files, or one file read through its folder."""
    schema = spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, feed_path):
        folder, name = feed_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(feed_path)


class FirstDeliveryState:
    """Candidate first deliveries stored below ``root``; ``winners()`` is the current answer.

    ``schema`` is that of the feed, so that a state without any delivery is an empty table.
    A stored state keeps the ``orders_per_range`` it was begun with. Lines without an order
    number belong to range 0.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, orders_per_range: int = ORDERS_PER_RANGE):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.candidates = f"{self.root}/candidates"
        begun = store.marks(spark, self.root, RANGE_SIZE)
        if not begun:
            store.mark(spark, self.root, RANGE_SIZE, str(orders_per_range))
        size = int(begun[0]) if begun else orders_per_range
        self.order_range = F.coalesce(F.expr(f"order_number div {size}"), F.lit(0)).alias(ORDER_RANGE)
        batches = store.marks(spark, self.root, BATCH)
        self.last_batch = int(batches[-1]) if batches else -1
        self.touched: list[int] = []  # by the last batch, if this run added it
        self._own_sums: dict[str, str] = {}

    def winners(self, ranges: list[int] | None = None) -> DataFrame:
        """The first delivery of each order line, of all lines or of those in some ``ranges``."""
        found = store.partition_values(self.spark, self.candidates, ORDER_RANGE)
        if ranges is not None:
            found = sorted(set(found) & set(map(str, ranges)))
        if not found:
            return self.spark.createDataFrame([], self.schema)
        folders = [self.candidates] if ranges is None else [f"{self.candidates}/{ORDER_RANGE}={r}" for r in found]
        return first_deliveries(self.spark.read.schema(self.schema).parquet(*folders).select(*self.schema.names))

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the deliveries that are earlier than those known, reading only the ranges of the batch."""
        self.touched = [r[ORDER_RANGE] for r in batch.select(self.order_range).distinct().collect()]
        stored = self.winners(self.touched).select(
            *[F.col(k).alias(f"_s_{k}") for k in LINE_KEY],
            F.struct("arrived_at", "delivery_id").alias("_s_order"),
        )
        firsts = first_deliveries(batch)
        same = (F.col(LINE_KEY[0]) == F.col(f"_s_{LINE_KEY[0]}")) & (F.col(LINE_KEY[1]) == F.col(f"_s_{LINE_KEY[1]}"))
        earlier = firsts.join(stored, same, "left").where(
            F.col("_s_order").isNull() | (F.struct("arrived_at", "delivery_id") < F.col("_s_order")))
        # Few files per range, and more than one task for a range that holds most rows.
        earlier.select(*batch.columns, self.order_range).hint("rebalance", ORDER_RANGE).write.mode("append").partitionBy(
            ORDER_RANGE).parquet(self.candidates)
        self.last_batch = batch_id
        store.mark(self.spark, self.root, BATCH, f"{batch_id:012d}")

    def sums_by_range(self, name: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``summarise`` of all first deliveries, which must group by ``ORDER_RANGE`` among other columns.

        The result is stored under ``name``. If it was current before the last batch, only the
        ranges that the batch touched are counted again. An order lies in one range, so even
        distinct orders may be added up over the ranges.
        """
        stored = store.marks(self.spark, self.root, name)
        latest = int(stored[-1].split("-")[0]) if stored else None
        if latest == self.last_batch and not self.touched:
            return self.spark.read.parquet(f"{self.root}/{name}-{stored[-1]}")
        known = latest is not None and latest >= self.last_batch - 1 and bool(self.touched)
        sums = summarise(self.winners(self.touched if known else None).select("*", self.order_range))
        if known:
            before = self.spark.read.parquet(f"{self.root}/{name}-{stored[-1]}")
            sums = before.where(~F.col(ORDER_RANGE).isin(self.touched)).unionByName(sums)
        version = f"{max(self.last_batch, 0):012d}-{time.time_ns()}"
        path = f"{self.root}/{name}-{version}"
        store.create_table(sums, path)
        store.mark(self.spark, self.root, name, version)
        if name in self._own_sums:
            store.drop_snapshot(self.spark, self._own_sums[name])
        self._own_sums[name] = path
        return self.spark.read.parquet(path)


Publisher = Callable[[FirstDeliveryState], DataFrame]


def run_feed_stream(
    spark: SparkSession,
    feed_path: str,
    state_root: str,
    publish: dict[str, Publisher],
    max_files_per_trigger: int | None = None,
    orders_per_range: int = ORDERS_PER_RANGE,
) -> FirstDeliveryState:
    """Processes all feed files available now, updating state and result tables per batch.

    ``publish`` maps catalog table names to functions of the state; each table is
    replaced after every micro-batch. Rerunning with the same ``state_root`` resumes
    from the checkpoint and processes only new files. A table that the session does not
    know and no micro-batch published, as after a restart without new files, is
    published from the stored state.
    """
    source = feed_source(spark, feed_path, max_files_per_trigger)
    state = FirstDeliveryState(spark, state_root, source.schema, orders_per_range)

    published: dict[str, list[str]] = {table: [] for table in publish}

    def republish(table: str) -> None:
        own = published[table]
        own.append(store.replace_table(spark, table, publish[table](state), f"{state.root}/published/{table}"))
        if len(own) > 2:  # readers may still be on the one before the last
            store.drop_snapshot(spark, own.pop(0))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.add_batch(batch, batch_id)
        for table in publish:
            republish(table)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for table in publish:
        if not spark.catalog.tableExists(table):
            republish(table)
    return state
