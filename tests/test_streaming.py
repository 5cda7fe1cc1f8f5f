import os

import pandas as pd
import pytest

from orderlens.operators import reference_sql
from orderlens.streaming import feed_reports as fr
from orderlens.streaming.feed_stream import FirstDeliveryState
from tests.oracle import assert_matches

STREAMS = [
    ("feed_dedup", fr.feed_dedup),
    ("streaming_sales_performance", fr.streaming_sales_performance),
    ("streaming_disrupted_orders", fr.streaming_disrupted_orders),
    ("streaming_quantity_increases", fr.streaming_quantity_increases),
    ("streaming_daily_rollup", fr.streaming_daily_rollup),
]


@pytest.fixture(scope="module")
def split_feed(tmp_path_factory, odd):
    """The feed written as one file per group of arrival batches, to drive several micro-batches."""
    feed = pd.read_parquet(os.path.join(odd, "order_line_feed.parquet"))
    folder = tmp_path_factory.mktemp("feed_files")
    groups = sorted(feed["batch_id"].unique())
    chunks = [groups[i:i + 30] for i in range(0, len(groups), 30)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = folder / f"part-{i:03d}.parquet"
        feed[feed["batch_id"].isin(chunk)].to_parquet(path, index=False)
        paths.append(path)
    return folder, paths


def test_run_keeps_its_last_two_snapshots(spark, odd, tmp_path):
    spark.read.parquet(os.path.join(odd, "order_line_feed.parquet")).repartition(4).write.parquet(str(tmp_path / "feed"))
    out = fr.streaming_disrupted_orders(spark, odd, feed_path=str(tmp_path / "feed"), state_root=str(tmp_path / "state"),
                                        table="disrupted_snapshots", max_files_per_trigger=1)
    assert_matches(out, reference_sql("streaming_disrupted_orders"), odd)
    assert len(os.listdir(tmp_path / "state" / "published" / "disrupted_snapshots")) == 2


def test_batch_reads_only_the_order_ranges_it_touches(spark, odd, tmp_path):
    feed = spark.read.parquet(os.path.join(odd, "order_line_feed.parquet"))
    state = FirstDeliveryState(spark, str(tmp_path / "state"), feed.schema, orders_per_range=10)
    summarised = []

    def count_lines(lines):
        summarised.append({r.order_range for r in lines.select("order_range").distinct().collect()})
        return lines.groupBy("order_range").count()

    state.add_batch(feed, 0)
    state.sums_by_range("lines", count_lines)
    number = feed.agg({"order_number": "max"}).first()[0]
    state.add_batch(feed.where(feed.order_number == number), 1)
    sums = state.sums_by_range("lines", count_lines)
    assert len(summarised[0]) > 1 and summarised[1] == {number // 10}
    assert sums.agg({"count": "sum"}).first()[0] == state.winners().count()
    read = state.winners([number // 10]).inputFiles()
    assert read and all(f"order_range={number // 10}/" in f for f in read)
