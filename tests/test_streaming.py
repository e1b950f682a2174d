"""The streaming feed pipeline against a one-shot computation, and after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from ledgerlens.sources.schemas import TXN_FEED
from ledgerlens.sources.tables import txn_feed
from ledgerlens.streaming.pipeline import FeedPipeline, feed_source, feed_stream


def split_feed(spark, base_dir, parts=3) -> str:
    """Copy the feed into ``parts`` files in offset order, one per micro-batch."""
    folder = tempfile.mkdtemp(prefix="feed-split-")
    rows = txn_feed(spark, base_dir)
    n = rows.count()
    step = n // parts + 1
    for i in range(parts):
        part = rows.filter((F.col("feed_offset") >= i * step) & (F.col("feed_offset") < (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        # distinct modification times keep the files in feed order
        time.sleep(1.1)
    flat = tempfile.mkdtemp(prefix="feed-files-")
    for i in range(parts):
        src = os.path.join(folder, f"part{i}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(flat, f"{i:03d}-{name}"))
                os.utime(os.path.join(flat, f"{i:03d}-{name}"), (1_700_000_000 + i, 1_700_000_000 + i))
    return flat


def run(spark, source, root, fail_batch=None):
    pipeline = FeedPipeline(spark, root)
    if fail_batch is not None:
        original = pipeline._refresh

        def failing(prior, new, batch_id, attempt):
            original(prior, new, batch_id, attempt)
            if batch_id == fail_batch:
                raise RuntimeError("stopped for the test")

        pipeline._refresh = failing
    pipeline.run(source, "*.parquet", max_files_per_trigger=1)
    return pipeline


@pytest.fixture(scope="module")
def streamed(spark, sf0001):
    source = split_feed(spark, sf0001)
    clean = run(spark, source, tempfile.mkdtemp(prefix="pipe-clean-"))
    root = tempfile.mkdtemp(prefix="pipe-stop-")
    with pytest.raises(Exception):
        run(spark, source, root, fail_batch=1)
    restarted = run(spark, source, root)
    return clean, restarted


def test_feed_source_of_single_file():
    assert feed_source("/data/sf/txn_feed.parquet") == ("/data/sf", "txn_feed.parquet")
    assert feed_source("hdfs://cluster/lending/txn_feed.parquet") == ("hdfs://cluster/lending/txn_feed.parquet", "*.parquet")


def test_the_first_copy_stays_when_files_come_out_of_order(spark, tmp_path):
    # Made-up messages: one version of a record in two copies that differ, the earlier one delivered last.
    body = ('{{"_id": "r", "userWallet": "0xa", "timestamp": 5, "action": "deposit", "updatedAt": "2023-07-01T00:00:00Z",'
            ' "actionData": {{"type": "Deposit", "amount": {}, "assetPriceUSD": 1}}}}')
    pipeline = FeedPipeline(spark, str(tmp_path))
    for batch, (offset, amount) in enumerate([(7, 70), (3, 30), (9, 90)]):
        pipeline.process_batch(spark.createDataFrame([(offset, 0, None, body.format(amount))], TXN_FEED), batch)
    assert [(r["feed_offset"], r["amount"]) for r in pipeline.record_table().collect()] == [(3, 30.0)]
    assert [r["total_volume_usd"] for r in pipeline.wallet_totals().collect()] == [30.0]


def test_tables_named_by_a_uri_stream_as_file_and_as_folder(spark, tmp_path):
    rows = spark.createDataFrame([(i, 0, None, "x") for i in range(5)], TXN_FEED)
    rows.coalesce(1).write.parquet(str(tmp_path / "feed.parquet"))
    part = next((tmp_path / "feed.parquet").glob("part-*.parquet"))
    for i, path in enumerate((tmp_path / "feed.parquet", part)):
        query = feed_stream(spark, *feed_source(f"file://{path}")).writeStream.format("memory").queryName(f"feed_{i}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"feed_{i}").count() == 5
