"""The live buy-box board: the same after any batching, re-delivery or restart."""

from __future__ import annotations

import pytest

from martkit.plans import market
from martkit.plans.offers import messages
from martkit.session import new_work_dir
from martkit.sources.tables import TableStore
from martkit.streaming.board import apply_notifications, read_board, run_board
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def feed(spark, data_dirs):
    return spark.read.parquet(*[f"{data_dirs['odd']}/{t}.parquet" for t in ("bb_raw", "bb_raw_next")])


@pytest.fixture(scope="module")
def expected(feed):
    return market.latest_states(market.buybox_states(messages(feed))).collect()


@pytest.mark.parametrize("files, per_batch", [(6, 1), (6, 4), (1, None)])
def test_board_does_not_depend_on_batches_or_restarts(spark, feed, expected, files, per_batch):
    work = new_work_dir(spark, "board_test")
    store, source = TableStore(spark, f"{work}/store"), f"{work}/in"
    parts = feed.repartition(files)
    parts.write.parquet(source)
    run_board(spark, source, store, f"{work}/checkpoint", per_batch)
    # A restart after new files: late events, and everything delivered once more.
    feed.sample(0.5, seed=1).write.mode("append").parquet(source)
    run_board(spark, source, store, f"{work}/checkpoint", per_batch)
    assert_same_rows(read_board(store).collect(), expected)
    rejected = spark.read.parquet(store.path("quarantine"))
    assert rejected.count() > 0 and rejected.where("reason is null").count() == 0


def test_a_batch_applied_twice_writes_nothing(spark, feed, expected):
    store = TableStore(spark, new_work_dir(spark, "board_twice"))
    apply_notifications(store, feed)
    files = set(read_board(store).inputFiles())
    apply_notifications(store, feed)
    assert set(read_board(store).inputFiles()) == files
    assert_same_rows(read_board(store).collect(), expected)


def test_a_batch_rewrites_only_the_buckets_it_changes(spark, feed):
    store = TableStore(spark, new_work_dir(spark, "board_buckets"))
    apply_notifications(store, feed)
    before = set(read_board(store).inputFiles())
    # Made up: one product reports a later state.
    body = ('{"EventTime": "2030-01-01T00:00:00Z", "Payload": {"AnyOfferChangedNotification": '
            '{"OfferChangeTrigger": {"ASIN": "B0NEW"}}}}')
    apply_notifications(store, spark.createDataFrame([("z", body)], feed.schema))
    after = set(read_board(store).inputFiles())
    assert len(before - after) <= 1 and len(after - before) == 1
    assert read_board(store).where("asin = 'B0NEW' and offers = 0").count() == 1


def test_empty_batches(spark, feed):
    store = TableStore(spark, new_work_dir(spark, "board_empty"))
    apply_notifications(store, feed.limit(0))
    assert read_board(store).count() == 0
    apply_notifications(store, feed.limit(0))
    assert read_board(store).count() == 0
