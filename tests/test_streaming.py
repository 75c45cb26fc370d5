"""Continuous loads: exactly-once output across restarts, whatever the batching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.jobs import rentals
from martkit.plans import offers as O
from martkit.plans import rentals as R
from martkit.streaming.offers import run_offer_shredding
from martkit.streaming.reviews import REVIEW_SOURCE_SCHEMA, run_review_append

T = dt.datetime(2024, 1, 1, 12, 0, 0)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(folder)


def test_review_stream_survives_restarts(spark, tmp_path):
    landing, fact, ckpt = str(tmp_path / "in"), str(tmp_path / "fact"), str(tmp_path / "ckpt")
    batch1 = [(1, T, "Ann", "nice", "positive"), (1, T, "Ann", "nice", "positive"),
              (2, T, None, None, "neutral")]
    batch2 = [(3, T - dt.timedelta(days=400), "Bo", "", "negative")]  # late and empty text
    _land(spark, batch1, REVIEW_SOURCE_SCHEMA, f"{landing}/part=1")
    run_review_append(spark, f"{landing}/*", fact, ckpt, max_files_per_trigger=1)
    run_review_append(spark, f"{landing}/*", fact, ckpt)  # restart with nothing new
    _land(spark, batch2, REVIEW_SOURCE_SCHEMA, f"{landing}/part=2")
    run_review_append(spark, f"{landing}/*", fact, ckpt)
    got = spark.read.parquet(fact)
    expected = R.fct_reviews(R.src_reviews(spark.createDataFrame(batch1 + batch2,
                                                                 REVIEW_SOURCE_SCHEMA)))
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() == 3


def _body(offers):
    items = ",".join(f'{{"SellerId": "S{i}", "IsBuyBoxWinner": {str(i == 0).lower()}}}'
                     for i in range(offers))
    return ('{"EventTime": "2024-01-01T00:00:00Z", "NotificationMetadata": {"NotificationId": "n"},'
            f' "Payload": {{"AnyOfferChangedNotification": {{"Offers": [{items}]}}}}}}')


def test_offer_stream_drops_redeliveries_across_batches(spark, tmp_path):
    landing = str(tmp_path / "in")
    out, quarantine, ckpt = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    schema = "message_id string, message_body string"
    # made-up notifications: m1 delivered three times across batches, m3 truncated
    _land(spark, [("m1", _body(2)), ("m1", _body(2)), ("m2", _body(1))], schema, f"{landing}/b=1")
    run_offer_shredding(spark, f"{landing}/*", out, quarantine, ckpt)
    _land(spark, [("m1", _body(2)), ("m3", '{"Payload": '), ("m4", None)], schema, f"{landing}/b=2")
    run_offer_shredding(spark, f"{landing}/*", out, quarantine, ckpt, max_files_per_trigger=1)
    run_offer_shredding(spark, f"{landing}/*", out, quarantine, ckpt)
    rows = spark.read.parquet(out)
    assert rows.count() == 3
    assert rows.where(F.col("isbuyboxwinner")).count() == 2
    reasons = sorted(tuple(r) for r in spark.read.parquet(quarantine).collect())
    assert reasons == [("m3", "invalid_json"), ("m4", "null")]
    assert rows.columns == O.src_analysis(O.messages(spark.createDataFrame([], schema))).columns


def test_batches_by_size_do_not_grow_with_the_number_of_files(spark, tmp_path):
    landing, fact, ckpt = str(tmp_path / "in"), str(tmp_path / "fact"), str(tmp_path / "ckpt")
    rows = spark.createDataFrame([(i, T, "Ann", "nice", "positive") for i in range(12)],
                                 REVIEW_SOURCE_SCHEMA)
    rows.repartition(12).write.parquet(landing)
    files = len(list((tmp_path / "in").glob("part-*.parquet")))
    size = sum(f.stat().st_size for f in (tmp_path / "in").glob("part-*.parquet"))
    run_review_append(spark, landing, fact, ckpt, max_bytes_per_trigger=size // 2 + 1)
    batches = [f for f in (tmp_path / "ckpt" / "commits").iterdir() if f.name.isdigit()]
    assert files > 4 and 2 <= len(batches) <= 3
    assert spark.read.parquet(fact).count() == 12


def test_jobs_stream_many_small_files_in_few_batches(spark, tmp_path, monkeypatch):
    for name in ("raw_reviews", "raw_reviews_next"):
        spark.createDataFrame([(i, T, "Ann", "nice", "positive") for i in range(8)],
                              REVIEW_SOURCE_SCHEMA).repartition(8).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(rentals, "new_work_dir", lambda spark, label: str(tmp_path / label))
    assert rentals.review_stream_append(spark, str(tmp_path)).count() == 16
    batches = tmp_path / "review_stream" / "checkpoint" / "commits"
    assert len([f for f in batches.iterdir() if f.name.isdigit()]) == 1
