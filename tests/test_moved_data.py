"""Seller fact, its history and the winner model move no more data than their work needs."""

from __future__ import annotations

import datetime as dt
from martkit.plans import buybox_model
from martkit.plans import offers as O
from martkit.sources.tables import TableStore

RUN = dt.datetime(2026, 7, 1)
RAW = "message_id string, message_body string"


def _raw(spark, count):
    # made-up notifications, each with a winning and a losing offer
    offers = ",".join(f'{{"SellerId": "S{i}", "IsBuyBoxWinner": {str(i == 0).lower()}, '
                      f'"ListingPrice": {{"Amount": {i + 5}}}}}' for i in range(2))
    return spark.createDataFrame([(f"m{n}", (
        f'{{"EventTime": "2024-01-01T00:00:00Z", "NotificationMetadata": {{"NotificationId": "n{n}"}}, '
        f'"Payload": {{"AnyOfferChangedNotification": {{"Offers": [{offers}]}}}}}}'))
        for n in range(count)], RAW)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stable_fact_is_shuffled_once_and_its_ids_are_unique(spark):
    raw = _raw(spark, 20)
    fact = O.fct_sellers_stable(O.messages(raw.union(raw)), RUN)
    physical = fact._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in _plan(fact) and "rangepartitioning" not in physical
    ids = [r["id"] for r in fact.collect()]
    assert len(ids) == len(set(ids)) == 40 and min(ids) > 0


def test_stored_tables_keep_hexadecimal_keys_small(spark, tmp_path):
    rows = spark.range(20_000, numPartitions=1).selectExpr("md5(cast(id as string)) as key")
    TableStore(spark, str(tmp_path)).overwrite("t", rows)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 20_000 * 24


def test_model_reads_stored_features(spark, monkeypatch):
    seen, split = [], buybox_model.split
    monkeypatch.setattr(buybox_model, "split", lambda features: (
        seen.append(_plan(features)), split(features))[1])
    buybox_model.buybox_winner_model(_raw(spark, 60), max_iter=2)
    assert "parse_json" not in seen[0].lower() and "parsejson" not in seen[0].lower()
