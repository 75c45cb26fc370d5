"""Jobs whose answer is not one SQL statement: checked by properties, by a brute-force
version of their rules, or against exact answers within stated error bounds."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martkit.jobs import offers, rentals
from martkit.sources.tables import TableStore
from tests.compare import duckdb_rows

FIRST, SECOND, THIRD = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 8), dt.datetime(2026, 7, 15)


def _scd_id(key, ts):
    text = f"{'' if key is None else key}|{'' if ts is None else ts.strftime('%Y-%m-%d %H:%M:%S.%f')[:-3]}"
    return hashlib.md5(text.encode()).hexdigest()


def brute_force_snapshot(history, source, as_of):
    """The history rules written out row by row, for small inputs."""
    if history is None:
        return [{**r, "scd_id": _scd_id(r["id"], r["updated_at"]), "scd_updated_at": r["updated_at"],
                 "valid_from": r["updated_at"], "valid_to": None} for r in source]
    by_key = {r["id"]: r for r in source}
    recorded = {h["scd_id"] for h in history}
    out, open_keys = [], set()
    for h in history:
        h = dict(h)
        if h["valid_to"] is None:
            open_keys.add(h["id"])
            s = by_key.get(h["id"])
            if s is None:
                h["valid_to"] = as_of
            elif s["updated_at"] is not None and h["valid_from"] is not None \
                    and s["updated_at"] > h["valid_from"]:
                h["valid_to"] = s["updated_at"]
                out.append({**s, "scd_id": _scd_id(s["id"], s["updated_at"]),
                            "scd_updated_at": s["updated_at"], "valid_from": s["updated_at"],
                            "valid_to": None})
        out.append(h)
    for s in source:
        if s["id"] not in open_keys and _scd_id(s["id"], s["updated_at"]) not in recorded:
            out.append({**s, "scd_id": _scd_id(s["id"], s["updated_at"]),
                        "scd_updated_at": s["updated_at"], "valid_from": s["updated_at"],
                        "valid_to": None})
    return out


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_listing_history_replay_matches_brute_force(spark, data_dirs, dataset):
    d = data_dirs[dataset]
    first = _rows(spark.read.parquet(f"{d}/raw_listings.parquet"))
    nxt = _rows(spark.read.parquet(f"{d}/raw_listings_next.parquet"))
    expected = brute_force_snapshot(None, first, FIRST)
    expected = brute_force_snapshot(expected, nxt, SECOND)
    expected = brute_force_snapshot(expected, first, THIRD)
    got = rentals.scd_raw_listings_replay(spark, d)
    columns = got.columns
    assert Counter(tuple(r[c] for c in columns) for r in _rows(got)) == \
        Counter(tuple(r[c] for c in columns) for r in expected)
    assert got.where("valid_to IS NULL").groupBy("id").count().where("count > 1").count() == 0


def _stable_expected(data_dir):
    sql = """
    WITH u AS (SELECT * FROM bb_raw UNION ALL SELECT * FROM bb_raw_next),
    first_keys AS (SELECT DISTINCT message_id FROM bb_raw),
    m AS (SELECT message_id, any_value(message_body) AS body FROM u GROUP BY message_id),
    d AS (SELECT message_id, CASE WHEN json_valid(trim(body, E' \\t\\n\\r')) THEN CAST(trim(body, E' \\t\\n\\r') AS JSON) END AS doc FROM m),
    o AS (SELECT d.message_id, d.doc, e.offer, e.pos - 1 AS pos FROM d,
          unnest(CASE WHEN json_type(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers')) = 'ARRAY'
                      THEN CAST(json_extract(doc, '$.Payload.AnyOfferChangedNotification.Offers') AS JSON[]) END)
          WITH ORDINALITY AS e(offer, pos))
    SELECT md5(message_id || '|' || CAST(pos AS VARCHAR)) AS surrogate_key,
           TRY_CAST(regexp_replace(json_extract_string(doc, '$.EventTime'), 'Z$', '') AS TIMESTAMP) AS eventtime,
           json_extract_string(offer, '$.SellerId') AS sellerid,
           CASE json_extract_string(offer, '$.IsFeaturedMerchant') WHEN 'true' THEN true WHEN 'false' THEN false END AS f,
           CASE json_extract_string(offer, '$.IsFulfilledByAmazon') WHEN 'true' THEN true WHEN 'false' THEN false END AS a,
           CASE WHEN message_id IN (SELECT message_id FROM first_keys) THEN TIMESTAMP '2026-07-01 00:00:00'
                ELSE TIMESTAMP '2026-07-08 00:00:00' END AS updated_at
    FROM o
    """
    return duckdb_rows(data_dir, sql)[1]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stable_seller_fact_counts_each_offer_once(spark, data_dirs, dataset):
    d = data_dirs[dataset]
    got = offers.fct_sellers_stable_merge(spark, d)
    rows = got.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    actual = Counter((r["surrogate_key"], r["eventtime"], r["sellerid"], r["isfeaturedmerchant"],
                      r["isfulfilledbyamazon"], r["updated_at"]) for r in rows)
    assert actual == Counter(_stable_expected(d))


def test_stable_seller_history_has_one_open_version_per_key(spark, data_dirs):
    d = data_dirs["sf0.01"]
    history = offers.scd_fct_sellers_stable(spark, d)
    fact = offers.fct_sellers_stable_merge(spark, d)
    assert history.count() == fact.count()
    assert history.where("valid_to IS NULL").groupBy("surrogate_key").count() \
        .where("count > 1").count() == 0
    for r in history.limit(50).collect():
        assert r["scd_id"] == _scd_id(r["surrogate_key"], r["updated_at"])
        assert r["valid_from"] == r["updated_at"] == r["scd_updated_at"]


def test_minimum_nights_sample_is_failing_rows(spark, data_dirs):
    d = data_dirs["odd"]
    sample = rentals.check_minimum_nights_sample(spark, d).collect()
    failing = rentals.dim_listings_cleansed(spark, d).where("minimum_nights < 1").collect()
    assert len(sample) == min(10, len(failing))
    assert not (Counter(sample) - Counter(failing))


def test_price_p99_approx_within_one_percent_rank(spark, data_dirs):
    d = data_dirs["sf0.1"]
    row = rentals.price_p99_approx(spark, d).first()
    prices = sorted(float(r["price"]) for r in
                    rentals.dim_listings_w_hosts(spark, d).where("price IS NOT NULL").collect())
    n = len(prices)
    assert row["prices"] == n
    ranks = [i + 1 for i, p in enumerate(prices) if p == row["price_p99"]]
    assert ranks and min(abs(r - 0.99 * n) for r in ranks) <= 0.01 * n


def test_distinct_sellers_approx_within_five_percent(spark, data_dirs):
    d = data_dirs["sf0.1"]
    approx = {r["asin"]: r["approx_sellers"] for r in
              offers.distinct_sellers_per_asin_approx(spark, d).collect()}
    exact = {r["asin"]: r["sellers"] for r in
             offers.src_ranking(spark, d).groupBy("asin")
             .agg(F.count_distinct("sellerid").alias("sellers")).collect()}
    assert set(approx) == set(exact)
    for asin, n in exact.items():
        assert abs(approx[asin] - n) <= 0.05 * n


def test_refresh_rentals_withholds_tables_behind_failed_checks(spark, data_dirs, tmp_path):
    d = data_dirs["sf0.01"]
    store = TableStore(spark, str(tmp_path))
    report = rentals.refresh_rentals_into(spark, d, store, FIRST).collect()
    failed = {(r["model"], r["check_name"]) for r in report if r["blocking"] and r["status"] == "fail"}
    listings_failed = any(m in ("dim_listings_cleansed", "dim_hosts_cleansed") for m, _ in failed)
    assert store.exists("dim_listings_w_hosts") == (not listings_failed)
    created_failed = ("dim_listings_cleansed", "consistent_created_at") in failed
    assert store.exists("mart_fullmoon_reviews") == (not created_failed)
    assert store.exists("fct_reviews") and store.exists("scd_raw_listings")


def test_refresh_rentals_publishes_when_checks_pass(spark, tmp_path):
    # made-up clean rental rows: every blocking check passes
    t0 = dt.datetime(2020, 1, 1)
    src = tmp_path / "src"
    spark.createDataFrame([(1, "Ann", "t", t0, t0)],
                          "id bigint, name string, is_superhost string, created_at timestamp_ntz, "
                          "updated_at timestamp_ntz").write.parquet(str(src / "raw_hosts.parquet"))
    spark.createDataFrame([(10, "Flat", "u", "Private room", 2, 1, "$80.00", t0, t0)],
                          "id bigint, name string, listing_url string, room_type string, "
                          "minimum_nights bigint, host_id bigint, price string, "
                          "created_at timestamp_ntz, updated_at timestamp_ntz") \
        .write.parquet(str(src / "raw_listings.parquet"))
    spark.createDataFrame([(10, dt.datetime(2020, 2, 1), "Bo", "ok", "positive")],
                          "listing_id bigint, date timestamp_ntz, reviewer_name string, "
                          "comments string, sentiment string").write.parquet(str(src / "raw_reviews.parquet"))
    spark.createDataFrame([(dt.date(2020, 1, 31),)], "full_moon_date date") \
        .write.parquet(str(src / "full_moon_dates.parquet"))
    store = TableStore(spark, str(tmp_path / "out"))
    report = rentals.refresh_rentals_into(spark, str(src), store, FIRST).collect()
    assert all(r["status"] == "pass" for r in report if r["blocking"])
    assert store.read("dim_listings_w_hosts").count() == 1
    assert store.read("mart_fullmoon_reviews").first()["is_full_moon"] == "full moon"


def test_row_number_history_of_seller_fact(spark, data_dirs):
    d = data_dirs["sf0.01"]
    history = offers.scd_fct_sellers(spark, d)
    first = offers.fct_sellers_first_load(spark, d)
    assert history.where("valid_to IS NULL").groupBy("id").count().where("count > 1").count() == 0
    # every first-run row number was re-stamped on the second run, so it is closed then
    closed = history.where(F.col("valid_to") == F.lit("2026-07-08 00:00:00").cast("timestamp_ntz"))
    assert closed.count() == first.count()
    assert history.where("valid_to IS NULL").count() == \
        offers.O.fct_sellers(offers.O.messages(offers._both(spark, d)), SECOND).count()


@pytest.mark.parametrize("name", ["src_ranking", "src_offers", "fct_sellers_first_load"])
def test_results_do_not_depend_on_partitioning(spark, data_dirs, name):
    d = data_dirs["sf0.01"]
    job = getattr(offers, name)
    results = []
    for partitions in ("3", "11"):
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        try:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(job(spark, d).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    if name == "src_ranking":
        assert results[0] == results[1]          # same rows in the same delivered order
    else:
        assert sorted(results[0]) == sorted(results[1])


def test_buybox_model_beats_the_majority_baseline_on_held_out_messages(spark, data_dirs):
    report = {r["name"]: r["value"] for r in offers.buybox_winner_model(spark, data_dirs["sf0.01"]).collect()}
    assert report["test_rows"] > 0 and report["train_rows"] > report["test_rows"]
    assert report["test_auc"] > 0.7
    assert report["test_accuracy"] >= report["test_majority_accuracy"]


def test_seller_flags_as_of_matches_the_first_run(spark, data_dirs):
    d = data_dirs["sf0.01"]
    state = offers.seller_flags_as_of(spark, d)
    history = offers.scd_fct_sellers_stable(spark, d)
    first_run = history.where(F.col("updated_at") == F.lit("2026-07-01 00:00:00").cast("timestamp_ntz"))
    assert state.count() == first_run.count()
    assert state.groupBy("surrogate_key").count().where("count > 1").count() == 0
