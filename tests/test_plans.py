"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import pytest

from martkit.jobs import offers, rentals


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_UDF_NODES = ("BatchEvalPython", "ArrowEvalPython")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", ["src_analysis", "src_shipping", "src_notification",
                                  "src_buyboxoffers", "offer_counts_by_channel",
                                  "buybox_price_gap", "notification_delay_daily",
                                  "validate_messages", "seller_win_rate", "src_ranking",
                                  "offer_price_position",
                                  "src_offers", "daily_lowest_price_per_asin"])
def test_offer_views_parse_each_body_once(spark, data_dirs, name):
    plan = plan_of(getattr(offers, name)(spark, data_dirs["sf0.001"]))
    # Jobs that materialise an intermediate result read it back: no parse in the final plan.
    assert plan.count("parseJson") <= 1, plan
    assert not any(node in plan for node in ROW_UDF_NODES + CROSS_NODES)


def test_quarantine_parses_each_body_once(spark, data_dirs):
    from martkit.plans import offers as O

    raw = spark.read.parquet(f"{data_dirs['sf0.001']}/bb_raw.parquet")
    assert plan_of(O.validate_messages(raw)).count("parseJson") == 1


def test_calendar_is_broadcast_and_reviews_are_not_shuffled_before_the_join(spark, data_dirs):
    plan = plan_of(rentals.full_moon_no_sleep(spark, data_dirs["sf0.001"]))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    reviews_scan = plan.index("raw_reviews.parquet")
    between = plan[join_at:reviews_scan]
    assert "Exchange" not in between.split("BroadcastExchange")[0]


@pytest.mark.parametrize("job", [rentals.run_checks_rentals, rentals.host_review_counts,
                                 rentals.full_moon_by_room_type, rentals.orphan_reviews,
                                 rentals.check_listing_count_equal])
def test_rental_queries_have_no_cross_products(spark, data_dirs, job):
    plan = plan_of(job(spark, data_dirs["sf0.001"]))
    assert not any(node in plan for node in ROW_UDF_NODES + CROSS_NODES)


def test_row_checks_share_one_scan_per_table(spark, data_dirs):
    plan = plan_of(rentals.run_checks_rentals(spark, data_dirs["sf0.001"]))
    assert plan.count("raw_hosts.parquet") <= 6
    assert plan.count("raw_listings.parquet") <= 8


def test_model_features_parse_each_body_once(spark, data_dirs):
    from martkit.plans.buybox_model import offer_features

    raw = spark.read.parquet(f"{data_dirs['sf0.001']}/bb_raw.parquet")
    assert plan_of(offer_features(raw)).count("parseJson") == 1
