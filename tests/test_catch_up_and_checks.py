"""Late reviews, the offer check suite and revenue from reviews, with expected rows written out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.functions.json import accept_repeated_keys
from martkit.operators.quality import Check, run_checks_apart
from martkit.plans import offers as O
from martkit.plans import rentals as R
from martkit.session import new_work_dir
from martkit.sources.tables import TableStore

JUNE, JULY = dt.datetime(2026, 6, 30, 23), dt.datetime(2026, 7, 1, 5)
REVIEWS = "listing_id long, date timestamp_ntz, reviewer_name string, comments string, sentiment string"


def fact(spark, rows):
    return R.fct_reviews(R.src_reviews(spark.createDataFrame(rows, REVIEWS)))


def test_offer_checks(spark):
    def body(winners=1, asin="B1", condition="new", seller="s", price=5, notification="n"):
        offers = [{"SellerId": seller, "IsBuyBoxWinner": "true" if i else True, "IsFeaturedMerchant": True,
                   "IsFulfilledByAmazon": False, "ListingPrice": {"Amount": price}}
                  for i in range(winners)]
        return json.dumps({"EventTime": "2026-01-01T00:00:00Z",
                           "NotificationMetadata": {"NotificationId": notification},
                           "Payload": {"AnyOfferChangedNotification": {
                               "OfferChangeTrigger": {"ASIN": asin, "ItemCondition": condition},
                               "Offers": offers}}})

    rows = [("a", body()), ("a", body()), ("b", body(winners=2)), ("c", "{"), ("d", None),
            ("e", body(asin=None, condition="New")), ("f", body(condition="New", price=0.5)),
            ("g", body(seller=None, notification=None))]
    accept_repeated_keys(spark)
    store = TableStore(spark, new_work_dir(spark, "checks"))
    store.overwrite("stage", O.checked_messages(
        spark.createDataFrame(rows, "message_id string, message_body string")))
    stage = store.read("stage")
    report = run_checks_apart(O.offer_checks(stage, O.fct_sellers(stage, dt.datetime(2026, 7, 1))))
    got = {(r["model"], r["check_name"], r["column_name"]): (r["failures"], r["status"])
           for r in report.collect()}
    assert got == {
        ("bb_raw", "unique", "message_id"): (1, "fail"),
        ("bb_raw", "valid_json", "message_body"): (2, "fail"),
        ("bb_raw", "single_winner", "message_body"): (1, "fail"),
        ("src_notification", "not_null", "notificationid"): (1, "fail"),
        ("src_notification", "not_null", "asin"): (1, "fail"),
        ("src_offerchange", "accepted_values", "itemcondition"): (1, "fail"),
        ("src_offers", "not_null", "sellerid"): (1, "fail"),
        ("src_offers", "positive_value", "listingpriceamount"): (1, "fail"),
        ("fct_sellers", "unique", "id"): (0, "pass"),
        ("fct_sellers", "unique", "surrogate_key"): (0, "pass"),
        ("fct_sellers", "not_null", "surrogate_key"): (1, "fail"),
    }


def test_a_check_that_raises_does_not_stop_the_others(spark):
    table = spark.range(3)
    broken = F.when(F.col("id") == 2, F.raise_error(F.lit("unreadable"))).cast("boolean")
    checks = [Check("m", "not_null", "id", table, F.col("id").isNull()),
              Check("m", "broken", "id", table, broken),
              Check("m", "small", "id", table, F.col("id") > 0)]
    got = [(r["check_name"], r["failures"], r["status"]) for r in run_checks_apart(checks).collect()]
    assert got == [("not_null", 0, "pass"), ("broken", None, "error"), ("small", 2, "fail")]


def test_revenue_counts_each_review_once(spark):
    reviews = [(1, JUNE, "Ann", "good", "positive")] * 3 + [
        (1, JUNE, "Bo", "good", None), (1, JULY, "Bo", "good", None), (2, JUNE, "Cy", "so", None),
        (3, JUNE, "Di", "no price", None), (4, JUNE, "Ed", "nights below 1", None),
        (9, JUNE, "Flo", "unknown listing", None), (None, JUNE, "Gus", "no listing", None)]
    listings = spark.createDataFrame(
        [(1, 10, 2, Decimal("50.50")), (2, 10, 1, Decimal("7.00")), (3, 11, 1, None),
         (4, None, -1, Decimal("9.00"))],
        "listing_id long, host_id long, minimum_nights long, price decimal(10,2)")
    got = {tuple(r) for r in R.host_monthly_revenue(fact(spark, reviews), listings).collect()}
    june, july = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    assert got == {(10, june, 3, 3, 209.0), (10, july, 1, 1, 101.0), (11, june, 1, 0, None),
                   (None, june, 1, 0, None)}
