"""Offer views on small made-up notifications, including the odd shapes the feed carries."""

from __future__ import annotations

import datetime as dt
import json


from martkit.plans import offers as O

SCHEMA = "message_id string, message_body string"


def _message(trigger=None, offers=None, summary=None, drop=(), notification_id="n-1",
             event_time="2024-09-01T10:00:00.123Z"):
    # made-up notification shaped like the feed's "any offer changed" messages
    notification = {"OfferChangeTrigger": trigger if trigger is not None
                    else {"ASIN": "B1", "MarketplaceId": "M1", "ItemCondition": "new"}}
    if offers is not None:
        notification["Offers"] = offers
    if summary is not None:
        notification["Summary"] = summary
    body = {"NotificationVersion": 1.0, "NotificationType": "ANY_OFFER_CHANGED",
            "EventTime": event_time,
            "NotificationMetadata": {"NotificationId": notification_id,
                                     "PublishTime": "2024-09-01T10:00:01Z"},
            "Payload": {"AnyOfferChangedNotification": notification}}
    for key in drop:
        notification.pop(key, None)
    return json.dumps(body)


def _offer(seller="S1", winner=False, featured=True, fulfilled=False, rating=98, price=19.5,
           **extra):
    offer = {"SellerId": seller, "IsBuyBoxWinner": winner, "IsFeaturedMerchant": featured,
             "IsFulfilledByAmazon": fulfilled, "ListingPrice": {"Amount": price, "CurrencyCode": "USD"},
             "Shipping": {"Amount": 2.0, "CurrencyCode": "USD"},
             "ShippingTime": {"AvailabilityType": "NOW", "MinimumHours": 24, "MaximumHours": 48},
             "SellerFeedbackRating": {"FeedbackCount": 120, "SellerPositiveFeedbackRating": rating}}
    offer.update(extra)
    return offer


def _msgs(spark, rows):
    return O.messages(spark.createDataFrame(rows, SCHEMA))


def test_trigger_as_object_or_array(spark):
    two = [{"ASIN": "B1", "MarketplaceId": "M1"}, {"ASIN": "B2", "MarketplaceId": "M2"}]
    msgs = _msgs(spark, [("a", _message()), ("b", _message(trigger=two))])
    products = sorted(tuple(r) for r in O.src_products(msgs).collect())
    assert products == [("B1", "M1"), ("B1", "M1"), ("B2", "M2")]
    change = {r["asin"] for r in O.src_offerchange(msgs).collect()}
    assert change == {"B1", None}


def test_offer_lists_that_give_no_rows(spark):
    rows = [("a", _message(offers=[])), ("b", _message(offers=None)),
            ("c", _message(offers=[_offer()]).replace('"Offers": [', '"Offers": null, "X": [')),
            ("d", None), ("e", "   "), ("f", '{"Payload": ')]
    assert O.src_analysis(_msgs(spark, rows)).count() == 0
    assert O.src_offerchange(_msgs(spark, rows)).count() == 6


def test_text_flags_amounts_and_rounding(spark):
    offer = _offer(winner="true", price="12.5")
    offer["ShippingTime"]["MinimumHours"] = 24.5
    offer["SellerFeedbackRating"] = {"SellerFeedbackCount": 7, "SellerPositiveFeedbackRating": 97.5}
    msgs = _msgs(spark, [("a", _message(offers=[offer]))])
    published = O.src_analysis(msgs).first()
    corrected = O.src_analysis(msgs, corrected=True).first()
    assert published["isbuyboxwinner"] is False          # read from IsFulfilledByAmazon
    assert corrected["isbuyboxwinner"] is True           # text 'true'
    assert published["listingprice"] == 12.5 and published["minimumhours"] == 25
    assert published["sellerpositivefeedbackrating"] == 98
    assert published["sellerfeedbackcount"] == 7 and corrected["sellerfeedbackcount"] == 7
    assert published["eventtime"] == dt.datetime(2024, 9, 1, 10, 0, 0, 123000)
    assert O.src_shipping(msgs).first()["minimumhours"] == "24.5"


def test_ratings_rank_as_text(spark):
    offers = [_offer(seller=f"S{r}", rating=r) for r in (100, 99, 9)]
    missing = _offer(seller="Snone")
    missing.pop("SellerFeedbackRating")
    msgs = _msgs(spark, [("a", _message(offers=offers + [missing]))])
    ranked = O.src_ranking(msgs).orderBy("ranked").collect()
    assert [r["sellerid"] for r in ranked] == ["Snone", "S99", "S9", "S100"]
    numeric = O.src_ranking(msgs, numeric_rating=True).orderBy("ranked").collect()
    assert [r["sellerid"] for r in numeric] == ["Snone", "S100", "S99", "S9"]


def test_offer_numbering_within_product(spark):
    rows = [("m1", _message(offers=[_offer("A"), _offer("B")], notification_id="n-1")),
            ("m2", _message(offers=[_offer("C")], notification_id="n-2")),
            ("m3", _message(trigger={"MarketplaceId": "M1"}, offers=[_offer("D")]))]
    got = sorted((r["asin"] or "", r["offerid"], r["sellerid"]) for r in
                 O.src_offers(_msgs(spark, rows)).collect())
    assert got == [("", 1, "D"), ("B1", 1, "C"), ("B1", 2, "A"), ("B1", 3, "B")]


def test_pairs_of_offer_counts(spark):
    def counts(n):
        return [{"Condition": "new", "FulfillmentChannel": f"C{i}", "OfferCount": i} for i in range(n)]
    rows = [("a", _message(summary={"NumberOfBuyBoxEligibleOffers": counts(2), "NumberOfOffers": counts(3)})),
            ("b", _message(summary={"NumberOfBuyBoxEligibleOffers": counts(2), "NumberOfOffers": []}))]
    assert O.src_buyboxoffers(_msgs(spark, rows)).count() == 6
    summary = [("c", _message(summary={"BuyBoxPrices": [{"LandedPrice": {"Amount": 21.5}}],
                                       "ListPrice": {"Amount": 25}})),
               ("d", _message(summary=None))]
    got = [tuple(r) for r in O.src_notification_summary(_msgs(spark, summary))
           .select("bb_landingprice", "listpriceamount").collect()]
    assert got == [(21.5, 25.0)]


def test_seller_without_id_is_inserted_again(spark):
    offer = _offer()
    offer.pop("SellerId")
    msgs = _msgs(spark, [("a", _message(offers=[offer]))])
    first = O.fct_sellers(msgs, dt.datetime(2026, 7, 1))
    assert first.first()["surrogate_key"] is None
    merged = O.merge_seller_fact(first, O.fct_sellers(msgs, dt.datetime(2026, 7, 8)))
    assert merged.count() == 2


def test_quarantine_reasons(spark):
    # made-up bodies: valid with padding, NULL, blank, truncated
    rows = [("a", "  " + _message() + "\n"), ("b", None), ("c", " \t\n"), ("d", '{"Payload": {')]
    got = sorted(tuple(r) for r in O.validate_messages(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("b", "null"), ("c", "blank"), ("d", "invalid_json")]
    assert O.valid_messages(spark.createDataFrame(rows, SCHEMA)).count() == 1


def test_price_features_compare_offers_of_one_message_without_a_notification_id(spark):
    from martkit.plans.buybox_model import offer_features

    def body(*prices: float) -> str:  # made up for this test
        offers = [{"IsBuyBoxWinner": False, "ListingPrice": {"Amount": p}} for p in prices]
        return json.dumps({"Payload": {"AnyOfferChangedNotification": {"Offers": offers}}})

    raw = spark.createDataFrame([("a", body(1.0, 2.0)), ("b", body(10.0, 13.0))],
                                "message_id string, message_body string")
    found = {(r["message_id"], r["landed_price"]): r["price_above_cheapest"]
             for r in offer_features(raw).collect()}
    assert found == {("a", 1.0): 0, ("a", 2.0): 1, ("b", 10.0): 0, ("b", 13.0): 3}
