"""Marketplace offer-change notifications: JSON shredding, ranking and the seller fact.

Raw rows are ``(message_id, message_body)``. Bodies are parsed once into a Variant
(:func:`messages`); each view reads the fields it needs by case-sensitive path and flattens
the arrays it is about. Catalyst prunes every field a view does not use, and scalars are
extracted before any shuffle so whole documents never cross the network.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import WHITE_SPACE, concat_key, timestamp_literal, timestamp_text
from martkit.functions.json import (accept_repeated_keys, json_array, json_field, json_text,
                                    parse_document, parse_documents)
from martkit.operators.incremental import merge_upsert
from martkit.operators.nested import flatten_product, flatten_variant
from martkit.operators.numbering import global_row_id, number_rows
from martkit.operators.quality import Check, accepted_values, unique

NOTIFICATION = "$.Payload.AnyOfferChangedNotification"
TRIGGER = f"{NOTIFICATION}.OfferChangeTrigger"
SUMMARY = f"{NOTIFICATION}.Summary"
OFFERS = f"{NOTIFICATION}.Offers"
METADATA = "$.NotificationMetadata"

# The two seller-fact flags a merge may update.
SELLER_FLAGS = ["isfeaturedmerchant", "isfulfilledbyamazon"]


# -- parsing ------------------------------------------------------------------------------
def messages(raw: DataFrame, strict: bool = False) -> DataFrame:
    """``message_id`` and the parsed document ``doc`` (NULL for NULL, blank or invalid
    bodies unless ``strict``). Every row counts, re-deliveries too."""
    accept_repeated_keys(raw.sparkSession)
    return parse_documents(raw, "message_body", "doc", strict).select("message_id", "doc")


def checked_messages(raw: DataFrame) -> DataFrame:
    """:func:`messages` with the ``reason`` why a body cannot be used, else NULL."""
    accept_repeated_keys(raw.sparkSession)
    parsed = parse_documents(raw, "message_body", "doc")
    return parsed.select("message_id", "doc", _reason().alias("reason"))


def _reason() -> Column:
    """Why a body gave no document; only such bodies are trimmed."""
    body = F.col("message_body")
    return F.when(F.col("doc").isNull(), F.when(body.isNull(), "null").when(
        F.btrim(body, F.lit(WHITE_SPACE)) == "", "blank").otherwise("invalid_json"))


def validate_messages(raw: DataFrame) -> DataFrame:
    """Rows whose body cannot be used, with the reason: ``null``, ``blank`` (empty or only
    white space) or ``invalid_json`` (not one valid JSON document once trimmed)."""
    accept_repeated_keys(raw.sparkSession)
    # A generator emits the row only when there is a reason; a filter on the reason would be
    # pushed below the projection and parse every body a second time.
    return parse_documents(raw, "message_body", "doc").select(
        "message_id", F.explode(F.array_compact(F.array(_reason()))).alias("reason"))


def valid_messages(raw: DataFrame) -> DataFrame:
    """Rows whose body parses; they pass on unchanged."""
    accept_repeated_keys(raw.sparkSession)
    return raw.where(parse_document("message_body").isNotNull())


def dedupe_messages(raw: DataFrame) -> DataFrame:
    """One row per delivery id. Copies are identical, so any one is kept; partial
    aggregation collapses copies inside each task before the shuffle, so a message
    delivered very many times never gathers in one task."""
    return raw.groupBy("message_id").agg(F.first("message_body").alias("message_body"))


def _get(doc: str | Column, path: str, data_type: str) -> Column:
    return json_field(doc, path, data_type)


def _list(df: DataFrame, path: str, value: str, position: str, fields: dict[str, Column],
          keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Flatten the JSON list at ``path`` of each message. Message-level ``fields`` are read
    from the document before flattening, so the document itself is never copied per
    element."""
    narrow = df.select(*keep, *[c.alias(n) for n, c in fields.items()],
                       F.try_variant_get("doc", path, "variant").alias("_list"))
    return flatten_variant(narrow, F.col("_list"), value, position).drop("_list")


def _offers(msgs: DataFrame, **fields: Column) -> DataFrame:
    """One row per element of ``Offers`` with its 0-based position ``offer_pos``."""
    return _list(msgs, OFFERS, "offer", "offer_pos", fields)


def _triggers(msgs: DataFrame, **fields: Column) -> DataFrame:
    """One row per element of the change trigger taken as a list."""
    return _list(msgs, TRIGGER, "trigger", "trigger_pos", fields)


def _summary_items(msgs: DataFrame, name: str, **fields: Column) -> DataFrame:
    return _list(msgs, f"{SUMMARY}.{name}", "item", "item_pos", fields)


# -- views --------------------------------------------------------------------------------
def _notification_id() -> Column:
    return json_text("doc", f"{METADATA}.NotificationId")


def src_notification(msgs: DataFrame) -> DataFrame:
    """Notification metadata, one row per change trigger."""
    t = _triggers(
        msgs,
        notificationid=_notification_id(),
        publishtime=_get("doc", f"{METADATA}.PublishTime", "timestamp"),
        subscriptionid=json_text("doc", f"{METADATA}.SubscriptionId"),
        applicationid=json_text("doc", f"{METADATA}.ApplicationId"),
        notificationtype=json_text("doc", "$.NotificationType"),
        notificationversion=_get("doc", "$.NotificationVersion", "double"))
    return t.select("notificationid", "publishtime", "subscriptionid", "applicationid",
                    "notificationtype", "notificationversion",
                    json_text("trigger", "$.ASIN").alias("asin"))


def src_offerchange(msgs: DataFrame) -> DataFrame:
    """Exactly one row per message: publish time text and the trigger read as an object."""
    return msgs.select(
        json_text("doc", f"{METADATA}.PublishTime").alias("publishtime"),
        json_text("doc", f"{TRIGGER}.ASIN").alias("asin"),
        json_text("doc", f"{TRIGGER}.ItemCondition").alias("itemcondition"))


def src_products(msgs: DataFrame) -> DataFrame:
    """Product and marketplace of each change trigger (not deduplicated)."""
    return _triggers(msgs).select(json_text("trigger", "$.ASIN").alias("asin"),
                                  json_text("trigger", "$.MarketplaceId").alias("marketplaceid"))


def offer_rows(msgs: DataFrame) -> DataFrame:
    """One row per (trigger, offer) with its place in the message, not numbered yet."""
    t = _triggers(msgs, notificationid=_notification_id(),
                  _offer_list=F.try_variant_get("doc", OFFERS, "variant"))
    t = t.select("message_id", "trigger_pos", "notificationid", "_offer_list",
                 json_text("trigger", "$.ASIN").alias("asin"))
    rows = flatten_variant(t, F.col("_offer_list"), "offer", "offer_pos").drop("_offer_list")
    return rows.select(
        "message_id", "trigger_pos", "offer_pos", "notificationid", "asin",
        json_text("offer", "$.SellerId").alias("sellerid"),
        _get("offer", "$.IsBuyBoxWinner", "boolean").alias("isbuyboxwinner"),
        _get("offer", "$.ListingPrice.Amount", "double").alias("listingpriceamount"),
        _get("offer", "$.PrimeInformation.IsOfferNationalPrime", "boolean")
        .alias("primeinformation_isoffernationalprime"),
        _get("offer", "$.PrimeInformation.IsOfferPrime", "boolean")
        .alias("primeinformation_isofferprime"))


def src_offers(msgs: DataFrame) -> DataFrame:
    """One row per (trigger, offer), numbered 1..n within each product by notification id
    (descending, NULL first; ties by message id, trigger and offer position)."""
    numbered = number_rows(
        offer_rows(msgs),
        [F.col("notificationid").desc_nulls_first(), F.col("message_id").asc_nulls_last(),
         F.col("trigger_pos").asc(), F.col("offer_pos").asc()],
        ["asin"], name="offerid")
    return numbered.select(
        "offerid", "notificationid", "asin", "sellerid", "isbuyboxwinner", "listingpriceamount",
        "primeinformation_isoffernationalprime", "primeinformation_isofferprime")


def src_shipping(msgs: DataFrame) -> DataFrame:
    """Shipping terms of every offer, as text except the amount."""
    o = _offers(msgs, notificationid=_notification_id())
    return o.select(
        "notificationid",
        _get("offer", "$.Shipping.Amount", "double").alias("shippingamount"),
        json_text("offer", "$.Shipping.CurrencyCode").alias("currencycode"),
        json_text("offer", "$.ShippingTime.AvailabilityType").alias("availabilitytype"),
        json_text("offer", "$.ShippingTime.AvailableDate").alias("availabledate"),
        json_text("offer", "$.ShippingTime.MaximumHours").alias("maximumhours"),
        json_text("offer", "$.ShippingTime.MinimumHours").alias("minimumhours"),
        json_text("offer", "$.ShipsDomestically").alias("shipsdomestically"))


def _feedback_count(corrected: bool) -> Column:
    legacy = _get("offer", "$.SellerFeedbackRating.SellerFeedbackCount", "bigint")
    if not corrected:
        return legacy
    return F.coalesce(_get("offer", "$.SellerFeedbackRating.FeedbackCount", "bigint"), legacy)


def src_analysis(msgs: DataFrame, corrected: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed feature row per offer for buy-box analysis.

    As published, ``isbuyboxwinner`` is read from ``IsFulfilledByAmazon`` and the feedback
    count from ``SellerFeedbackCount``; ``corrected=True`` reads ``IsBuyBoxWinner`` and
    prefers ``FeedbackCount``. Columns of the message named in ``keep`` come first.
    """
    o = _offers(msgs, eventtime=_get("doc", "$.EventTime", "timestamp"),
                notificationid=_notification_id())
    winner = "$.IsBuyBoxWinner" if corrected else "$.IsFulfilledByAmazon"
    return o.select(
        *keep, "eventtime", "notificationid",
        _get("offer", "$.IsFeaturedMerchant", "boolean").alias("isfeaturedmerchant"),
        _get("offer", "$.IsFulfilledByAmazon", "boolean").alias("isfulfilledbyamazon"),
        _get("offer", winner, "boolean").alias("isbuyboxwinner"),
        _get("offer", "$.ListingPrice.Amount", "double").alias("listingprice"),
        _get("offer", "$.PrimeInformation.IsOfferNationalPrime", "boolean")
        .alias("isoffernationalprime"),
        _get("offer", "$.PrimeInformation.IsOfferPrime", "boolean").alias("isofferprime"),
        _get("offer", "$.SellerFeedbackRating.SellerPositiveFeedbackRating", "bigint")
        .alias("sellerpositivefeedbackrating"),
        _feedback_count(corrected).alias("sellerfeedbackcount"),
        json_text("offer", "$.ShippingTime.AvailabilityType").alias("availabilitytype"),
        _get("offer", "$.ShippingTime.MaximumHours", "bigint").alias("maximumhours"),
        _get("offer", "$.ShippingTime.MinimumHours", "bigint").alias("minimumhours"),
        _get("offer", "$.Shipping.Amount", "double").alias("shippingcost"),
        json_text("offer", "$.SellerId").alias("sellerid"),
        _get("offer", "$.ShipsDomestically", "boolean").alias("shipsdomestically"))


def ranking_rows(msgs: DataFrame) -> DataFrame:
    """The offer rows ranked by :func:`src_ranking`, before numbering (one per offer)."""
    o = _offers(msgs, eventtime=json_text("doc", "$.EventTime"),
                asin=json_text("doc", f"{TRIGGER}.ASIN"), notificationid=_notification_id())
    return o.select(
        "message_id", "offer_pos", "eventtime", "asin", "notificationid",
        json_text("offer", "$.SellerId").alias("sellerid"),
        json_text("offer", "$.IsBuyBoxWinner").alias("isbuyboxwinner"),
        json_text("offer", "$.IsFulfilledByAmazon").alias("isfulfilledbyamazon"),
        json_text("offer", "$.IsFeaturedMerchant").alias("isfeaturedmerchant"),
        json_text("offer", "$.SellerFeedbackRating.SellerPositiveFeedbackRating")
        .alias("sellerpositivefeedbackrating"),
        _get("offer", "$.ListingPrice.Amount", "double").alias("listingpriceamount"),
        json_text("offer", "$.ListingPrice.CurrencyCode").alias("listingpricecurrencycode"))


RANKING_COLUMNS = ["ranked", "offerid", "eventtime", "asin", "message_id", "notificationid",
                   "sellerid", "isbuyboxwinner", "isfulfilledbyamazon", "isfeaturedmerchant",
                   "sellerpositivefeedbackrating", "listingpriceamount",
                   "listingpricecurrencycode"]


def _criteria(numeric_rating: bool) -> list[Column]:
    rating = F.col("sellerpositivefeedbackrating")
    if numeric_rating:
        rating = rating.try_cast("double")
    return [F.col("isbuyboxwinner").desc_nulls_first(),
            F.col("isfulfilledbyamazon").desc_nulls_first(),
            F.col("isfeaturedmerchant").asc_nulls_last(),
            rating.desc_nulls_first(),
            F.col("listingpriceamount").asc_nulls_last()]


def src_ranking(msgs: DataFrame, numeric_rating: bool = False, ordered: bool = True) -> DataFrame:
    """Rank every offer of a product across all messages on five buy-box criteria: winner
    desc, fulfilled desc, featured asc, rating desc, price asc (text compared by code point
    unless ``numeric_rating``). ``offerid`` numbers the product's offers by notification id,
    descending. Both numberings are skew-safe, so a best-selling product is spread over
    many tasks. Output is sorted by event time and the criteria unless ``ordered=False``."""
    rows = ranking_rows(msgs)
    ties = [F.col("message_id").asc_nulls_last(), F.col("offer_pos").asc()]
    numbered = number_rows(rows, [F.col("notificationid").desc_nulls_first(), *ties], ["asin"],
                           name="offerid")
    # Re-delivered copies tie on every key; offerid then orders them the same way in both
    # numberings.
    ties = [*ties, F.col("offerid").asc()]
    # The input of the second numbering is the stored result of the first: cheap to re-read.
    ranked = number_rows(numbered, [*_criteria(numeric_rating), *ties], ["asin"], name="ranked",
                         persist_input=False)
    if ordered:
        ranked = ranked.orderBy(F.col("eventtime").asc_nulls_last(), *_criteria(numeric_rating),
                                *ties)
    return ranked.select(*RANKING_COLUMNS)


def _pairs(msgs: DataFrame, left_path: str, left: str, right_path: str, right: str,
           **fields: Column) -> DataFrame:
    """Per message, every pairing of an element of one JSON list with one of another."""
    narrow = msgs.select(*[c.alias(n) for n, c in fields.items()],
                         F.try_variant_get("doc", left_path, "variant").alias("_left"),
                         F.try_variant_get("doc", right_path, "variant").alias("_right"))

    def flat(df, column, name):
        return flatten_variant(df, column, name)

    pairs = flatten_product(narrow, F.col("_left"), left, F.col("_right"), right, flat)
    return pairs.drop("_left", "_right")


def src_notification_summary(msgs: DataFrame) -> DataFrame:
    """Each buy-box price entry paired with the message's list price."""
    pairs = _pairs(msgs, f"{SUMMARY}.BuyBoxPrices", "bb", SUMMARY, "summary",
                   notificationid=_notification_id())
    return pairs.select(
        "notificationid",
        _get("bb", "$.LandedPrice.Amount", "double").alias("bb_landingprice"),
        _get("bb", "$.ListingPrice.Amount", "double").alias("bb_listingprice"),
        _get("bb", "$.Shipping.Amount", "double").alias("bb_shippingcost"),
        json_text("bb", "$.Shipping.CurrencyCode").alias("bb_shippingcurrencycode"),
        _get("summary", "$.ListPrice.Amount", "double").alias("listpriceamount"))


def src_notification_lowestprices(msgs: DataFrame) -> DataFrame:
    """One row per lowest-price entry, as reported."""
    items = _summary_items(msgs, "LowestPrices", notificationid=_notification_id())
    return items.select(
        "notificationid",
        json_text("item", "$.Condition").alias("condition"),
        json_text("item", "$.FulfillmentChannel").alias("fulfillmentchannel"),
        _get("item", "$.LandedPrice.Amount", "double").alias("landedpriceamount"),
        json_text("item", "$.LandedPrice.CurrencyCode").alias("landedpricecurrencycode"),
        _get("item", "$.ListingPrice.Amount", "double").alias("listingpriceamount"),
        _get("item", "$.Shipping.Amount", "double").alias("shippingprice"))


def src_salesranking(msgs: DataFrame) -> DataFrame:
    """One row per sales-rank entry with the product."""
    items = _summary_items(msgs, "SalesRankings", asin=json_text("doc", f"{TRIGGER}.ASIN"))
    return items.select(
        "asin",
        json_text("item", "$.ProductCategoryId").alias("productcategoryid"),
        _get("item", "$.Rank", "bigint").alias("rank"))


def src_buyboxoffers(msgs: DataFrame) -> DataFrame:
    """Every pairing of an eligible-offer count with a total-offer count of one message."""
    pairs = _pairs(msgs, f"{SUMMARY}.NumberOfBuyBoxEligibleOffers", "e",
                   f"{SUMMARY}.NumberOfOffers", "o")
    return pairs.select(
        json_text("e", "$.Condition").alias("condition"),
        json_text("e", "$.FulfillmentChannel").alias("eligibleofferfullfillmentchannel"),
        _get("e", "$.OfferCount", "bigint").alias("eligibleoffercount"),
        json_text("o", "$.Condition").alias("numberoffercondition"),
        json_text("o", "$.FulfillmentChannel").alias("numberofferfullfillmentchannel"),
        _get("o", "$.OfferCount", "bigint").alias("numberoffercount"))


# -- seller fact --------------------------------------------------------------------------
FACT_COLUMNS = ["id", "eventtime", "sellerid", "isfeaturedmerchant", "isfulfilledbyamazon",
                "surrogate_key", "updated_at"]


def seller_offer_rows(msgs: DataFrame) -> DataFrame:
    """Per offer: message id, position, event time, seller and the two flags."""
    o = _offers(msgs, eventtime=_get("doc", "$.EventTime", "timestamp"))
    return o.select(
        "message_id", "offer_pos", "eventtime",
        json_text("offer", "$.SellerId").alias("sellerid"),
        _get("offer", "$.IsFeaturedMerchant", "boolean").alias("isfeaturedmerchant"),
        _get("offer", "$.IsFulfilledByAmazon", "boolean").alias("isfulfilledbyamazon"))


def fct_sellers(msgs: DataFrame, as_of: datetime) -> DataFrame:
    """One numbered, hashed, timestamped row per offer.

    ``id`` numbers all rows 1..N by event time (NULL last), message id and offer position,
    without a single-partition window. ``surrogate_key`` is the MD5 of seller, event time,
    both flags and id concatenated (NULL when any part is NULL)."""
    rows = seller_offer_rows(msgs)
    numbered = global_row_id(rows, [F.col("eventtime").asc_nulls_last(),
                                    F.col("message_id").asc_nulls_last(),
                                    F.col("offer_pos").asc()], name="id")
    key = concat_key(F.col("sellerid"), timestamp_text("eventtime"),
                     F.col("isfeaturedmerchant").cast("string"),
                     F.col("isfulfilledbyamazon").cast("string"), F.col("id").cast("string"))
    return numbered.select(
        "id", "eventtime", "sellerid", "isfeaturedmerchant", "isfulfilledbyamazon",
        key.alias("surrogate_key"), timestamp_literal(as_of).alias("updated_at"))


def stable_key(message_id: str = "message_id", offer_pos: str = "offer_pos") -> Column:
    """MD5 of delivery id and offer position: identical for re-delivered copies."""
    return F.md5(F.concat(F.col(message_id), F.lit("|"), F.col(offer_pos).cast("string")))


def stable_offers(msgs: DataFrame, as_of: datetime) -> DataFrame:
    """Seller fact rows keyed by :func:`stable_key`, one per distinct key (copies collapse
    map-side before the shuffle). Their ``id`` is NULL until :func:`with_ids` fills it.

    Keys are bytes here, which halves them in a shuffle; :func:`with_text_keys` gives the text."""
    rows = seller_offer_rows(msgs).select("eventtime", "sellerid", *SELLER_FLAGS,
                                          F.unhex(stable_key()).alias("surrogate_key"))
    return rows.dropDuplicates(["surrogate_key"]).select(
        F.lit(None).cast("bigint").alias("id"), *rows.columns,
        timestamp_literal(as_of).alias("updated_at"))


def with_byte_keys(fact: DataFrame) -> DataFrame:
    """The fact with the bytes of its hexadecimal keys."""
    return fact.withColumn("surrogate_key", F.unhex("surrogate_key"))


def with_text_keys(fact: DataFrame) -> DataFrame:
    """The fact with keys in lower-case hexadecimal digits."""
    return fact.withColumn("surrogate_key", F.lower(F.hex("surrogate_key")))


def with_ids(fact: DataFrame, above: int = 0) -> DataFrame:
    """Give rows without ``id`` unique ones greater than ``above``, in any order and with gaps.

    Store the result before reading it twice, as another run may deal the ids differently."""
    new = F.monotonically_increasing_id() + F.lit(above + 1).cast("bigint")
    return fact.withColumn("id", F.coalesce("id", new))


def fct_sellers_stable(msgs: DataFrame, as_of: datetime) -> DataFrame:
    """The stable-key seller fact of a first load."""
    return with_text_keys(with_ids(stable_offers(msgs, as_of)))


def merge_seller_fact(target: DataFrame, source: DataFrame, check_conflicts: bool = True) -> DataFrame:
    """Upsert on ``surrogate_key``, updating only the two flags."""
    return merge_upsert(target, source.select(*FACT_COLUMNS), "surrogate_key", SELLER_FLAGS,
                        check_conflicts)


# -- analyses -----------------------------------------------------------------------------
def seller_win_rate(analysis: DataFrame) -> DataFrame:
    """Per seller: offers, buy boxes won, win rate and featured offers."""
    won = F.coalesce(F.col("isbuyboxwinner"), F.lit(False))
    featured = F.coalesce(F.col("isfeaturedmerchant"), F.lit(False))
    agg = analysis.groupBy("sellerid").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(won).alias("wins"),
        F.count_if(featured).alias("featured_offers"))
    return agg.select("sellerid", "offers", "wins",
                      (F.col("wins") / F.col("offers")).alias("win_rate"), "featured_offers")


def _amounts(doc: str, path: str, field: str) -> Column:
    """The ``field`` amount of every element of the JSON list at ``path`` (as doubles)."""
    return F.transform(json_array(doc, path), lambda x: json_field(x, field, "double"))


def buybox_price_gap(msgs: DataFrame) -> DataFrame:
    """Per notification: lowest landed price reported, buy-box landed price, and the gap.

    One pass over the documents: each message's lists are reduced in place with
    higher-order functions (no flattening), then messages are aggregated per notification,
    with partial aggregation before the shuffle. Notifications without a lowest-price entry
    are left out; re-delivered copies change nothing."""
    lowest = _amounts("doc", f"{SUMMARY}.LowestPrices", "$.LandedPrice.Amount")
    summary_present = F.size(json_array("doc", SUMMARY)) > 0
    buybox = F.when(summary_present,
                    _amounts("doc", f"{SUMMARY}.BuyBoxPrices", "$.LandedPrice.Amount"))
    per_message = msgs.select(_notification_id().alias("notificationid"),
                              lowest.alias("lowest"), buybox.alias("buybox"))
    # Groups are filtered after aggregation on aggregated values (non-NULL ids, entries), so
    # no filter is pushed under the projection that parses the documents.
    agg = (per_message.groupBy("notificationid")
           .agg(F.count("notificationid").alias("ids"),
                F.sum(F.coalesce(F.size("lowest"), F.lit(0))).alias("entries"),
                F.min(F.array_min("lowest")).alias("lowest_landed"),
                F.min(F.array_min("buybox")).alias("buybox_landed")))
    return agg.where((F.col("ids") > 0) & (F.col("entries") > 0)).select(
        "notificationid", "lowest_landed", "buybox_landed",
        (F.col("buybox_landed") - F.col("lowest_landed")).alias("gap"))


def _landed(offer) -> Column:
    """Listing price plus shipping of one offer (NULL when either is missing)."""
    return (json_field(offer, "$.ListingPrice.Amount", "double")
            + json_field(offer, "$.Shipping.Amount", "double"))


def offer_price_position(msgs: DataFrame) -> DataFrame:
    """Per offer: its landed price (listing + shipping), the cheapest landed price among the
    offers of the same message, the message's buy-box landed price, how far the offer sits
    above the cheapest, and whether it won.

    The per-message minimum is taken over the offer list with higher-order functions before
    the list is flattened, so there is no window or join, and re-delivered copies are
    handled like any other message."""
    cheapest = F.array_min(F.transform(json_array("doc", OFFERS), _landed))
    buybox = F.array_min(_amounts("doc", f"{SUMMARY}.BuyBoxPrices", "$.LandedPrice.Amount"))
    o = _offers(msgs, notificationid=_notification_id(), cheapest_landed=cheapest,
                buybox_landed=buybox)
    landed = _landed(F.col("offer"))
    return o.select(
        "notificationid",
        json_text("offer", "$.SellerId").alias("sellerid"),
        landed.alias("landed_price"), "cheapest_landed", "buybox_landed",
        (landed - F.col("cheapest_landed")).alias("above_cheapest"),
        _get("offer", "$.IsBuyBoxWinner", "boolean").alias("isbuyboxwinner"))


def _event_day(text: Column) -> Column:
    return F.to_date(text.try_cast("timestamp_ntz"))


def daily_lowest_price_per_asin(rows: DataFrame) -> DataFrame:
    """Per product and event day: offers, distinct sellers and lowest listing price."""
    return rows.groupBy("asin", _event_day(F.col("eventtime")).alias("day")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("sellerid").alias("sellers"),
        F.min("listingpriceamount").alias("min_price"))


def distinct_sellers_per_asin_approx(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sellers per product from mergeable HLL sketches (one pass, partial
    aggregation before the shuffle, bounded memory per product). Small products are counted
    exactly: the sketch keeps exact hash lists until it grows; large ones have a relative
    standard error of about 1.04 / sqrt(2 ** lg_config_k) (0.8% at the default)."""
    # Sketches skip empty text, so an empty seller id is counted by its hash.
    seller = F.when(F.col("sellerid").isNotNull(), F.xxhash64("sellerid"))
    sketch = F.hll_sketch_agg(seller, lg_config_k)
    return rows.groupBy("asin").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_sellers"))


def notification_delay_daily(msgs: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: messages, greatest publish delay in whole seconds, late messages."""
    parsed = msgs.select(
        F.col("doc").isNotNull().alias("valid"),
        _get("doc", "$.EventTime", "timestamp").alias("event"),
        _get("doc", f"{METADATA}.PublishTime", "timestamp").alias("publish"))
    delay = F.timestamp_diff("SECOND", F.col("event"), F.col("publish"))
    exact_micros = F.timestamp_diff("MICROSECOND", F.col("event"), F.col("publish"))
    late = F.coalesce(exact_micros > late_after_seconds * 1_000_000, F.lit(False))
    # Unparseable bodies are left out by counting only valid rows and dropping days with
    # none afterwards; a filter on the document would parse every body twice.
    per_day = parsed.groupBy(F.to_date("event").alias("day")).agg(
        F.count_if("valid").alias("messages"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(late).alias("late"))
    return per_day.where(F.col("messages") > 0)


def offer_counts_by_channel(msgs: DataFrame) -> DataFrame:
    """Total and buy-box-eligible offer counts per condition and fulfillment channel.

    Both lists are flattened in one pass over the documents (tagged by kind) and summed in
    one aggregation, with partial aggregation before the shuffle; no join."""
    lists = F.array(
        F.struct(F.lit("offers").alias("kind"),
                 F.try_variant_get("doc", f"{SUMMARY}.NumberOfOffers", "variant").alias("list")),
        F.struct(F.lit("eligible").alias("kind"),
                 F.try_variant_get("doc", f"{SUMMARY}.NumberOfBuyBoxEligibleOffers",
                                   "variant").alias("list")))
    tagged = msgs.select(F.inline(lists))
    items = flatten_variant(tagged, F.col("list"), "item").drop("list")
    rows = items.select("kind",
                        json_text("item", "$.Condition").alias("condition"),
                        json_text("item", "$.FulfillmentChannel").alias("fulfillmentchannel"),
                        _get("item", "$.OfferCount", "bigint").alias("n"))
    agg = rows.groupBy("condition", "fulfillmentchannel").agg(
        F.sum(F.when(F.col("kind") == "offers", F.col("n"))).alias("offers"),
        F.sum(F.when(F.col("kind") == "eligible", F.col("n"))).alias("eligible"))
    return agg.select("condition", "fulfillmentchannel",
                      F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"),
                      F.coalesce("eligible", F.lit(0)).cast("bigint").alias("eligible"))


# -- checks ---------------------------------------------------------------------------------
def offer_checks(stage: DataFrame, sellers: DataFrame) -> list[Check]:
    """The suite for the feed, its views and the seller fact.

    ``stage`` is :func:`checked_messages`, best stored, since most checks read it."""
    winners = F.filter(json_array("doc", OFFERS), lambda o: _get(o, "$.IsBuyBoxWinner", "boolean"))
    notification, offers = src_notification(stage), offer_rows(stage)
    below_one = F.coalesce(F.col("listingpriceamount") < 1, F.lit(False))

    def null(model: str, table: DataFrame, column: str) -> Check:
        return Check(model, "not_null", column, table, F.col(column).isNull())

    return [
        Check("bb_raw", "unique", "message_id", violations=unique(stage, "message_id")),
        Check("bb_raw", "valid_json", "message_body", stage, F.col("reason").isNotNull()),
        Check("bb_raw", "single_winner", "message_body", stage, F.size(winners) > 1),
        null("src_notification", notification, "notificationid"),
        null("src_notification", notification, "asin"),
        Check("src_offerchange", "accepted_values", "itemcondition", violations=accepted_values(
            src_offerchange(stage), "itemcondition", ["new", "used"])),
        null("src_offers", offers, "sellerid"),
        Check("src_offers", "positive_value", "listingpriceamount", offers, below_one),
        Check("fct_sellers", "unique", "id", violations=unique(sellers, "id")),
        Check("fct_sellers", "unique", "surrogate_key", violations=unique(sellers, "surrogate_key")),
        null("fct_sellers", sellers, "surrogate_key"),
    ]
