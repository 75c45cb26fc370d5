"""How products, prices and buy boxes move from one notification to the next.

A product is one (asin, marketplace, condition) of a change trigger. Notifications without a product
or an event time say nothing about either and are left out. Re-delivered copies change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.json import json_array, json_field, json_text
from martkit.operators.nested import flatten_variant
from martkit.operators.numbering import number_rows
from martkit.operators.previous import with_previous
from martkit.plans.offers import OFFERS, SUMMARY, TRIGGER
from martkit.session import store

PRODUCT = ["asin", "marketplaceid", "itemcondition"]
IN_TIME = ("eventtime", "message_id")


def _per_trigger(msgs: DataFrame, **fields: Column) -> DataFrame:
    """A row for each trigger of every message: its product, its event time and ``fields``."""
    narrow = msgs.select("message_id", json_field("doc", "$.EventTime", "timestamp").alias("eventtime"),
                         F.try_variant_get("doc", F.lit(TRIGGER), "variant").alias("_triggers"),
                         *[column.alias(name) for name, column in fields.items()])
    return flatten_variant(narrow, F.col("_triggers"), "trigger").select(
        "message_id", "eventtime", json_text("trigger", "$.ASIN").alias("asin"),
        json_text("trigger", "$.MarketplaceId").alias("marketplaceid"),
        json_text("trigger", "$.ItemCondition").alias("itemcondition"), *fields)


def _usable(rows: DataFrame, *also: str) -> DataFrame:
    """Leave out rows with nulls in what orders them.

    A generator does it, as a filter would be pushed down and parse every document again.
    """
    complete = F.col("asin").isNotNull() & F.col("eventtime").isNotNull()
    for column in also:
        complete = complete & F.col(column).isNotNull()
    row = F.when(complete, F.struct(*rows.columns))
    return rows.select(F.inline(F.array_compact(F.array(row))))


def buybox_states(msgs: DataFrame) -> DataFrame:
    """Per notification and product: the number of offers and the one that won the buy box."""
    offers = json_array("doc", OFFERS)
    winner = F.get(F.filter(offers, lambda o: json_field(o, "$.IsBuyBoxWinner", "boolean")), F.lit(0))
    rows = _per_trigger(msgs, offers=F.greatest(F.size(F.coalesce(offers, F.array().cast(
        "array<variant>"))), F.lit(0)).cast("long"), winner=winner)
    return _usable(rows.select(
        *PRODUCT, *IN_TIME, "offers", json_text("winner", "$.SellerId").alias("winner_sellerid"),
        json_field("winner", "$.ListingPrice.Amount", "double").alias("winner_price"),
        json_field("winner", "$.Shipping.Amount", "double").alias("winner_shipping")))


def latest_states(states: DataFrame) -> DataFrame:
    """The state of each product after its last notification.

    Applying it to states that were merged before changes nothing, whatever their order.
    """
    values = [c for c in states.columns if c not in PRODUCT]
    latest = F.max_by(F.struct(*values), F.struct(*IN_TIME))
    return states.groupBy(*PRODUCT).agg(latest.alias("latest")).select(*PRODUCT, "latest.*")


def seller_price_changes(msgs: DataFrame) -> DataFrame:
    """Each change of a seller's lowest price for a product between consecutive notifications."""
    series = ["sellerid", *PRODUCT]
    rows = _per_trigger(msgs, _offers=F.try_variant_get("doc", F.lit(OFFERS), "variant"))
    offers = flatten_variant(rows, F.col("_offers"), "offer").select(
        json_text("offer", "$.SellerId").alias("sellerid"), *PRODUCT, *IN_TIME,
        json_field("offer", "$.ListingPrice.Amount", "double").alias("price"))
    prices = (_usable(offers, "sellerid", "price").groupBy(*series, *IN_TIME)
              .agg(F.min("price").alias("new_price")))
    moved = with_previous(prices, [F.col(c).asc() for c in IN_TIME], series,
                          {"previous_eventtime": "eventtime", "old_price": "new_price"})
    return moved.where("new_price <> old_price").select(
        *series, "message_id", "previous_eventtime", "eventtime", "old_price", "new_price")


def buybox_reigns(msgs: DataFrame) -> DataFrame:
    """Each unbroken run of notifications in which one seller held a product's buy box."""
    held = (buybox_states(msgs).groupBy(*PRODUCT, *IN_TIME)
            .agg(F.first("winner_sellerid").alias("sellerid")))
    order = [F.col(c).asc() for c in IN_TIME]
    numbered = number_rows(held, order, PRODUCT, name="n")
    # Stored, since both the changes of holder and the counts are read from it.
    known = store(with_previous(numbered, order, PRODUCT, {"n_before": "n", "holder": "sellerid"}),
                  "holders")
    changes = known.where(F.col("n_before").isNull() | ~F.col("sellerid").eqNullSafe(F.col("holder")))
    # Backwards in time, the change before is the one that ended the run.
    runs = with_previous(changes.drop("n_before", "holder"), [F.col("n").desc()], PRODUCT,
                         {"next_n": "n", "ended_at": "eventtime"})
    totals = known.groupBy(*PRODUCT).agg(F.max("n").alias("total")).select(
        *[F.col(c).alias(f"of_{c}") for c in PRODUCT], "total")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in PRODUCT]
    last = runs.where("next_n is null").join(totals, same).withColumn(
        "next_n", F.col("total") + 1).select(*runs.columns)
    reigns = runs.where("next_n is not null").unionByName(last).where("sellerid is not null")
    return number_rows(reigns, [F.col("n").asc()], PRODUCT, name="reign").select(
        *PRODUCT, "reign", "sellerid", (F.col("next_n") - F.col("n")).alias("notifications"),
        F.col("eventtime").alias("started_at"), "ended_at")


def sales_rank_daily(msgs: DataFrame) -> DataFrame:
    """The last sales rank of each product, category and day, and its change."""
    group = ["asin", "marketplaceid", "productcategoryid"]
    rows = _per_trigger(msgs, _ranks=F.try_variant_get("doc", F.lit(f"{SUMMARY}.SalesRankings"), "variant"))
    ranks = flatten_variant(rows, F.col("_ranks"), "item").select(
        "asin", "marketplaceid", json_text("item", "$.ProductCategoryId").alias("productcategoryid"),
        *IN_TIME, json_field("item", "$.Rank", "bigint").alias("rank"))
    closing = F.max_by("rank", F.struct(*IN_TIME, -F.col("rank")))
    days = (_usable(ranks, "rank").groupBy(*group, F.to_date("eventtime").alias("day"))
            .agg(closing.alias("closing_rank")))
    return with_previous(days, [F.col("day").asc()], group,
                         {"previous_day": "day", "previous_rank": "closing_rank"}).withColumn(
        "rank_change", F.col("closing_rank") - F.col("previous_rank"))
