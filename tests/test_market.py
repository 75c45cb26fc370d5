"""Price changes, buy-box periods and sales ranks against brute force over the JSON bodies."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from martkit.operators.previous import with_previous
from martkit.plans import market
from martkit.plans.offers import messages
from tests.compare import assert_same_rows

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
HOT = "B0HOT"


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Small tables stay spread over tasks, so that groups reach over their edges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def made_up_notifications() -> list[tuple[str, str]]:
    """One product holds two thirds of all rows; times repeat, and values are missing or odd."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        at = (datetime(2026, 1, 1) + timedelta(hours=rng.randrange(400))).isoformat() + "Z"
        offers = [{"SellerId": rng.choice(["s1", "s2", "s3", None]),
                   "IsBuyBoxWinner": rng.choice([True, False, False, "true", None]),
                   "ListingPrice": {"Amount": rng.choice([5, 5, 6.5, "7.25", None])},
                   "Shipping": {"Amount": 0.5}} for _ in range(rng.randrange(4))]
        trigger = {"ASIN": rng.choice([HOT, HOT, HOT, HOT, "B0COLD", None]),
                   "MarketplaceId": rng.choice(["m", "m", "m", None]), "ItemCondition": "new"}
        ranks = [{"ProductCategoryId": rng.choice(["c1", None]), "Rank": rng.choice([3, 9, 12, None])}
                 for _ in range(rng.randrange(3))]
        body = {"EventTime": rng.choice([at] * 9 + [None]), "Payload": {"AnyOfferChangedNotification": {
            "OfferChangeTrigger": [trigger] if i % 7 == 0 else trigger,
            "Offers": rng.choice([offers] * 8 + [None]), "Summary": {"SalesRankings": ranks}}}}
        rows += [(f"m{i:03}", json.dumps(body))] * (2 if i % 10 == 0 else 1)
    return rows + [("bad", "{"), ("none", None)]


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001"])
def feed(spark, data_dirs, request):
    if request.param == "made up":
        raw = spark.createDataFrame(made_up_notifications(), "message_id string, message_body string")
    else:
        raw = spark.read.parquet(*[f"{data_dirs[request.param]}/{t}.parquet" for t in ("bb_raw", "bb_raw_next")])
    return messages(raw), notifications(raw.collect())


def number(value):
    text = json.dumps(value) if isinstance(value, (int, float)) else value
    return float(text) if isinstance(text, str) and NUMBER.fullmatch(text) else None


def notifications(rows) -> list[dict]:
    """Each usable message once, with its product, time, offers and sales ranks."""
    found = []
    for message_id, body in dict(map(tuple, rows)).items():
        try:
            doc = json.loads(body or "")
        except ValueError:
            continue
        part = doc["Payload"]["AnyOfferChangedNotification"]
        trigger = part["OfferChangeTrigger"]
        trigger = trigger[0] if isinstance(trigger, list) else trigger
        if trigger.get("ASIN") is None or doc.get("EventTime") is None:
            continue
        found.append({
            "id": message_id, "at": datetime.fromisoformat(doc["EventTime"]).replace(tzinfo=None),
            "product": (trigger["ASIN"], trigger.get("MarketplaceId"), trigger.get("ItemCondition")),
            "offers": part.get("Offers") or [],
            "ranks": (part.get("Summary") or {}).get("SalesRankings") or []})
    return sorted(found, key=lambda n: (n["at"], n["id"]))


def winner(notification: dict) -> dict | None:
    return next((o for o in notification["offers"] if o.get("IsBuyBoxWinner") in (True, "true")), None)


def test_latest_states(feed):
    msgs, expected = feed
    latest = {n["product"]: n for n in expected}
    rows = []
    for product, n in latest.items():
        won = winner(n) or {}
        amount = lambda key: number((won.get(key) or {}).get("Amount"))
        rows.append((*product, n["at"], n["id"], len(n["offers"]), won.get("SellerId"),
                     amount("ListingPrice"), amount("Shipping")))
    assert_same_rows(market.latest_states(market.buybox_states(msgs)).collect(), rows)


def test_seller_price_changes(feed):
    msgs, expected = feed
    last, rows = {}, []
    for n in expected:
        prices = defaultdict(list)
        for offer in n["offers"]:
            price = number(offer["ListingPrice"]["Amount"])
            if offer["SellerId"] is not None and price is not None:
                prices[offer["SellerId"]].append(price)
        for seller, found in prices.items():
            before, last[seller, n["product"]] = last.get((seller, n["product"])), (n["at"], min(found))
            if before and before[1] != min(found):
                rows.append((seller, *n["product"], n["id"], before[0], n["at"], before[1], min(found)))
    assert rows
    assert_same_rows(market.seller_price_changes(msgs).collect(), rows)


def test_buybox_reigns(feed):
    msgs, expected = feed
    by_product = defaultdict(list)
    for n in expected:
        by_product[n["product"]].append((n["at"], (winner(n) or {}).get("SellerId")))
    rows = []
    for product, found in by_product.items():
        runs = []
        for at, seller in found:
            if runs and runs[-1][0] == seller:
                runs[-1][1] += 1
            else:
                if runs:
                    runs[-1][3] = at
                runs.append([seller, 1, at, None])
        held = [run for run in runs if run[0] is not None]
        rows += [(*product, i + 1, *run) for i, run in enumerate(held)]
    assert rows
    assert_same_rows(market.buybox_reigns(msgs).collect(), rows)


def test_sales_rank_daily(feed):
    msgs, expected = feed
    days = defaultdict(dict)
    for n in expected:
        ranks = defaultdict(list)
        for entry in n["ranks"]:
            if entry["Rank"] is not None:
                ranks[entry["ProductCategoryId"]].append(entry["Rank"])
        for category, found in ranks.items():
            days[(*n["product"][:2], category)][n["at"].date()] = min(found)
    rows = []
    for group, closing in days.items():
        before = (None, None)
        for day, rank in sorted(closing.items()):
            rows.append((*group, day, rank, *before, before[0] and rank - before[1]))
            before = (day, rank)
    assert rows
    assert_same_rows(market.sales_rank_daily(msgs).collect(), rows)


def test_previous_row_equals_lag(spark):
    """Most rows share one group; groups and values may be null, and a null value is handed on."""
    rng = random.Random(2)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), i, rng.choice([None, i])) for i in range(5000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i long, v long")
    got = with_previous(df, [F.col("i").asc()], ["g"], {"before": "v", "at": "i"})
    lag = df.selectExpr("*", "lag(v) over (partition by g order by i) as before",
                        "lag(i) over (partition by g order by i) as at")
    assert_same_rows(got.collect(), lag.collect())
    assert with_previous(df.where("false"), [F.col("i").asc()], ["g"], {"before": "v"}).count() == 0
