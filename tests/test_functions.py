"""Column helpers and JSON field access on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions import (
    as_array,
    greatest_strict,
    json_field,
    json_text,
    parse_document,
    parse_money,
    surrogate_key,
    timestamp_text,
)


def test_parse_money(spark):
    texts = ["$90.00", "$12.345", "$1,200.00", " $85.00 ", "USD 85.00", "", None, "$-5",
             "$123456789.00", "$.5", "$$7", "\t$3.10\n", "12.", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = [r[0] for r in df.select(parse_money("price")).collect()]
    assert got == [Decimal("90.00"), Decimal("12.35"), None, Decimal("85.00"), None, None, None,
                   Decimal("-5.00"), None, Decimal("0.50"), Decimal("7.00"), Decimal("3.10"),
                   Decimal("12.00"), None]


def test_parse_money_strict_raises(spark):
    df = spark.createDataFrame([("$1,200.00",)], "price string")
    with pytest.raises(Exception):
        df.select(parse_money("price", strict=True)).collect()


def test_surrogate_key_matches_known_digest(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 1, 2, 3, 4, 5), None, "ok")],
                               "a bigint, b timestamp_ntz, c string, d string")
    key = surrogate_key(F.col("a").cast("string"), timestamp_text("b"), F.col("c"), F.col("d"))
    assert df.select(key).first()[0] == "4f404ae33ed6d40dbafe1bad507e1ade"


def test_greatest_strict_is_null_when_any_input_is_null(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([(t1, t2), (t1, None), (None, None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(greatest_strict("a", "b")).collect()] == [t2, None, None]


def _docs(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    return df.select("i", parse_document("body").alias("doc")).orderBy("i")


def test_as_array_flattening_counts(spark):
    # object, two-element array, empty array, JSON null, missing key
    bodies = ['{"a": {"k": 1}}', '{"a": [1, 2]}', '{"a": []}', '{"a": null}', '{"b": 1}']
    docs = _docs(spark, bodies)
    exploded = docs.select("i", F.explode(as_array(F.try_variant_get("doc", "$.a", "variant"))))
    counts = {r["i"]: r["count"] for r in exploded.groupBy("i").count().collect()}
    assert [counts.get(i, 0) for i in range(5)] == [1, 2, 0, 0, 0]


def test_json_field_types(spark):
    body = ('{"n": 97.5, "m": -24.5, "t": "true", "b": true, "Key": 1, "s": "1.0", '
            '"ts": "2025-01-05T20:33:29.348Z", "x": "yes", "o": {"k": 2}}')
    doc = _docs(spark, [body])
    row = doc.select(
        json_field("doc", "$.n", "bigint").alias("n"),
        json_field("doc", "$.m", "bigint").alias("m"),
        json_text("doc", "$.b").alias("b_text"),
        json_field("doc", "$.t", "boolean").alias("t_bool"),
        json_field("doc", "$.x", "boolean").alias("x_bool"),
        json_field("doc", "$.key", "bigint").alias("wrong_case"),
        json_field("doc", "$.s", "double").alias("s"),
        json_field("doc", "$.ts", "timestamp").alias("ts"),
        json_text("doc", "$.o").alias("o")).first()
    assert row["n"] == 98 and row["m"] == -25
    assert row["b_text"] == "true" and row["t_bool"] is True and row["x_bool"] is None
    assert row["wrong_case"] is None and row["s"] == 1.0
    assert row["ts"] == dt.datetime(2025, 1, 5, 20, 33, 29, 348000)
    assert row["o"] is None


def test_parse_document_handles_unusable_bodies(spark):
    # made-up bodies: padded, blank, truncated and NULL
    docs = _docs(spark, ['  {"a": 1}\n', "   ", '{"a": ', None, ""])
    assert [r["doc"] is None for r in docs.collect()] == [False, True, True, True, True]


def test_timestamp_literal_ignores_session_time_zone(spark):
    from martkit.functions import timestamp_literal

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        value = spark.range(1).select(timestamp_literal(dt.datetime(2026, 7, 1))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert value == dt.datetime(2026, 7, 1)


def test_timestamp_text_is_zone_free(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    # 02:30 on 2024-03-10 does not exist in Los Angeles (clocks jump from 02:00 to 03:00)
    rows = [(dt.datetime(2024, 3, 10, 2, 30, 0),), (dt.datetime(2024, 1, 2, 3, 4, 5, 123456),),
            (dt.datetime(2024, 1, 2, 3, 4, 5, 100000),), (None,)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(rows, "ts timestamp_ntz")
        got = [r[0] for r in df.select(timestamp_text("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2024-03-10 02:30:00.000", "2024-01-02 03:04:05.123", "2024-01-02 03:04:05.100", None]


def test_only_one_whole_document_is_valid(spark):
    from martkit.plans.offers import messages, src_offerchange, validate_messages

    def body(asin):
        return ('{"Payload": {"AnyOfferChangedNotification": {"OfferChangeTrigger": {"ASIN": "%s"}}}}'
                % asin)

    # made-up bodies: left-over text, two documents glued together, a repeated key
    bodies = {"good": body("A"), "text": body("A") + " garbage", "glued": body("A") + body("B"),
              "brace": body("A") + "}", "comma": body("A") + ",", "listed": body("A") + ',"~end"',
              "repeat": '{"a": 1, ' + body("A")[1:-1] + ', "a": 2}', "null": "null"}
    raw = spark.createDataFrame(list(bodies.items()), "message_id string, message_body string")
    bad = {r["message_id"] for r in validate_messages(raw).collect()}
    assert bad == {"text", "glued", "brace", "comma", "listed"}
    docs = messages(raw)
    assert {r["message_id"] for r in docs.where("doc is not null").collect()} == set(bodies) - bad
    assert [r["asin"] for r in src_offerchange(docs).where("asin is not null").collect()] == ["A", "A"]


def test_values_of_the_wrong_kind_are_null(spark):
    doc = '{"t": true, "n": "NaN", "i": "Infinity", "d": "12.5d", "p": "12.5", "o": {}, "s": "{x"}'
    row = _docs(spark, [doc]).select(
        *[json_field("doc", f"$.{k}", "double").alias(k) for k in "tnidpo"],
        json_text("doc", "$.o").alias("o_text"), json_text("doc", "$.s").alias("s_text")).first()
    assert row.asDict() == {"t": None, "n": None, "i": None, "d": None, "p": 12.5, "o": None,
                            "o_text": None, "s_text": "{x"}


def test_an_empty_seller_id_is_a_seller(spark):
    from martkit.plans.offers import distinct_sellers_per_asin_approx

    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", ""), ("c", "x"), ("c", "x")],
                                 "asin string, sellerid string")
    found = {r["asin"]: r["approx_sellers"] for r in distinct_sellers_per_asin_approx(rows).collect()}
    assert found == {"a": 1.0, "b": 0.0, "c": 2.0}
