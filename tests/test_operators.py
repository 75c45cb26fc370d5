"""Operators on small hand-built inputs, including NULL keys, repeats and hot keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martkit.operators import quality as Q
from martkit.operators.nested import flatten_product
from martkit.operators.relational import flag_calendar, orphans


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            key = "hot"            # one key holds a third of all rows
        elif i % 50 == 1:
            key = None             # NULL keys form their own group
        else:
            key = f"k{rnd.randint(0, 40)}"
        rows.append((i, key, rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 5)))
    return spark.createDataFrame(rows, "id int, grp string, txt string, v int")


def test_flatten_product_pairs_within_rows(spark):
    df = spark.createDataFrame([(1, [1, 2], [10, 20, 30]), (2, [1, 2], []), (3, None, [1])],
                               "m int, a array<int>, b array<int>")
    got = flatten_product(df, F.col("a"), "x", F.col("b"), "y")
    assert got.groupBy("m").count().collect() == [(1, 6)] or \
        {r["m"]: r["count"] for r in got.groupBy("m").count().collect()} == {1: 6}


def test_flag_calendar_day_after(spark):
    cal = spark.createDataFrame([(dt.date(2024, 9, 18),), (dt.date(2024, 9, 18),)], "d date")
    times = [dt.datetime(2024, 9, 18, 23, 59), dt.datetime(2024, 9, 19, 0, 0),
             dt.datetime(2024, 9, 19, 23, 59), dt.datetime(2024, 9, 20, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = flag_calendar(df, "ts", cal, "d", "flag", "yes", "no").orderBy("ts").collect()
    assert [r["flag"] for r in got] == ["no", "yes", "yes", "no"]


def test_orphans_skips_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 11)], "id int, p int")
    parent = spark.createDataFrame([(10,), (None,)], "p int")
    assert [r["id"] for r in orphans(child, "p", parent, "p").collect()] == [3]


T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
AS_OF = dt.datetime(2024, 3, 1)
SCHEMA = "id int, name string, updated_at timestamp_ntz"


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, 0.5, "t"), (1, None, "T"), (None, 2.0, None), (None, 1.0, "f")],
                               "k int, price double, flag string")
    assert [tuple(r) for r in Q.unique(df, "k").collect()] == [(1, 2)]
    assert Q.not_null(df, "k").count() == 2
    assert [tuple(r) for r in Q.accepted_values(df, "flag", ["t", "f"]).collect()] == [("T", 1)]
    assert [r["price"] for r in Q.positive_value(df, "price").collect()] == [0.5]
    assert Q.no_nulls_in_columns(df).count() == 3


def test_freshness_grades(spark):
    as_of = dt.datetime(2024, 1, 2, 0, 0, 0)
    grades = []
    for age in [3600, 3601, 86400, 86401]:
        df = spark.createDataFrame([(as_of - dt.timedelta(seconds=age),)], "ts timestamp_ntz")
        grades.append(Q.freshness(df, "ts", as_of).first()["status"])
    assert grades == ["pass", "warn", "warn", "error"]
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert Q.freshness(empty, "ts", as_of).first()["status"] == "error"


def test_distribution_checks(spark):
    df = spark.createDataFrame([(12.35,), (45.0,), (90.0,), (600.0,), (None,)], "price double")
    q = Q.quantile_between(df, "price", 0.99, 50, 500).first()
    assert q["quantile"] == pytest.approx(584.7) and q["status"] == "fail"
    m = Q.max_between(df, "price", high=500).first()
    assert m["max_price"] == 600.0 and m["status"] == "fail"


def test_run_checks_reports_in_suite_order(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (2, -1)], "k int, n int")
    suite = [
        Q.Check("m", "unique", "k", violations=Q.unique(df, "k")),
        Q.Check("m", "not_null", "n", table=df, predicate=F.col("n").isNull()),
        Q.Check("m", "positive_value", "n", table=df,
                predicate=Q.ROW_RULES["positive_value"](F.col("n"))),
        Q.Check("m", "sample", None, table=df, predicate=F.lit(True), limit=2, blocking=False),
    ]
    rows = [tuple(r) for r in Q.run_checks(suite).collect()]
    assert rows == [("m", "unique", "k", 1, "fail", True), ("m", "not_null", "n", 1, "fail", True),
                    ("m", "positive_value", "n", 1, "fail", True),
                    ("m", "sample", None, 2, "fail", False)]


def test_user_row_rule(spark):
    @Q.row_rule("starts_with_x")
    def _rule(c):
        return c.startswith("x")

    df = spark.createDataFrame([("xa",), ("b",), (None,)], "s string")
    assert Q.rule_violations(df, "starts_with_x", "s").count() == 1


def test_flatten_variant_list_shapes(spark):
    from martkit.functions import parse_document
    from martkit.operators.nested import flatten_variant

    bodies = ['[1, {"a": 2}, null]', '{"a": 1, "b": 2}', '"text"', "{}", "[]", "null", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    docs = df.select("i", parse_document("body").alias("v"))
    flat = flatten_variant(docs, F.col("v"), "e", "pos")
    got = sorted((r["i"], r["pos"], r["e"] is not None) for r in flat.collect())
    # array: three elements (JSON null kept as an element); object, scalar, {}: one each
    assert got == [(0, 0, True), (0, 1, True), (0, 2, True), (1, 0, True), (2, 0, True), (3, 0, True)]
    strict = flatten_variant(docs, F.col("v"), "e", "pos", wrap_single=False)
    assert sorted(r["i"] for r in strict.collect()) == [0, 0, 0]
