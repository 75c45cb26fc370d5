"""The dashboard, reviews with past listing terms, and changes between builds, on rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martkit.jobs.rentals import replace_published_listings
from martkit.operators.compare import compare_tables
from martkit.plans import listing_reports as reports
from martkit.session import new_work_dir
from martkit.sources.tables import TableStore

PUBLISHED = ("listing_id long, room_type string, price decimal(10,2), host_id long, "
             "host_is_superhost string")
MART = "listing_id long, review_sentiment string, is_full_moon string"
MOON, NO_MOON = "full moon", "not full moon"


def rows(frame) -> set[tuple]:
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_dashboard_has_all_levels(spark):
    published = spark.createDataFrame([
        (1, "Tent", Decimal("10.00"), 7, "t"), (2, "Tent", None, 7, "t"), (3, "Tent", None, None, None),
        (4, None, Decimal("30.00"), 8, "t")], PUBLISHED)
    mart = spark.createDataFrame([
        (1, "negative", MOON), (1, "negative", MOON), (1, "positive", MOON), (1, None, NO_MOON),
        (4, "Negative", NO_MOON), (9, "negative", MOON), (None, "negative", MOON)], MART)
    third = 2 / 3
    assert rows(reports.executive_dashboard(published, mart)) == {
        ("room_type_superhost", "Tent", "t", 2, 1, 10.0, 4, 0.5, third),
        ("room_type_superhost", "Tent", None, 1, 0, None, 0, None, None),
        ("room_type_superhost", None, "t", 1, 1, 30.0, 1, 0.0, None),
        ("room_type", "Tent", None, 3, 1, 10.0, 4, 0.5, third),
        ("room_type", None, None, 1, 1, 30.0, 1, 0.0, None),
        ("superhost", None, "t", 3, 2, 20.0, 5, 0.4, third),
        ("superhost", None, None, 1, 0, None, 0, None, None),
        ("total", None, None, 4, 2, 20.0, 5, 0.4, third)}
    assert rows(reports.executive_dashboard(published.limit(0), mart)) == {
        ("total", None, None, 0, 0, None, 0, None, None)}


def test_reviews_take_the_version_of_their_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    history = spark.createDataFrame([
        (1, "Tent", 0, "$5", "a", day(2), day(4)), (1, "Tent", 2, "$6.5", "b", day(4), None),
        (2, "Tent", 3, "USD 7", "c", None, None), (3, None, -1, None, "d", day(1), day(3))],
        "id long, room_type string, minimum_nights long, price string, scd_id string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz")
    fct = spark.createDataFrame(
        [(1, day(1)), (1, day(2)), (1, day(2)), (1, day(4)), (1, day(9)), (2, day(5)), (3, day(2)),
         (3, day(3)), (None, day(3)), (8, day(3))], "listing_id long, review_date timestamp_ntz")
    none = (None,) * 5
    first, second = ("a", day(2), "Tent", 1, Decimal("5.00")), ("b", day(4), "Tent", 2, Decimal("6.50"))
    got = [tuple(r) for r in reports.reviews_with_listing_version(fct, history).collect()]
    assert sorted(got, key=str) == sorted([
        (1, day(1), *none), (1, day(2), *first), (1, day(2), *first), (1, day(4), *second),
        (1, day(9), *second), (2, day(5), *none), (3, day(2), "d", day(1), None, -1, None),
        (3, day(3), *none), (None, day(3), *none), (8, day(3), *none)], key=str)


BUILD = "listing_id long, name string, price decimal(10,2), updated_at timestamp_ntz"
AT = dt.datetime(2026, 1, 1, 8, 30)
OLD = [(1, "a", Decimal("5.00"), AT), (2, "b", None, AT), (3, "", Decimal("1.00"), None), (4, "d", None, None)]
NEW = [(1, "A", Decimal("5.50"), AT), (2, "b", None, AT), (3, None, Decimal("1.00"), AT), (5, "e", None, None)]
CHANGES = {(1, "changed", "name", "a", "A"), (1, "changed", "price", "5.00", "5.50"),
           (3, "changed", "name", "", None),
           (3, "changed", "updated_at", None, "2026-01-01 08:30:00.000"),
           (4, "removed", None, None, None), (5, "added", None, None, None)}


def test_changes_between_builds(spark):
    old, new = spark.createDataFrame(OLD, BUILD), spark.createDataFrame(NEW, BUILD)
    assert rows(compare_tables(old, new, "listing_id")) == CHANGES
    assert rows(compare_tables(old, old, "listing_id")) == set()
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(compare_tables(new, old, "listing_id")) == {
        (key, swap[change], column, b, a) for key, change, column, a, b in CHANGES}


def test_changes_are_reported_before_listings_are_replaced(spark):
    store = TableStore(spark, new_work_dir(spark, "builds"))
    first = replace_published_listings(store, spark.createDataFrame(OLD, BUILD))
    assert rows(first.select("listing_id", "change")) == {(i, "added") for i in (1, 2, 3, 4)}
    assert rows(replace_published_listings(store, spark.createDataFrame(NEW, BUILD))) == CHANGES
    assert rows(store.read("dim_listings_w_hosts")) == set(NEW)
