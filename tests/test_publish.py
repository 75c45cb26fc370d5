"""Models published in a catalog: by name from another session, fresh views, kept tables."""

from __future__ import annotations

import pytest

from martkit.jobs import offers, publish, rentals
from martkit.session import new_work_dir
from martkit.sources.published import NameTakenError, PublishedModels
from martkit.sources.tables import TableStore
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def published(spark, data_dirs, request):
    data_dir = data_dirs[request.param]
    report = publish.publish_models(spark, data_dir, source_schema="raw_test", schema="models_test")
    return data_dir, {r["model"]: r for r in report.collect()}


def test_counts_before_and_after_new_notifications(spark, published):
    data_dir, report = published
    assert len(report) == 17
    expected = {name: getattr(offers, name)(spark, data_dir).count()
                for name in ("src_offers", "src_products", "src_buyboxoffers", "src_salesranking")}
    assert {name: report[name]["row_count"] for name in expected} == expected
    for name, row in report.items():
        grows = row["kind"] == "view" and name.startswith("src_")
        assert (row["row_count_later"] > row["row_count"]) == grows, name


@pytest.mark.parametrize("name", publish.VIEWS)
def test_another_session_reads_the_views(spark, published, name):
    """The source holds both batches by now, and each view equals the model built from them."""
    data_dir, _ = published
    other = spark.newSession()
    source = other.table("raw_test.bb_raw")
    plan = getattr(offers.O, name, None)
    expected = (plan(offers.O.messages(source)) if plan else getattr(rentals, name)(other, data_dir))
    view = other.table(f"models_test.{name}")
    assert view.columns == expected.columns
    assert [f.dataType for f in view.schema] == [f.dataType for f in expected.schema]
    assert_same_rows(view.collect(), expected.collect(), context=name)


def test_views_accept_repeated_keys_in_a_new_session(spark):
    """A made-up body that repeats a key; the last value counts."""
    store = TableStore(spark, new_work_dir(spark, "repeated"))
    sources, models = (PublishedModels(spark, store, s) for s in ("raw_keys", "models_keys"))
    body = '{"NotificationMetadata": {"PublishTime": "a", "PublishTime": "b"}}'
    rows = [("1", body), ("2", body + " x"), ("3", '{"a":1},"~end"] x'), ("4", None), ("5", " ")]
    sources.publish_table("bb_raw", spark.createDataFrame(rows, "message_id string, message_body string"))
    publish.accept_repeated_keys(spark)
    models.publish_view("m", publish.view_sql.parsed_messages(sources.full_name("bb_raw")))
    models.publish_view("v", publish.view_sql.offer_views(models.full_name("m"))["src_offerchange"])
    other = spark.newSession()
    assert {r["message_id"] for r in other.sql("select * from models_keys.m where doc is not null").collect()} == {"1"}
    assert sorted(str(r["publishtime"]) for r in other.table("models_keys.v").collect()) == [
        "None", "None", "None", "None", "b"]


def test_offer_views_read_cached_messages(spark, published):
    """Once the parsed messages are cached, no offer view goes back to the raw ones."""
    spark.catalog.cacheTable("models_test.offer_messages")
    try:
        for name in publish.VIEWS[:11]:
            plan = spark.table(f"models_test.{name}")._jdf.queryExecution().withCachedData().toString()
            assert "InMemoryRelation" in plan and "Relation spark_catalog.raw_test.bb_raw" not in plan, name
    finally:
        spark.catalog.uncacheTable("models_test.offer_messages")


def test_publishing_twice_gives_the_same(spark, data_dirs):
    data_dir = data_dirs["sf0.001"]
    names = {"source_schema": "raw_twice", "schema": "models_twice"}
    first = publish.publish_models(spark, data_dir, **names).collect()
    assert publish.publish_models(spark, data_dir, **names).collect() == first


def test_names_of_others_are_not_taken(spark, data_dirs):
    store = TableStore(spark, new_work_dir(spark, "taken"))
    models = PublishedModels(spark, store, "taken")
    spark.range(3).write.saveAsTable("taken.own")
    with pytest.raises(NameTakenError):
        models.publish_table("own", spark.range(1))
    with pytest.raises(NameTakenError):
        models.publish_view("own", "select 1")
    assert spark.table("taken.own").count() == 3
