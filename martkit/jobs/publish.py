"""Publish the sources and every model of both projects in a catalog.

Later sessions read ``raw.bb_raw``, ``src_offers``, ``fct_reviews`` and the others by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.json import accept_repeated_keys
from martkit.plans import offers as O
from martkit.plans import rentals as R
from martkit.plans import view_sql
from martkit.session import new_work_dir
from martkit.sources.catalog import load_calendar, read_table, table_path
from martkit.sources.published import PublishedModels
from martkit.sources.tables import TableStore

SOURCES = ("bb_raw", "raw_listings", "raw_hosts", "raw_reviews")
MESSAGES = "offer_messages"  # the parsed messages that the offer views share
VIEWS = ("src_notification", "src_offerchange", "src_products", "src_offers", "src_shipping",
         "src_analysis", "src_ranking", "src_notification_summary", "src_notification_lowestprices",
         "src_salesranking", "src_buyboxoffers", "dim_listings_cleansed", "dim_hosts_cleansed")
TABLES = ("dim_listings_w_hosts", "fct_reviews", "mart_fullmoon_reviews", "fct_sellers")


def publish_sources(sources: PublishedModels, data_dir: str) -> None:
    """Publish the raw tables of a folder under their own names."""
    for name in SOURCES:
        sources.publish_table(name, read_table(sources.spark, data_dir, name))


def publish_views(sources: PublishedModels, models: PublishedModels) -> None:
    """Publish thirteen views that read the published sources."""
    accept_repeated_keys(models.spark)  # the views keep this setting
    models.publish_view(MESSAGES, view_sql.parsed_messages(sources.full_name("bb_raw")))
    views = view_sql.offer_views(models.full_name(MESSAGES)) | view_sql.rental_views(
        sources.full_name("raw_listings"), sources.full_name("raw_hosts"))
    for name in VIEWS:
        models.publish_view(name, views[name])


def publish_tables(sources: PublishedModels, models: PublishedModels, calendar: DataFrame,
                   as_of: datetime) -> None:
    """Publish four stored tables, read from the published sources and views."""
    models.publish_table("dim_listings_w_hosts", R.dim_listings_w_hosts(
        models.read("dim_listings_cleansed"), models.read("dim_hosts_cleansed")))
    reviews = models.publish_table("fct_reviews", R.fct_reviews(R.src_reviews(
        sources.read("raw_reviews"))))
    models.publish_table("mart_fullmoon_reviews", R.mart_fullmoon_reviews(reviews, calendar))
    models.publish_table("fct_sellers", O.fct_sellers(models.read(MESSAGES), as_of))


@contextmanager
def parsed_once(models: PublishedModels) -> Iterator[None]:
    """Keep the parsed messages on the executors' disks while several models read them."""
    catalog, messages = models.spark.catalog, models.full_name(MESSAGES)
    catalog.cacheTable(messages, StorageLevel.DISK_ONLY)
    try:
        models.read(MESSAGES).count()  # fills the cache before several stages ask for it at once
        yield
    finally:
        catalog.uncacheTable(messages)


def row_counts(models: PublishedModels) -> dict[str, int]:
    """Rows of every published model, counted in one job."""
    counts = [models.read(name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("model"), "n")
              for name in (*VIEWS, *TABLES)]
    return {r["model"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()}


def publish_models(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 7, 1),
                   source_schema: str = "raw", schema: str = "default") -> DataFrame:
    """Publish everything, then count each model's rows, before and after the next batch of
    notifications arrives in ``raw.bb_raw``: views show it, tables keep their rows."""
    store = TableStore(spark, new_work_dir(spark, "published"))
    sources = PublishedModels(spark, TableStore(spark, store.path("raw")), source_schema)
    models = PublishedModels(spark, store, schema)
    publish_sources(sources, data_dir)
    publish_views(sources, models)
    with parsed_once(models):
        publish_tables(sources, models, load_calendar(spark, table_path(data_dir, "full_moon_dates")), as_of)
        before = row_counts(models)
    sources.append("bb_raw", read_table(spark, data_dir, "bb_raw_next"))
    with parsed_once(models):
        after = row_counts(models)
    return spark.createDataFrame(
        [(name, "view" if name in VIEWS else "table", before[name], after[name]) for name in before],
        "model string, kind string, row_count bigint, row_count_later bigint")
