"""Reports that bring listings and reviews together: the dashboard, and reviews with past terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import parse_money
from martkit.plans.rentals import FULL_MOON, cleansed_nights

_COUNTS = ["reviews", "negative", "moon", "moon_negative"]


def executive_dashboard(published: DataFrame, mart: DataFrame) -> DataFrame:
    """Listings, hosts, prices and negative reviews per room type and superhost flag.

    ``level`` tells what a row is grouped by: both columns, one of them, or neither ('total', which
    is always there). Reviews are counted per listing first and listings per host next, so the
    subtotals are made from few rows and a much reviewed listing needs no task of its own.
    """
    is_negative = F.coalesce(F.col("review_sentiment") == "negative", F.lit(False))
    is_moon = F.col("is_full_moon") == FULL_MOON
    per_listing = mart.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(is_negative).alias("negative"),
        F.count_if(is_moon).alias("moon"), F.count_if(is_moon & is_negative).alias("moon_negative"))
    groups = ["room_type", "host_is_superhost"]
    per_host = (published.join(per_listing, "listing_id", "left").groupBy(*groups, "host_id").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("price").alias("price"),
        F.count("price").alias("priced"), *[F.sum(c).alias(c) for c in _COUNTS]))
    # A row that counts nothing keeps the total of an empty table.
    nothing = published.sparkSession.range(1).select(F.lit(0).alias("listings"))
    sums = (per_host.unionByName(nothing, allowMissingColumns=True).cube(*groups).agg(
        F.grouping_id().alias("grouped"), F.sum("listings").alias("listings"),
        F.count_distinct("host_id").alias("hosts"), F.sum("price").alias("price"),
        F.sum("priced").alias("priced"), *[F.sum(c).alias(c) for c in _COUNTS]))
    level = F.element_at(F.array(*map(F.lit, (
        "room_type_superhost", "room_type", "superhost", "total"))), F.col("grouped").cast("int") + 1)
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return sums.where((F.col("listings") > 0) | (F.col("grouped") == 3)).select(
        level.alias("level"), *groups, "listings", "hosts", share("price", "priced").alias("avg_price"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        share("negative", "reviews").alias("negative_share"),
        share("moon_negative", "moon").alias("full_moon_negative_share"))


def reviews_with_listing_version(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Every review with the listing's terms at the time it was posted.

    The version is the one valid at ``review_date``; its columns are NULL where there is none.
    Versions of one listing don't overlap, so no review is repeated. Spark may split the reviews of
    a much reviewed listing over several tasks, as only its few versions are copied.
    """
    versions = history.select(
        F.col("id").alias("of_listing"), "scd_id", "valid_from", "valid_to", "room_type",
        cleansed_nights(), parse_money("price").alias("price"))
    valid = ((F.col("listing_id") == F.col("of_listing")) & (F.col("valid_from") <= F.col("review_date"))
             & (F.col("valid_to").isNull() | (F.col("review_date") < F.col("valid_to"))))
    return fct.join(versions, valid, "left").select(
        *fct.columns, "scd_id", "valid_from", "room_type", "minimum_nights", "price")
