"""Rental marketplace models: listings, hosts, reviews and the full-moon analysis.

Each model is a function from DataFrames to a DataFrame, so stages stay lazy and Catalyst
inlines, prunes and pushes filters through the whole chain.

Lineage::

    raw_listings -> src_listings -> dim_listings_cleansed --+-> dim_listings_w_hosts
    raw_hosts    -> src_hosts    -> dim_hosts_cleansed -----+
    raw_reviews  -> src_reviews  -> fct_reviews --+-> mart_fullmoon_reviews -> full_moon_no_sleep
    full-moon calendar ---------------------------+
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import (
    greatest_strict,
    nvl,
    parse_money,
    surrogate_key,
    timestamp_text,
)
from martkit.operators import quality as Q
from martkit.operators.relational import flag_calendar

ACCEPTED_ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]
ACCEPTED_SUPERHOST_FLAGS = ["t", "f"]
FULL_MOON = "full moon"
NOT_FULL_MOON = "not full moon"


# -- staging ------------------------------------------------------------------------------
def src_listings(raw_listings: DataFrame) -> DataFrame:
    """Listings renamed into the staging shape; values are copied unchanged."""
    return raw_listings.select(
        F.col("id").alias("listing_id"), F.col("name").alias("listing_name"), "listing_url",
        "room_type", "minimum_nights", "host_id", F.col("price").alias("price_str"),
        "created_at", "updated_at")


def src_hosts(raw_hosts: DataFrame) -> DataFrame:
    """Hosts renamed into the staging shape."""
    return raw_hosts.select(F.col("id").alias("host_id"), F.col("name").alias("host_name"),
                            "is_superhost", "created_at", "updated_at")


# Staging renames of the review source (source column -> fact column).
REVIEW_RENAMES = {"date": "review_date", "comments": "review_text", "sentiment": "review_sentiment"}


def review_load_schema(source: T.StructType) -> T.StructType:
    """Columns a review load would write for a source with this schema: the hashed
    ``review_id`` plus every source column under its staging name, with its type."""
    fields = [T.StructField("review_id", T.StringType(), True)]
    fields += [T.StructField(REVIEW_RENAMES.get(f.name.lower(), f.name), f.dataType, True)
               for f in source.fields]
    return T.StructType(fields)


def src_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews renamed into the staging shape; repeats, NULLs and text kept as they are."""
    return raw_reviews.select(
        "listing_id", F.col("date").alias("review_date"), "reviewer_name",
        F.col("comments").alias("review_text"), F.col("sentiment").alias("review_sentiment"))


# -- dimensions ---------------------------------------------------------------------------
def cleansed_nights() -> Column:
    """Minimum nights, where 0 means 1."""
    return F.when(F.col("minimum_nights") == 0, F.lit(1).cast("bigint")).otherwise(
        F.col("minimum_nights")).alias("minimum_nights")


def dim_listings_cleansed(listings: DataFrame, strict_price: bool = False) -> DataFrame:
    """Zero minimum nights become 1 (negatives and NULL stay); the price text becomes
    ``decimal(10,2)``; the URL is dropped."""
    return listings.select(
        "listing_id", "listing_name", "room_type", cleansed_nights(), "host_id",
        parse_money(F.col("price_str"), strict=strict_price).alias("price"),
        "created_at", "updated_at")


def dim_hosts_cleansed(hosts: DataFrame) -> DataFrame:
    """A NULL host name becomes 'Anonymous'; empty names stay empty."""
    return hosts.select("host_id", nvl("host_name", "Anonymous").alias("host_name"),
                        "is_superhost", "created_at", "updated_at")


def dim_listings_w_hosts(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Cleansed listings with their host's name and superhost flag (NULL for orphans) and
    the later of both update times (NULL when either is missing).

    A left join on ``host_id``: AQE broadcasts the host side when it is small at run time and
    otherwise uses a sort-merge join whose skewed partitions (a host owning many listings)
    it splits.
    """
    h = hosts.select(F.col("host_id").alias("h_host_id"), "host_name",
                     F.col("is_superhost").alias("host_is_superhost"),
                     F.col("updated_at").alias("h_updated_at"))
    joined = listings.join(h, listings["host_id"] == h["h_host_id"], "left")
    return joined.select(
        "listing_id", "listing_name", "room_type", "minimum_nights", "price", "host_id",
        "host_name", "host_is_superhost", "created_at",
        greatest_strict(listings["updated_at"], F.col("h_updated_at")).alias("updated_at"))


# -- facts --------------------------------------------------------------------------------
def review_id(listing_id="listing_id", review_date="review_date",
              reviewer_name="reviewer_name", review_text="review_text"):
    """Null-safe MD5 of listing, date (with milliseconds), reviewer and text."""
    return surrogate_key(F.col(listing_id).cast("string"), timestamp_text(review_date),
                         F.col(reviewer_name), F.col(review_text))


def fct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with text, keyed by a hashed ``review_id``; repeats are kept and share one
    id. Incremental loading is done by :func:`martkit.operators.incremental.incremental_append`."""
    return reviews.where(F.col("review_text").isNotNull()).select(
        review_id().alias("review_id"), "listing_id", "review_date", "reviewer_name",
        "review_text", "review_sentiment")


def mart_fullmoon_reviews(fct: DataFrame, calendar: DataFrame) -> DataFrame:
    """Label reviews posted the day after a full moon ('full moon', else 'not full moon')."""
    return flag_calendar(fct, "review_date", calendar, "full_moon_date", "is_full_moon",
                         FULL_MOON, NOT_FULL_MOON, offset_days=1)


def full_moon_no_sleep(mart: DataFrame) -> DataFrame:
    """Review counts per full-moon label and sentiment (NULL sorts last)."""
    return (mart.groupBy("is_full_moon", "review_sentiment")
            .agg(F.count(F.lit(1)).alias("reviews"))
            .orderBy(F.col("is_full_moon").asc_nulls_last(),
                     F.col("review_sentiment").asc_nulls_last()))


# -- analyses -----------------------------------------------------------------------------
def _is(col: str, value: str):
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def full_moon_by_room_type(mart: DataFrame, listings: DataFrame) -> DataFrame:
    """Negative-review share after full moons and otherwise, per room type.

    Reviews are first counted per (listing, label) with partial aggregation, so a listing
    holding a large share of all reviews is combined map-side; only those counts meet the
    listing table."""
    per_listing = mart.groupBy("listing_id", "is_full_moon").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is("review_sentiment", "negative")).alias("neg"))
    rooms = listings.select(F.col("listing_id").alias("l_listing_id"), "room_type")
    joined = per_listing.join(rooms, per_listing["listing_id"] == rooms["l_listing_id"], "left")
    agg = joined.groupBy("room_type", "is_full_moon").agg(
        F.sum("n").cast("bigint").alias("reviews"), F.sum("neg").cast("bigint").alias("negative"))
    return agg.withColumn("negative_share", F.col("negative") / F.col("reviews"))


def listing_review_summary(fct: DataFrame) -> DataFrame:
    """Per listing: review count, first and last review, positive and negative counts."""
    return fct.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        F.count_if(_is("review_sentiment", "positive")).alias("positive"),
        F.count_if(_is("review_sentiment", "negative")).alias("negative"))


def review_sentiment_by_month(fct: DataFrame) -> DataFrame:
    """Monthly review counts by sentiment (month = first day of the month)."""
    month = F.trunc(F.to_date("review_date"), "month")
    return fct.groupBy(month.alias("month"), "review_sentiment").agg(
        F.count(F.lit(1)).alias("reviews"))


def host_portfolio(published: DataFrame) -> DataFrame:
    """Per host of the published listings: listings, priced listings, mean price, flags."""
    return published.groupBy("host_id").agg(
        F.first("host_name", ignorenulls=True).alias("host_name"),
        F.first("host_is_superhost", ignorenulls=True).alias("host_is_superhost"),
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced_listings"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    ).select("host_id", "host_name", "host_is_superhost", "listings", "priced_listings",
             "avg_price")


def host_review_counts(fct: DataFrame, published: DataFrame) -> DataFrame:
    """Reviews received per host through their listings, with the negative share.

    Reviews are first reduced to one row per (listing, sentiment) with partial aggregation,
    so a listing holding a large share of all reviews is combined map-side before it meets
    the listing table."""
    per_listing = fct.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is("review_sentiment", "negative")).alias("neg"))
    listings = published.select(F.col("listing_id").alias("p_listing_id"), "host_id", "host_name")
    joined = per_listing.join(listings, per_listing["listing_id"] == listings["p_listing_id"])
    agg = joined.groupBy("host_id").agg(
        F.first("host_name", ignorenulls=True).alias("host_name"),
        F.sum("n").alias("reviews"),
        F.count(F.lit(1)).alias("listings_reviewed"),
        F.sum("neg").alias("neg"))
    return agg.select("host_id", "host_name", F.col("reviews").cast("bigint").alias("reviews"),
                      F.col("listings_reviewed").cast("bigint").alias("listings_reviewed"),
                      (F.col("neg") / F.col("reviews")).alias("negative_share"))


def orphan_reviews(raw_reviews: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Reviews pointing at listings missing from the listing source, per missing id.

    Reviews are aggregated per listing id before the anti join, so a heavily reviewed
    listing is combined map-side and the join sees one row per id."""
    per_listing = raw_reviews.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.max("date").alias("last_review"))
    ids = raw_listings.select(F.col("id")).where(F.col("id").isNotNull())
    return per_listing.join(ids, per_listing["listing_id"] == ids["id"], "left_anti")


def price_p99_approx(published: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.99 quantile of the price (rank error well under 1% of n) and the exact
    count of priced rows; one pass with a mergeable sketch."""
    price = F.col("price").cast("double")
    return published.agg(
        F.percentile_approx(price, F.lit(0.99), F.lit(accuracy)).alias("price_p99"),
        F.count(price).alias("prices"))


def listing_price_changes(history: DataFrame) -> DataFrame:
    """Each change of a listing's parsed price between consecutive versions of its history:
    the time the new version became valid, old and new price, and the difference. A window
    per listing over its versions (a handful per listing, one per recorded change)."""
    versions = history.select("id", "valid_from", "scd_id",
                              parse_money(F.col("price")).alias("price"))
    w = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first(), "scd_id")
    paired = versions.select("id", F.col("valid_from").alias("changed_at"),
                             F.lag("price").over(w).alias("old_price"),
                             F.col("price").alias("new_price"),
                             F.lag("scd_id").over(w).alias("previous_version"))
    changed = paired.where(F.col("previous_version").isNotNull()
                           & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    return changed.select("id", "changed_at", "old_price", "new_price",
                          (F.col("new_price") - F.col("old_price")).alias("change"))


def skipped_reviews(loaded: DataFrame, offered: DataFrame) -> DataFrame:
    """Reviews with text that an incremental load skips because they are dated at or before
    the latest loaded review (late or same-time arrivals), counted per review day. Rows that
    were loaded already are matched by ``review_id`` and left out. Both inputs are staged
    reviews. Only loaded reviews that share a listing and time with a late one are hashed."""
    bound = loaded.where(F.col("review_text").isNotNull()).agg(F.max("review_date")).scalar()
    early = offered.where(F.col("review_date") <= bound)
    spots = early.select(F.col("listing_id").alias("_listing"), F.col("review_date").alias("_date"))
    again = loaded.join(spots, (F.col("review_date") == F.col("_date"))
                        & F.col("listing_id").eqNullSafe(F.col("_listing")), "left_semi")
    late = fct_reviews(early).join(fct_reviews(again).select("review_id").distinct(), "review_id",
                                   "left_anti")
    return late.groupBy(F.to_date("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("skipped"),
        F.count_if(F.col("review_date") == bound).alias("at_latest"))


# -- checks -------------------------------------------------------------------------------
def listing_checks(listings: DataFrame, hosts: DataFrame, fct: DataFrame,
                   published: DataFrame, raw_listings: DataFrame) -> list[Q.Check]:
    """The rental test suite: blocking checks on the cleansed models, and non-blocking
    distribution and row-count checks on the published listings."""
    m = "dim_listings_cleansed"
    h = "dim_hosts_cleansed"
    w = "dim_listings_w_hosts"
    return [
        Q.Check(m, "unique", "listing_id", violations=Q.unique(listings, "listing_id")),
        Q.Check(m, "not_null", "listing_id", table=listings,
                predicate=F.col("listing_id").isNull()),
        Q.Check(m, "not_null", "host_id", table=listings, predicate=F.col("host_id").isNull()),
        Q.Check(m, "relationships", "host_id",
                violations=Q.relationships(listings, "host_id", hosts, "host_id")),
        Q.Check(m, "accepted_values", "room_type",
                violations=Q.accepted_values(listings, "room_type", ACCEPTED_ROOM_TYPES)),
        Q.Check(m, "positive_value", "minimum_nights", table=listings,
                predicate=Q.ROW_RULES["positive_value"](F.col("minimum_nights"))),
        Q.Check(m, "consistent_created_at", None,
                violations=Q.created_before_review(listings, fct)),
        Q.Check(m, "dim_listings_minimum_nights", None, table=listings,
                predicate=F.coalesce(F.col("minimum_nights") < 1, F.lit(False)), limit=10),
        Q.Check(m, "no_nulls_in_columns", None, table=listings,
                predicate=Q.any_null(listings.columns)),
        Q.Check(h, "unique", "host_id", violations=Q.unique(hosts, "host_id")),
        Q.Check(h, "not_null", "host_id", table=hosts, predicate=F.col("host_id").isNull()),
        Q.Check(h, "not_null", "host_name", table=hosts, predicate=F.col("host_name").isNull()),
        Q.Check(h, "accepted_values", "is_superhost",
                violations=Q.accepted_values(hosts, "is_superhost", ACCEPTED_SUPERHOST_FLAGS)),
        Q.Check(w, "quantile_between", "price", blocking=False, table=published,
                aggregate=Q.quantile_outside("price", 0.99, 50, 500)),
        Q.Check(w, "max_between", "price", blocking=False, table=published,
                aggregate=Q.max_above("price", 500)),
        Q.Check(w, "row_count_equal", None, blocking=False,
                violations=Q.row_count_equal(published, raw_listings)
                .where(F.col("status") == "fail")),
    ]


def review_freshness(raw_reviews: DataFrame, as_of: datetime) -> DataFrame:
    """Freshness of the review source: warn after 1 hour, error after 24 hours."""
    return Q.freshness(raw_reviews, "date", as_of).select("max_loaded_at", "age_seconds", "status")


def host_monthly_revenue(fct: DataFrame, listings: DataFrame) -> DataFrame:
    """Per host and month, the stays that reviews imply and the least they brought in.

    Each review stands for one stay of the listing's minimum nights at its price; stays whose
    listing lacks either, or is unknown, are not valued, or left out. Repeated reviews are combined
    first, then stays are counted by listing and month, so that the join sees few rows of a
    listing however many reviews it has."""
    stays = fct.groupBy("review_id").agg(F.first("listing_id").alias("listing_id"),
                                         F.first("review_date").alias("review_date"))
    monthly = (stays.groupBy("listing_id", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("stays")))
    worth = F.when(F.col("minimum_nights") >= 1, F.col("minimum_nights") * F.col("price"))
    valued = listings.select("listing_id", "host_id", worth.alias("worth"))
    return monthly.join(valued, "listing_id").groupBy("host_id", "month").agg(
        F.sum("stays").alias("stays"),
        F.coalesce(F.sum(F.when(F.col("worth").isNotNull(), F.col("stays"))), F.lit(0))
        .cast("long").alias("valued_stays"),
        F.sum(F.col("stays") * F.col("worth")).cast("double").alias("revenue"))
