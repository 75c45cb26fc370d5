"""Runnable rental jobs over a folder of source tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds ``raw_listings``, ``raw_hosts``,
``raw_reviews``, ``full_moon_dates`` (and the later extracts ``raw_listings_next`` /
``raw_reviews_next``) as Parquet. Jobs that store tables write them under a fresh folder in
the session's shared checkpoint folder (``spark.checkpoint.dir``) and return what they stored,
read back, so the result reflects the written table and carries no lineage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import quality as Q
from martkit.operators.compare import compare_tables
from martkit.operators.history import read_history, state_as_of, store_snapshot
from martkit.operators.incremental import (
    append_missing,
    check_schema,
    incremental_append,
    schema_change_report,
)
from martkit.plans import listing_reports as reports
from martkit.plans import rentals as R
from martkit.session import new_work_dir
from martkit.sources.catalog import load_calendar, read_table, table_path
from martkit.sources.tables import TableStore, publish_view

FIRST_RUN_AS_OF = datetime(2026, 7, 1)
SECOND_RUN_AS_OF = datetime(2026, 7, 8)
THIRD_RUN_AS_OF = datetime(2026, 7, 15)
STATE_AT = datetime(2026, 7, 3)


# -- inputs -------------------------------------------------------------------------------
def _listings(spark, data_dir, table="raw_listings") -> DataFrame:
    return R.dim_listings_cleansed(R.src_listings(read_table(spark, data_dir, table)))


def _hosts(spark, data_dir) -> DataFrame:
    return R.dim_hosts_cleansed(R.src_hosts(read_table(spark, data_dir, "raw_hosts")))


def _fct(spark, data_dir) -> DataFrame:
    return R.fct_reviews(R.src_reviews(read_table(spark, data_dir, "raw_reviews")))


def _published(spark, data_dir) -> DataFrame:
    return R.dim_listings_w_hosts(_listings(spark, data_dir), _hosts(spark, data_dir))


def _calendar(spark, data_dir) -> DataFrame:
    return load_calendar(spark, table_path(data_dir, "full_moon_dates"))


def _mart(spark, data_dir) -> DataFrame:
    return R.mart_fullmoon_reviews(_fct(spark, data_dir), _calendar(spark, data_dir))


# -- staging and dimensions -----------------------------------------------------------------
def load_full_moon_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-moon calendar as one typed date column."""
    return _calendar(spark, data_dir)


def src_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings in the staging shape."""
    return R.src_listings(read_table(spark, data_dir, "raw_listings"))


def src_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts in the staging shape."""
    return R.src_hosts(read_table(spark, data_dir, "raw_hosts"))


def src_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews in the staging shape."""
    return R.src_reviews(read_table(spark, data_dir, "raw_reviews"))


def dim_listings_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed listings (nights and price fixed)."""
    return _listings(spark, data_dir)


def dim_hosts_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed hosts (missing names become 'Anonymous')."""
    return _hosts(spark, data_dir)


def dim_listings_w_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing table enriched with host fields, replacing any earlier one."""
    store = TableStore(spark, new_work_dir(spark, "dim_listings_w_hosts"))
    store.overwrite("dim_listings_w_hosts", _published(spark, data_dir))
    return store.read("dim_listings_w_hosts")


# -- review fact --------------------------------------------------------------------------
def fct_reviews_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the review fact into a new stored table."""
    store = TableStore(spark, new_work_dir(spark, "fct_reviews"))
    incremental_append(store, "fct_reviews", _fct(spark, data_dir), "review_date")
    return store.read("fct_reviews")


def fct_reviews_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 loads the reviews; run 2 offers the reviews plus the next batch and appends
    only rows newer than the stored maximum."""
    store = TableStore(spark, new_work_dir(spark, "fct_reviews"))
    first = read_table(spark, data_dir, "raw_reviews")
    incremental_append(store, "fct_reviews", R.fct_reviews(R.src_reviews(first)), "review_date")
    both = first.unionByName(read_table(spark, data_dir, "raw_reviews_next"))
    load_reviews(store, both)
    return store.read("fct_reviews")


def fct_reviews_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the two loads of :func:`fct_reviews_incremental`, append the late reviews that the
    second one skipped."""
    store = TableStore(spark, new_work_dir(spark, "fct_reviews"))
    load_reviews(store, read_table(spark, data_dir, "raw_reviews"))
    both = read_table(spark, data_dir, "raw_reviews").unionByName(
        read_table(spark, data_dir, "raw_reviews_next"))
    load_reviews(store, both)
    append_missing(store, "fct_reviews", R.fct_reviews(R.src_reviews(both)), "review_id")
    return store.read("fct_reviews")


def host_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and least revenue per host and month, as reviews imply them."""
    return R.host_monthly_revenue(_fct(spark, data_dir), _listings(spark, data_dir))


def load_reviews(store: TableStore, raw_reviews: DataFrame, full_refresh: bool = False) -> dict:
    """Load a review source into the stored fact: a first load, or an append of rows newer
    than the stored maximum. A source whose columns were added, removed or retyped aborts
    the load before anything is written."""
    target = store.read("fct_reviews")
    if target is not None and not full_refresh:
        check_schema(R.review_load_schema(raw_reviews.schema), target)
    return incremental_append(store, "fct_reviews", R.fct_reviews(R.src_reviews(raw_reviews)),
                              "review_date", full_refresh=full_refresh)


def review_schema_drift(source_reviews: DataFrame, target_fact: DataFrame) -> DataFrame:
    """Columns a review load would add, remove or retype in the stored fact."""
    return schema_change_report(source_reviews.sparkSession,
                                R.review_load_schema(source_reviews.schema), target_fact.schema)


def check_review_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema drift between the review source and the stored fact (empty: load may run)."""
    return review_schema_drift(read_table(spark, data_dir, "raw_reviews"), _fct(spark, data_dir))


def mart_fullmoon_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full-moon review mart (replacing any earlier one) and return it."""
    store = TableStore(spark, new_work_dir(spark, "mart_fullmoon_reviews"))
    store.overwrite("mart_fullmoon_reviews", _mart(spark, data_dir))
    return store.read("mart_fullmoon_reviews")


def full_moon_no_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does review sentiment differ the day after a full moon? Counts per label and
    sentiment."""
    return R.full_moon_no_sleep(_mart(spark, data_dir))


def full_moon_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-review share after full moons and otherwise, per room type."""
    return R.full_moon_by_room_type(_mart(spark, data_dir), _listings(spark, data_dir))


def listing_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing review counts, first/last review and sentiment counts."""
    return R.listing_review_summary(_fct(spark, data_dir))


def review_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review counts by sentiment."""
    return R.review_sentiment_by_month(_fct(spark, data_dir))


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host listing counts and mean price over the published listings."""
    return R.host_portfolio(_published(spark, data_dir))


def host_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per host through their listings, with the negative share."""
    return R.host_review_counts(_fct(spark, data_dir), _published(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of listings missing from the listing source, per missing id."""
    return R.orphan_reviews(read_table(spark, data_dir, "raw_reviews"),
                            read_table(spark, data_dir, "raw_listings"))


def price_p99_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.99 price quantile of the published listings."""
    return R.price_p99_approx(_published(spark, data_dir))


# -- checks -------------------------------------------------------------------------------
def check_listing_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated cleansed listing ids with their occurrence counts."""
    return Q.unique(_listings(spark, data_dir), "listing_id")


def check_listing_keys_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleansed listing and key column (listing_id, host_id) that is NULL."""
    listings = _listings(spark, data_dir).select("listing_id", "host_id")
    return listings.select(
        "listing_id",
        F.explode(F.array_compact(F.array(
            F.when(F.col("listing_id").isNull(), F.lit("listing_id")),
            F.when(F.col("host_id").isNull(), F.lit("host_id"))))).alias("column_name"))


def check_listing_host_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed listings whose host id matches no cleansed host."""
    return Q.relationships(_listings(spark, data_dir), "host_id", _hosts(spark, data_dir),
                           "host_id").select("listing_id", "host_id")


def check_room_type_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room types outside the accepted list, with row counts."""
    return Q.accepted_values(_listings(spark, data_dir), "room_type", R.ACCEPTED_ROOM_TYPES)


def check_minimum_nights_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed listings with minimum nights below 1."""
    return Q.positive_value(_listings(spark, data_dir), "minimum_nights") \
        .select("listing_id", "minimum_nights")


def check_cleansed_listings_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed listings with a NULL in any column."""
    return Q.no_nulls_in_columns(_listings(spark, data_dir))


def check_minimum_nights_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten cleansed listings with fewer than one minimum night."""
    return Q.sample_violations(_listings(spark, data_dir),
                               F.coalesce(F.col("minimum_nights") < 1, F.lit(False)), 10,
                               order=["listing_id"])


def check_reviews_after_listing_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews posted at or before their listing's creation."""
    return Q.created_before_review(_listings(spark, data_dir), _fct(spark, data_dir))


def check_host_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host checks as one violation table (unique, not_null, accepted_values)."""
    hosts = _hosts(spark, data_dir)
    unique = Q.unique(hosts, "host_id").select(
        F.lit("unique").alias("check_name"), F.lit("host_id").alias("column_name"),
        F.col("host_id").cast("string").alias("value"), F.col("failures").cast("bigint"))
    nulls = hosts.select(F.explode(F.array_compact(F.array(
        F.when(F.col("host_id").isNull(), F.lit("host_id")),
        F.when(F.col("host_name").isNull(), F.lit("host_name"))))).alias("column_name")).select(
        F.lit("not_null").alias("check_name"), "column_name",
        F.lit(None).cast("string").alias("value"), F.lit(1).cast("bigint").alias("failures"))
    flags = Q.accepted_values(hosts, "is_superhost", R.ACCEPTED_SUPERHOST_FLAGS).select(
        F.lit("accepted_values").alias("check_name"), F.lit("is_superhost").alias("column_name"),
        F.col("is_superhost").alias("value"), F.col("failures").cast("bigint"))
    return unique.unionByName(nulls).unionByName(flags)


def check_price_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered positive-value rule applied to cleansed prices."""
    return Q.rule_violations(_listings(spark, data_dir), "positive_value", "price") \
        .select("listing_id", "price")


def check_price_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.99 price quantile of the published listings within 50..500."""
    return Q.quantile_between(_published(spark, data_dir), "price", 0.99, 50, 500)


def check_price_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest published price at most 500."""
    return Q.max_between(_published(spark, data_dir), "price", high=500)


def check_listing_count_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published listing rows equal raw listing rows."""
    return Q.row_count_equal(_published(spark, data_dir), read_table(spark, data_dir, "raw_listings"))


def freshness_reviews(spark: SparkSession, data_dir: str,
                      as_of: datetime = FIRST_RUN_AS_OF) -> DataFrame:
    """Staleness grade of the review source at ``as_of``."""
    return R.review_freshness(read_table(spark, data_dir, "raw_reviews"), as_of)


def rental_checks(spark: SparkSession, data_dir: str, fct: DataFrame | None = None) -> list[Q.Check]:
    listings = _listings(spark, data_dir)
    return R.listing_checks(listings, _hosts(spark, data_dir),
                            fct if fct is not None else _fct(spark, data_dir),
                            _published(spark, data_dir), read_table(spark, data_dir, "raw_listings"))


def run_checks_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rental suite as one report: failures and status per check."""
    return Q.run_checks(rental_checks(spark, data_dir))


# -- listing history ----------------------------------------------------------------------
def _snapshot(store: TableStore, spark, data_dir, table, as_of):
    store_snapshot(store, "scd_raw_listings", read_table(spark, data_dir, table), "id", "updated_at",
                   as_of)


def scd_raw_listings_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listing history: one open version per listing."""
    store = TableStore(spark, new_work_dir(spark, "scd_raw_listings"))
    _snapshot(store, spark, data_dir, "raw_listings", FIRST_RUN_AS_OF)
    return read_history(store, "scd_raw_listings")


def scd_raw_listings_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing history after a second extract: changed and deleted versions closed."""
    store = TableStore(spark, new_work_dir(spark, "scd_raw_listings"))
    _snapshot(store, spark, data_dir, "raw_listings", FIRST_RUN_AS_OF)
    _snapshot(store, spark, data_dir, "raw_listings_next", SECOND_RUN_AS_OF)
    return read_history(store, "scd_raw_listings")


def scd_raw_listings_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three extracts replayed: first, next, then the first again (keys return)."""
    store = TableStore(spark, new_work_dir(spark, "scd_raw_listings"))
    _snapshot(store, spark, data_dir, "raw_listings", FIRST_RUN_AS_OF)
    _snapshot(store, spark, data_dir, "raw_listings_next", SECOND_RUN_AS_OF)
    _snapshot(store, spark, data_dir, "raw_listings", THIRD_RUN_AS_OF)
    return read_history(store, "scd_raw_listings")


def listing_state_as_of(spark: SparkSession, data_dir: str, at: datetime = STATE_AT) -> DataFrame:
    """The listing versions valid at ``at``, from the two-run history."""
    history = scd_raw_listings_second(spark, data_dir)
    return state_as_of(history, at).select(
        "id", "name", "room_type", "minimum_nights", "host_id", "price", "updated_at",
        "valid_from", "valid_to")


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes between consecutive versions of the two-run listing history."""
    return R.listing_price_changes(scd_raw_listings_second(spark, data_dir))


def skipped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the next batch that the incremental review load skips (dated at or before
    the loaded maximum and not already loaded), per day."""
    return R.skipped_reviews(R.src_reviews(read_table(spark, data_dir, "raw_reviews")),
                             R.src_reviews(read_table(spark, data_dir, "raw_reviews_next")))


def reviews_with_listing_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded review with the listing's terms at the time it was posted."""
    return reports.reviews_with_listing_version(fct_reviews_incremental(spark, data_dir),
                                                scd_raw_listings_second(spark, data_dir))


# -- published tables ---------------------------------------------------------------------
def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard on listings, hosts and reviews, replacing any earlier one."""
    store = TableStore(spark, new_work_dir(spark, "executive_dashboard"))
    store.overwrite("executive_dashboard", reports.executive_dashboard(
        _published(spark, data_dir), _mart(spark, data_dir)))
    return store.read("executive_dashboard")


def replace_published_listings(store: TableStore, build: DataFrame) -> DataFrame:
    """Replace the published listings, after writing what changes as ``listing_changes``."""
    store.overwrite("dim_listings_w_hosts_build", build)
    build = store.read("dim_listings_w_hosts_build")
    current = store.read("dim_listings_w_hosts")
    store.overwrite("listing_changes", compare_tables(
        build.limit(0) if current is None else current, build, "listing_id"))
    store.overwrite("dim_listings_w_hosts", build)
    return store.read("listing_changes")


def compare_listing_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next extract adds to, removes from or changes in the published listings."""
    store = TableStore(spark, new_work_dir(spark, "compare_listing_builds"))
    store.overwrite("dim_listings_w_hosts", _published(spark, data_dir))
    return replace_published_listings(store, R.dim_listings_w_hosts(
        _listings(spark, data_dir, "raw_listings_next"), _hosts(spark, data_dir)))


# -- daily refresh ------------------------------------------------------------------------
def refresh_rentals_into(spark: SparkSession, data_dir: str, store: TableStore,
                         as_of: datetime, full_refresh: bool = False,
                         reviews: DataFrame | None = None,
                         listings_table: str = "raw_listings") -> DataFrame:
    """The daily rental build as one job.

    Loads the calendar, publishes the cleansed views, appends to the review fact, runs the
    check suite, writes the published listing table and the full-moon mart unless a
    blocking check withholds them (withheld tables keep their previous contents), advances
    the listing history, and stores the check report, which it returns.
    """
    calendar = _calendar(spark, data_dir)
    raw_listings = read_table(spark, data_dir, listings_table)
    listings = R.dim_listings_cleansed(R.src_listings(raw_listings))
    hosts = _hosts(spark, data_dir)
    publish_view(listings, "dim_listings_cleansed")
    publish_view(hosts, "dim_hosts_cleansed")
    raw_reviews = reviews if reviews is not None else read_table(spark, data_dir, "raw_reviews")
    load_reviews(store, raw_reviews, full_refresh)
    fct = store.read("fct_reviews")
    published = R.dim_listings_w_hosts(listings, hosts)
    checks = R.listing_checks(listings, hosts, fct, published, raw_listings)
    store.overwrite("check_report", Q.run_checks(checks))
    report = store.read("check_report")
    failed = {(r["model"], r["check_name"]) for r in
              report.where(F.col("blocking") & (F.col("status") == "fail"))
              .select("model", "check_name").collect()}
    failed_models = {m for m, _ in failed}
    if not failed_models & {"dim_listings_cleansed", "dim_hosts_cleansed"}:
        store.overwrite("dim_listings_w_hosts", published)
    if ("dim_listings_cleansed", "consistent_created_at") not in failed:
        store.overwrite("mart_fullmoon_reviews", R.mart_fullmoon_reviews(fct, calendar))
    store_snapshot(store, "scd_raw_listings", raw_listings, "id", "updated_at", as_of)
    return report


def refresh_rentals(spark: SparkSession, data_dir: str, as_of: datetime = FIRST_RUN_AS_OF,
                    full_refresh: bool = False) -> DataFrame:
    """Run the daily rental build into a fresh store and return its check report."""
    store = TableStore(spark, new_work_dir(spark, "refresh_rentals"))
    return refresh_rentals_into(spark, data_dir, store, as_of, full_refresh)


# -- continuous load ----------------------------------------------------------------------
def review_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review files of ``data_dir`` (the loaded batch, then the next one) into the
    review fact, in micro-batches of files by size, then restart the stream to show that a restart
    appends nothing twice. Returns the stored fact."""
    from martkit.streaming import BATCH_SIZE
    from martkit.streaming.reviews import run_review_append

    work = new_work_dir(spark, "review_stream")
    source = f"{data_dir.rstrip('/')}/raw_reviews*.parquet"
    fact, checkpoint = f"{work}/fct_reviews", f"{work}/checkpoint"
    for _ in range(2):
        run_review_append(spark, source, fact, checkpoint, max_bytes_per_trigger=BATCH_SIZE)
    return spark.read.parquet(fact)
