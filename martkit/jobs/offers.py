"""Runnable offer jobs over a folder holding ``bb_raw`` (and the next batch ``bb_raw_next``).

Jobs that store tables write under a fresh folder in the session's shared checkpoint folder
and return what they stored, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.history import read_history, state_as_of, store_snapshot
from martkit.operators.quality import run_checks_apart
from martkit.plans import market, rivals
from martkit.plans import offers as O
from martkit.session import new_work_dir, store
from martkit.sources.catalog import read_table
from martkit.sources.tables import TableStore, publish_view

FIRST_RUN_AS_OF = datetime(2026, 7, 1)
SECOND_RUN_AS_OF = datetime(2026, 7, 8)


def _raw(spark, data_dir, table="bb_raw") -> DataFrame:
    return read_table(spark, data_dir, table)


def _msgs(spark, data_dir) -> DataFrame:
    return O.messages(_raw(spark, data_dir))


def _both(spark, data_dir) -> DataFrame:
    return _raw(spark, data_dir).unionByName(_raw(spark, data_dir, "bb_raw_next"))


# -- views --------------------------------------------------------------------------------
def src_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification metadata per change trigger."""
    return O.src_notification(_msgs(spark, data_dir))


def src_offerchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message with publish time text, product and condition."""
    return O.src_offerchange(_msgs(spark, data_dir))


def src_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and marketplace per change trigger."""
    return O.src_products(_msgs(spark, data_dir))


def src_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers per trigger, numbered within their product."""
    return O.src_offers(_msgs(spark, data_dir))


def src_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping terms per offer."""
    return O.src_shipping(_msgs(spark, data_dir))


def src_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offer feature rows, reproducing the published field mix-ups."""
    return O.src_analysis(_msgs(spark, data_dir))


def src_analysis_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offer feature rows with winner flag and feedback count from their own fields."""
    return O.src_analysis(_msgs(spark, data_dir), corrected=True)


def src_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer ranking per product, criteria compared as text."""
    return O.src_ranking(_msgs(spark, data_dir))


def src_ranking_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer ranking per product with the seller rating compared as a number."""
    return O.src_ranking(_msgs(spark, data_dir), numeric_rating=True)


def src_notification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-box price entries with the list price."""
    return O.src_notification_summary(_msgs(spark, data_dir))


def src_notification_lowestprices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-price entries as reported."""
    return O.src_notification_lowestprices(_msgs(spark, data_dir))


def src_salesranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-rank entries with the product."""
    return O.src_salesranking(_msgs(spark, data_dir))


def src_buyboxoffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of eligible-offer and total-offer counts per message."""
    return O.src_buyboxoffers(_msgs(spark, data_dir))


# -- feed hygiene -------------------------------------------------------------------------
def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable bodies into their own table and return them; valid messages
    continue to the views."""
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    store.overwrite("bb_quarantine", O.validate_messages(_raw(spark, data_dir)))
    return store.read("bb_quarantine")


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery id across both batches."""
    return O.dedupe_messages(_both(spark, data_dir))


def run_checks_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed, its views and the seller fact, store the report and return it."""
    store = TableStore(spark, new_work_dir(spark, "check_offers"))
    store.overwrite("bb_parsed", O.checked_messages(_raw(spark, data_dir)))
    stage = store.read("bb_parsed")
    store.overwrite("fct_sellers", O.fct_sellers(stage, FIRST_RUN_AS_OF))
    report = run_checks_apart(O.offer_checks(stage, store.read("fct_sellers")))
    store.overwrite("check_report", report.drop("blocking"))
    return store.read("check_report")


# -- seller fact --------------------------------------------------------------------------
def fct_sellers_first_load(spark: SparkSession, data_dir: str,
                           as_of: datetime = FIRST_RUN_AS_OF) -> DataFrame:
    """Create the stored seller fact from the first batch."""
    store = TableStore(spark, new_work_dir(spark, "fct_sellers"))
    store.overwrite("fct_sellers", O.fct_sellers(_msgs(spark, data_dir), as_of))
    return store.read("fct_sellers")


def fct_sellers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 builds the fact; run 2 recomputes it from both batches and upserts on the
    surrogate key, updating only the two flags. The merged table is written as a new
    version and becomes current only after success."""
    store = TableStore(spark, new_work_dir(spark, "fct_sellers"))
    store.overwrite("fct_sellers", O.fct_sellers(_msgs(spark, data_dir), FIRST_RUN_AS_OF))
    source = O.fct_sellers(O.messages(_both(spark, data_dir)), SECOND_RUN_AS_OF)
    store.overwrite("fct_sellers", O.merge_seller_fact(store.read("fct_sellers"), source))
    return store.read("fct_sellers")


def stable_merge_run(store: TableStore, msgs: DataFrame, as_of: datetime) -> None:
    """One run of the stable-key seller fact: insert new keys, update flags of known ones.
    New ids lie above the stored maximum, so ids stay unique."""
    target = store.read("fct_sellers")
    if target is None:
        store.overwrite("fct_sellers", O.fct_sellers_stable(msgs, as_of))
        return
    top = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    # Each key has one source row, so no two of them can meet the same stored row.
    merged = O.merge_seller_fact(O.with_byte_keys(target), O.stable_offers(msgs, as_of),
                                 check_conflicts=False)
    store.overwrite("fct_sellers", O.with_text_keys(O.with_ids(merged, above=top)))


def fct_sellers_stable_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller fact keyed on delivery id and offer position over two runs."""
    store = TableStore(spark, new_work_dir(spark, "fct_sellers_stable"))
    stable_merge_run(store, O.messages(_raw(spark, data_dir)), FIRST_RUN_AS_OF)
    stable_merge_run(store, O.messages(_both(spark, data_dir)), SECOND_RUN_AS_OF)
    return store.read("fct_sellers")


def _snapshot_fact(store: TableStore, as_of: datetime) -> None:
    store_snapshot(store, "scd_fct_sellers", store.read("fct_sellers"), "surrogate_key", "updated_at",
                   as_of)


def scd_fct_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the seller fact keyed on its row number ``id``.

    Each run snapshots the fact as that run numbers it: the first batch on 2026-07-01, then
    both batches, numbered afresh, on 2026-07-08. (After an upsert the stored fact repeats
    ids, which cannot key a history.) A row number whose offer changed is closed and
    reopened; numbers absent from a build are closed at its run time."""
    store = TableStore(spark, new_work_dir(spark, "scd_fct_sellers"))
    for raw, as_of in ((_raw(spark, data_dir), FIRST_RUN_AS_OF),
                       (_both(spark, data_dir), SECOND_RUN_AS_OF)):
        store.overwrite("fct_sellers_build", O.fct_sellers(O.messages(raw), as_of))
        store_snapshot(store, "scd_fct_sellers", store.read("fct_sellers_build"), "id", "updated_at",
                       as_of)
    return read_history(store, "scd_fct_sellers")


def scd_fct_sellers_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the stable-key seller fact, snapshotted after each of its two runs."""
    store = TableStore(spark, new_work_dir(spark, "scd_fct_sellers"))
    stable_merge_run(store, O.messages(_raw(spark, data_dir)), FIRST_RUN_AS_OF)
    _snapshot_fact(store, FIRST_RUN_AS_OF)
    stable_merge_run(store, O.messages(_both(spark, data_dir)), SECOND_RUN_AS_OF)
    _snapshot_fact(store, SECOND_RUN_AS_OF)
    return read_history(store, "scd_fct_sellers")


# -- offer build --------------------------------------------------------------------------
VIEWS = {
    "src_notification": O.src_notification,
    "src_offerchange": O.src_offerchange,
    "src_products": O.src_products,
    "src_offers": O.src_offers,
    "src_shipping": O.src_shipping,
    "src_analysis": O.src_analysis,
    "src_ranking": O.src_ranking,
    "src_notification_summary": O.src_notification_summary,
    "src_notification_lowestprices": O.src_notification_lowestprices,
    "src_salesranking": O.src_salesranking,
    "src_buyboxoffers": O.src_buyboxoffers,
}


def refresh_offers_into(spark: SparkSession, raw: DataFrame, store: TableStore,
                        as_of: datetime, full_refresh: bool = False) -> DataFrame:
    """One offer build: parse every body once into a stored Variant stage, put the ids of
    unusable bodies with the reason into ``bb_quarantine``, publish the
    eleven views over it (temporary views named like the models), merge the stable-key
    seller fact (rebuilt from scratch when ``full_refresh``) and advance its history.
    Returns one row per published view and stored table with its row count (the counts run
    as one Spark job)."""
    store.overwrite("bb_parsed", O.checked_messages(raw))
    stage = store.read("bb_parsed")
    store.overwrite("bb_quarantine", stage.where("reason is not null").select("message_id", "reason"))
    parsed = stage.drop("reason")
    published = []
    for name, view in VIEWS.items():
        published.append((name, "view", publish_view(view(parsed), name)))
    if full_refresh:
        store.overwrite("fct_sellers", O.fct_sellers_stable(parsed, as_of))
    else:
        stable_merge_run(store, parsed, as_of)
    _snapshot_fact(store, as_of)
    published += [("fct_sellers", "table", store.read("fct_sellers")),
                  ("scd_fct_sellers", "table", read_history(store, "scd_fct_sellers"))]
    counts = [frame.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(i).alias("_order"), F.lit(name).alias("name"),
                      F.lit(kind).alias("kind"), "rows")
              for i, (name, kind, frame) in enumerate(published)]
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    return report.orderBy("_order").drop("_order")


def refresh_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two offer builds into a fresh store: the first batch, then both batches a week
    later. Returns the second build's report."""
    store = TableStore(spark, new_work_dir(spark, "refresh_offers"))
    refresh_offers_into(spark, _raw(spark, data_dir), store, FIRST_RUN_AS_OF).collect()
    return refresh_offers_into(spark, _both(spark, data_dir), store, SECOND_RUN_AS_OF)


def buybox_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression report of which offer features predict winning the buy box."""
    from martkit.plans.buybox_model import buybox_winner_model as train

    return train(_raw(spark, data_dir))


def seller_flags_as_of(spark: SparkSession, data_dir: str,
                       at: datetime = datetime(2026, 7, 3)) -> DataFrame:
    """The stable-key seller fact as it stood at ``at``: the version of each offer valid at
    that instant, from the seller history of both runs."""
    history = scd_fct_sellers_stable(spark, data_dir)
    return state_as_of(history, at).select(*O.FACT_COLUMNS, "valid_from", "valid_to")


# -- analyses -----------------------------------------------------------------------------
def seller_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers, wins and win rate per seller."""
    return O.seller_win_rate(O.src_analysis(_msgs(spark, data_dir), corrected=True))


def buybox_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-box landed price against the lowest landed price, per notification."""
    return O.buybox_price_gap(_msgs(spark, data_dir))


def offer_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's landed price against the cheapest offer and the buy-box price of its
    notification."""
    return O.offer_price_position(_msgs(spark, data_dir))


def daily_lowest_price_per_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers, distinct sellers and lowest price per product and event day."""
    return O.daily_lowest_price_per_asin(O.ranking_rows(_msgs(spark, data_dir)))


def distinct_sellers_per_asin_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sellers per product."""
    return O.distinct_sellers_per_asin_approx(O.ranking_rows(_msgs(spark, data_dir)))


def notification_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lateness per event day."""
    return O.notification_delay_daily(_msgs(spark, data_dir))


def offer_counts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer and eligible-offer counts per condition and channel."""
    return O.offer_counts_by_channel(_msgs(spark, data_dir))


def seller_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each seller's price for a product, over both batches."""
    return market.seller_price_changes(O.messages(_both(spark, data_dir)))


def buybox_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken periods in which one seller held a product's buy box, over both batches."""
    return market.buybox_reigns(O.messages(_both(spark, data_dir)))


def sales_rank_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing sales rank per product, category and day, over both batches."""
    return market.sales_rank_daily(O.messages(_both(spark, data_dir)))


def seller_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two sellers compete for a buy box, who wins and who is cheaper, over both batches."""
    return rivals.seller_rivals(_both(spark, data_dir))


def buybox_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the first batch which offers win, store the model, and score with it the offers
    of notifications that arrive only in the next batch."""
    learned = store(rivals.notification_offers(_raw(spark, data_dir)), "offers_to_learn")
    path = f"{new_work_dir(spark, 'buybox_forecast')}/model"
    rivals.learn_chances(learned, path)
    arrived = rivals.notification_offers(_raw(spark, data_dir, "bb_raw_next"))
    return rivals.score_chances(arrived.join(learned.select("message_id"), "message_id", "left_anti"), path)


# -- continuous load ----------------------------------------------------------------------
def offers_stream_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notification files of ``data_dir`` (first batch, then the next) into
    offer feature rows, once per delivery id, then restart to show nothing repeats.
    Unusable bodies go to a quarantine table beside the offers."""
    from martkit.streaming import BATCH_SIZE
    from martkit.streaming.offers import run_offer_shredding

    work = new_work_dir(spark, "offers_stream")
    source = f"{data_dir.rstrip('/')}/bb_raw*.parquet"
    out, quarantine, checkpoint = f"{work}/offers", f"{work}/quarantine", f"{work}/checkpoint"
    for _ in range(2):
        run_offer_shredding(spark, source, out, quarantine, checkpoint,
                            max_bytes_per_trigger=BATCH_SIZE)
    return spark.read.parquet(out)


def buybox_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both batches of ``data_dir`` into the board of current buy-box holders, in batches
    of files by size, then restart to show that nothing is applied twice. Unusable bodies go to a
    quarantine table beside the board."""
    from martkit.streaming import BATCH_SIZE
    from martkit.streaming.board import read_board, run_board

    work = new_work_dir(spark, "buybox_board")
    source = f"{data_dir.rstrip('/')}/bb_raw*.parquet"
    store = TableStore(spark, work)
    for _ in range(2):
        run_board(spark, source, store, f"{work}/checkpoint", max_bytes_per_trigger=BATCH_SIZE)
    return read_board(store)
