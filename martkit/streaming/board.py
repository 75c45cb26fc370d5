"""A live board of every product's current buy-box holder, kept from arriving notifications.

Each micro-batch is reduced to the latest state per product and merged with the stored board, in
which later event times win. Merging a batch again changes nothing, so late events, re-deliveries
and a restart in the middle of a batch all lead to the same board, and no delivery ids need
to be remembered. The board is stored in buckets, and a batch rewrites only those it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.plans import market
from martkit.plans import offers as O
from martkit.sources.tables import TableStore
from martkit.streaming import arriving
from martkit.streaming.offers import NOTIFICATION_SOURCE_SCHEMA

BOARD = "buybox_board"


def apply_notifications(store: TableStore, raw: DataFrame, buckets: int = 64) -> None:
    """Bring the stored board up to date with a batch of raw notifications."""
    bucket = F.pmod(F.xxhash64("asin"), F.lit(buckets)).cast("int")
    states = market.latest_states(market.buybox_states(O.messages(raw))).withColumn("bucket", bucket)
    states = states.persist()
    board = store.read_parts(BOARD)
    if board is not None:
        # Only products whose state is newer than the stored one change anything.
        in_time = F.struct(*market.IN_TIME)
        stored = board.select(*[F.col(c).alias(f"on_{c}") for c in market.PRODUCT],
                              in_time.alias("known_at"))
        known = [F.col(c).eqNullSafe(F.col(f"on_{c}")) for c in market.PRODUCT]
        known.append(F.col("known_at") >= in_time)
        newer = states.join(stored, known, "left_anti")
        # At most one value for each bucket comes to the driver.
        changed = {str(r["bucket"]) for r in newer.select("bucket").distinct().collect()}
        old = store.read_parts(BOARD, changed).withColumn("bucket", bucket)
        merged = market.latest_states(old.unionByName(newer).drop("bucket")).withColumn("bucket", bucket)
        if changed:
            store.write_parts(BOARD, merged, "bucket")
    else:
        store.write_parts(BOARD, states, "bucket")
    states.unpersist()


def read_board(store: TableStore) -> DataFrame | None:
    """The board as the last finished batch left it; None before the first."""
    return store.read_parts(BOARD)


def start_board(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True,
                max_bytes_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start two streams over the notification files: one keeps the board, one puts unusable
    bodies with the reason into ``quarantine`` beside it. Each keeps its own progress."""
    def notifications() -> DataFrame:
        return arriving(spark, source, NOTIFICATION_SOURCE_SCHEMA, max_files_per_trigger,
                        max_bytes_per_trigger)

    board = notifications().writeStream.foreachBatch(
        lambda batch, _: apply_notifications(store, batch))
    rejected = O.validate_messages(notifications()).writeStream.format("parquet").option(
        "path", store.path("quarantine"))
    started = []
    for name, writer in (("board", board), ("quarantine", rejected)):
        writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        started.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return started


def run_board(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
              max_files_per_trigger: int | None = None,
              max_bytes_per_trigger: int | None = None) -> None:
    """Process everything that has arrived, then stop."""
    for query in start_board(spark, source, store, checkpoint, max_files_per_trigger,
                             max_bytes_per_trigger=max_bytes_per_trigger):
        query.awaitTermination()
