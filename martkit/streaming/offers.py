"""Shred arriving offer notifications into offer feature rows, once per delivery id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.plans import offers as O
from martkit.streaming import arriving

NOTIFICATION_SOURCE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("message_body", T.StringType()),
])


def _deduplicated(spark: SparkSession, source: str, max_files_per_trigger: int | None,
                  max_bytes_per_trigger: int | None) -> DataFrame:
    notifications = arriving(spark, source, NOTIFICATION_SOURCE_SCHEMA, max_files_per_trigger,
                             max_bytes_per_trigger)
    # Seen delivery ids live in the state store (hash-partitioned by id, saved with the
    # checkpoint), so a re-delivery is dropped in any later batch and after restarts.
    return notifications.dropDuplicates(["message_id"])


def start_offer_shredding(spark: SparkSession, source: str, offers_path: str,
                          quarantine_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True,
                          max_bytes_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start two exactly-once streams over the same deduplicated notifications: corrected
    offer feature rows to ``offers_path`` and unusable bodies (with the reason) to
    ``quarantine_path``. Each keeps its own progress under ``checkpoint``."""
    queries = []
    outputs = [
        ("offers", offers_path, lambda df: O.src_analysis(O.messages(df), corrected=True)),
        ("quarantine", quarantine_path, O.validate_messages),
    ]
    for name, path, transform in outputs:
        rows = transform(_deduplicated(spark, source, max_files_per_trigger,
                                       max_bytes_per_trigger))
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries


def run_offer_shredding(spark: SparkSession, source: str, offers_path: str,
                        quarantine_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> None:
    """Process everything that has arrived, then stop."""
    for query in start_offer_shredding(spark, source, offers_path, quarantine_path, checkpoint,
                                       max_files_per_trigger,
                                       max_bytes_per_trigger=max_bytes_per_trigger):
        query.awaitTermination()
