"""Append arriving reviews with text to the review fact, continuously."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.plans import rentals as R
from martkit.streaming import arriving

REVIEW_SOURCE_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])


def start_review_append(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        schema: T.StructType = REVIEW_SOURCE_SCHEMA,
                        max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream: raw review files under ``source`` -> review fact rows (text
    present, hashed ``review_id``) appended to ``fact_path``.

    Every arrived row is appended exactly once (repeats in the input stay repeated; late
    rows are included, since the stream has no cutoff). ``available_now`` processes what has
    arrived and stops; otherwise the query keeps running.
    """
    rows = R.fct_reviews(R.src_reviews(arriving(spark, source, schema, max_files_per_trigger,
                                                max_bytes_per_trigger)))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(fact_path)


def run_review_append(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> None:
    """Process everything that has arrived, then stop."""
    query = start_review_append(spark, source, fact_path, checkpoint, max_files_per_trigger,
                                max_bytes_per_trigger=max_bytes_per_trigger)
    query.awaitTermination()
