"""Continuous loads with Structured Streaming.

Both jobs read files as they arrive in a source folder (or glob), keep their progress in a
checkpoint folder and write through Spark's file sink, whose commit log makes the output
exactly-once: a stopped or failed run resumes where it left off, without losing or repeating
rows, whatever the batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_SIZE = 256 << 20  # bytes of arriving files in one micro-batch, as the jobs run it


def arriving(spark: SparkSession, source: str, schema: T.StructType,
             max_files_per_trigger: int | None = None,
             max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``source`` as a stream, in batches of so many files or bytes.

    Give at most one limit. Every batch has costs of its own, so with a limit in bytes
    they grow with the data and not with the number of files it came in.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)
