"""The starter models: a literal table with ids 1 and NULL, and a filter over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_model(spark: SparkSession) -> DataFrame:
    """Two rows: id 1 and a NULL id (bag union of literal rows)."""
    one = spark.range(1).select(F.lit(1).cast("bigint").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("bigint").alias("id"))
    return one.unionByName(null)


def second_model(first: DataFrame) -> DataFrame:
    """Rows of the first model with id 1."""
    return first.where(F.col("id") == 1)
