"""Reading raw sources by logical name, and loading the full-moon calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Logical source names of the two projects and the table each one is stored as.
RENTAL_SOURCES = {
    "listings": "raw_listings",
    "hosts": "raw_hosts",
    "reviews": "raw_reviews",
}
OFFER_SOURCES = {"notifications": "bb_raw"}

CALENDAR_SCHEMA = T.StructType([T.StructField("full_moon_date", T.DateType(), True)])


def table_path(data_dir: str, table: str) -> str:
    """Location of one source table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan a stored Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, table))


def read_source(spark: SparkSession, data_dir: str, group: str, name: str) -> DataFrame:
    """Scan a raw table through its logical name (``rentals``/``offers`` group)."""
    mapping = {"rentals": RENTAL_SOURCES, "offers": OFFER_SOURCES}[group]
    return read_table(spark, data_dir, mapping[name])


def load_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Load the full-moon calendar as one typed ``full_moon_date`` column.

    CSV seeds are read with a declared schema in FAILFAST mode, so an unreadable date stops
    the load instead of silently becoming NULL. Parquet calendars are read with the same schema,
    so a column of another type fails the load too. No row is dropped, deduplicated or added.
    """
    if path.lower().endswith(".csv"):
        return (spark.read.schema(CALENDAR_SCHEMA)
                .option("header", True).option("mode", "FAILFAST")
                .option("dateFormat", "yyyy-MM-dd").csv(path))
    return spark.read.schema(CALENDAR_SCHEMA).parquet(path)
