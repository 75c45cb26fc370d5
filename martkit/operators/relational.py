"""Join helpers: calendar flags and orphan detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A calendar side is broadcast only while it has at most this many distinct days.
MAX_BROADCAST_CALENDAR_DAYS = 1_000_000


def flag_calendar(df: DataFrame, ts: str | Column, calendar: DataFrame, date_col: str,
                  flag: str, when_true: str, when_false: str, offset_days: int = 1,
                  max_broadcast_days: int = MAX_BROADCAST_CALENDAR_DAYS) -> DataFrame:
    """Label each row by whether its calendar day equals a calendar date plus
    ``offset_days``. Calendar days are deduplicated first, so a repeated calendar date never
    repeats a row. The day list is broadcast only after its size is checked; a larger
    calendar falls back to a shuffle join."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    days = (calendar.select(F.date_add(F.col(date_col), offset_days).alias("_flag_day"))
            .where(F.col("_flag_day").isNotNull()).distinct())
    if days.count() <= max_broadcast_days:
        days = F.broadcast(days)
    joined = df.join(days, F.to_date(ts_col) == F.col("_flag_day"), "left")
    labelled = joined.withColumn(
        flag, F.when(F.col("_flag_day").isNotNull(), F.lit(when_true)).otherwise(F.lit(when_false)))
    return labelled.drop("_flag_day")


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (a left anti join). NULL keys are
    removed before the join so they can never pile up in one join partition."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_parent_key"), "left_anti"))
