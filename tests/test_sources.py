"""Stored tables and source loading."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martkit.sources import TableStore, load_calendar, publish_view


def test_overwrite_switches_only_after_success(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("t") is None
    store.overwrite("t", spark.range(3))
    store.overwrite("t", spark.range(5))
    assert store.current_version("t") == 2 and store.read("t").count() == 5
    failing = spark.range(4).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.overwrite("t", failing)
    assert store.current_version("t") == 2 and store.read("t").count() == 5
    store.overwrite("t", spark.range(7))
    assert store.read("t").count() == 7


def test_append_keeps_loaded_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.range(2))
    store.append("t", spark.range(10, 12))
    assert sorted(r["id"] for r in store.read("t").collect()) == [0, 1, 10, 11]


def test_calendar_from_csv_fails_on_unreadable_date(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("full_moon_date\n2024-09-18\n2024-10-17\n")
    assert [r[0] for r in load_calendar(spark, str(good)).collect()] == \
        [dt.date(2024, 9, 18), dt.date(2024, 10, 17)]
    bad = tmp_path / "bad.csv"
    bad.write_text("full_moon_date\n2024-09-18\nnot a date\n")
    with pytest.raises(Exception):
        load_calendar(spark, str(bad)).collect()


def test_calendar_from_text_parquet_fails_on_unreadable_date(spark, tmp_path):
    path = os.path.join(str(tmp_path), "calendar.parquet")
    spark.createDataFrame([("2024-09-18",), ("2024-02-30",)], "full_moon_date string") \
        .write.parquet(path)
    with pytest.raises(Exception):
        load_calendar(spark, path).collect()


def test_publish_view(spark):
    publish_view(spark.range(2), "two_rows")
    assert spark.table("two_rows").count() == 2
