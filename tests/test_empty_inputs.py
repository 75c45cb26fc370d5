"""Every job runs on empty source tables (same schemas, no rows)."""

from __future__ import annotations

import glob
import inspect
import os

import pytest

from martkit.jobs import offers, rentals

JOBS = sorted(
    (f"{module.__name__.split('.')[-1]}.{name}", fn)
    for module in (rentals, offers)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
    and all(p.default is not inspect.Parameter.empty
            for p in list(inspect.signature(fn).parameters.values())[2:]))


@pytest.fixture(scope="module")
def empty_dir(spark, data_dirs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in glob.glob(os.path.join(data_dirs["sf0.001"], "*.parquet")):
        name = os.path.basename(path)
        spark.read.parquet(path).limit(0).write.parquet(str(folder / name))
    return str(folder)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_empty_tables(spark, empty_dir, name, job):
    if name in ("offers.buybox_winner_model", "offers.buybox_forecast"):
        pytest.skip("a model needs labelled rows to train on")
    df = job(spark, empty_dir)
    rows = df.collect()
    assert df.columns
    if name.endswith(("check_listing_count_equal", "check_price_max", "check_price_quantile",
                      "executive_dashboard", "freshness_reviews", "price_p99_approx")):
        assert len(rows) == 1
    elif "run_checks" in name or "refresh_rentals" in name:
        assert len(rows) == (11 if name.endswith("run_checks_offers") else 16)
    elif "refresh_offers" not in name:
        assert rows == []
