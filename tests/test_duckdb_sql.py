"""Every job that has DuckDB SQL beside it must return exactly the SQL's rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from martkit.jobs import offers, rentals
from tests.compare import assert_same_rows, duckdb_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "martkit" / "jobs" / "sql"
ORDERED = {"full_moon_no_sleep", "run_checks_rentals", "refresh_rentals", "src_ranking",
           "src_ranking_numeric"}
# Approximate answers are checked against their error bounds in their own tests.
APPROXIMATE = {"price_p99_approx", "distinct_sellers_per_asin_approx"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in APPROXIMATE)


def job(name):
    for module in (rentals, offers):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, data_dirs, name, dataset):
    data_dir = data_dirs[dataset]
    df = job(name)(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED, context=f"{name}@{dataset}")
