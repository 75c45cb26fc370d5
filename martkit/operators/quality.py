"""Data-quality checks.

A check returns its violations as a DataFrame and passes when there are none; every check
is a distributed query. :func:`run_checks` evaluates a whole suite in one Spark job: row
rules on the same table are fused into one aggregation (``count_if`` per rule), and other
checks contribute one counted row each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import timestamp_literal

# ---------------------------------------------------------------------------------------
# Row rules: reusable predicates that mark a failing row. Users register their own with
# ``@row_rule("name")`` and run them beside the built-in checks.
# ---------------------------------------------------------------------------------------
ROW_RULES: dict[str, Callable[[Column], Column]] = {}


def row_rule(name: str):
    """Register ``fn(column) -> Column`` as a rule whose true rows fail."""
    def register(fn: Callable[[Column], Column]):
        ROW_RULES[name] = fn
        return fn
    return register


@row_rule("not_null")
def _not_null_rule(c: Column) -> Column:
    return c.isNull()


@row_rule("positive_value")
def _positive_value_rule(c: Column) -> Column:
    # NULL compares as unknown and therefore passes; 0.5 fails.
    return F.coalesce(c < 1, F.lit(False))


def rule_violations(df: DataFrame, rule: str, column: str) -> DataFrame:
    """Rows of ``df`` failing the registered ``rule`` on ``column``."""
    return df.where(ROW_RULES[rule](F.col(column)))


# ---------------------------------------------------------------------------------------
# Built-in checks
# ---------------------------------------------------------------------------------------
def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with ``failures`` = occurrences."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("failures")).where(F.col("failures") > 1))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return rule_violations(df, "not_null", column)


def relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field_name``."""
    from martkit.operators.relational import orphans
    return orphans(child, column, parent, field_name)


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct value outside ``values`` with its row count; NULL passes.
    Comparison is exact (case and white space matter)."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("failures")))


def positive_value(df: DataFrame, column: str) -> DataFrame:
    """Rows with ``column < 1`` (NULL passes)."""
    return rule_violations(df, "positive_value", column)


def any_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is NULL."""
    return reduce(or_, [F.col(c).isNull() for c in columns], F.lit(False))


def no_nulls_in_columns(df: DataFrame) -> DataFrame:
    """Rows with a NULL in any column; the column list comes from the schema, so new
    columns are checked too."""
    return df.where(any_null(df.columns))


def sample_violations(df: DataFrame, predicate: Column, limit: int = 10,
                      order: Sequence[str] | None = None) -> DataFrame:
    """Up to ``limit`` failing rows, ordered so the sample is repeatable (a top-k)."""
    failing = df.where(predicate)
    return failing.orderBy(*(order or failing.columns)).limit(limit)


def created_before_review(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews posted at or before their listing's creation (equality fails). Reviews of
    unknown listings are not paired; NULL times never fail."""
    lst = listings.select("listing_id", "created_at").where(
        F.col("listing_id").isNotNull() & F.col("created_at").isNotNull())
    rev = reviews.select("listing_id", "review_id", "review_date").where(
        F.col("listing_id").isNotNull() & F.col("review_date").isNotNull())
    return (lst.join(rev, "listing_id")
            .where(F.col("created_at") >= F.col("review_date"))
            .select("listing_id", "created_at", "review_id", "review_date"))


def freshness(df: DataFrame, loaded_at: str, as_of: datetime,
              warn_after: timedelta = timedelta(hours=1),
              error_after: timedelta = timedelta(hours=24)) -> DataFrame:
    """Grade the newest row's age at ``as_of``: pass, warn (older than ``warn_after``) or
    error (older than ``error_after``, or no rows)."""
    as_of_col = timestamp_literal(as_of, df.schema[loaded_at].dataType)
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), as_of_col)
    age_seconds = F.floor(age / F.lit(1_000_000)).cast("bigint")
    graded = newest.withColumn("age_seconds", age_seconds)
    status = (F.when(F.col("age_seconds").isNull(), "error")
              .when(F.col("age_seconds") <= int(warn_after.total_seconds()), "pass")
              .when(F.col("age_seconds") <= int(error_after.total_seconds()), "warn")
              .otherwise("error"))
    return graded.withColumn("status", status)


def quantile_between(df: DataFrame, column: str, quantile: float, low, high) -> DataFrame:
    """Exact linearly interpolated quantile of the non-NULL values, and whether it lies
    within [low, high]. No values gives NULL and ``fail``."""
    q = df.agg(F.percentile(F.col(column).cast("double"), F.lit(quantile)).alias("quantile"))
    ok = F.col("quantile").between(F.lit(low), F.lit(high))
    return q.withColumn("status", F.when(F.coalesce(ok, F.lit(False)), "pass").otherwise("fail"))


def quantile_outside(column: str, quantile: float, low, high) -> Column:
    """Aggregate: 1 when the exact quantile of ``column`` is missing or outside [low, high]."""
    q = F.percentile(F.col(column).cast("double"), F.lit(quantile))
    return F.when(F.coalesce(q.between(F.lit(low), F.lit(high)), F.lit(False)), 0).otherwise(1)


def max_above(column: str, high) -> Column:
    """Aggregate: 1 when the greatest non-NULL value of ``column`` exceeds ``high``."""
    return F.when(F.coalesce(F.max(column) > F.lit(high), F.lit(False)), 1).otherwise(0)


def max_between(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """The greatest non-NULL value and whether it respects the bounds (NULL passes)."""
    m = df.agg(F.max(column).alias(f"max_{column}"))
    ok = F.lit(True)
    if low is not None:
        ok = ok & F.coalesce(F.col(f"max_{column}") >= F.lit(low), F.lit(True))
    if high is not None:
        ok = ok & F.coalesce(F.col(f"max_{column}") <= F.lit(high), F.lit(True))
    return m.withColumn("status", F.when(ok, "pass").otherwise("fail"))


def row_count_equal(df: DataFrame, other: DataFrame) -> DataFrame:
    """One row: both row counts and whether they are equal. Both sides are counted in one
    aggregation over their union (no join)."""
    tagged = (df.select(F.lit(True).alias("_model"))
              .unionByName(other.select(F.lit(False).alias("_model"))))
    counts = tagged.agg(F.count_if(F.col("_model")).alias("model_rows"),
                        F.count_if(~F.col("_model")).alias("source_rows"))
    return counts.withColumn(
        "status", F.when(F.col("model_rows") == F.col("source_rows"), "pass").otherwise("fail"))


# ---------------------------------------------------------------------------------------
# Suites
# ---------------------------------------------------------------------------------------
REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("failures", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("blocking", T.BooleanType(), False),
])


@dataclass
class Check:
    """One check of a suite.

    Give ``predicate`` (a failing-row condition over ``table``; failures = matching rows,
    optionally capped by ``limit``), ``aggregate`` (an aggregate expression over ``table``
    giving the failures directly, e.g. 1 when a distribution bound is broken) or
    ``violations`` (failures = its row count).
    """
    model: str
    check_name: str
    column_name: str | None
    table: DataFrame | None = None
    predicate: Column | None = None
    violations: DataFrame | None = None
    aggregate: Column | None = None
    blocking: bool = True
    limit: int | None = None


def _report_row(check: Check, failures: Column) -> list[Column]:
    return [F.lit(check.model).alias("model"), F.lit(check.check_name).alias("check_name"),
            F.lit(check.column_name).cast("string").alias("column_name"),
            failures.cast("bigint").alias("failures"),
            F.lit(check.blocking).alias("blocking")]


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Evaluate a suite as one query; one report row per check, in suite order.

    Row rules over the same table share a single scan and aggregation.
    """
    parts: list[DataFrame] = []
    by_table: dict[int, list[tuple[int, Check]]] = {}
    for i, check in enumerate(checks):
        if check.predicate is not None or check.aggregate is not None:
            by_table.setdefault(id(check.table), []).append((i, check))
    for group in by_table.values():
        table = group[0][1].table
        counts = table.agg(*[(F.count_if(c.predicate) if c.predicate is not None
                              else c.aggregate).alias(f"c{i}") for i, c in group])
        rows = []
        for i, c in group:
            failures = F.col(f"c{i}")
            if c.limit is not None:
                failures = F.least(failures, F.lit(c.limit))
            rows.append(F.struct(F.lit(i).alias("_order"), *_report_row(c, failures)))
        # One scan and one aggregation per table; its counts are unpivoted into rows.
        parts.append(counts.select(F.inline(F.array(*rows))))
    for i, check in enumerate(checks):
        if check.predicate is None and check.aggregate is None:
            counted = check.violations.agg(F.count(F.lit(1)).alias("n"))
            failures = F.col("n") if check.limit is None else F.least("n", F.lit(check.limit))
            parts.append(counted.select(F.lit(i).alias("_order"), *_report_row(check, failures)))
    report = reduce(DataFrame.unionByName, parts)
    report = report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    return (report.orderBy("_order")
            .select("model", "check_name", "column_name", "failures", "status", "blocking"))


def run_checks_apart(checks: Sequence[Check]) -> DataFrame:
    """:func:`run_checks`, but a check that raises an error does not stop the others.

    Such a check gets the status ``error`` and no failure count. The suite runs as one query, and
    check by check only if that query fails. The report has one row for each check.
    """
    spark = next(t for c in checks for t in (c.table, c.violations) if t is not None).sparkSession
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in REPORT_SCHEMA])
    try:
        rows = run_checks(checks).collect()
    except PySparkException:
        rows = []
        for check in checks:
            try:
                rows += run_checks([check]).collect()
            except PySparkException:
                rows.append((check.model, check.check_name, check.column_name, None, "error",
                             check.blocking))
    return spark.createDataFrame(rows, schema)
