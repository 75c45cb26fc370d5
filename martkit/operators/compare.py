"""What changed between two builds of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import as_text


def compare_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every row that ``new`` adds, removes or changes against ``old``, column by column.

    Rows are matched on ``key``, which must be unique and not NULL in both. ``change`` is 'added'
    or 'removed', without a column or values, or 'changed', once for each column whose values
    differ. Values are compared as they are and only then written as text; two NULLs are equal.
    One join finds all changes, so both builds are read once.
    """
    columns = [c for c in new.columns if c != key]
    before, after = F.struct(*old.columns).alias("before"), F.struct(*new.columns).alias("after")
    both = old.select(F.col(key).alias("k"), before).join(
        new.select(F.col(key).alias("k"), after), "k", "full_outer")

    def row(change: str, column: str | None = None):
        kind = new.schema[column].dataType if column else None
        value = lambda side: as_text(F.col(side)[column], kind) if column else F.lit(None)
        return F.struct(F.lit(change).alias("change"), F.lit(column).cast("string").alias("column_name"),
                        value("before").cast("string").alias("old_value"),
                        value("after").cast("string").alias("new_value"))

    changed = F.array_compact(F.array(*[
        F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), row("changed", c)) for c in columns]))
    changes = (F.when(F.col("before").isNull(), F.array(row("added")))
               .when(F.col("after").isNull(), F.array(row("removed"))).otherwise(changed))
    return both.select(F.col("k").alias(key), F.inline(changes))
