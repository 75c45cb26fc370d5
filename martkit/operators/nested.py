"""Lateral flattening of arrays and of variant (JSON) lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SRC = "_flatten_src"
_POS = "_flatten_pos"
_KEY = "_flatten_key"
_VAL = "_flatten_val"


def flatten(df: DataFrame, array: Column, value: str, position: str | None = None) -> DataFrame:
    """One row per element of a Spark array (``posexplode``). Rows whose array is NULL or
    empty are dropped, like a lateral join. ``position`` keeps the 0-based index."""
    others = [F.col(c) for c in df.columns]
    if position:
        return df.select(*others, F.posexplode(array).alias(position, value))
    return df.select(*others, F.explode(array).alias(value))


def flatten_variant(df: DataFrame, source: Column, value: str, position: str | None = None,
                    wrap_single: bool = True) -> DataFrame:
    """One row per element of a variant taken as a list, via the ``variant_explode_outer``
    generator (a lateral join that Spark plans as a single ``Generate``).

    An array yields its elements; with ``wrap_single`` any other value (an object or a
    scalar) yields itself once; SQL NULL, JSON null and ``[]`` yield no rows. ``position``
    keeps the 0-based element index (0 for a wrapped value).
    """
    spark = df.sparkSession
    base = df.withColumn(_SRC, source)
    parts = spark.tvf.variant_explode_outer(F.col(_SRC).outer()).toDF(_POS, _KEY, _VAL)
    exploded = base.lateralJoin(parts)
    src, pos, key = F.col(_SRC), F.col(_POS), F.col(_KEY)
    is_element = key.isNull() & pos.isNotNull()
    keep = is_element
    element = F.col(_VAL)
    if wrap_single:
        is_object = key.isNotNull()
        is_single = (pos.isNull() & src.isNotNull() & ~F.is_variant_null(src)
                     & (F.to_json(src) != F.lit("[]")))
        keep = is_element | (is_object & (pos == 0)) | is_single
        element = F.when(is_element, F.col(_VAL)).otherwise(src)
    columns = [F.col(c) for c in df.columns]
    out = [element.alias(value)]
    if position:
        out.append(F.when(is_element, pos).otherwise(F.lit(0)).cast("int").alias(position))
    return exploded.where(keep).select(*columns, *out)


def flatten_product(df: DataFrame, left: Column, left_value: str, right: Column,
                    right_value: str, flattener=None) -> DataFrame:
    """Every pairing of an element of ``left`` with an element of ``right`` in the same row
    (m x n rows; an empty side gives none). Pairs are produced per row, never across rows.
    ``flattener(df, column, name)`` defaults to :func:`flatten` for Spark arrays."""
    flat = flattener or (lambda d, c, n: flatten(d, c, n))
    first = flat(df.withColumn("_right_source", right), left, left_value)
    second = flat(first, F.col("_right_source"), right_value)
    return second.drop("_right_source")
