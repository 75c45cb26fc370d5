"""Scalar column helpers: cleansing, text rendering and hashing.

All helpers return ``Column`` expressions built from Spark built-ins, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written for a NULL part of a null-safe surrogate key (must match keys already stored
# by the original pipelines, so it is kept verbatim).
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Characters treated as surrounding white space when trimming free text.
WHITE_SPACE = " \t\n\r\f\u000b"

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nvl(c: str | Column, default) -> Column:
    """Replace NULL only; empty text stays empty."""
    return F.coalesce(_col(c), F.lit(default))


def trim_white_space(c: str | Column) -> Column:
    """Trim spaces, tabs and line breaks from both ends (``trim`` alone removes only spaces)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_money(c: str | Column, precision: int = 10, scale: int = 2,
                strict: bool = False) -> Column:
    """Turn price text such as ``$1450.00`` into ``decimal(precision, scale)``.

    Every ``$`` is deleted and surrounding white space ignored; what remains must be a plain
    decimal number (optional sign, digits, at most one point). It is rounded half away from
    zero to ``scale`` places. Anything else (a thousands separator, a currency word, too
    many integer digits) is NULL, or raises when ``strict``.
    """
    text = trim_white_space(F.replace(_col(c), F.lit("$"), F.lit("")))
    target = f"decimal({precision},{scale})"
    parsed = F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(target))
    if strict:
        message = F.concat(F.lit("unreadable price: "), _col(c))
        return F.when(_col(c).isNotNull() & parsed.isNull(), F.raise_error(message)) \
            .otherwise(parsed).cast(target)
    return parsed


def greatest_strict(*cols: str | Column) -> Column:
    """The greatest value, but NULL when any input is NULL (Spark's ``greatest`` skips NULLs)."""
    columns = [_col(c) for c in cols]
    all_present = columns[0].isNotNull()
    for c in columns[1:]:
        all_present = all_present & c.isNotNull()
    return F.when(all_present, F.greatest(*columns))


def timestamp_literal(value, data_type: T.DataType | str = "timestamp_ntz") -> Column:
    """A timestamp constant that means the same wall-clock time under any session or
    machine time zone: ``datetime`` values are passed as text and cast, instead of being
    converted through the local zone as ``lit(datetime)`` would."""
    if isinstance(value, Column):
        return value.cast(data_type)
    if value is None:
        return F.lit(None).cast(data_type)
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast(data_type)


def timestamp_text(c: str | Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` (milliseconds, truncated).

    Built from the timestamp's own text rather than ``date_format``, which passes the value
    through the session time zone and shifts wall-clock times that fall in a
    daylight-saving gap of that zone."""
    text = _col(c).cast("timestamp_ntz").cast("string")
    fraction = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    millis = F.substring(F.rpad(fraction, 3, "0"), 1, 3)
    return F.when(text.isNotNull(),
                  F.concat(F.substring(text, 1, 19), F.lit("."), millis))


def as_text(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """Render a value as text the way keys are built: timestamps with milliseconds,
    booleans as ``true``/``false``, numbers in plain decimal."""
    column = _col(c)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(column)
    return column.cast("string")


def concat_key(*cols: Column) -> Column:
    """MD5 of the parts joined without separator; NULL when any part is NULL."""
    return F.md5(F.concat(*cols))


def surrogate_key(*cols: Column) -> Column:
    """Null-safe MD5 key: each part as text (NULL written as a fixed marker), joined by '-'."""
    parts = [F.coalesce(c, F.lit(SURROGATE_KEY_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
