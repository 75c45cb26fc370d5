"""JSON documents as Spark ``VariantType``.

Message bodies are parsed once into a variant; fields are then read by case-sensitive path
with the type each model needs. Variant keeps the document schema-on-read, so one field can be
read as text in one model and as a boolean in another, and a scalar or object can be treated
as a one-element array where a model expects a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.columns import WHITE_SPACE

NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INTEGRAL = {"int", "integer", "bigint", "long", "smallint", "tinyint"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _listed(text: Column) -> tuple[Column, Column]:
    """Text parsed as the first element of a list, and the mark that ends the list.

    The parser stops after the first value it reads, so text after the document would go unnoticed.
    In the list it displaces the mark, which no text can hold by chance, being its hash.
    """
    mark = F.hex(F.xxhash64(text))
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), mark


def _only_value(listed: Column, mark: Column, missing: Column) -> Column:
    return F.when(F.try_variant_get(listed, F.lit("$[1]"), "string") == mark,
                  F.try_variant_get(listed, F.lit("$[0]"), "variant")).otherwise(missing)


def _text(body: Column) -> tuple[Column, Column]:
    """A body without odd white space around it, and what strict mode gives if it doesn't parse.

    JSON allows blanks, tabs and line breaks there, and trimming long texts is slow.
    """
    trimmed = F.btrim(body, F.lit(WHITE_SPACE))
    odd = body.contains("\f") | body.contains("\u000b")
    return F.when(odd, trimmed).otherwise(body), F.when(
        trimmed != "", F.raise_error(F.lit("not one valid JSON document")))


def parse_document(body: str | Column, strict: bool = False) -> Column:
    """Parse JSON text into a variant after trimming surrounding white space.

    NULL and blank bodies become a NULL document. So does text that is not exactly one valid
    document, such as two documents in a row, unless ``strict``, which raises instead. Call
    :func:`accept_repeated_keys` first where an object may repeat a key. For whole tables
    :func:`parse_documents` is faster.
    """
    text, error = _text(_col(body))
    listed, mark = _listed(text)
    missing = error if strict else F.lit(None)
    # A lambda names the parsed list, so that it is parsed once although it is read three times.
    return F.transform(F.array(listed), lambda whole: _only_value(whole, mark, missing))[0]


def parse_documents(df: DataFrame, body: str, name: str, strict: bool = False) -> DataFrame:
    """Add the document of each ``body`` as column ``name``; see :func:`parse_document`.

    The list has a projection of its own, which keeps parsing inside generated code."""
    text, error = _text(F.col(body))
    listed, _ = _listed(text)
    value = _only_value(F.col("_listed"), _listed(text)[1], error if strict else F.lit(None))
    return df.withColumn("_listed", listed).withColumn(name, value).drop("_listed")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_path(*keys: str) -> str:
    """A variant path from literal keys: ``json_path('a', 'b')`` is ``$.a.b``."""
    return "$" + "".join(f"['{k}']" for k in keys)


def json_value(doc: str | Column, path: str = "$") -> Column:
    """The sub-document at ``path`` as a variant (NULL when missing)."""
    return F.try_variant_get(_col(doc), F.lit(path), "variant") if path != "$" else _col(doc)


def json_field(doc: str | Column, path: str, data_type: str) -> Column:
    """Read one leaf with a target type.

    Missing keys, JSON null and values of the wrong kind give NULL. ``string`` is
    :func:`json_text`. Numbers and plain decimal text convert to numeric types; integral types
    round half away from zero (``24.5`` -> 25) instead of truncating. Booleans accept JSON
    booleans and the exact texts ``true``/``false``. Timestamps read ISO text; a zone suffix is
    dropped, not applied.
    """
    base = data_type.strip().lower()
    if base == "string":
        return json_text(doc, path)
    if base == "timestamp":
        return F.try_variant_get(_col(doc), path, "timestamp_ntz")
    text = F.try_variant_get(_col(doc), path, "string")
    if base == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    number = F.when(text.rlike(NUMBER), text)
    return (number.try_cast("decimal(38,0)") if base in _INTEGRAL else number).try_cast(base)


def json_text(doc: str | Column, path: str) -> Column:
    """A scalar as text: a string's value, or the text of a number or boolean.

    Objects, lists and JSON null give NULL. Numbers are kept by value, so ``24.0`` reads ``24``.
    """
    text = F.try_variant_get(_col(doc), path, "string")
    kind = F.schema_of_variant(F.try_variant_get(_col(doc), path, "variant"))
    return F.when(~text.rlike(r"^[\[{]") | (kind == "STRING"), text)


def as_array(value: str | Column) -> Column:
    """Treat a variant as a list: an array is kept, any other value becomes a one-element
    array, and NULL or JSON null gives NULL (so flattening yields no rows)."""
    v = _col(value)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None)) \
        .otherwise(F.coalesce(as_list, F.array(v)))


def json_array(doc: str | Column, path: str) -> Column:
    """The value at ``path`` taken as an array (see :func:`as_array`)."""
    return as_array(F.try_variant_get(_col(doc), path, "variant"))
