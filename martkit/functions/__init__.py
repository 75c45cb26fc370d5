"""Column expressions: cleansing, hashing and JSON field access."""

from martkit.functions.columns import (
    SURROGATE_KEY_NULL,
    as_text,
    concat_key,
    greatest_strict,
    nvl,
    parse_money,
    surrogate_key,
    timestamp_literal,
    timestamp_text,
    trim_white_space,
)
from martkit.functions.json import (
    as_array,
    json_array,
    json_field,
    json_path,
    json_text,
    json_value,
    parse_document,
)

__all__ = [
    "SURROGATE_KEY_NULL", "as_array", "as_text", "concat_key", "greatest_strict", "json_array",
    "json_field", "json_path", "json_text", "json_value", "nvl", "parse_document", "parse_money",
    "surrogate_key", "timestamp_literal", "timestamp_text", "trim_white_space",
]
