"""Scalar column functions: strings, numbers, dates and nested values."""

from quarry.functions._cols import as_col, quoted
from quarry.functions.dates import (
    DAY_FIRST,
    DAY_FIRST_PADDED,
    ISO_DAY,
    MONTH_FIRST,
    is_valid_date,
    iso_date,
    parse_date,
    parse_date_lenient,
    parse_date_strict,
)
from quarry.functions.nested import map_value, nested_field
from quarry.functions.numbers import (
    integer_error,
    parse_decimal,
    parse_integer,
    parse_price,
    row_sum,
)
from quarry.functions.text import (
    first_token,
    regex_replace,
    remove_control_chars,
    remove_phrases,
    replace_text,
    strip_whitespace,
    trim_chars,
)

__all__ = [
    "DAY_FIRST",
    "DAY_FIRST_PADDED",
    "ISO_DAY",
    "MONTH_FIRST",
    "as_col",
    "first_token",
    "integer_error",
    "is_valid_date",
    "iso_date",
    "map_value",
    "nested_field",
    "parse_date",
    "parse_date_lenient",
    "parse_date_strict",
    "parse_decimal",
    "parse_integer",
    "parse_price",
    "quoted",
    "regex_replace",
    "remove_control_chars",
    "remove_phrases",
    "replace_text",
    "row_sum",
    "strip_whitespace",
    "trim_chars",
]
