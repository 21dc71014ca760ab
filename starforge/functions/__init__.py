"""Column-level conversions: dates, flags, numbers and their canonical text forms.

All of them are built-in Spark expressions except the shortest round-trip printing of
doubles, which is an Arrow-batched pandas UDF.
"""

from starforge.functions.conversions import (
    DATE_TEXT_PATTERN,
    FALSE_SPELLINGS,
    PRICE_TEXT_PATTERN,
    TRUE_SPELLINGS,
    blank_to_null,
    canonical_numeric,
    date_is_valid,
    double_text,
    flag_is_valid,
    format_date,
    int_is_valid,
    is_blank,
    lower_text,
    parse_date,
    parse_flag,
    parse_int,
    parse_price,
    price_is_valid,
)

__all__ = [
    "DATE_TEXT_PATTERN", "FALSE_SPELLINGS", "PRICE_TEXT_PATTERN", "TRUE_SPELLINGS",
    "blank_to_null", "canonical_numeric", "date_is_valid", "double_text", "flag_is_valid",
    "format_date", "int_is_valid", "is_blank", "lower_text", "parse_date", "parse_flag",
    "parse_int", "parse_price", "price_is_valid",
]
