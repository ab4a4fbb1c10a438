"""Column expressions for reading dirty text; every function returns a ``Column``."""

from claimscope.functions.parsing import (
    NULL_TOKENS,
    clean_region,
    is_decimal_text,
    is_month_key,
    is_whole_number_text,
    month_number,
    month_start,
    normalize_region,
    parse_mixed_date,
    read_decimal,
    read_money,
    read_number,
    read_whole_number,
    strip_spaces,
    title_words,
)
from claimscope.functions.csv import csv_fields, null_tokens_to_null

__all__ = [
    "NULL_TOKENS",
    "clean_region",
    "csv_fields",
    "is_decimal_text",
    "is_month_key",
    "is_whole_number_text",
    "month_number",
    "month_start",
    "normalize_region",
    "null_tokens_to_null",
    "parse_mixed_date",
    "read_decimal",
    "read_money",
    "read_number",
    "read_whole_number",
    "strip_spaces",
    "title_words",
]
