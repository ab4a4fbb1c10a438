"""Readers for dirty text columns.

Raw tables hold every field as text. These helpers turn that text into numbers,
money, dates and month keys without raising, returning NULL for anything that
does not match the accepted shape. They are plain ``Column`` expressions, so
they run inside whole-stage codegen and never leave the JVM.

Accepted shapes are checked with a regular expression before any cast: Spark's
own casts accept exponents (``1e3``) and other forms the audit treats as
unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" in landed files.
NULL_TOKENS = ("", "NULL", "null", "N/A", "\\N")

# Patterns end in \z, not $, which would also match before a final line break.
# Optional sign, digits, optional fraction; outer U+0020 spaces are stripped first.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# A whole number may carry a fraction made of zeros only ("12.0").
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# Month keys are YYYY-MM with a real month.
MONTH_KEY_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# Date layouts found in the raw files, each with the shape that selects it.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
)

# Known misspellings of region names, after trimming and upper-casing.
REGION_FIXES = {
    "RIVERSDE": "RIVERSIDE",
    "LAKESHOR": "LAKESHORE",
    "PRARIE": "PRAIRIE",
    "HIGLAND": "HIGHLAND",
    "CAPTIAL": "CAPITAL",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (NULL stays NULL)."""
    return strip_spaces(c).rlike(NUMBER_PATTERN)


def is_whole_number_text(c: Column | str) -> Column:
    """True when the text is a whole number such as ``12`` or ``12.0``."""
    return strip_spaces(c).rlike(WHOLE_NUMBER_PATTERN)


def read_number(c: Column | str, scale: int = 12) -> Column:
    """Read a plain decimal number exactly (up to ``scale`` places); other text is NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal(38,{scale})"))


def read_whole_number(c: Column | str) -> Column:
    """Read a number and round it half away from zero to a ``bigint``.

    Only the first fraction digit decides the rounding, so the integer part is
    kept exactly however long the fraction is.
    """
    t = strip_spaces(c)
    head = F.regexp_extract(t, r"^[+-]?[0-9]+(\.[0-9])?", 0)
    rounded = F.round(head.try_cast("decimal(38,1)"), 0)
    return F.when(t.rlike(NUMBER_PATTERN), rounded.try_cast("bigint"))


def read_decimal(c: Column | str, scale: int = 2, precision: int = 38) -> Column:
    """Read a plain decimal number, rounded half away from zero to ``scale`` places."""
    t = strip_spaces(c)
    value = t.try_cast(f"decimal(38,{scale})")
    if precision != 38:
        value = value.try_cast(f"decimal({precision},{scale})")
    return F.when(t.rlike(NUMBER_PATTERN), value)


def read_money(c: Column | str, scale: int = 2, precision: int = 38) -> Column:
    """Remove every ``$`` and ``,`` and read the rest as a decimal amount."""
    return read_decimal(F.translate(_col(c), "$,", ""), scale, precision)


def parse_mixed_date(c: Column | str) -> Column:
    """Parse a real calendar date written in any of the known layouts; else NULL."""
    c = _col(c)
    return F.coalesce(
        *[F.when(c.rlike(shape), F.try_to_date(c, layout)) for shape, layout in DATE_LAYOUTS]
    )


def is_month_key(c: Column | str) -> Column:
    """True for ``YYYY-MM`` text with a month from 01 to 12."""
    return _col(c).rlike(MONTH_KEY_PATTERN)


def month_start(c: Column | str) -> Column:
    """First day of a ``YYYY-MM`` month key as a date; NULL for other text."""
    c = _col(c)
    return F.when(is_month_key(c), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def month_number(c: Column | str) -> Column:
    """Months since year 0 of a ``YYYY-MM`` key, so consecutive months differ by 1."""
    start = month_start(c)
    return F.year(start) * 12 + F.month(start) - 1


def normalize_region(c: Column | str) -> Column:
    """Trim outer U+0020 spaces and upper-case; typos and other spaces remain."""
    return F.upper(strip_spaces(c))


def clean_region(c: Column | str) -> Column:
    """Normalise a region and map its known misspellings to the right name."""
    norm = normalize_region(c)
    fixed = None
    for wrong, right in REGION_FIXES.items():
        fixed = (F.when(norm == wrong, F.lit(right)) if fixed is None
                 else fixed.when(norm == wrong, F.lit(right)))
    return fixed.otherwise(norm)


def title_words(c: Column | str) -> Column:
    """Trim outer spaces, then capitalise each space-separated word."""
    return F.initcap(strip_spaces(c))
