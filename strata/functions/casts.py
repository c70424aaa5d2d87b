"""Lenient text-to-number casts and the feeds' day-first date format.

All are built-in Spark expressions, so they stay inside whole-stage code generation and behave
the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text with an optional sign and an optional fraction, surrounded by any white space.
_DECIMAL_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"
# Integer text with an optional sign, surrounded by any white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Day-month-year hour.minute, one or two digits per part except the year: e.g. 7-1-2022 9.05
_DAY_FIRST = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]+ [0-9]{1,2}\.[0-9]{1,2}$"
DAY_FIRST_PATTERN = "d-M-y H.m"


def lenient_int(text: Column) -> Column:
    """Text to a 32-bit integer the way the customer feed expects: surrounding white space is
    ignored, a fraction is cut off (7.9 gives 7, -7.9 gives -7), and anything else, including
    values outside the 32-bit range, gives NULL."""
    whole = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    return F.when(whole != "", whole.try_cast("int"))


def is_int32_text(text: Column) -> Column:
    """TRUE when the text is an optionally signed integer (white space around it ignored) that
    fits a 32-bit signed integer; FALSE otherwise, including for NULL."""
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.coalesce((digits != "") & digits.try_cast("int").isNotNull(), F.lit(False))


def parse_day_first_date(text: Column) -> Column:
    """``d-M-y H.m`` text to a date, dropping the time. The year's digits are taken literally
    ('22' is year 22); text of any other shape, an impossible day or time, and NULL give NULL."""
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(text, DAY_FIRST_PATTERN))


def whole_number(text: Column) -> Column:
    """Text holding an optionally signed whole number to a 64-bit integer; otherwise NULL."""
    digits = F.regexp_extract(text, r"^\s*(-?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
