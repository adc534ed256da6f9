"""Lenient conversions from raw text and numbers to typed columns.

Raw inputs carry numbers as text with junk such as ``' -  '``, ``'$1,200'``,
``'n/a'`` or a Unicode minus.  These helpers never raise, whatever the
session's ANSI setting: anything that is not a plain decimal number becomes
NULL, and so does a value outside the target type's range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number with optional sign and surrounding white space.
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$"
# The integer part of such a number (sign and leading digits).
_INTEGER_PART = r"^\s*([+-]?[0-9]*)"

# Sale dates: a calendar date, optionally followed by a midnight-style time.
SALE_DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# Weather days: exactly yyyy-MM-dd'T'HH:mm:ss.
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_DAY_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def int_from_text(c: Column) -> Column:
    """Text to int: a decimal number is truncated toward zero, anything else is NULL."""
    whole = F.regexp_extract(c, _INTEGER_PART, 1)
    digits_only = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(c.rlike(DECIMAL_TEXT), digits_only.try_cast("int"))


def number_from_text(c: Column, to: str = "double") -> Column:
    """Text to a floating type; white space is ignored and non-numbers are NULL."""
    token = F.regexp_extract(c, DECIMAL_TEXT, 1)
    return F.when(c.rlike(DECIMAL_TEXT), token.try_cast(to))


def to_int(c: Column, dtype: T.DataType) -> Column:
    """Any raw value to int, truncating fractions; NULL when not convertible."""
    if isinstance(dtype, T.StringType):
        return int_from_text(c)
    return c.try_cast("int")


def to_float(c: Column, dtype: T.DataType, to: str = "float") -> Column:
    """Any raw value to a floating type; NULL when not convertible."""
    if isinstance(dtype, T.StringType):
        return number_from_text(c, to)
    return c.try_cast(to)


def sale_date(c: Column, dtype: T.DataType) -> Column:
    """Sale date from 'yyyy-MM-dd' text, optionally followed by ' HH:mm:ss'.

    Any other text (such as 'M/D/yyyy' or '') gives NULL; date and timestamp
    inputs are truncated to their day.
    """
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    day = F.regexp_extract(c, SALE_DATE_TEXT, 1)
    return F.when(c.rlike(SALE_DATE_TEXT), F.try_to_date(day, "yyyy-MM-dd"))


def iso_day(c: Column) -> Column:
    """Day of a text matching yyyy-MM-dd'T'HH:mm:ss exactly, else NULL."""
    return F.when(c.rlike(ISO_DAY_TEXT), F.try_to_date(c, ISO_DAY_PATTERN))
