"""Strict parsers from text to typed values.

Each parser returns null when the text does not have the expected form, so a
caller can tell "missing" (input null) from "does not parse" (input non-null,
output null).  A regular expression fixes the accepted form first; Spark's
``try_*`` casts then reject impossible values such as ``2024-02-31``.  All
parsing is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.text import as_col

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 4)

# Accepted text forms.
MONEY_RE = r"^[+-]?[0-9]+(\.[0-9]{0,2})?\z"  # signed digit run, optional point, at most two decimals
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"  # a plain decimal number, no separators
INTEGER_RE = r"^[+-]?[0-9]+\z"  # optionally signed digit string
DIGITS_RE = r"^[0-9]+\z"
FLOAT_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"  # decimal or scientific notation
PERCENT_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)%?\z"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
ISO_ZONE_RE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

MICROS_PER_DAY = 86_400_000_000


def parse_money(c: Column | str) -> Column:
    """DECIMAL(18,2) from a plain amount such as ``-1234.5``; ``1,234.00`` and ``abc`` give null."""
    c = as_col(c)
    return F.when(c.rlike(MONEY_RE), c.try_cast(MONEY))


def parse_date(c: Column | str) -> Column:
    """DATE from a valid calendar date written ``YYYY-MM-DD``."""
    c = as_col(c)
    return F.when(c.rlike(DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """TIMESTAMP from ``YYYY-MM-DD HH:MM:SS`` read as UTC."""
    c = as_col(c)
    return F.when(c.rlike(DATETIME_RE), F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def parse_int(c: Column | str) -> Column:
    """INT from a run of digits; values beyond INT give null."""
    c = as_col(c)
    return F.when(c.rlike(DIGITS_RE), c.try_cast("int"))


def parse_percent(c: Column | str) -> Column:
    """Percent as DECIMAL(9,4) from ``7.65``, ``7.65%`` or the fraction ``0.0765``.

    A value below 1 written without ``%`` is a fraction and is scaled by 100.
    """
    c = as_col(c)
    has_sign = c.endswith("%")
    number = F.regexp_replace(c, "%$", "")
    is_fraction = ~has_sign & (number.try_cast("double") < 1)
    scaled = F.when(is_fraction, number.try_cast(DecimalType(24, 6)) * 100).otherwise(number.try_cast(DecimalType(24, 4)))
    return F.when(c.rlike(PERCENT_RE), scaled.try_cast(RATE))


def parse_iso_instant(c: Column | str) -> Column:
    """TIMESTAMP from ISO-8601 text such as ``2024-01-01T03:01:43.366723Z``.

    Text without a zone is read as UTC, so the result never depends on the
    session time zone.
    """
    c = as_col(c)
    zoned = F.when(c.rlike(ISO_ZONE_RE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT_RE), zoned.try_cast("timestamp"))


def round_money(c: Column | str) -> Column:
    """Round a number (or numeric text) half up to cents as DECIMAL(18,2)."""
    c = as_col(c)
    return c.try_cast(MONEY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of a date's calendar month."""
    return F.trunc(as_col(d), "MM")
