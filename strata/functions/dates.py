"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_key_to_date(key: Column) -> Column:
    """A ``yyyymmdd`` integer key as a DATE; NULL for NULL or impossible keys."""
    return F.try_to_timestamp(F.lpad(key.cast("string"), 8, "0"), F.lit("yyyyMMdd")).cast("date")


def date_key_month(key: Column) -> Column:
    """The ``yyyymm`` month of a ``yyyymmdd`` key, as a string."""
    return F.floor(key / F.lit(100)).cast("bigint").cast("string")


def month_index(yyyymm: Column) -> Column:
    """A running month number (year * 12 + month - 1) for calendar-month arithmetic."""
    n = yyyymm.cast("int")
    return F.floor(n / F.lit(100)) * 12 + (n % 100) - 1
