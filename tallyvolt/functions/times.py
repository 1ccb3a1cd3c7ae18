"""Column expressions for timestamps without a time zone.

Spark's formatting and truncation functions convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    substring,
    substring_index,
    when,
    year,
)

UNKNOWN_PERIOD = "unknown"


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def day_name(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM-dd``."""
    return time.cast("date").cast("string")


def month_name(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(day_name(time), "-", 2)


def year_name(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy``."""
    return substring_index(day_name(time), "-", 1)


def period_or_unknown(period: Column) -> Column:
    """Return the period label, or ``UNKNOWN_PERIOD`` if it is null."""
    return coalesce(period, lit(UNKNOWN_PERIOD))


def truncate_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    day = time.cast("date")
    return make_timestamp_ntz(
        year(day), month(day), dayofmonth(day), hour(time), lit(0), lit(0)
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as ``yyyy-MM-dd``; return null if invalid or in year 0."""
    has_date_prefix = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(has_date_prefix, substring(text, 1, 10).try_cast("date"))
