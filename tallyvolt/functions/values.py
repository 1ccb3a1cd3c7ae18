"""Strict parsing of keys and amounts from strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, lit, when

from tallyvolt.layout import AMOUNTS, MONEY, MONEY_SUM

_WHITESPACE = " \t\r\n"
_PADDING_PATTERN = r"[ \t\r\n]*+"
_KEY_PATTERN = rf"\A{_PADDING_PATTERN}[0-9]{{1,18}}+{_PADDING_PATTERN}\z"
_AMOUNT_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?[0-9]++(?:\.[0-9]++)?{_PADDING_PATTERN}\z"


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, tabs and line breaks; return null if the result is empty."""
    return when(has_text(text), btrim(text, lit(_WHITESPACE)))


def has_text(text: Column) -> Column:
    """Check for any non-whitespace character. Null input returns false rather than null."""
    return text.isNotNull() & text.rlike(r"[^ \t\r\n]")


def parse_key(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long, ignoring surrounding whitespace; otherwise null."""
    return when(text.rlike(_KEY_PATTERN), text.try_cast("long"))


def is_plain_decimal(text: Column) -> Column:
    """Check for a plain decimal number, rejecting values such as ``1,50``, ``1e3`` and ``NaN``."""
    return text.rlike(_AMOUNT_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to two decimal places.

    Return null if the value is blank, malformed or out of range.
    """
    return when(is_plain_decimal(text), text.try_cast(MONEY))


def amount_names(amount_columns: Sequence[str] = AMOUNTS) -> Column:
    """Return the amount column names as an array literal, to pair with an array of their values."""
    return lit(list(amount_columns))


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts as a wide decimal to avoid overflow; return null if there are none."""
    column = col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast(MONEY_SUM))


def sum_or_zero(amount: Column | str) -> Column:
    """Return ``exact_sum``, or zero if there are no non-null amounts."""
    return coalesce(exact_sum(amount), lit(0).cast(MONEY_SUM))
