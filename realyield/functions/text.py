"""Display formatting for amounts, timestamps and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_money(amount: Column | str, decimals: int = 2) -> Column:
    """Format an amount as currency, e.g. ``$1,234.50`` or ``$-3.20``."""
    return F.concat(F.lit("$"), F.format_number(amount, decimals))


def format_whole_money(amount: str) -> Column:
    """Format a whole amount, e.g. ``$1,102`` or ``$-3``. Rounds half to even, tolerating floating-point error in ties."""
    abs_amount = F.abs(amount)
    tie_offset = abs_amount % 1 - 0.5
    rounded = F.rint(
        F.when(F.abs(tie_offset) <= 1e-4, abs_amount - abs_amount % 1 + 0.5).otherwise(
            abs_amount
        )
    )
    return F.concat(
        F.when(F.col(amount) < 0, "$-").otherwise("$"), F.format_number(rounded, 0)
    )


def format_percent(pct: Column | str, decimals: int = 2) -> Column:
    """Format a percentage, e.g. ``1234.50%``. Unlike ``format_string``, this rounds ties by their binary value."""
    return F.concat(F.replace(F.format_number(pct, decimals), F.lit(",")), F.lit("%"))


def format_datetime(timestamp: Column | str) -> Column:
    """Format a wall-clock timestamp as ``dd/MM/yyyy HH:mm``.

    The string is built from individual fields because ``date_format`` converts through the session
    time zone, which shifts times that fall in a daylight saving gap.
    """
    parts = (
        F.dayofmonth(timestamp),
        F.month(timestamp),
        F.year(timestamp),
        F.hour(timestamp),
        F.minute(timestamp),
    )
    return F.format_string("%02d/%02d/%04d %02d:%02d", *parts)


def label_lookup(key: Column, labels: Mapping, default) -> Column:
    """Look up `key` in `labels`, falling back to `default`."""
    label = F.lit(default)
    for label_key, value in labels.items():
        label = F.when(key == label_key, value).otherwise(label)
    return label
