"""Conversions between returns, rates and growth factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
DAYS_PER_MONTH = 30
MONTHS_PER_YEAR = 12


def change_pct(new: Column | str, old: Column | str) -> Column:
    """Return the percent change from `old` to `new`, or null if `old` is zero."""
    return (F.try_divide(new, old) - 1) * 100


def effective_annual_pct(growth_factor: Column, days: Column) -> Column:
    """Annualize a `growth_factor` over `days` calendar days as an effective annual rate, in percent."""
    return (F.pow(growth_factor, DAYS_PER_YEAR / days) - 1) * 100


def nominal_annual_pct(growth_factor: Column, days: Column) -> Column:
    """Annualize a `growth_factor` over `days` days as a nominal annual rate compounded daily, in percent."""
    return (
        (F.pow(growth_factor, F.try_divide(F.lit(1.0), days)) - 1) * DAYS_PER_YEAR * 100
    )


def renewed_monthly_pct(annual_fraction: Column) -> Column:
    """Return the effective annual yield, in percent, of a deposit rolled over monthly at a nominal annual rate."""
    return (
        F.pow(1 + annual_fraction.cast("double") / MONTHS_PER_YEAR, MONTHS_PER_YEAR) - 1
    ) * 100


def monthly_to_daily_factor(monthly_pct: Column) -> Column:
    """Convert a monthly rate to a daily growth factor. Assumes 30-day months, so a 31-day month is overstated."""
    return F.pow(1 + monthly_pct.cast("double") / 100, 1 / DAYS_PER_MONTH)


def annual_to_daily_factor(annual_pct: Column) -> Column:
    """Convert a nominal annual rate to a daily growth factor."""
    return 1 + annual_pct / 100 / DAYS_PER_YEAR


def monthly_rate(annual_pct: Column) -> Column:
    """Convert a nominal annual percentage to a monthly rate, as a fraction."""
    return annual_pct / (100 * MONTHS_PER_YEAR)


def compound_factor(rate: Column, periods: Column) -> Column:
    """Return the future value of 1 compounded at `rate` for `periods` periods."""
    return F.pow(1 + rate, periods)


def annuity_factor(rate: Column, periods: Column) -> Column:
    """Return the future value of an ordinary annuity that pays 1 at the end of each period."""
    return F.when(rate == 0, periods).otherwise(
        (compound_factor(rate, periods) - 1) / rate
    )
