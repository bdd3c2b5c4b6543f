"""Trailing annual rate estimates per wallet, used by the savings calculators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.instruments import FUND
from realyield.functions.numbers import clamp
from realyield.functions.rates import (
    DAYS_PER_MONTH,
    MONTHS_PER_YEAR,
    change_pct,
    nominal_annual_pct,
)
from realyield.operators.calendar import date_literal
from realyield.operators.panel import Panel


@dataclass(frozen=True)
class RatePolicy:
    """Lookback period, bounds for clamping the rate, and the default rate when history is insufficient."""

    days: int = 30
    low_pct: float = 20.0
    high_pct: float = 60.0
    default_pct: float = 35.0

    def limit(self, raw_pct: Column) -> Column:
        return F.coalesce(
            clamp(raw_pct, self.low_pct, self.high_pct), F.lit(self.default_pct)
        )


DEFAULT_POLICY = RatePolicy()


def _raw_rate_pct(first_level: Column | str, last_level: Column | str) -> Column:
    """Annualize growth over ``n_rows`` dates rather than the intervals between them, which understates the rate."""
    n_rows = F.col("n_rows")
    return F.when(
        n_rows >= 2, nominal_annual_pct(F.try_divide(last_level, first_level), n_rows)
    )


def trailing_rate(panel: Panel, policy: RatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Compute each wallet's rate over the lookback period, as measured (``raw_pct``) and clamped (``annual_pct``)."""
    trailing_panel = panel.of_kind(FUND).trailing(policy.days)
    return (
        trailing_panel.relative()
        .endpoints()
        .withColumn("n_rows", F.lit(len(trailing_panel.calendar)).cast("bigint"))
        .select(
            F.col("instrument").alias("wallet"),
            "n_rows",
            _raw_rate_pct("first_level", "last_level").alias("raw_pct"),
        )
        .withColumn("annual_pct", policy.limit(F.col("raw_pct")))
    )


def backtest(panel: Panel, policy: RatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Compare the one-month return projected by `trailing_rate` with the realized return, per wallet and date."""
    calendar = panel.calendar
    position = F.col("position")
    horizon_date = F.date_add("panel_date", DAYS_PER_MONTH)
    horizon_level = F.get("levels", calendar.position(F.date_add(horizon_date, 1)) - 1)
    return (
        panel.of_kind(FUND)
        .curves()
        .select(
            "instrument", "levels", F.posexplode("levels").alias("position", "level")
        )
        .withColumn("panel_date", calendar.date_at(position))
        .withColumn("start", calendar.position(F.date_sub("panel_date", policy.days)))
        .withColumn("n_rows", (position - F.col("start") + 1).cast("bigint"))
        .withColumn("raw_pct", _raw_rate_pct(F.get("levels", "start"), "level"))
        .withColumn("annual_pct", policy.limit(F.col("raw_pct")))
        .select(
            F.col("instrument").alias("wallet"),
            "panel_date",
            "n_rows",
            "annual_pct",
            (F.col("annual_pct") / MONTHS_PER_YEAR).alias("projected_pct"),
            F.when(
                horizon_date <= date_literal(calendar.last),
                change_pct(horizon_level, "level"),
            ).alias("realized_pct"),
        )
    )
