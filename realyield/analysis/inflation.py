"""Daily inflation indexes derived from monthly rates.

There are two conventions. `same_month_index` applies a rate to the month it measures, which suits
retrospective analysis. `asof_index` applies it from its ``figure_date`` onward, about a month later, which
avoids look-ahead bias. Neither uses rates from before the given date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.functions.rates import monthly_to_daily_factor
from realyield.operators.joins import join_by_date
from realyield.operators.series import (
    carry_forward,
    cumulative_product,
    explode_date_range,
    series_window,
)
from realyield.schemas import MONTHLY_PCT

# Monthly inflation rate assumed until the first available rate in a date range.
DEFAULT_MONTHLY_PCT = 3.0


def latest_monthly_inflation(inflation: DataFrame) -> DataFrame:
    """Return the latest ``monthly_pct`` for each ``month_start``."""
    latest_pct = F.max(F.struct("figure_date", "monthly_pct"))["monthly_pct"]
    return inflation.groupBy(F.trunc("figure_date", "month").alias("month_start")).agg(
        latest_pct.alias("monthly_pct")
    )


def filter_compoundable_rates(inflation: DataFrame) -> DataFrame:
    """Keep rates above -100%, since only those convert to a valid daily compounding factor."""
    return inflation.where(F.col("monthly_pct") > -100)


def same_month_index(
    date_ranges: DataFrame,
    key: str,
    inflation: DataFrame,
    default_pct: float = DEFAULT_MONTHLY_PCT,
) -> DataFrame:
    """Return ``monthly_pct`` and the compounded ``level`` for each day from ``first_date`` to ``last_date``.

    Missing months are forward-filled. The first day's level already includes one day of inflation.
    """
    window = series_window([key], "index_date")
    days = explode_date_range(date_ranges, [key], "index_date").withColumn(
        "month_start", F.trunc("index_date", "month")
    )
    monthly_pct = F.coalesce(
        carry_forward("monthly_pct", window), F.lit(default_pct).cast(MONTHLY_PCT)
    )
    return (
        join_by_date(
            days,
            latest_monthly_inflation(filter_compoundable_rates(inflation)),
            "month_start",
            "left",
        )
        .select(key, "index_date", monthly_pct.alias("monthly_pct"))
        .withColumn(
            "level",
            cumulative_product(monthly_to_daily_factor(F.col("monthly_pct")), window),
        )
    )


def asof_index(date_ranges: DataFrame, key: str, inflation: DataFrame) -> DataFrame:
    """Return ``daily_pct`` and a ``level`` compounded from 100 for each day in a range; null until its first rate."""
    window = series_window([key], "index_date")
    daily_factors = (
        filter_compoundable_rates(inflation)
        .groupBy(F.col("figure_date").alias("index_date"))
        .agg(monthly_to_daily_factor(F.max("monthly_pct")).alias("factor"))
    )
    factor = F.col("factor")
    return (
        join_by_date(
            explode_date_range(date_ranges, [key], "index_date"),
            daily_factors,
            "index_date",
            "left",
        )
        .withColumn("factor", carry_forward(factor, window))
        .select(
            key,
            "index_date",
            ((factor - 1) * 100).alias("daily_pct"),
            (100 * cumulative_product(factor, window)).alias("level"),
        )
    )
