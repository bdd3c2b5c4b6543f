"""Plan validation and transformations shared by all calculators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.functions.numbers import is_valid_amount
from realyield.functions.rates import annuity_factor, compound_factor, monthly_rate
from realyield.operators.joins import join_lookup
from realyield.session import spread

MAX_TERM_MONTHS = 60


def filter_valid_amounts(plans: DataFrame, *amount_columns: str) -> DataFrame:
    """Keep the plans with a valid term whose `amount_columns` are all finite and non-negative."""
    is_valid = F.col("term_months").between(1, MAX_TERM_MONTHS)
    for name in amount_columns:
        is_valid &= is_valid_amount(F.col(name))
    return plans.where(is_valid)


def filter_positive_capital(plans: DataFrame) -> DataFrame:
    """Keep the plans with a valid term and positive initial capital."""
    return filter_valid_amounts(plans, "capital").where(F.col("capital") > 0)


def join_wallet_rate(
    plans: DataFrame, rates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``annual_pct`` of each row's wallet."""
    return join_lookup(plans, rates.select("wallet", "annual_pct"), ["wallet"], how)


def explode_months(plans: DataFrame) -> DataFrame:
    """Return one row per plan and ``month_no`` from 0 through its term, repartitioned by plan to avoid wallet skew."""
    return spread(plans, "plan_id").withColumn(
        "month_no", F.explode(F.sequence(F.lit(0), "term_months"))
    )


def balance(
    months: str, payment: str | None = None, annual_pct: str = "annual_pct"
) -> Column:
    """Return the future value of ``capital`` and an optional monthly `payment` after `months`. Arguments are column names."""
    rate = monthly_rate(F.col(annual_pct))
    periods = F.col(months)
    compounded_capital = F.col("capital") * compound_factor(rate, periods)
    return (
        compounded_capital
        if payment is None
        else compounded_capital + F.col(payment) * annuity_factor(rate, periods)
    )


def with_lump_sum_result(plans: DataFrame) -> DataFrame:
    """Add ``final_balance``, ``gain`` and ``return_pct`` over the full term, without contributions."""
    gain = F.col("final_balance") - F.col("capital")
    return plans.withColumn("final_balance", balance("term_months")).withColumns(
        {"gain": gain, "return_pct": gain / F.col("capital") * 100}
    )
