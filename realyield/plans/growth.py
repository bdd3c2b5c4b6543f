"""Balance projections for plans, with and without monthly contributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.instruments import FUND, is_dollar, is_inflation
from realyield.functions.numbers import zero_if_tiny
from realyield.functions.quotes import BLUE
from realyield.functions.rates import DAYS_PER_MONTH
from realyield.operators.joins import join_by_date, join_lookup
from realyield.operators.panel import Panel
from realyield.plans.terms import (
    MAX_TERM_MONTHS,
    join_wallet_rate,
    balance,
    explode_months,
    filter_valid_amounts,
    filter_positive_capital,
    with_lump_sum_result,
)


def lump_sum_schedule(plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the monthly balance and gain of the initial capital, without contributions."""
    return (
        explode_months(join_wallet_rate(filter_positive_capital(plans), rates))
        .withColumn("balance", balance("month_no"))
        .select(
            "plan_id",
            "month_no",
            "balance",
            (F.col("balance") - F.col("capital")).alias("gain"),
        )
    )


def lump_sum_summary(plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the final balance and return of the initial capital, without contributions."""
    return with_lump_sum_result(
        join_wallet_rate(filter_positive_capital(plans), rates)
    ).select(
        "plan_id",
        "wallet",
        "annual_pct",
        "final_balance",
        "gain",
        "return_pct",
        (F.col("return_pct") / F.col("term_months")).alias("monthly_return_pct"),
    )


def _prepare_contribution_plans(plans: DataFrame, rates: DataFrame) -> DataFrame:
    return join_wallet_rate(
        filter_valid_amounts(plans, "capital", "contribution"), rates
    )


def _with_projected_balance(plans: DataFrame, months_column: str) -> DataFrame:
    paid_in = F.col("capital") + F.col("contribution") * F.col(months_column)
    return plans.withColumns(
        {"balance": balance(months_column, "contribution"), "paid_in": paid_in}
    ).withColumn("interest", zero_if_tiny(F.col("balance") - F.col("paid_in")))


def contribution_schedule(plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the balance, the total paid in (the balance if left uninvested) and the interest for each month."""
    return _with_projected_balance(
        explode_months(_prepare_contribution_plans(plans, rates)), "month_no"
    ).select(
        "plan_id",
        "month_no",
        *(zero_if_tiny(F.col(name)).alias(name) for name in ("balance", "paid_in")),
        "interest",
    )


def contribution_summary(plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the final balance with monthly contributions, split into total paid in and interest."""
    return _with_projected_balance(
        _prepare_contribution_plans(plans, rates), "term_months"
    ).select(
        "plan_id",
        "annual_pct",
        F.col("balance").alias("final_balance"),
        "paid_in",
        "interest",
        (F.try_divide("interest", "paid_in") * 100).alias("interest_pct"),
        (F.col("interest") / F.col("term_months")).alias("monthly_interest"),
    )


def backtest_plans(plans: DataFrame, panel: Panel, fx_type: str = BLUE) -> DataFrame:
    """Value each plan's capital as if invested in its wallet one term ago, benchmarked against inflation and the dollar."""
    calendar = panel.calendar.trailing_starts(
        term * DAYS_PER_MONTH for term in range(MAX_TERM_MONTHS + 1)
    )
    panel = panel.on(calendar)
    is_inflation_row = is_inflation()
    is_dollar_row = is_dollar(fx_type)
    growth = F.try_divide(F.element_at("levels", -1), F.get("levels", "start"))
    benchmarks = (
        panel.where(is_inflation_row | is_dollar_row)
        .curves()
        .select("*", F.posexplode("levels").alias("start", "level"))
        .groupBy("start")
        .agg(
            F.max(F.when(is_inflation_row, growth)).alias("inflation"),
            F.max(F.when(is_dollar_row, growth)).alias("dollar"),
        )
    )
    wallet_curves = (
        panel.of_kind(FUND)
        .curves()
        .select(F.col("instrument").alias("wallet"), "levels")
    )
    plans_with_start = filter_positive_capital(plans).withColumn(
        "start", calendar.trailing_position(F.col("term_months") * DAYS_PER_MONTH)
    )

    def final_value(factor: Column) -> Column:
        return F.col("capital") * factor

    return join_by_date(
        join_lookup(plans_with_start, wallet_curves, ["wallet"]),
        benchmarks,
        "start",
        "left",
    ).select(
        "plan_id",
        calendar.date_at(F.col("start")).alias("start_date"),
        final_value(growth).alias("wallet_value"),
        final_value(F.col("inflation")).alias("inflation_value"),
        final_value(F.col("dollar")).alias("blue_value"),
        (final_value(growth) > final_value(F.col("inflation"))).alias(
            "beats_inflation"
        ),
        (final_value(growth) > final_value(F.col("dollar"))).alias("beats_blue"),
    )
