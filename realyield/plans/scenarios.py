"""Pessimistic, base and optimistic plan projections based on each wallet's historical rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.functions.numbers import HALF_CENT, is_valid_amount
from realyield.operators.distributions import quantile
from realyield.operators.joins import join_lookup
from realyield.plans.terms import balance, filter_valid_amounts

# Fraction of a wallet's historical rates below the pessimistic rate, and likewise above the optimistic rate.
TAIL_SHARE = 0.1


def rate_ranges(
    rates: DataFrame, historical_rates: DataFrame, tail_share: float = TAIL_SHARE
) -> DataFrame:
    """Return each wallet's current ``annual_pct`` with ``low_pct`` and ``high_pct`` bounds from its historical rates.

    Quantiles are exact. A wallet has one rate per day, so the collected array is bounded by the calendar length.
    """
    rate_history = historical_rates.groupBy("wallet").agg(
        F.sort_array(F.collect_list("annual_pct")).alias("past")
    )
    return rates.join(rate_history, "wallet").select(
        "wallet",
        "annual_pct",
        F.least(quantile(F.col("past"), tail_share), "annual_pct").alias("low_pct"),
        F.greatest(quantile(F.col("past"), 1 - tail_share), "annual_pct").alias(
            "high_pct"
        ),
    )


def plan_scenarios(plans: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return three rows per plan: its final balance, including contributions, at each rate from `rate_ranges`.

    ``shortfall`` is the amount still needed to reach the goal. It and ``goal_met`` are null if the goal is invalid.
    """

    def final_balance(rate_column: str) -> Column:
        return balance("term_months", "contribution", rate_column)

    def build_scenario(name: str, rate_column: str, amount: Column) -> Column:
        return F.struct(
            F.lit(name).alias("scenario"),
            F.col(rate_column).alias("annual_pct"),
            amount.alias("final_balance"),
        )

    # Clamp to the base balance: at nearly equal rates, rounding could otherwise put the balances in the wrong order.
    scenarios = F.array(
        build_scenario(
            "pessimistic",
            "low_pct",
            F.least(final_balance("low_pct"), final_balance("annual_pct")),
        ),
        build_scenario("base", "annual_pct", final_balance("annual_pct")),
        build_scenario(
            "optimistic",
            "high_pct",
            F.greatest(final_balance("high_pct"), final_balance("annual_pct")),
        ),
    )
    shortfall = F.col("goal") - F.col("final_balance")
    return (
        join_lookup(
            filter_valid_amounts(plans, "capital", "contribution"), ranges, ["wallet"]
        )
        .select("plan_id", "goal", F.inline(scenarios))
        .withColumn(
            "shortfall",
            F.when(
                is_valid_amount(F.col("goal")),
                F.when(shortfall < HALF_CENT, 0.0).otherwise(shortfall),
            ),
        )
        .withColumn("goal_met", F.col("shortfall") == 0)
        .drop("goal")
    )
