"""Calculators for the payment or interest rate required to reach a plan's goal."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.functions.numbers import HALF_CENT, round_double, zero_if_tiny
from realyield.functions.rates import MONTHS_PER_YEAR, annuity_factor, monthly_rate
from realyield.functions.text import format_money, format_percent
from realyield.plans.terms import (
    MAX_TERM_MONTHS,
    join_wallet_rate,
    balance,
    explode_months,
    filter_valid_amounts,
)

# A monthly payment above this is reported as unrealistic.
MAX_PAYMENT = 10_000_000

# Offset of the alternative terms from a plan's own term, and the minimum length of the shorter one.
TERM_STEP_MONTHS = 12
MIN_ALTERNATIVE_MONTHS = 6

MAX_NEWTON_STEPS = 50


def _required_payment(months_column: str) -> Column:
    """Return the monthly payment that reaches the goal exactly; negative if the capital alone grows past the goal."""
    shortfall = F.col("goal") - balance(months_column)
    return shortfall / annuity_factor(
        monthly_rate(F.col("annual_pct")), F.col(months_column)
    )


def _assess_feasibility(
    plans: DataFrame, rates: DataFrame, max_payment: float
) -> DataFrame:
    payment = F.col("payment")
    has_valid_goal = F.col("goal") > F.col("capital")
    status = (
        F.when(~has_valid_goal, "invalid")
        .when(payment <= -HALF_CENT, "already_funded")
        .when(payment > max_payment, "unrealistic")
        .otherwise("feasible")
    )
    required = F.when(
        has_valid_goal, F.when(payment >= HALF_CENT, payment).otherwise(0.0)
    )
    return (
        join_wallet_rate(filter_valid_amounts(plans, "capital", "goal"), rates)
        .withColumn("payment", _required_payment("term_months"))
        .withColumns({"required": required, "status": status})
    )


def _filter_reachable_plans(
    plans: DataFrame, rates: DataFrame, max_payment: float
) -> DataFrame:
    """Keep the plans that are feasible or already funded."""
    plans_with_goal = plans.where(F.col("goal") > F.col("capital"))
    return _assess_feasibility(plans_with_goal, rates, max_payment).where(
        F.col("payment") <= max_payment
    )


def required_contribution(
    plans: DataFrame, rates: DataFrame, max_payment: float = MAX_PAYMENT
) -> DataFrame:
    """Return each plan's required monthly payment and status: invalid, already funded, feasible or unrealistic."""
    return _assess_feasibility(plans, rates, max_payment).select(
        "plan_id", "annual_pct", "required", "status"
    )


def goal_breakdown(
    plans: DataFrame, rates: DataFrame, max_payment: float = MAX_PAYMENT
) -> DataFrame:
    """Split each reachable goal into capital, contributions and interest. Interest is computed as the remainder."""
    contributions = F.col("required") * F.col("term_months")
    return (
        _filter_reachable_plans(plans, rates, max_payment)
        .withColumns(
            {
                "contributions": contributions,
                "interest": F.col("goal") - F.col("capital") - contributions,
            }
        )
        .unpivot(
            ["plan_id", "goal"],
            ["capital", "contributions", "interest"],
            "component",
            "amount",
        )
        .withColumn("amount", zero_if_tiny(F.col("amount")))
        .select(
            "plan_id",
            "component",
            "amount",
            (F.col("amount") / F.col("goal") * 100).alias("share_pct"),
        )
    )


def goal_schedule(
    plans: DataFrame, rates: DataFrame, max_payment: float = MAX_PAYMENT
) -> DataFrame:
    """Return each reachable plan's monthly balance and shortfall. Progress measures time elapsed, not money saved.

    Payments below half a cent are still applied, so that the final balance reaches the goal.
    """
    shortfall = F.col("goal") - F.col("balance")
    return (
        explode_months(_filter_reachable_plans(plans, rates, max_payment))
        .withColumn("payment", F.greatest("payment", F.lit(0.0)))
        .withColumn("balance", balance("month_no", "payment"))
        .select(
            "plan_id",
            "month_no",
            "balance",
            F.when(
                (shortfall >= HALF_CENT) & (F.col("month_no") < F.col("term_months")),
                shortfall,
            )
            .otherwise(0.0)
            .alias("shortfall"),
            (F.col("month_no") / F.col("term_months") * 100).alias("progress_pct"),
        )
    )


def format_goal_schedule(schedule: DataFrame) -> DataFrame:
    """Format the output of `goal_schedule` for display."""
    # The final balance can equal a goal ending in .5. Pre-round so that floating-point error does not break the tie.
    formatted_amounts = (
        format_money(round_double(F.col(name), 4), 0).alias(f"{name}_text")
        for name in ("balance", "shortfall")
    )
    return schedule.select(
        "plan_id",
        "month_no",
        *formatted_amounts,
        format_percent("progress_pct", 1).alias("progress_text"),
    )


def term_sensitivity(
    plans: DataFrame, rates: DataFrame, max_payment: float = MAX_PAYMENT
) -> DataFrame:
    """Return each reachable plan's payment for a shorter term, its current term and a longer term.

    ``monthly_saving`` is the reduction in payment from choosing the longer term. Payments are not clamped
    to zero here, so they are negative when the capital alone grows past the goal.
    """
    term = F.col("term_months")
    shorter_term = F.greatest(term - TERM_STEP_MONTHS, F.lit(MIN_ALTERNATIVE_MONTHS))
    payment = zero_if_tiny(F.col("payment"))
    return (
        _filter_reachable_plans(plans, rates, max_payment)
        .withColumn("longer", F.least(term + TERM_STEP_MONTHS, F.lit(MAX_TERM_MONTHS)))
        .withColumn("saving", F.col("required") - _required_payment("longer"))
        .select(
            "*",
            F.posexplode(F.array(shorter_term, term, "longer")).alias(
                "position", "alt_months"
            ),
        )
        .withColumn("payment", _required_payment("alt_months"))
        .select(
            "plan_id",
            (F.col("position") + 1).alias("scenario"),
            "alt_months",
            payment.alias("payment"),
            zero_if_tiny(F.col("payment") * F.col("alt_months")).alias(
                "total_payments"
            ),
            zero_if_tiny(F.col("saving")).alias("monthly_saving"),
        )
    )


def _solve_monthly_rate(capital: Column, payment: Column, months: Column) -> Column:
    """Solve for the monthly rate, capped at 1, at which `capital` and `payment` grow to a balance of 1.

    The log of the balance is convex and nearly linear in the log of the growth factor, so Newton's
    method, started above the root, converges in a few iterations without overshooting.
    """

    @F.pandas_udf("double")
    def solve(capitals: pd.Series, payments: pd.Series, terms: pd.Series) -> pd.Series:
        principal, pmt, n = (
            column.to_numpy(float) for column in (capitals, payments, terms)
        )
        log_growth = np.full(len(n), np.log(2))
        for _ in range(MAX_NEWTON_STEPS):
            rate = np.expm1(log_growth)
            growth_factor = np.exp(n * log_growth)
            annuity = np.expm1(n * log_growth) / rate
            future_value = principal * growth_factor + pmt * annuity
            derivative = (
                principal * n * growth_factor
                + pmt * (n * growth_factor - (1 + rate) * annuity) / rate
            )
            step = np.clip(
                np.log(future_value) * future_value / np.maximum(derivative, 1e-300),
                0,
                log_growth - 1e-15,
            )
            log_growth -= step
            if not (step > 1e-14).any():
                break
        return pd.Series(np.expm1(log_growth))

    return solve(capital, payment, months)


def implied_rate(plans: DataFrame) -> DataFrame:
    """Return the annual rate at which each plan's capital and payments reach its goal, searching up to 100% a month."""
    capital, payment, goal, term, status = map(
        F.col, ("capital", "contribution", "goal", "term_months", "status")
    )
    max_growth_factor = F.pow(F.lit(2.0), term)
    status_expr = (
        F.when(capital + payment * term >= goal, "no_interest_needed")
        .when(
            capital * max_growth_factor + payment * (max_growth_factor - 1) < goal,
            "out_of_reach",
        )
        .otherwise("solved")
    )
    # The solver returns null for a null term, so null out the term to skip plans without a solution.
    solvable_term = F.when(status == "solved", term)
    rate = _solve_monthly_rate(
        F.try_divide(capital, goal), F.try_divide(payment, goal), solvable_term
    )
    annual_pct = F.when(status == "no_interest_needed", 0.0).otherwise(
        rate * 100 * MONTHS_PER_YEAR
    )
    return (
        filter_valid_amounts(plans, "capital", "contribution", "goal")
        .withColumn("status", status_expr)
        .select("plan_id", status, annual_pct.alias("annual_pct"))
    )
