"""Savings calculators, applied to every plan at its wallet's trailing rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realyield.analysis import trailing
from realyield.analysis.market import asset_panel, market_panel
from realyield.plans import comparison, goals, growth, scenarios, statements
from realyield.queries.dashboard import trailing_rate
from realyield.session import materialize
from realyield.sources.tables import ParquetTableProvider


def _read_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTableProvider(spark, data_dir)["savings_plans"]


def _materialize_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the trailing rates so Spark can broadcast them if small enough, avoiding a shuffle of the plans."""
    return materialize(
        trailing_rate(spark, data_dir).select("wallet", "annual_pct"), "rates"
    )


def lump_sum_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the monthly growth of each plan's initial capital, with no contributions."""
    return growth.lump_sum_schedule(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def lump_sum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's final balance and return when only its initial capital is invested."""
    return growth.lump_sum_summary(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def contribution_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each plan's monthly balance with contributions, compared with holding cash."""
    return growth.contribution_schedule(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's final balance with monthly contributions, total paid in and interest earned."""
    return growth.contribution_summary(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def plan_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's final balance and whether it meets the goal at pessimistic, base and optimistic rates."""
    tables = ParquetTableProvider(spark, data_dir)
    panel = asset_panel(tables["fund_nav"], tables["fx_history"])
    rate_ranges_df = scenarios.rate_ranges(
        trailing.trailing_rate(panel), trailing.backtest(panel)
    )
    return scenarios.plan_scenarios(
        tables["savings_plans"], materialize(rate_ranges_df, "rate-ranges")
    )


def plan_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each plan's capital, invested one term ago, against inflation and the blue dollar."""
    tables = ParquetTableProvider(spark, data_dir)
    panel = market_panel(tables["fund_nav"], tables["fx_history"], tables["inflation"])
    return growth.backtest_plans(tables["savings_plans"], panel)


def compare_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wallets on each plan's watchlist by the projected final value of its capital."""
    tables = ParquetTableProvider(spark, data_dir)
    return comparison.compare_followed(
        tables["savings_plans"],
        tables["watchlists"],
        _materialize_rates(spark, data_dir),
    )


def compare_funds_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each plan's wallet ranking for display."""
    return comparison.format_comparison(compare_funds(spark, data_dir))


def best_worst_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best wallet on each plan's watchlist and the opportunity cost of choosing the worst."""
    tables = ParquetTableProvider(spark, data_dir)
    return comparison.best_worst_gap(
        tables["savings_plans"],
        tables["watchlists"],
        _materialize_rates(spark, data_dir),
    )


def fund_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market's top three wallets for each plan and the gain from switching to each."""
    return comparison.rank_top_wallets(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def required_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly contribution each plan needs to reach its goal, and whether it is feasible."""
    return goals.required_contribution(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def goal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reachable goal into initial capital, monthly contributions and interest."""
    return goals.goal_breakdown(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def goal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly schedule for each plan with a reachable goal."""
    return goals.goal_schedule(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def goal_schedule_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the monthly schedule of each reachable goal for display."""
    return goals.format_goal_schedule(goal_schedule(spark, data_dir))


def term_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each reachable goal's monthly contribution changes with a term one year shorter or longer."""
    return goals.term_sensitivity(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def plan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each plan's two monthly projections and its alternative terms for display."""
    return statements.plan_statements(
        _read_plans(spark, data_dir), _materialize_rates(spark, data_dir)
    )


def goal_implied_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual rate each plan needs to reach its goal with its current contributions."""
    return goals.implied_rate(_read_plans(spark, data_dir))
