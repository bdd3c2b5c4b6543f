"""Wallet rankings for each plan.

A higher rate gives a higher balance regardless of capital and term. Wallets are therefore ranked once per
watchlist, or once for the whole market, rather than once per plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realyield.analysis.watchlists import followed_wallets
from realyield.functions.text import label_lookup, format_money, format_percent
from realyield.operators.joins import join_lookup
from realyield.plans.terms import (
    join_wallet_rate,
    balance,
    filter_positive_capital,
    with_lump_sum_result,
)
from realyield.session import spread

MEDALS = {1: "🥇", 2: "🥈", 3: "🥉"}


def _ranking_entry() -> Column:
    """Return a struct of wallet and rate that sorts by rate descending, then by wallet name."""
    return F.struct((-F.col("annual_pct")).alias("order"), "wallet", "annual_pct")


def _collect_ranking() -> Column:
    return F.sort_array(F.collect_list(_ranking_entry())).alias("ranking")


def _with_watchlist_aggregates(
    plans: DataFrame, watchlists: DataFrame, rates: DataFrame, *aggregates: Column
) -> DataFrame:
    """Join each plan to `aggregates` computed over the wallets in its watchlist.

    Group size is bounded by the number of wallets in a single watchlist row.
    """
    watchlist_wallets = watchlists.select(
        "watchlist_id", F.explode(followed_wallets()).alias("wallet")
    )
    watchlist_aggregates = (
        join_wallet_rate(watchlist_wallets, rates)
        .groupBy("watchlist_id")
        .agg(*aggregates)
    )
    valid_plans = filter_positive_capital(plans).select(
        "plan_id", "watchlist_id", "capital", "term_months"
    )
    return join_lookup(valid_plans, watchlist_aggregates, ["watchlist_id"])


def _explode_ranking(plans: DataFrame) -> DataFrame:
    plan_columns = [name for name in plans.columns if name != "ranking"]
    exploded_df = spread(plans, "plan_id").select(
        *plan_columns, F.posexplode("ranking").alias("position", "entry")
    )
    return with_lump_sum_result(
        exploded_df.select(
            *plan_columns,
            (F.col("position") + 1).alias("place"),
            "entry.wallet",
            "entry.annual_pct",
        )
    )


def compare_followed(
    plans: DataFrame, watchlists: DataFrame, rates: DataFrame
) -> DataFrame:
    """Project each plan's capital in every wallet on its watchlist, with each wallet's rank and medal."""
    medal = label_lookup(F.col("place"), MEDALS, "")
    return _explode_ranking(
        _with_watchlist_aggregates(plans, watchlists, rates, _collect_ranking())
    ).select(
        "plan_id",
        "wallet",
        "annual_pct",
        "final_balance",
        "gain",
        "return_pct",
        "place",
        medal.alias("medal"),
    )


def format_comparison(comparison: DataFrame) -> DataFrame:
    """Format the output of `compare_followed` for display."""
    return comparison.select(
        "plan_id",
        "place",
        "medal",
        "wallet",
        format_percent("annual_pct").alias("annual_text"),
        format_money("final_balance", 0).alias("final_balance_text"),
        format_money("gain", 0).alias("gain_text"),
        format_percent("return_pct").alias("return_text"),
    )


def best_worst_gap(
    plans: DataFrame, watchlists: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the best wallet on each plan's watchlist and how much more it earns than the worst."""
    aggregates = (
        F.count("*").alias("n_wallets"),
        F.min(_ranking_entry()).alias("best"),
        F.max(_ranking_entry()).alias("worst"),
    )
    best_rate_df = _with_watchlist_aggregates(
        plans, watchlists, rates, *aggregates
    ).withColumn("annual_pct", F.col("best.annual_pct"))
    return with_lump_sum_result(best_rate_df).select(
        "plan_id",
        "n_wallets",
        F.col("best.wallet").alias("best_wallet"),
        "annual_pct",
        "final_balance",
        "gain",
        "return_pct",
        F.col("worst.wallet").alias("worst_wallet"),
        (
            F.col("final_balance")
            - balance("term_months", annual_pct="worst.annual_pct")
        ).alias("advantage"),
    )


def rank_top_wallets(plans: DataFrame, rates: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the market's `top_n` wallets for each plan, with the gain from switching from its current wallet."""
    top_wallets = (
        rates.orderBy(F.desc("annual_pct"), "wallet")
        .limit(top_n)
        .agg(_collect_ranking())
        .scalar()
    )
    baseline_df = join_wallet_rate(
        filter_positive_capital(plans), rates, "left"
    ).select(
        "plan_id",
        "capital",
        "term_months",
        balance("term_months").alias("own_balance"),
        top_wallets.alias("ranking"),
    )
    switch_gain = F.col("final_balance") - F.col("own_balance")
    return _explode_ranking(baseline_df).select(
        "plan_id",
        "place",
        "wallet",
        "annual_pct",
        "final_balance",
        switch_gain.alias("switch_gain"),
    )
