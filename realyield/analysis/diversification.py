"""Volatility reduction from diversifying across the wallets on each user's watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realyield.analysis.instruments import FUND, is_inflation
from realyield.analysis.watchlists import followed_wallets
from realyield.functions.numbers import zero_if_tiny
from realyield.functions.rates import change_pct
from realyield.operators.joins import join_lookup
from realyield.operators.panel import Panel
from realyield.operators.series import collect_values_by_date
from realyield.session import materialize, spread

STD_TOLERANCE_PCT = 1e-9
WALLETS_PER_BLOCK = 64


def _with_return_std(curves: DataFrame) -> DataFrame:
    """Add ``std_pct``, the sample standard deviation of the daily returns of ``levels``; null if fewer than two."""
    levels = F.col("levels")
    returns = F.col("_returns")
    mean = F.col("_mean")
    daily_returns = F.transform(
        F.slice(levels, 2, F.size(levels)),
        lambda level, i: change_pct(level, levels[i]),
    )
    sum_of_squares = F.aggregate(
        returns, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    stddev = F.when(F.size(returns) > 1, F.sqrt(sum_of_squares / (F.size(returns) - 1)))
    return (
        curves.withColumn("_returns", daily_returns)
        .withColumn(
            "_mean",
            F.try_divide(
                F.aggregate(returns, F.lit(0.0), lambda acc, x: acc + x),
                F.size(returns),
            ),
        )
        .withColumn("std_pct", stddev)
        .withColumn("std_pct", zero_if_tiny(F.col("std_pct"), STD_TOLERANCE_PCT))
        .drop("_returns", "_mean")
    )


def equal_weight_performance(watchlists: DataFrame, panel: Panel) -> DataFrame:
    """Backtest an equal-weight, buy-and-hold portfolio of each watchlist's wallets from the `panel`'s first date.

    Returns the portfolio's final base-100 level, its ``gap`` to inflation, the standard deviation of its daily returns
    and the mean standard deviation of the individual wallets. Curves are joined as arrays and partially aggregated in
    blocks of wallets before the daily rows are shuffled, so even a very long watchlist is distributed across tasks.
    """
    curves = materialize(_with_return_std(panel.rebased().curves()), "curves")
    inflation_level = (
        curves.where(is_inflation())
        .select(F.try_element_at("levels", F.lit(-1)))
        .scalar()
    )
    exploded_wallets = F.posexplode(F.sort_array(followed_wallets())).alias(
        "slot", "instrument"
    )
    blocks = watchlists.select("watchlist_id", exploded_wallets).withColumn(
        "block", F.floor(F.col("slot") / WALLETS_PER_BLOCK)
    )
    holdings = spread(
        join_lookup(blocks, curves.where(F.col("kind") == FUND), ["instrument"]),
        "watchlist_id",
        "block",
    )
    portfolios = (
        holdings.select(
            "watchlist_id", "std_pct", F.posexplode("levels").alias("day", "level")
        )
        .groupBy("watchlist_id", "day")
        .agg(
            F.count("*").alias("n"),
            F.avg("level").alias("level"),
            F.avg("std_pct").alias("single"),
        )
        .groupBy("watchlist_id")
        .agg(
            F.max("n").alias("n"),
            collect_values_by_date("level", "day").alias("levels"),
            F.max("single").alias("single"),
        )
    )
    final_level = F.element_at("levels", -1)
    return _with_return_std(portfolios).select(
        "watchlist_id",
        F.col("n").alias("n_wallets"),
        final_level.alias("final_base100"),
        (final_level - inflation_level).alias("gap"),
        F.col("std_pct").alias("mix_std_pct"),
        zero_if_tiny(F.col("single"), STD_TOLERANCE_PCT).alias("single_std_pct"),
    )
